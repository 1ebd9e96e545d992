"""Recognises software and content licences by their sentences.

A licence text is a sequence of well-known sentences. Each sentence of a
document is normalised (lower case, letters and digits only) and looked up
among the known ones; runs of their identifiers are then matched against
ordered rules, the longest licence first. A document can hold several licences.
Machine-readable ``SPDX-License-Identifier`` lines name their licences themselves.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from streamrelay.llm.text import map_texts

#: Known licence sentences by identifier, in the wording of the licences.
SENTENCES = {
    "MitName": ["Released under the MIT License.", "Licensed under the MIT License.",
                "This project is licensed under the MIT License.", "The MIT License (MIT)", "MIT License"],
    "MitGrant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
                 "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                 "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                 "following conditions:"],
    "MitNotice": ["The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software."],
    "ApacheName": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."],
    "ApacheGrant": ["Licensed under the Apache License, Version 2.0 (the \"License\");"],
    "ApacheComply": ["you may not use this file except in compliance with the License."],
    "BsdGrant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met:"],
    "BsdSource": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer."],
    "BsdBinary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution."],
    "BsdAdvertising": ["All advertising materials mentioning features or use of this software must display the following "
                       "acknowledgement:",
                       "All advertising materials mentioning features or use of this software must display the following "
                       "acknowledgment:"],
    # The names before these words differ: "Neither the name of ... nor the names of its contributors".
    "BsdEndorse": ["may be used to endorse or promote products derived from this software without specific prior written "
                   "permission.",
                   "may not be used to endorse or promote products derived from this software without specific prior written "
                   "permission.",
                   "may be used to endorse or promote products derived from this software without prior written permission.",
                   "may not be used to endorse or promote products derived from this software without prior written permission."],
    "IscGrant": [f"Permission to use, copy, modify, {also} distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies."
                 for also in ("and", "and/or")],
    "ZeroBsdGrant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                     "hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"
                     " WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."],
    "MplGrant2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "MplGrant1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");"],
    "EplGrant2": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                  "2.0 which is available at",
                  "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                  "v. 2.0 which is available at",
                  "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                  "v2.0 which accompanies this distribution, and is available at"],
    "EplGrant1": ["All rights reserved. This program and the accompanying materials are made available under the terms of the "
                  "Eclipse Public License v1.0 which accompanies this distribution, and is available at",
                  "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                  "v1.0 which accompanies this distribution, and is available at"],
    "BoostGrant": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                   "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
                   "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
                   "permit third-parties to whom the Software is furnished to do so, all subject to the following:"],
    "ZlibGrant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
                  "to alter it and redistribute it freely, subject to the following restrictions:"],
    "UnlicenseGrant": ["This is free and unencumbered software released into the public domain."],
}

#: Names of licences, which stand alone as a heading or after one of ``LEADS``.
NAMES = {
    "MitName": ["the MIT License"],
    "ApacheName": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache License Version 2.0, January 2004"],
    "Bsd2Name": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License",
                 "the BSD 2-Clause \"Simplified\" License"],
    "Bsd3Name": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License",
                 "the BSD 3-Clause \"New\" or \"Revised\" License"],
    "IscName": ["the ISC License"],
    "MplName2": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0"],
    "MplName1.1": ["the Mozilla Public License, version 1.1", "the Mozilla Public License 1.1"],
    "EplName2": ["the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License - v 2.0"],
    "EplName1": ["the Eclipse Public License 1.0", "the Eclipse Public License, version 1.0", "the Eclipse Public License - v 1.0"],
    "BoostName": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0",
                  "Boost Software License - Version 1.0 - August 17th, 2003"],
    "ZlibName": ["the zlib License"],
    "UnlicenseName": ["the Unlicense"],
    "Cc0Name": ["CC0 1.0", "CC0 1.0 Universal", "the Creative Commons CC0 1.0 Universal License"],
}
LEADS = ("", "Licensed under", "Released under", "Distributed under", "This work is licensed under",
         "This project is licensed under", "This software is licensed under")

#: Licence by the sentence identifiers that make it up, in order; earlier rules win.
RULES = [
    ("MIT", ["MitName", "MitGrant", "MitNotice"]),
    ("MIT", ["MitGrant", "MitNotice"]),
    ("MIT", ["MitName"]),
    ("Apache-2.0", ["ApacheGrant", "ApacheComply"]),
    ("Apache-2.0", ["ApacheName"]),
    ("BSD-4-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorse"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("BSD-3-Clause", ["Bsd3Name"]),
    ("BSD-2-Clause", ["Bsd2Name"]),
    ("ISC", ["IscGrant"]),
    ("ISC", ["IscName"]),
    ("0BSD", ["ZeroBsdGrant"]),
    ("MPL-2.0", ["MplGrant2"]),
    ("MPL-2.0", ["MplName2"]),
    ("MPL-1.1", ["MplGrant1.1"]),
    ("MPL-1.1", ["MplName1.1"]),
    ("EPL-2.0", ["EplGrant2"]),
    ("EPL-2.0", ["EplName2"]),
    ("EPL-1.0", ["EplGrant1"]),
    ("EPL-1.0", ["EplName1"]),
    ("BSL-1.0", ["BoostGrant"]),
    ("BSL-1.0", ["BoostName"]),
    ("Zlib", ["ZlibGrant"]),
    ("Zlib", ["ZlibName"]),
    ("Unlicense", ["UnlicenseGrant"]),
    ("Unlicense", ["UnlicenseName"]),
    ("CC0-1.0", ["Cc0Name"]),
]

#: GNU licences: start of the identifier, name, SPDX name, and the date of each version's text.
GNU = [
    ("Gpl", "General", "GPL", {"2": "June 1991", "3": "29 June 2007"}),
    ("Lgpl", "Lesser General", "LGPL", {"2": "June 1991", "2.1": "February 1999", "3": "29 June 2007"}),
    ("Lgpl", "Library General", "LGPL", {"2": "June 1991"}),
    ("Agpl", "Affero General", "AGPL", {"3": "19 November 2007"}),
]


def _add(identifier: str, table: dict[str, list[str]], *forms: str) -> None:
    table.setdefault(identifier, []).extend(forms)


def _add_gnu(start: str, kind: str, spdx: str, version: str, date: str) -> None:
    name = f"GNU {kind} Public License"
    terms = f"you can redistribute it and/or modify it under the terms of the {name}"
    fsf, later = "as published by the Free Software Foundation", "or (at your option) any later version"
    ways = (f"version {version} of the License", f"version {version}")
    _add(f"{start}Grant{version}", SENTENCES,
         *(f"{terms} {fsf}, {either}{way}, {later}" for way in ways for either in ("either ", "")))
    _add(f"{start}Only{version}", SENTENCES, f"{terms} version {version} {fsf}", *(f"{terms} {fsf}, {way}" for way in ways))
    _add(f"{start}Title{version}", SENTENCES, f"{name} Version {version}, {date}")
    full = version if "." in version else f"{version}.0"
    for number in sorted({version, full}):
        for form in (f"the {name}, version {number}", f"the {name} v{number}"):
            _add(f"{start}Name{version}", NAMES, form)
            _add(f"{start}Later{version}", NAMES, f"{form} or later", f"{form}, {later}")
    RULES.extend([
        (f"{spdx}-{full}-or-later", [f"{start}Title{version}", f"{start}Grant{version}"]),
        *((f"{spdx}-{full}-or-later", [f"{start}{part}{version}"]) for part in ("Grant", "Later")),
        *((f"{spdx}-{full}-only", [f"{start}{part}{version}"]) for part in ("Only", "Name", "Title")),
    ])


for _start, _kind, _spdx, _versions in GNU:
    for _version, _date in _versions.items():
        _add_gnu(_start, _kind, _spdx, _version, _date)

#: Creative Commons licences by their elements.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _long in CREATIVE_COMMONS.items():
    for _version, _port, _end in (("4.0", "International", ""), ("3.0", "Unported", "3")):
        _name = f"Cc{_short.title().replace('-', '')}Name{_end}"
        _add(_name, NAMES, f"CC {_short} {_version}",
             *(f"{article} Creative Commons {_long} {_version} {_port} License" for article in ("a", "the")))
        RULES.append((f"CC-{_short}-{_version}", [_name]))

for _name, _forms in NAMES.items():
    _add(_name, SENTENCES, *(f"{lead} {form}" for form in _forms for lead in LEADS), *(f.removeprefix("the ") for f in _forms))

#: Every known sentence holds one of these; a text without them needs no look-up.
MARKS = re.compile(
    rb"licen[sc]|permission|redistribut|used\W+to\W+endorse|advertising\W+materials|unencumbered|cc\W+by\W|cc0", re.IGNORECASE)
#: Sentences end at punctuation, lines and list marks, and before the words of ``BsdEndorse``.
ENDS = re.compile(
    r"(?<=[.;:!?])\s+|\n|(?<=\W\w\))\s+|\b(?=may[\W_]+(?:not[\W_]+)?be[\W_]+used[\W_]+to[\W_]+endorse\b)", re.IGNORECASE)
OTHER = re.compile(r"[\W_]+")
SPDX_ID = r"[A-Za-z0-9](?:[\w.:-]*[A-Za-z0-9])?\+?"
SPDX = re.compile(rf"(?i:SPDX-License-Identifier):[ \t]*([( \t]*{SPDX_ID}(?:[) \t]+(?:AND|OR|WITH)[( \t]+{SPDX_ID})*)")


def normalised(sentence: str) -> str:
    return OTHER.sub(" ", sentence.lower()).strip()


KNOWN = {normalised(s): name for name, forms in SENTENCES.items() for s in forms}
#: Beginnings of known sentences, up to any word but the last.
STARTS = {k[:gap.start()] for k in KNOWN for gap in re.finditer(" ", k)}
SPDX_NAMES = {name.lower(): name for name, _ in RULES}
#: Identifiers that are one lower-case word; other such words after the mark are prose.
SPDX_WORDS = {"blessing", "checkmk", "curl", "diffmark", "dvipdfm", "etalab", "fwlw", "gnuplot", "libtiff", "lsof", "magaz",
              "metamail", "mplus", "psfrag", "psutils", "snprintf", "swrule", "ulem", "wwl", "xinetd", "xlock", "xpp"}


def spdx_ids(expression: str) -> list[str]:
    """``SPDX:`` and the licence for each one in an SPDX expression; exceptions after WITH are left out."""
    found = []
    for name in re.findall(SPDX_ID, re.sub(rf"\bWITH[( \t]+{SPDX_ID}", "", expression)):
        old = re.fullmatch(r"([AL]?GPL-\d\.\d)(\+?)", name, re.IGNORECASE)
        if old:
            name = f"{old[1].upper()}-{'or-later' if old[2] else 'only'}"
        name = SPDX_NAMES.get(name.lower(), name)
        if name not in ("AND", "OR", "NONE", "NOASSERTION") and (name in SPDX_WORDS or re.search(r"[A-Z\d-]", name)):
            found.append(f"SPDX:{name}")
    return found


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known sentences and SPDX lines in ``text``, in order."""
    parts = SPDX.split(text)
    return [i for n, part in enumerate(parts) for i in (spdx_ids(part) if n % 2 else known_sentences(part))]


def known_sentences(text: str) -> list[str]:
    """Identifiers of the known sentences in ``text``, in order; a sentence may run over several lines."""
    pieces = [n for n in map(normalised, ENDS.split(text)) if n]
    found, at = [], 0
    while at < len(pieces):
        joined, end, match = pieces[at], at + 1, None
        while True:
            match = (KNOWN[joined], end) if joined in KNOWN else match
            if end == len(pieces) or joined not in STARTS:
                break
            joined, end = f"{joined} {pieces[end]}", end + 1
        if match:
            found.append(match[0])
        at = match[1] if match else at + 1
    return found


def licences(found: list[str]) -> list[str]:
    """Licences of a run of sentence identifiers, each named once, in order of appearance."""
    names, at = [], 0
    while at < len(found):
        name, length = next(((n, len(r)) for n, r in RULES if found[at:at + len(r)] == r), (None, 1))
        if found[at].startswith("SPDX:"):
            name = found[at].removeprefix("SPDX:")
        if name and name not in names:
            names.append(name)
        at += length
    return names


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` and the known ``sentences`` of every row of ``docs``.

    Both lists are empty for null and empty texts and for texts without a
    licence. Known sentences that complete no rule stay in ``sentences``.
    Repeated rows are scanned each.
    """

    def run(texts, batch):
        ids = [sentence_ids(t.decode("utf-8", "replace")) if MARKS.search(t) else [] for t in texts]
        return {"doc_id": batch.column(0), "licences": [licences(x) for x in ids], "sentences": ids}

    return map_texts(docs, run, "doc_id long, licences array<string>, sentences array<string>", "doc_id")
