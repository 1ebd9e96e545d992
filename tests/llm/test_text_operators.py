"""Quality rules, token counts, packing and licence scans on small built texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from helpers import documents, prose
from streamrelay.llm import license_scan, packing, quality_rules, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = text.encode().split()
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return {
        "n_words": len(words), "word_chars": sum(len(w.decode()) for w in words),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"), "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(inside),
    }


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(2)
    clean = [prose(rng, rng.randrange(60, 200)) for _ in range(60)]
    junk = [" | ".join(prose(rng, 100).split()), prose(rng, 90).upper(), "### " * 10 + prose(rng, 80).replace(" ", "%%% ")]
    odd = [None, "", "a", "\x85 \xa0x\n\n \t\n", "one two\none two\n" * 30, "a b c a b c d", "é" * 20 + " | " + prose(rng, 60)]
    texts = clean + junk + odd
    got = {r["doc_id"]: r for r in quality_rules.judge(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = counts(text)
        assert {k: got[i][k] for k in expected} == expected, text
        failed = expected["n_words"] < 50 or 100 * expected["n_repeat_words"] > 50 * expected["n_words"]
        assert got[i]["base_failed"] == failed
    assert all(got[i]["kept"] for i in range(60))
    assert not any(got[i]["kept"] for i in range(60, 60 + len(junk) + 6))
    assert quality_rules.judge(documents(spark, ["x"]).limit(0)).count() == 0


def test_quality_verdicts_do_not_switch_with_the_size_of_a_group(spark):
    rng = random.Random(3)
    plain = [(i, prose(rng, 60), "en", "large") for i in range(600)]
    capitals = [(1000 + i, prose(rng, 60).upper(), "en", "small") for i in range(205)]
    kept = []
    for size in (195, 205):
        docs = spark.createDataFrame(plain + capitals[:size], "doc_id long, text string, lang string, source string")
        kept.append({r["doc_id"] for r in quality_rules.judge(docs).filter("kept and doc_id < 1195").collect()})
    assert kept[0] == kept[1] == {i for i, *_ in plain + capitals[:195]}


def greedy(word: bytes, pieces: set[bytes]) -> int:
    n, at = 0, 0
    while at < len(word):
        at += max(k for k in range(1, len(word) - at + 1) if word[at:at + k] in pieces)
        n += 1
    return n


def test_piece_counter_matches_greedy_search():
    rng = random.Random(4)
    for _ in range(30):
        pieces = {bytes([b]) for b in range(97, 101)} | {
            bytes(rng.choices(range(97, 101), k=rng.randrange(2, 7))) for _ in range(rng.randrange(1, 40))}
        counter = token_counts.PieceCounter(sorted(pieces))
        for _ in range(60):
            word = bytes(rng.choices(range(97, 101), k=rng.randrange(0, 25)))
            assert counter.count(word) == greedy(word, pieces)


def test_token_counts(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    pieces = set(token_counts.read_pieces(path))
    texts = [None, "", " \t", "The theatre opens at noon.", "Ünïcode ☃ words", prose(random.Random(1), 50), "x" * 500]
    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.count_tokens(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert got[i] == (len(words), sum(greedy(b" " + w, pieces) for w in words))


@pytest.mark.parametrize("size", [16, 2048])
def test_packing_places_every_token_once(spark, size):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rng = random.Random(size)
    texts = [None, "", "It's <|endoftext|> ÉTÉ 12:30...", "\x1ca\u00a0b", "İI ΣΑΣ"] + [prose(rng, rng.randrange(900)) for _ in range(40)]
    whole = [[*e.ids, 1] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = packing.pack(documents(spark, texts), path, size=size, most_open=4).collect()
    placed, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        assert bytes(r["ids"]) == np.array(whole[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4").tobytes()
        assert r["doc_tokens"] == len(whole[r["doc_id"]]) and r["length"] > 0
        placed[r["doc_id"]].append((r["start"], r["length"]))
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans, ends in ((placed, {i: len(w) for i, w in enumerate(whole)}), (filled, None)):
        for key, own in spans.items():
            at = 0
            for start, length in sorted(own):
                assert start == at
                at += length
            assert at == ends[key] if ends else at <= size
    assert len(placed) == len(texts)
    assert len(filled) == -(-sum(map(len, whole)) // size)
    assert zlib.crc32(b"") == 0 and packing.pack(documents(spark, ["x"]).limit(0), path).count() == 0


def test_licences(spark):
    mit = (
        "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
        "associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without "
        "limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the "
        "Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\n"
        "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    )
    texts = {
        None: [], "": [], "A licence to print money.": [], mit: ["MIT"],
        "no full stop here\nLicensed under the Apache License, Version 2.0.\nmore": ["Apache-2.0"],
        "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance "
        "with the License.\nReleased under the MIT License.": ["Apache-2.0", "MIT"],
        "RELEASED   under the mit license.": ["MIT"],
        "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    }
    got = {r["doc_id"]: r for r in license_scan.scan(documents(spark, list(texts))).collect()}
    assert [got[i]["licences"] for i in range(len(texts))] == list(texts.values())
    assert got[3]["sentences"] == ["MitName", "MitGrant", "MitNotice"]


BSD = (
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
    "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions "
    "and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of "
    "conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n\n"
)
DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
ENDORSE = (
    "Neither the name of {} nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
    "   this software without specific prior written permission.\n\n"
)
GNU = (
    "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {} General Public\n"
    "# License as published by the Free Software Foundation; either\n# version {} of the License, or (at your option) any later version.\n"
)


@pytest.mark.parametrize("text, expected", [
    (BSD + DISCLAIMER, ["BSD-2-Clause"]),
    (BSD + "3. " + ENDORSE.format("the copyright holder") + DISCLAIMER, ["BSD-3-Clause"]),
    (BSD.replace("1.", "(1)").replace("2.", "(2)") + "(3) " + ENDORSE.format("Example Inc.") + DISCLAIMER, ["BSD-3-Clause"]),
    (BSD + "3. All advertising materials mentioning features or use of this software\n   must display the following acknowledgement:\n"
     "   This product includes software developed by the organization.\n\n4. " + ENDORSE.format("the organization"), ["BSD-4-Clause"]),
    (GNU.format("Lesser", "2.1"), ["LGPL-2.1-or-later"]),
    (GNU.format("Affero", "3"), ["AGPL-3.0-or-later"]),
    (" * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License "
     "version 2 as\n * published by the Free Software Foundation.\n", ["GPL-2.0-only"]),
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed "
     "with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided "
     "that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.\n\nTHE "
     "SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH\nREGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
     "WARRANTIES OF MERCHANTABILITY AND\nFITNESS.", ["0BSD"]),
    ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and "
     "redistribute it\nfreely, subject to the following restrictions:", ["Zlib"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("Boost Software License - Version 1.0 - August 17th, 2003", ["BSL-1.0"]),
    ("Eclipse Public License - v 2.0", ["EPL-2.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
    ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR apache-2.0 */", ["GPL-2.0-or-later", "Apache-2.0"]),
    ("Every file has an SPDX-License-Identifier: line at its top.", []),
])
def test_common_licences(text, expected):
    assert license_scan.MARKS.search(text.encode())
    assert license_scan.licences(license_scan.sentence_ids(text)) == expected


def test_every_known_sentence_is_looked_up():
    for name, forms in license_scan.SENTENCES.items():
        for form in forms:
            assert license_scan.MARKS.search(form.encode()) and license_scan.sentence_ids(form) == [name], form


def test_word_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rng = random.Random(5)
    signs = ["", ",", ".", "...", "!?", "'", "'s", "'re", "’", "«", "̸", "́", "≠", "<|endoftext|>", "<|", "|>", "_", "7", "²", "​", " "]
    letters = ["Don", "été", "ÉTÉ", "İstanbul", "ı", "straße", "ΣΑΣ", "ǅ", "ﬁ", "中文", "x" * 400, "endoftext", "s", "T", "ʼn", "ŉ", "ǰ"]
    texts = [" ".join(rng.choice(signs) * rng.randrange(2) + rng.choice(letters) + rng.choice(signs) + rng.choice(["", *signs, *letters])
                      for _ in range(60)) for _ in range(300)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    found = packing.WordIds(path)([t.encode() for t in texts])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [e.ids for e in expected]
