"""Packs tokenised documents into training sequences of one fixed length.

Every task keeps a bounded number of open sequences. What is left of a document
after its full-length cuts goes to the fullest sequence that still has room.
When none has, the fullest is topped up with the head of the piece and closed,
so closed sequences have no padding. What is still open at the end is joined
within each task, then across groups of tasks, by running totals; one sequence
per group may stay short.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from streamrelay.llm.text import record_batch, stored

#: Words, and parts of words, whose ids a Python worker remembers.
REMEMBERED = 1_000_000
#: Words that are encoded as one text.
TOGETHER = 2_000
#: Latin letters, then any ASCII signs but apostrophes, which some tokenizers take as the start of an ending.
#: The capital I with a dot is left out: in lower case it becomes two characters.
LETTERS_AND_SIGNS = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\\[-`{-~]*)")
OPEN = 32
#: Tasks whose last open sequences are joined with each other.
JOINED = 1024
BASE = 1 << 62
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordIds:
    """Token ids of a text as little-endian 32-bit numbers, remembered word by word.

    This needs a tokenizer that drops white space and case, and never joins
    letters with other signs or with what white space separates. A text's ids
    are then those of its words in order, and most words are some letters, seen
    before without the comma or capital, and a few signs.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _encode(self, words: list[bytes]) -> None:
        cut, whole = [], []
        for word in words:
            found = LETTERS_AND_SIGNS.fullmatch(word.decode("utf-8", "replace"))
            if found:
                cut.append((word, found[1].lower(), found[2]))
            else:
                whole.append(word)
        self._encode_parts(list({part for _, *parts in cut for part in parts}.difference(self.parts)))
        self.known.update((word, self.parts[letters] + self.parts[signs]) for word, letters, signs in cut)
        found = self.tokenizer.encode_batch([w.decode("utf-8", "replace") for w in whole], add_special_tokens=False)
        self.known.update(zip(whole, (np.array(e.ids, "<u4").tobytes() for e in found)))

    def _encode_parts(self, parts: list[str]) -> None:
        """Encode many parts as one text; the tokenizer tells which part each id belongs to."""
        for at in range(0, len(parts), TOGETHER):
            some = parts[at:at + TOGETHER]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = 4 * np.searchsorted(found.word_ids, np.arange(len(some) + 1))
            self.parts.update(zip(some, (ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist()))))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.parts) > REMEMBERED:
            self.parts = {"": b""}
        split = [t.split() for t in texts]
        new = {w for words in split for w in words}.difference(self.known)
        if new:
            self._encode(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


class Packer:
    """Fills sequences of ``size`` tokens; ``closed`` collects the pieces of full ones."""

    def __init__(self, size: int, most_open: int, first_id: int):
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.open: list[list] = []  # tokens so far, pieces
        self.closed: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, tokens, ids in pieces:
            self.closed.append((doc, start, len(ids) // 4, tokens, self.next_id, offset, ids))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc: int, ids: bytes) -> None:
        tokens, start = len(ids) // 4, 0
        while tokens - start >= self.size:
            self._close([(doc, start, tokens, ids[4 * start:4 * (start + self.size)])])
            start += self.size
        while start < tokens:
            left = tokens - start
            best = max((w for w in self.open if w[0] + left <= self.size), key=lambda w: w[0], default=None)
            if best is None and len(self.open) < self.most_open:
                best = [0, []]
                self.open.append(best)
            if best is None:
                best = max(self.open, key=lambda w: w[0])
                left = self.size - best[0]
            best[1].append((doc, start, tokens, ids[4 * start:4 * (start + left)]))
            best[0] += left
            start += left
            if best[0] == self.size:
                self.open = [w for w in self.open if w is not best]
                self._close(best[1])

    def finish(self) -> list[tuple]:
        """Join what is open into full sequences; returns the pieces that fill none."""
        filled, pieces = 0, []
        for _, own in sorted(self.open, key=lambda w: -w[0]):
            for doc, start, tokens, ids in own:
                while filled + len(ids) // 4 >= self.size:
                    room = self.size - filled
                    self._close([*pieces, (doc, start, tokens, ids[:4 * room])])
                    start, ids, filled, pieces = start + room, ids[4 * room:], 0, []
                if ids:
                    pieces.append((doc, start, tokens, ids))
                    filled += len(ids) // 4
        self.open = []
        return pieces


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048, most_open: int = OPEN) -> DataFrame:
    """Pack every row of ``docs``; one row per piece of a document.

    A document is its token ids and then ``end_id``, so a null or empty text is
    that one id. Its pieces are ``ids[start:start + length]`` of
    ``doc_tokens`` ids and lie at ``offset`` of a sequence; the ``ids`` column
    holds them as little-endian 32-bit numbers. Repeated rows are packed each;
    an empty table gives no rows. ``tokenizer`` is the path of a tokenizer file
    on the submitting machine that suits ``WordIds``.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name, end = os.path.basename(tokenizer), np.array([end_id], "<u4").tobytes()
    fields = to_arrow_schema(T.StructType.fromDDL(PIECE + ", task long"))
    names = fields.names

    def run(batches):
        task = TaskContext.get().partitionId()
        encode = word_ids(SparkFiles.get(name))
        packer = Packer(size, most_open, task << 36)

        def rows(pieces):
            columns = list(zip(*[(*p, task) for p in pieces])) or [[]] * len(names)
            return record_batch(dict(zip(names, columns)), fields)

        for batch in batches:
            texts = batch.column(1).to_pylist()
            for at in range(0, len(texts), 512):
                ids = encode(texts[at:at + 512])
                for doc, own in zip(batch.column(0)[at:at + 512].to_pylist(), ids):
                    packer.add(doc, own + end)
                if packer.closed:
                    yield rows(packer.closed)
                    packer.closed = []
        left = packer.finish()
        yield rows(packer.closed)
        offset, open_pieces = 0, []
        for doc, start, tokens, ids in left:
            open_pieces.append((doc, start, len(ids) // 4, tokens, None, offset, ids))
            offset += len(ids) // 4
        yield rows(open_pieces)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    packed = stored(texts.mapInArrow(run, PIECE + ", task long"), "packed")

    group = F.floor(F.col("task") / JOINED)
    before = Window.partitionBy(group).orderBy("task", "offset").rowsBetween(Window.unboundedPreceding, -1)
    rest = (
        packed.filter("sequence_id is null")
        .withColumn("at", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .withColumn("part", F.explode(F.sequence(F.floor(F.col("at") / size), F.floor((F.col("at") + F.col("length") - 1) / size))))
        .withColumn("skip", F.greatest(F.col("part") * size - F.col("at"), F.lit(0)))
        .withColumn("size", F.least(F.col("length"), (F.col("part") + 1) * size - F.col("at")) - F.col("skip"))
        .select(
            "doc_id", (F.col("start") + F.col("skip")).alias("start"), F.col("size").alias("length"), "doc_tokens",
            (F.lit(BASE) + group * JOINED + F.col("part")).alias("sequence_id"),
            F.greatest(F.col("at") - F.col("part") * size, F.lit(0)).alias("offset"),
            F.substring("ids", (4 * F.col("skip") + 1).cast("int"), (4 * F.col("size")).cast("int")).alias("ids"),
        )
    )
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return packed.filter("sequence_id is not null").select(columns).unionByName(rest.select(columns))
