"""Groups near-duplicate documents whose SimHash fingerprints differ in few bits.

Two fingerprints within ``radius`` bits of each other have a value in common
that lies within half the radius of both. So every fingerprint emits all its
variants within half the radius, and a shuffle on the variants brings linked
ones together. The reverse holds too: all fingerprints that share a variant are
within the radius, so a group of any size is linked by one edge per member, to
its smallest, and never by all its pairs.

A 64-bit fingerprint has 2,081 variants within two bits. To spare most of them,
a narrower ball comes first. Of three blocks of the fingerprint, some two hold
at most two of four differing bits, so linked fingerprints share a variant of
those two blocks within one bit: 132 keys in all. Only fingerprints that meet
another one there go on to the full ball.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamrelay.llm.components import smallest_reachable
from streamrelay.llm.text import map_texts, stored

SEED = 42
BLOCKS = ((0, 21), (21, 21), (42, 22))
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes, shingle: int) -> int:
    """Bitwise majority over the hashes of all word shingles, as a signed 64-bit number."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 18, len(hashes), 1 << 18)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a text without words has fingerprint 0."""
    return map_texts(
        docs,
        lambda texts, batch: {"doc_id": batch.column(0), "fingerprint": [fingerprint(t, shingle) for t in texts]},
        "doc_id long, fingerprint long", "doc_id",
    )


def _flips(bits: list[int], most: int) -> np.ndarray:
    """Masks of all sets of at most ``most`` of the given bits."""
    return np.array([sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)], np.uint64)


def narrow_keys(values: np.ndarray) -> np.ndarray:
    """For each fingerprint, its variants within one bit on every two of the three blocks.

    The left-out block holds the number of the choice, so that keys of
    different choices hardly ever meet.
    """
    columns = []
    for left_out, (low, width) in enumerate(BLOCKS):
        outside = [b for b in range(64) if not low <= b < low + width]
        kept = values & np.uint64(sum(1 << b for b in outside))
        columns.append((kept | np.uint64((left_out + 1) << low))[:, None] ^ _flips(outside, 1)[None, :])
    return np.concatenate(columns, axis=1)


def ball(values: np.ndarray, most: int) -> np.ndarray:
    """All variants of each fingerprint within ``most`` bits."""
    return values[:, None] ^ _flips(list(range(64)), most)[None, :]


def _emit(prints: DataFrame, variants) -> DataFrame:
    def run(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for part in np.split(values, range(1024, len(values), 1024)):
                if len(part):
                    keys = variants(part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(part, keys.shape[1]).view(np.int64))],
                        names=["variant", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "variant long, fingerprint long")


def links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Edges ``fingerprint, hub`` that connect all of the distinct ``prints`` within ``radius`` bits."""
    if radius not in (2, 4):
        raise ValueError("the radius must be 2 or 4 bits")
    by_value = Window.partitionBy("variant").orderBy("fingerprint")
    met = (
        _emit(prints, narrow_keys)
        .withColumn("other", F.coalesce(F.lag("fingerprint").over(by_value), F.lead("fingerprint").over(by_value)))
        .filter("other is not null").select("fingerprint").distinct()
    )
    return (
        _emit(stored(met, "simhash-met"), lambda values: ball(values, radius // 2))
        .withColumn("hub", F.first("fingerprint").over(by_value))
        .filter((F.col("fingerprint") != F.col("hub"))
                & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub"))) <= radius))
        .select("fingerprint", "hub").distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``radius`` differing bits. Null, empty and blank texts all have
    fingerprint 0 and are linked like any other. Repeated rows share their
    component; rows without a ``doc_id`` take part but never name one.
    """
    prints = stored(fingerprints(docs, shingle), "simhash-prints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    names = distinct.select("fingerprint", F.coalesce("first", F.lit(2**63 - 1)).alias("first"))
    edges = links(distinct, radius)
    edges = (
        edges.join(names, "fingerprint").withColumnRenamed("first", "a")
        .join(names.withColumnsRenamed({"fingerprint": "hub", "first": "b"}), "hub").select("a", "b")
    )
    reached = smallest_reachable(edges)
    of_print = distinct.join(reached, distinct["first"] == reached["node"], "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
