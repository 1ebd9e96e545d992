"""Hard negatives against brute force, and scores put together from residues."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamrelay.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score double, across int"


def brute_force(rows, scale=256):
    kept = {}
    for i, label, vector, *_ in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(scale * float(np.float32(x))) for x in vector]
        kept[i] = min(kept.get(i, (label, whole)), (label, whole))
    found = []
    for a, (label, vector) in kept.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), b) for b, (_, other) in kept.items())
        for s, b in [(s, b) for s, b in scored if b != a and kept[b][0] == label][:5]:
            fits = [(t, c) for t, c in scored if kept[c][0] != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
            found += [(a, b, n, c, -s, -t) for n, (t, c) in enumerate(fits, 1)]
    return sorted(found)


def mined(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hn.hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect())


def test_equals_brute_force(spark, monkeypatch):
    for name, size in (("CELL_ROWS", 40), ("CELL_ANCHORS", 20), ("LEAST_CELLS", 2), ("BLOCK_ROWS", 7), ("BLOCK_ANCHORS", 3)):
        monkeypatch.setattr(hn, name, size)
    rng = random.Random(1)
    rows = [(i, rng.randrange(4), [rng.gauss(0, 0.5) for _ in range(6)], 0.0, 1) for i in range(200)]
    rows += [(200 + i, i % 3, [0.5, 0.25, 0.0, 0.5, 0.0, 0.0], 0.0, 1) for i in range(30)]  # ties
    rows += [(1000, 1, [0.5, 0.5], 0.0, 1), (1005, 1, [], 0.0, 1), (1010, 2, [1.0] * 70, 0.0, 1)]
    rows += [(1100, None, [1.0] * 6, 0.0, 1), (1105, 1, None, 0.0, 1), (1110, 1, [1.0, None], 0.0, 1), (None, 1, [1.0] * 6, 0.0, 1),
             (1115, 1, [float("nan")] * 6, 0.0, 1), (1120, 1, [float("-inf")] * 6, 0.0, 1)]
    rows += rows[:20] + [(3, 0, [0.0] * 6, 0.0, 1)]
    got = mined(spark, rows)
    assert len(got) > 100 and got == brute_force(rows)


def test_tables_without_rows_or_positives(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, 1, [1.0], 0.0, 1), (1, 2, [1.0], 0.0, 1)]) == []


@pytest.mark.parametrize("largest", [3, 200, 10**5, 2**30])
def test_scores_are_exact(largest):
    rng = np.random.default_rng(2)
    a, b = (rng.integers(-largest, largest, (9, 150), endpoint=True) for _ in range(2))
    a[0], b[0], b[1] = largest, largest, -largest
    if largest == 2**30:  # so that the scores still fit 64 bits
        a[:, 4:], b[:, 4:] = 0, 0
    primes = hn.primes_for(max(float((x.astype(float)**2).sum(1).max()) for x in (a, b)))
    assert (hn.scores(hn.residues(a, primes), hn.residues(b, primes), primes) == a @ b.T).all()
