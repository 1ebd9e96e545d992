"""Times taken at least a gap apart, against a loop over each key's times."""

from __future__ import annotations

import random

import pytest

from streamrelay.operators.spacing import spaced_times

HOUR = 3_600_000_000


def taken_one_by_one(times, gap):
    last = {}
    for key, t in sorted(times):
        if key not in last or t >= last[key] + gap:
            last[key] = t
            yield key, t


@pytest.mark.parametrize("span, gap", [(3_000, 50), (3_000, 1), (365 * 24 * HOUR, HOUR), (3_000, 5_000)])
def test_spaced_times(spark, span, gap):
    rng = random.Random(span + gap)
    times = {(rng.choice([1, 1, 1, 2]), 1_700_000_000_000_000 + rng.randrange(span)) for _ in range(20_000 if span > HOUR else 300)}
    times.add((3, 0))
    rows = spark.createDataFrame(sorted(times), "_id long, _t long").checkpoint()
    assert sorted(map(tuple, spaced_times(rows, gap).collect())) == list(taken_one_by_one(times, gap))


def test_no_times(spark):
    assert spaced_times(spark.createDataFrame([], "_id long, _t long"), 5).collect() == []


def test_a_gap_is_needed(spark):
    with pytest.raises(ValueError):
        spaced_times(spark.createDataFrame([(1, 1)], "_id long, _t long"), 0)
