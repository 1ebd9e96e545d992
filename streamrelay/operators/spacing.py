"""Times of a key that lie at least a gap apart, taken greedily from the first one on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay.functions.timecols import us_to_ts
from streamrelay.operators.asof import first_after
from streamrelay.session import written

# Times that a slice holds on average, when keys are ordered slice by slice.
SLICE_TIMES = 200_000


def spaced_times(times: DataFrame, gap_us: int) -> DataFrame:
    """The times taken when each is the first at least ``gap_us`` after the one taken before.

    ``times`` holds distinct rows of ``_id`` and ``_t`` (epoch microseconds) and
    should be cheap to read. The smallest time of an ``_id`` is always taken.

    Which times are taken depends on all earlier ones, but where one leads does
    not. So each time first gets a jump to the one that would follow it. Two
    jumps in a row make one of double length, until none is left: 14 rounds for
    a year and a gap of an hour. Only times that some jump reaches are jumped
    from again, and these soon become few. Then the jumps are followed from the
    first time on, longest first, which doubles the taken times in each round.
    """
    if gap_us < 1:
        raise ValueError("the gap must be positive")
    starts = times.groupBy("_id").agg(F.min("_t").alias("_t")).checkpoint()
    jump = written(_next_times(times, gap_us), "jumps")
    jumps = []
    while not jump.isEmpty():
        jumps.append(jump)
        reached = jump.select("_id", F.col("_to").alias("_t")).unionByName(starts).distinct()
        onward = jump.select("_id", F.col("_t").alias("_to"), F.col("_to").alias("_end"))
        doubled = jump.join(reached, ["_id", "_t"], "left_semi").join(onward, ["_id", "_to"])
        jump = written(doubled.select("_id", "_t", F.col("_end").alias("_to")), "jumps")
    taken = starts
    for jump in reversed(jumps):
        taken = taken.unionByName(jump.join(taken, ["_id", "_t"], "left_semi").select("_id", F.col("_to").alias("_t"))).checkpoint()
    return taken


def _next_times(times: DataFrame, gap_us: int) -> DataFrame:
    """Each time with ``_to``, its key's first time at least one gap later; times without one are left out."""
    size = times.agg(F.count("*").alias("n"), (F.max("_t") - F.min("_t")).alias("span")).first()
    slice_us = max(1, (size["span"] or 0) * SLICE_TIMES // max(size["n"], 1))
    asked = times.withColumn("_from", us_to_ts(F.col("_t") + F.lit(gap_us)))
    later = times.select("_id", us_to_ts(F.col("_t")).alias("_time"), F.col("_t").alias("_to"))
    return first_after(asked, later, "_id", "_from", ["_time"], ["_to"], slice_us).where("_to is not null").select("_id", "_t", "_to")
