"""Arrival order checks within a topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamrelay.functions.timecols import epoch_us
from streamrelay.operators.joins import join_small

# Offsets per slice of a partition: the unit one task scans in order.
SLICE_OFFSETS = 1 << 20


def late_records(records: DataFrame, slice_offsets: int = SLICE_OFFSETS) -> DataFrame:
    """Records whose time is earlier than that of some lower offset of their partition.

    ``prior_max_ts`` is the largest ``record_ts`` among lower offsets of the
    same topic and partition; ``lag_ms`` is how far the record falls below it.

    One topic partition may hold a large share of all records, so it is not
    scanned by one task: offsets are cut into fixed slices, each slice computes
    its running maximum in its own task, and a small per-slice table carries
    the maximum of all earlier slices (broadcast behind a size check).
    """
    # Copies of a record collapse map-side before the ordered scan.
    sliced = records.select("topic", "partition", "offset", "record_ts").distinct().select(
        "*", F.floor(F.col("offset") / F.lit(slice_offsets)).cast("bigint").alias("_slice"),
    )
    in_slice = Window.partitionBy("topic", "partition", "_slice").orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    with_prior = sliced.withColumn("_prior_in_slice", F.max("record_ts").over(in_slice))
    slice_max = sliced.groupBy("topic", "partition", "_slice").agg(F.max("record_ts").alias("_slice_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = slice_max.select(
        "topic", "partition", "_slice", F.max("_slice_max").over(earlier).alias("_prior_slices")
    )
    joined = join_small(with_prior, carried, ["topic", "partition", "_slice"], "left")
    prior = F.greatest(F.col("_prior_in_slice"), F.col("_prior_slices"))
    late = joined.select("topic", "partition", "offset", "record_ts", prior.alias("prior_max_ts")).where(
        F.col("record_ts") < F.col("prior_max_ts")
    )
    lag_ms = F.floor((epoch_us(F.col("prior_max_ts")) - epoch_us(F.col("record_ts"))) / 1000).cast("bigint")
    return late.select("*", lag_ms.alias("lag_ms"))
