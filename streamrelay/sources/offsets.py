"""Consumer offsets: where each topic partition starts, and what to commit after a run.

The start offset of a partition is the latest commit of the consumer group
(by ``committed_at``; ties go to the larger offset). With no commit, or a
commit below the smallest offset still present, consumption starts at the
smallest offset present, like Kafka's ``auto.offset.reset=earliest``.

Partition-level tables here have one row per topic partition, so they stay
small next to the records; joins against them are broadcast behind a size
check (:func:`streamrelay.operators.joins.join_small`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay import config
from streamrelay.operators.joins import join_small


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per ``(topic, partition)``: smallest and largest offset and distinct offsets."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("records"),
    )


def latest_commits(offsets: DataFrame, group_id: str = config.CONSUMER_GROUP) -> DataFrame:
    """Latest commit of ``group_id`` per ``(topic, partition)``."""
    latest = F.max_by(
        "committed_offset", F.struct("committed_at", "committed_offset")
    )
    return (
        offsets.where(F.col("group_id") == F.lit(group_id))
        .groupBy("topic", "partition")
        .agg(latest.alias("committed_offset"))
    )


def starting_offsets(records: DataFrame, offsets: DataFrame,
                     group_id: str = config.CONSUMER_GROUP) -> DataFrame:
    """Start offset per topic partition present in ``records``.

    Columns: ``topic, partition, start_offset, from_commit``.
    """
    bounds = records.groupBy("topic", "partition").agg(F.min("offset").alias("min_offset"))
    commits = latest_commits(offsets, group_id)
    joined = join_small(bounds, commits, ["topic", "partition"], "left")
    from_commit = F.coalesce(F.col("committed_offset") >= F.col("min_offset"), F.lit(False))
    return joined.select(
        "topic",
        "partition",
        F.when(from_commit, F.col("committed_offset")).otherwise(F.col("min_offset")).alias("start_offset"),
        from_commit.alias("from_commit"),
    )


def select_from_offsets(records: DataFrame, offsets: DataFrame,
                        group_id: str = config.CONSUMER_GROUP) -> DataFrame:
    """Records at or after their partition's start offset."""
    starts = starting_offsets(records, offsets, group_id)
    return (
        join_small(records, starts, ["topic", "partition"], "inner")
        .where(F.col("offset") >= F.col("start_offset"))
        .drop("start_offset", "from_commit")
    )


def next_offsets(records: DataFrame) -> DataFrame:
    """Offsets to commit after reading every record: one past the largest present.

    Columns: ``topic, partition, next_offset, records`` (distinct offsets).
    """
    return partition_bounds(records).select(
        "topic", "partition", (F.col("max_offset") + 1).alias("next_offset"), "records"
    )


def commit_rows(next_offs: DataFrame, group_id: str = config.CONSUMER_GROUP) -> DataFrame:
    """Commit rows in the layout of a consumer offsets table, stamped now."""
    return next_offs.select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        F.col("next_offset").alias("committed_offset"),
        F.current_timestamp().alias("committed_at"),
    )
