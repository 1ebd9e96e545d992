"""Kafka topics as streaming sources, starting where the consumer group stopped.

The jobs read topics with Spark's Kafka source. Where a partition starts
comes from :func:`streamrelay.sources.offsets.starting_offsets`, turned into
the ``startingOffsets`` JSON the source takes; partitions without a commit
start at the earliest offset. The record columns match
:data:`streamrelay.sources.records.RECORD_SCHEMA` (Kafka's ``timestamp`` is
renamed ``record_ts`` before the payload, which has a member of that name,
is expanded).

This needs the ``spark-sql-kafka`` package on the cluster's class path.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def starting_offsets_json(starts: DataFrame, topic: str) -> str:
    """``startingOffsets`` JSON of one topic from a table of ``topic, partition, start_offset``.

    The source refuses offsets of topics that it does not subscribe to.

    One row per topic partition is brought to the driver: that is bounded by
    the partition count, not by the data.
    """
    spec: dict[str, dict[str, int]] = {}
    for row in starts.where(F.col("topic") == topic).select("topic", "partition", "start_offset").collect():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start_offset"])
    return json.dumps(spec, sort_keys=True)


def read_topic(spark: SparkSession, bootstrap: str, topic: str, starting_offsets: str = "earliest",
               group_prefix: str = "streamrelay", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A stream of one topic's records with the landed-record columns."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("groupIdPrefix", group_prefix)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_ts"), "key", "value"
    )
