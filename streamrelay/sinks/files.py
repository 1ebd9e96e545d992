"""File destinations: one folder per topic, with Kafka's ``topic``/``value`` layout.

A destination is a Parquet folder of ``(value)`` rows, partitioned by
``topic`` when rows are routed. Writes go through Spark's committed file
output, so a failed task or a lost executor leaves no partial rows behind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.functions.timecols import epoch_us
from streamrelay.session import new_run_dir


def write_routed(encoded: DataFrame, path: str) -> None:
    """Write each row to the destination named by its ``topic`` column, and nowhere else.

    Rows are clustered by topic before the write so that each task writes few
    folders; Spark splits a large topic over several tasks. Topic names are
    kept case-sensitive.
    """
    (
        encoded.select("topic", "value")
        .hint("rebalance", "topic")
        .write.mode("append")
        .partitionBy("topic")
        .parquet(path)
    )


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a routed destination: ``topic, value``.

    Partition values are read back as text, so a topic such as ``007`` keeps
    its exact name.
    """
    return (
        spark.read.option("basePath", path)
        .schema("value STRING, topic STRING")
        .parquet(path)
        .select("topic", "value")
    )


def write_batch(rows: DataFrame, path: str, batch_id: int, *by: str) -> None:
    """Make ``rows`` all that micro-batch ``batch_id`` has written to ``path``, in one folder per value of ``by``.

    A micro-batch that runs again after a crash holds the same rows, so it
    replaces its own folders and nothing is there twice.
    """
    (
        rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "batch").parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows that micro-batches have written to ``path``; none if none has run."""
    names = schema.fieldNames()
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path).select(*names)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_fixed(encoded: DataFrame, path: str, topic: str) -> None:
    """Write every row to the single destination ``topic``."""
    encoded.select(F.lit(topic).alias("topic"), "value").write.mode("append").parquet(f"{path}/{topic}")


def read_fixed(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Rows of a single destination: ``topic, value``."""
    return spark.read.schema("topic STRING, value STRING").parquet(f"{path}/{topic}")


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Keep rejected records, with their reason and raw value, for inspection or replay."""
    rejects.select("topic", "partition", "offset", "reason", "raw").write.mode("append").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "topic STRING, partition INT, offset BIGINT, reason STRING, raw BINARY"
    ).parquet(path)


def _utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_us(time) / 86_400_000_000).cast("int"))


def replace_window(rows: DataFrame, path: str, time_column: str, start: Column, end: Column) -> None:
    """Make ``rows`` all that the output holds for ``time_column`` from ``start`` to before ``end``.

    The output is partitioned by the UTC ``day`` of ``time_column``, and only
    the window's days are overwritten, so readers of other days are not
    disturbed. Rows of its first and last day that lie outside the window are
    kept. A day without rows gets one empty row in place of its old ones;
    :func:`read_window` leaves such rows out.
    """
    spark = rows.sparkSession
    first, last = _utc_day(start), _utc_day(end - F.expr("INTERVAL 1 MICROSECOND"))
    new = rows.withColumn("day", _utc_day(F.col(time_column)))
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    empty = days.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema], "day")
    parts = new.unionByName(empty)
    try:
        old = spark.read.schema(new.schema).parquet(path)
    except AnalysisException:  # nothing was written there yet
        old = None
    if old is not None:
        outside = (F.col(time_column) < start) | (F.col(time_column) >= end)
        parts = parts.unionByName(old.where(F.col("day").between(first, last) & outside))
    staged = new_run_dir(spark, "window")
    parts.write.parquet(staged)  # the old rows must be read before their days are replaced
    (
        spark.read.schema(parts.schema).parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_window(spark: SparkSession, path: str, schema, time_column: str, start: Column, end: Column) -> DataFrame:
    """Rows of a windowed output from ``start`` to before ``end``."""
    rows = spark.read.schema(schema).parquet(path)
    inside = (F.col(time_column) >= start) & (F.col(time_column) < end)
    return rows.where(F.col("day").between(_utc_day(start), _utc_day(end)) & inside)


def append_commits(commits: DataFrame, path: str) -> None:
    """Append offset commits to a consumer offsets table."""
    commits.write.mode("append").parquet(path)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Offset commits appended so far; none when nothing was written there yet."""
    schema = "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, committed_at TIMESTAMP"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
