"""How far the streaming jobs lag behind their topics, from the log of their micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.functions.timecols import epoch_us
from streamrelay.plans import inputs
from streamrelay.sources.records import read_table

# Offsets per slice. A record meets only the micro-batches that read from its slice.
SLICE = 10_000

STREAM_LAG_SQL = """
WITH landed AS (
    SELECT DISTINCT topic, "partition", "offset", record_ts FROM click_records
    UNION ALL
    SELECT DISTINCT topic, "partition", "offset", record_ts FROM trigger_records
), batches AS (
    SELECT job, batch_id, max(committed_at) AS committed_at
    FROM stream_batches GROUP BY ALL HAVING max(committed_at) IS NOT NULL
), held AS (
    SELECT b.job, b.batch_id, count(*) AS records, max(r.record_ts) AS newest_ts
    FROM stream_batches b JOIN landed r
      ON r.topic = b.topic AND r."partition" = b."partition"
     AND r."offset" >= b.start_offset AND r."offset" < b.end_offset
    GROUP BY ALL
)
SELECT job, batch_id, coalesce(records, 0) AS records, newest_ts, committed_at,
       CAST(floor((epoch_us(committed_at) - epoch_us(newest_ts)) / 1000) AS BIGINT) AS lag_ms
FROM batches LEFT JOIN held USING (job, batch_id)
"""


def held_records(records: DataFrame, log: DataFrame) -> DataFrame:
    """Every record with the ``job`` and ``batch_id`` of each micro-batch in ``log`` that read it."""
    slices = F.sequence(F.floor(F.col("start_offset") / SLICE), F.floor((F.col("end_offset") - 1) / SLICE))
    reads = log.where("end_offset > start_offset").select(
        "job", "batch_id", "topic", "partition", "start_offset", "end_offset", F.explode(slices).alias("slice"))
    return (
        records.withColumn("slice", F.floor(F.col("offset") / SLICE))
        .join(reads, ["topic", "partition", "slice"])
        .where((F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset")))
        .select("job", "batch_id", *records.columns)
    )


def stream_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed micro-batch: its records, the newest one's time, and the gap to the commit."""
    log = read_table(spark, tables_dir, "stream_batches")
    committed = log.groupBy("job", "batch_id").agg(F.max("committed_at").alias("committed_at")).where("committed_at is not null")
    columns = ["topic", "partition", "offset", "record_ts"]
    landed = inputs.click_records(spark, tables_dir).select(columns).unionByName(
        inputs.trigger_records(spark, tables_dir).select(columns)).distinct()
    held = held_records(landed, log).groupBy("job", "batch_id").agg(
        F.count("*").alias("records"), F.max("record_ts").alias("newest_ts"))
    lag = F.floor((epoch_us(F.col("committed_at")) - epoch_us(F.col("newest_ts"))) / 1000).cast("bigint")
    return committed.join(held, ["job", "batch_id"], "left").select(
        "job", "batch_id", F.coalesce("records", F.lit(0)).alias("records"), "newest_ts", "committed_at", lag.alias("lag_ms"))
