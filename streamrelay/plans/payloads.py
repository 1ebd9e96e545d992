"""What producers send: the JSON members of both topics, whether or not a job reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay import config
from streamrelay.plans import inputs
from streamrelay.session import new_run_dir, own_session
from streamrelay.sources import decode


def payload_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's members by type: records that hold them, first and last time, and whether a job reads them.

    Every record with a JSON object counts, those that the jobs reject included.
    """
    session = own_session(spark)
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    records = inputs.click_records(session, tables_dir).unionByName(inputs.trigger_records(session, tables_dir))
    counts = member_counts(records)
    path = new_run_dir(spark, "payload-members")
    counts.write.parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


def member_counts(records: DataFrame) -> DataFrame:
    """:func:`payload_members` of ``records``.

    Most records have one of a few shapes, so records are counted by shape
    first, and only the shapes are taken apart into members.
    """
    read = {config.CLICK_TOPIC: decode.CLICK_JSON, config.TRIGGER_TOPIC: decode.TRIGGER_JSON}
    known = F.lit(False)
    for topic, fields in read.items():
        known = known | ((F.col("topic") == topic) & F.col("member").isin([f.split()[0] for f in fields.split(",")]))
    once = decode.json_members(records).select("topic", "partition", "offset", "record_ts", F.array_sort("members").alias("members")).distinct()
    shapes = once.groupBy("topic", "members").agg(
        F.count("*").alias("n"), F.min("record_ts").alias("first"), F.max("record_ts").alias("last"))
    return shapes.select("topic", F.inline("members"), "n", "first", "last").groupBy("topic", "member", "type").agg(
        F.sum("n").alias("records"), F.min("first").alias("first_ts"), F.max("last").alias("last_ts"),
    ).withColumn("known", known)
