"""Making good what an earlier run of the click job failed to deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.functions.topics import is_valid_topic
from streamrelay.plans import clicks, inputs
from streamrelay.plans.lag import held_records
from streamrelay.session import new_run_dir, written
from streamrelay.sinks import encode, files
from streamrelay.sources import decode
from streamrelay.sources.records import read_table


def repair_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver the products that the earlier run missed; report them and those it delivered more than once.

    The log of micro-batches tells how often each product went out: once for every
    committed micro-batch that had read its click. Products that never did are written to
    the destinations their topics name, below ``out_dir`` or a fresh folder. Repeats
    are judged over all clicks, so a repair never sends one that the job would have dropped.
    """
    log = read_table(spark, tables_dir, "stream_batches").where(F.col("job") == "click_to_product")
    committed = log.where("committed_at is not null").select("batch_id").distinct()
    kept = clicks.kept_clicks(decode.decoded(inputs.clicks_with_reason(inputs.click_records(spark, tables_dir))))
    routed = written(kept.where(is_valid_topic(F.col("productTopic"))), "products")
    sent = (
        held_records(routed.select("topic", "partition", "offset"), log.join(committed, "batch_id", "left_semi"))
        .groupBy("partition", "offset").agg(F.count_distinct("batch_id").alias("deliveries"))
    )
    counted = clicks.products(routed).join(sent, ["partition", "offset"], "left").fillna(0, ["deliveries"])
    wrong = written(encode.encode_products(counted.where("deliveries != 1"), ("partition", "offset", "topic", "deliveries")), "repairs")
    files.write_routed(wrong.where("deliveries = 0"), out_dir or new_run_dir(spark, "repaired"))
    return wrong
