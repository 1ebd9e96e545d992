"""What users did before and after their alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamrelay.functions.timecols import epoch_us, us_to_ts
from streamrelay.functions.topics import is_valid_topic
from streamrelay.operators.asof import first_after, last_before
from streamrelay.operators.timeout import timeout_alerts, timeout_marked
from streamrelay.plans import clicks, inputs, triggers
from streamrelay.session import written
from streamrelay.sources import decode

# Longest pause within a visit.
PAUSE_US = 30 * 60 * 1_000_000


def _valid_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid triggers, one per record, decoded once."""
    decoded = decode.decoded(inputs.triggers_with_reason(inputs.trigger_records(spark, tables_dir)))
    return written(triggers.valid_triggers(decoded).distinct(), "triggers")


def _routed_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks with a user that the click job routes, with their arrival."""
    kept = clicks.kept_clicks(decode.decoded(inputs.clicks_with_reason(inputs.click_records(spark, tables_dir))))
    return kept.where(is_valid_topic(F.col("productTopic")) & F.col("userId").isNotNull())


def alert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each alerted activity: stopped late, started again or left, and how late.

    An alert fires only if its activity has no row before it is due, so its
    first row from then on, however late, tells the outcome.
    """
    valid = _valid_triggers(spark, tables_dir).withColumn("_activity", F.struct("userId", "triggerName"))
    alerts = timeout_alerts(valid).withColumn("_activity", F.struct("userId", "triggerName"))
    found = first_after(alerts, valid.select("_activity", F.col("arrival_ts").alias("next_at"), "partition", "offset", "status"),
                        "_activity", "due_at", ["next_at", "partition", "offset"], ["next_at", "status"])
    outcome = F.when(F.col("status") == "STOP", "stopped").when(F.col("status") == "START", "restarted").otherwise("none")
    late_ms = F.floor((epoch_us(F.col("next_at")) - epoch_us(F.col("due_at"))) / 1000).cast("bigint")
    return found.select("userId", "triggerName", "due_at", outcome.alias("outcome"), "next_at", late_ms.alias("late_ms"))


def user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's clicks and activities joined into visits, with the alerts that began in them.

    A visit ends where the user pauses for more than half an hour.
    """
    valid = _valid_triggers(spark, tables_dir)
    starts = timeout_marked(valid).where(F.col("outcome") == "fired")
    events = (
        _routed_clicks(spark, tables_dir).select("userId", "arrival_ts", "productName", F.lit("click").alias("kind"))
        .unionByName(valid.select("userId", "arrival_ts", F.lit("trigger").alias("kind")), allowMissingColumns=True)
        # The START of an alert is an event already, so its second row moves no visit.
        .unionByName(starts.select("userId", F.col("start_at").alias("arrival_ts"), F.lit("alert").alias("kind")), allowMissingColumns=True)
    )
    return visits(events)


def visits(events: DataFrame, pause_us: int = PAUSE_US) -> DataFrame:
    """Visits of ``events`` with ``userId``, ``arrival_ts``, ``kind`` (click, trigger or alert) and ``productName``.

    Events in one time slot as long as the pause are never further apart than it,
    so they share a visit. Each slot is reduced to its first and last
    event before a user's slots are put in order, and a busy user takes no
    more room there than the number of slots.
    """
    t = F.col("_t")
    of_kind = lambda kind: F.count_if(F.col("kind") == kind)
    parts = written(
        events.withColumn("_t", epoch_us(F.col("arrival_ts"))).groupBy("userId", F.floor(t / pause_us).alias("_slot"), "productName")
        .agg(F.min(t).alias("_first"), F.max(t).alias("_last"), of_kind("click").alias("clicks"),
             of_kind("trigger").alias("triggers"), of_kind("alert").alias("alerts")), "visit-parts")
    so_far = Window.partitionBy("userId").orderBy("_slot")
    begins = F.coalesce(F.col("_first") - F.lag("_last").over(so_far) > pause_us, F.lit(True))
    slots = (
        parts.groupBy("userId", "_slot").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .withColumn("_begin", F.when(begins, F.col("_first")))
        .select("userId", "_slot", F.last("_begin", ignorenulls=True).over(so_far).alias("_visit"))
    )
    return parts.join(slots, ["userId", "_slot"]).groupBy("userId", "_visit").agg(
        F.max("_last").alias("_last"), F.sum("clicks").alias("clicks"), F.sum("triggers").alias("triggers"),
        F.count_distinct("productName").alias("products"), F.sum("alerts").alias("alerts"),
    ).select("userId", us_to_ts(F.col("_visit")).alias("started_at"), us_to_ts(F.col("_last")).alias("ended_at"),
             "clicks", "triggers", "products", "alerts")


def alert_last_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert with the last product that its user clicked before it was due, however long ago.

    Only routed clicks count. The product columns are null for a user without one.
    """
    alerts = triggers.trigger_to_alert(decode.decoded(inputs.triggers_with_reason(inputs.trigger_records(spark, tables_dir))))
    alerts = written(alerts.select("userId", "triggerName", "due_at"), "alerts")
    products = written(
        _routed_clicks(spark, tables_dir)
        .select("userId", F.col("arrival_ts").alias("clicked_at"), "partition", "offset", "productName", "object", "platform",
                F.col("productTopic").alias("topic")), "products")
    return last_before(alerts, products, "userId", "due_at", ["clicked_at", "partition", "offset"],
                       ["productName", "object", "platform", "topic", "clicked_at"])
