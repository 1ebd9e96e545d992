"""Key load: which state keys carry the most rows.

The two stateful operators keep state per key: the click dedup per
``(userId, timestamp)`` and the alert logic per ``(userId, triggerName)``.
A key with a large share of the rows is a hot key (the dedup spreads such keys
over all tasks; the alert logic bounds every task by a time slice). This
report lists the busiest keys of each kind with their share of the valid
rows, so that thresholds can be sized before a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamrelay.plans import click_tables, trigger_tables
from streamrelay.plans import clicks as click_job
from streamrelay.plans import triggers as trigger_job

# Keys listed per kind: the report is a top-k by design.
TOP_KEYS = 100


def _top(rows: DataFrame, kind: str, key_cols: list[str], top: int) -> DataFrame:
    """The ``top`` keys by rows, with their share of all rows.

    The ordered limit keeps each task's own top keys before merging them
    (take-ordered), and the total is one aggregated row broadcast beside
    them, so no task ever holds all keys.
    """
    key = F.to_json(F.struct(*[F.col(c) for c in key_cols]), {"ignoreNullFields": "false"})
    counted = rows.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("rows")).select(key.alias("key"), "rows")
    best = counted.orderBy(F.col("rows").desc(), F.col("key")).limit(top).withColumn("_one", F.lit(1))
    total = counted.agg(F.sum("rows").alias("_total")).withColumn("_one", F.lit(1))
    joined = best.join(F.broadcast(total), "_one")
    return joined.select(
        F.lit(kind).alias("kind"), "key", "rows",
        (F.col("rows") / F.col("_total")).alias("share"),
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("key"))).alias("rank"),
    )


def key_load_report(spark: SparkSession, tables_dir: str, top: int = TOP_KEYS) -> DataFrame:
    """The busiest dedup keys and alert keys: ``kind, rank, key, rows, share``.

    Rows are one per record (copies counted once); ``share`` is the key's
    part of the rows of its kind.
    """
    clicks = click_tables._decoded(spark, tables_dir)
    app = click_job.app_candidates(click_job.routed_branches(clicks)).select(
        "topic", "partition", "offset", "userId", "timestamp").distinct()
    triggers = trigger_job.valid_triggers(trigger_tables._decoded(spark, tables_dir)).select(
        "topic", "partition", "offset", "userId", "triggerName").distinct()
    dedup = _top(app, "dedup", ["userId", "timestamp"], top)
    alert = _top(triggers, "alert", ["userId", "triggerName"], top)
    return dedup.unionByName(alert).select("kind", "rank", "key", "rows", "share")
