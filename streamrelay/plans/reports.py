"""Accounting reports: what happened to every landed record.

Each report gives every record exactly one outcome, so the counts add up to
the rows of the landed table; ``relanded`` counts the rows beyond the first
of one ``(topic, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.operators.filters import trigger_drop_reason
from streamrelay.operators.timeout import timeout_marked
from streamrelay.plans import clicks as click_job
from streamrelay.plans import inputs
from streamrelay.plans import triggers as trigger_job


def _report(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Counts per outcome, plus ``relanded``: the table's rows beyond one per record.

    ``outcomes`` has one row per distinct record; the table's row count comes
    from the Parquet footers, so ``relanded`` costs no extra scan.
    """
    total = records.count()
    counted = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))
    # The handful of outcome rows are gathered into one row, so that the
    # relanded count is derived from them without computing them twice.
    row = F.struct(F.col("outcome"), F.col("records").cast("bigint").alias("records"))
    gathered = counted.agg(F.collect_list(row).alias("_rows"), F.sum("records").alias("_sum"))
    relanded = F.struct(F.lit("relanded").alias("outcome"),
                        (F.lit(total) - F.coalesce(F.col("_sum"), F.lit(0))).cast("bigint").alias("records"))
    both = gathered.select(F.explode(F.concat(F.col("_rows"), F.array(relanded))).alias("_r"))
    return both.select("_r.outcome", "_r.records").where(F.col("records") > 0)


def click_outcomes(records: DataFrame) -> DataFrame:
    """One outcome per distinct click record: undecodable, platform, null_user,
    duplicate, bad_topic or routed (see :func:`streamrelay.plans.clicks.mark_records`)."""
    marked = click_job.mark_records(inputs.clicks_with_reason(records))
    return marked.select("partition", "offset", "outcome")


def dropped_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click records per outcome; the counts sum to the rows of the click table."""
    records = inputs.click_records(spark, tables_dir)
    return _report(records, click_outcomes(records))


def trigger_outcomes(records: DataFrame) -> DataFrame:
    """One outcome per distinct trigger record: undecodable, bad_status, null_user,
    blank_name, start_fired, start_cancelled, start_replaced or stop."""
    with_reason = inputs.triggers_with_reason(records)
    reason = F.coalesce(F.when(F.col("reject").isNotNull(), F.lit("undecodable")), trigger_drop_reason())
    # Three outcomes come from one decode: the narrow classified rows are
    # written once to the shared checkpoint folder and read by each branch.
    classified = with_reason.select(*trigger_job.TRIGGER_FIELDS, reason.alias("_drop")).checkpoint()
    dropped = classified.where(F.col("_drop").isNotNull()).select(
        "topic", "partition", "offset", F.col("_drop").alias("outcome")).distinct()
    valid = classified.where(F.col("_drop").isNull()).drop("_drop")
    stops = valid.where(F.col("status") == "STOP").select(
        "topic", "partition", "offset", F.lit("stop").alias("outcome")).distinct()
    starts = timeout_marked(valid).select(
        F.lit(None).cast("string").alias("topic"), "partition", "offset",
        F.concat(F.lit("start_"), F.col("outcome")).alias("outcome"))
    return dropped.unionByName(stops).unionByName(starts).drop("topic")


def dropped_trigger_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigger records per outcome; the counts sum to the rows of the trigger table."""
    records = inputs.trigger_records(spark, tables_dir)
    return _report(records, trigger_outcomes(records))
