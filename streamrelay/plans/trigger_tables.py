"""Trigger-side jobs over a folder of input tables; each takes ``(spark, tables_dir)``.

Every function reads ``trigger_records`` (and, where named,
``consumer_offsets`` or ``alert_snapshot``) from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay import config
from streamrelay.functions.timecols import epoch_us
from streamrelay.operators.filters import filter_triggers
from streamrelay.plans import inputs
from streamrelay.plans import triggers as job
from streamrelay.session import new_run_dir, written
from streamrelay.sinks import encode, files
from streamrelay.sources import decode
from streamrelay.sources.offsets import commit_rows, next_offsets, select_from_offsets

DECODED_COLUMNS = [
    "partition", "offset", "arrival_ts", "userId", "triggerName", "status",
    "deviceType", "category", "count", "timestamp", "data",
]

# Cut-off of the as-of views of the alert logic.
AS_OF = "2026-03-15T00:00:00Z"

# The week of due times a backfill recomputes (start inclusive, end exclusive).
BACKFILL_START = "2026-03-10T00:00:00Z"
BACKFILL_END = "2026-03-17T00:00:00Z"

# The wait of the stricter 30-minute alert variant.
LONG_WAIT_MS = 30 * 60 * 1000


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded triggers of every record, copies included."""
    return decode.decoded(inputs.triggers_with_reason(inputs.trigger_records(spark, tables_dir)))


def _distinct(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    with_reason = inputs.triggers_with_reason(inputs.trigger_records(spark, tables_dir))
    return inputs.distinct_decoded(with_reason, columns).select(*columns)


def decode_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed triggers, one per record that decodes; count defaults to 0."""
    return _distinct(spark, tables_dir, DECODED_COLUMNS)


def quarantine_trigger_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigger records that cannot be decoded, with the first reason, written to quarantine."""
    with_reason = inputs.triggers_with_reason(inputs.trigger_records(spark, tables_dir))
    rejects = (
        decode.rejected(with_reason)
        .select("topic", "partition", "offset", F.col("reject").alias("reason"), F.col("value").alias("raw"))
        .distinct()
    )
    path = new_run_dir(spark, "trigger-quarantine")
    files.write_quarantine(rejects, path)
    return files.read_quarantine(spark, path)


def normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and normalised status text of every decodable trigger."""
    return _distinct(spark, tables_dir, ["partition", "offset", "raw_status", "status"])


def filter_triggers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid triggers: START or STOP, a user and a non-blank name."""
    cols = ["partition", "offset", "arrival_ts", "userId", "triggerName", "status", "timestamp"]
    return filter_triggers(_distinct(spark, tables_dir, cols))


def project_alert_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending-alert state record of each valid START."""
    rows = filter_triggers_table(spark, tables_dir).where(F.col("status") == "START")
    return rows.select(
        "partition", "offset", "userId", "triggerName", "timestamp",
        F.lit(None).cast("string").alias("newField"),
    )


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the whole trigger table (no destinations written)."""
    return job.trigger_to_alert(_decoded(spark, tables_dir))


def trigger_to_alert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alert job over the whole trigger table, every timer run out at the end.

    One decode of the table is written to the shared folder as narrow rows, and
    the alerts found in them once; from these the job writes the undecodable records, with their reason
    and raw value, to a quarantine destination and every alert's JSON to the
    alert destination (below ``out_dir``, by default a fresh folder below the
    shared checkpoint folder). Returns the alert rows.
    """
    with_reason = inputs.triggers_with_reason(inputs.trigger_records(spark, tables_dir))
    narrow = written(with_reason.select(
        *job.TRIGGER_FIELDS, "reject",
        F.when(F.col("reject").isNotNull(), F.col("value")).alias("raw"),
    ), "trigger-rows")
    rejects = narrow.where(F.col("reject").isNotNull() & (F.col("reject") != F.lit(decode.SKIPPED))).select(
        "topic", "partition", "offset", F.col("reject").alias("reason"), "raw").distinct()
    alerts = written(job.trigger_to_alert(narrow.where(F.col("reject").isNull())), "alerts")
    out = out_dir or new_run_dir(spark, "alert-job")
    files.write_quarantine(rejects, f"{out}/quarantine")
    files.write_fixed(encode.encode_alerts(alerts), out, config.ALERT_TOPIC)
    return alerts


def timeout_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with a 30-minute wait."""
    return job.trigger_to_alert(_decoded(spark, tables_dir), wait_ms=LONG_WAIT_MS)


def trigger_to_alert_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Alerts already due at ``as_of`` from the triggers that arrived by then."""
    return job.trigger_to_alert(_decoded(spark, tables_dir), as_of=as_of)


def pending_alerts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Alerts still pending at ``as_of``: started, not stopped, not yet due."""
    marked = job.start_outcomes(_decoded(spark, tables_dir), as_of=as_of)
    return marked.where(F.col("outcome") == "pending").select("userId", "triggerName", "timestamp", "due_at")


def cancelled_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """STARTs cancelled by a STOP of the same key before their alert was due."""
    marked = job.start_outcomes(_decoded(spark, tables_dir))
    return marked.where(F.col("outcome") == "cancelled").select(
        "partition", "offset", "userId", "triggerName", "start_at",
        F.col("next_at").alias("stop_at"), "timestamp",
        _ms_between("start_at", "next_at").alias("duration_ms"),
    )


def replaced_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """STARTs replaced by a new START of the same key before their alert was due."""
    marked = job.start_outcomes(_decoded(spark, tables_dir))
    return marked.where(F.col("outcome") == "replaced").select(
        "partition", "offset", "userId", "triggerName", "start_at",
        F.col("next_at").alias("restart_at"),
        _ms_between("start_at", "next_at").alias("gap_ms"),
    )


def _ms_between(start: str, end: str) -> F.Column:
    return F.floor((epoch_us(F.col(end)) - epoch_us(F.col(start))) / 1000).cast("bigint")


def trigger_to_alert_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts after restoring saved pending alerts of both state versions."""
    seeds = job.seeds_from_snapshot(inputs.alert_snapshot(spark, tables_dir))
    return job.trigger_to_alert(_decoded(spark, tables_dir), seeds=seeds)


def trigger_to_alert_backfill(spark: SparkSession, tables_dir: str,
                              start: str = BACKFILL_START, end: str = BACKFILL_END,
                              out_dir: str | None = None) -> DataFrame:
    """Recompute the alerts due in one week and swap them into the alert output.

    A START's fate depends only on the next valid row of its key, and an
    alert due in the week comes from a START that arrived at most one wait
    before the week. So only arrivals from one wait before the week to the
    week's end are read: those decide every alert due inside it.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    earliest = lo - F.expr(f"INTERVAL {config.ALERT_WAIT_MS} MILLISECONDS")
    history = _decoded(spark, tables_dir).where(
        (F.col("arrival_ts") >= earliest) & (F.col("arrival_ts") < hi)
    )
    alerts = job.trigger_to_alert(history).where((F.col("due_at") >= lo) & (F.col("due_at") < hi))
    path = out_dir or new_run_dir(spark, "alert-backfill")
    files.replace_window(alerts, path, "due_at", lo, hi)
    schema = alerts.withColumn("day", F.current_date()).schema
    return files.read_window(spark, path, schema, "due_at", lo, hi).select(*job.ALERT_COLUMNS)


def trigger_to_alert_from_offsets(spark: SparkSession, tables_dir: str, commits_dir: str | None = None) -> DataFrame:
    """The alert job from the group's committed offsets; commits the next offsets after.

    Runs that share ``commits_dir`` continue where the one before stopped.
    Without it, the commits go to a fresh folder.
    """
    records = inputs.trigger_records(spark, tables_dir)
    selected = select_from_offsets(records, inputs.consumer_offsets(spark, tables_dir, commits_dir))
    alerts = job.trigger_to_alert(decode.decoded(inputs.triggers_with_reason(selected)))
    path = new_run_dir(spark, "alert-from-offsets")
    alerts.write.parquet(f"{path}/alerts")
    files.append_commits(commit_rows(next_offsets(selected)), commits_dir or f"{path}/consumer_offsets")
    return spark.read.schema(alerts.schema).parquet(f"{path}/alerts")


def encode_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert JSON payloads."""
    return encode.encode_alerts(_alerts(spark, tables_dir))


def fixed_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every alert to the alert destination, then report what it holds."""
    path = new_run_dir(spark, "alerts")
    files.write_fixed(encode_alerts(spark, tables_dir), path, config.ALERT_TOPIC)
    back = encode.decode_payload(files.read_fixed(spark, path, config.ALERT_TOPIC), encode.ALERT_SCHEMA)
    return back.agg(F.count(F.lit(1)).alias("records"), F.count_distinct("userId").alias("users")).select(
        F.lit(config.ALERT_TOPIC).alias("topic"), "records", "users"
    )


def alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per trigger name and UTC day of due time, with the users affected."""
    alerts = _alerts(spark, tables_dir)
    day = F.date_from_unix_date(F.floor(epoch_us(F.col("due_at")) / 86_400_000_000).cast("int"))
    return alerts.groupBy("triggerName", day.alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("userId").alias("users")
    )
