"""Saved pending-alert states: reading and migrating between state versions.

Version 1 of the pending-alert record holds ``userId, triggerName,
timestamp``; version 2 adds ``newField``. Members are matched by exact name,
unknown members are dropped and missing members read as null, so either
version reads as the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.operators.migrate import migrate_json
from streamrelay.plans import clicks, inputs, triggers
from streamrelay.session import new_run_dir
from streamrelay.sources import decode
from streamrelay.sources.records import table_path

# The time at which the state of both jobs is saved.
SAVE_AT = "2026-03-04T00:00:00Z"

STATE_V1 = "userId STRING, triggerName STRING, timestamp BIGINT"
STATE_V2 = "userId STRING, triggerName STRING, timestamp BIGINT, newField STRING"


def read_states(snapshot: DataFrame, schema: str) -> DataFrame:
    """Saved states parsed with the record schema of one version."""
    migrated = migrate_json(snapshot, "state", schema, keep=("user_id", "trigger_name", "timer_at"))
    members = [c for c in migrated.columns if c not in ("user_id", "trigger_name", "timer_at")]
    return migrated.select("user_id", "trigger_name", *members, F.col("timer_at").alias("due_at"))


def migrate_up(snapshot: DataFrame) -> DataFrame:
    """Saved states of versions 1 and 2 as version-2 records."""
    return read_states(snapshot, STATE_V2).withColumn("state_version", F.lit(2))


def migrate_down(snapshot: DataFrame) -> DataFrame:
    """Saved states of versions 1 and 2 as version-1 records; version-2 members dropped."""
    return read_states(snapshot, STATE_V1).withColumn("state_version", F.lit(1))


def state_json(migrated: DataFrame, version: int) -> DataFrame:
    """Migrated records written back as snapshot rows of ``version``."""
    members = ["userId", "triggerName", "timestamp"] + (["newField"] if version == 2 else [])
    state = F.to_json(F.struct(*[F.col(m) for m in members]), {"ignoreNullFields": "false"})
    return migrated.select(
        "user_id", "trigger_name", F.lit(version).alias("state_version"), state.alias("state"),
        F.col("due_at").alias("timer_at"),
    )


def migrate_alert_state_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    return migrate_up(inputs.alert_snapshot(spark, tables_dir))


def migrate_alert_state_down(spark: SparkSession, tables_dir: str) -> DataFrame:
    return migrate_down(inputs.alert_snapshot(spark, tables_dir))


def project_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows of the saved pending alerts, due at their saved timers."""
    states = read_states(inputs.alert_snapshot(spark, tables_dir), STATE_V1)
    return states.select("userId", "triggerName", "timestamp", "due_at")


def save_job_state(spark: SparkSession, tables_dir: str, as_of: str = SAVE_AT, out_dir: str | None = None) -> DataFrame:
    """The state of both jobs at ``as_of``: the last saved state moved on by the records since.

    It is written to ``out_dir``, by default a new folder, in the form of the
    saved states that it started from. The seeded jobs can go on from there with
    later records only. One row per dedup key that still suppresses repeats and
    per alert that is still pending.
    """
    out = out_dir or new_run_dir(spark, "job-state")
    saved_at = F.lit(as_of).cast("timestamp")
    dedup_path, alert_path = (table_path(out, name) for name in (inputs.DEDUP_SNAPSHOT, inputs.ALERT_SNAPSHOT))
    seeds = clicks.seeds_from_snapshot(inputs.dedup_snapshot(spark, tables_dir))
    records = inputs.click_records(spark, tables_dir).where(F.col("record_ts") <= saved_at)
    tagged = clicks.routed_branches(decode.decoded(inputs.clicks_with_reason(records)))
    clicks.app_state_at(tagged, as_of, seeds).select(
        F.col("userId").alias("user_id"), F.col("timestamp").alias("click_ts"), "emitted_at", saved_at.alias("saved_at"),
    ).write.parquet(dedup_path)

    last_saved = inputs.alert_snapshot(spark, tables_dir)
    records = inputs.trigger_records(spark, tables_dir).where(F.col("record_ts") <= saved_at)
    valid = decode.decoded(inputs.triggers_with_reason(records))
    pending = triggers.start_outcomes(valid, as_of=as_of, seeds=triggers.seeds_from_snapshot(last_saved)).where("outcome = 'pending'")
    # An alert that was pending before keeps what its saved record says beyond the alert itself.
    before = migrate_up(last_saved).select(F.col("user_id").alias("userId"), F.col("trigger_name").alias("triggerName"), "newField")
    is_new = F.col("start_at").isNotNull()
    states = pending.join(before, ["userId", "triggerName"], "left").withColumn("newField", F.when(~is_new, F.col("newField")))
    named = states.withColumns({"user_id": F.col("userId"), "trigger_name": F.col("triggerName")})
    state_json(named, 2).withColumn("saved_at", saved_at).write.parquet(alert_path)

    dedup, alerts = spark.read.parquet(dedup_path), triggers.seeds_from_snapshot(spark.read.parquet(alert_path))
    return dedup.select(
        F.lit("click_to_product").alias("job"), F.col("user_id").alias("userId"), F.lit(None).cast("string").alias("triggerName"),
        F.col("click_ts").alias("timestamp"), "emitted_at", F.lit(None).cast("timestamp").alias("due_at"),
    ).unionByName(alerts.select(
        F.lit("trigger_to_alert").alias("job"), "userId", "triggerName", "timestamp",
        F.lit(None).cast("timestamp").alias("emitted_at"), "due_at"))
