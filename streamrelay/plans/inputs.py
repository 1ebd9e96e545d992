"""Loading and decoding the jobs' input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamrelay.sinks import files
from streamrelay.sources import decode
from streamrelay.sources.records import read_records, read_table, table_path

CLICKS = "click_records"
TRIGGERS = "trigger_records"
OFFSETS = "consumer_offsets"
DEDUP_SNAPSHOT = "dedup_snapshot"
ALERT_SNAPSHOT = "alert_snapshot"


def click_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, CLICKS))


def trigger_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, TRIGGERS))


def consumer_offsets(spark: SparkSession, tables_dir: str, commits_dir: str | None = None) -> DataFrame:
    """The group commits landed with the topics, and those that earlier runs left in ``commits_dir``."""
    landed = read_table(spark, tables_dir, OFFSETS)
    return landed.unionByName(files.read_commits(spark, commits_dir)) if commits_dir else landed


def dedup_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DEDUP_SNAPSHOT)


def alert_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALERT_SNAPSHOT)


def clicks_with_reason(records: DataFrame) -> DataFrame:
    """Decoded clicks of every record, copies included, with ``reject``."""
    return decode.decode_clicks_with_reason(records)


def triggers_with_reason(records: DataFrame) -> DataFrame:
    """Decoded triggers of every record, copies included, with ``reject``."""
    return decode.decode_triggers_with_reason(records)


def distinct_decoded(decoded_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Decoded rows projected to ``columns``, one per record.

    The projection comes first, so the shuffle that drops copies of a record
    carries only the needed columns and never the raw value.
    """
    cols = ["topic"] + [c for c in columns if c != "topic"]
    return (
        decode.decoded(decoded_rows)
        .select(*cols)
        .distinct()
    )

