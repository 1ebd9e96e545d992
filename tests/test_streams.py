"""Streams replayed in arrival order end where the batch jobs end, across restarts."""

from __future__ import annotations

from pathlib import Path

import pytest

from folders import data_dir
from streamrelay.plans import click_tables, clicks, inputs, streams, trigger_tables
from streamrelay.session import new_run_dir
from streamrelay.sinks import files
from streamrelay.sources.records import RECORD_SCHEMA
from streamrelay.streaming import pipelines


@pytest.fixture(scope="module")
def tiny():
    return data_dir("sf0.001")


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_click_stream_equals_batch(spark, tiny):
    out = streams.click_to_product_stream(spark, tiny)
    batch = click_tables.click_to_product(spark, tiny)
    assert as_set(out) == as_set(batch.select(*out.columns))
    assert out.count() == batch.count()


def test_click_stream_resumes(spark, tiny):
    out = streams.click_to_product_resume(spark, tiny)
    batch = click_tables.click_to_product(spark, tiny)
    assert out.count() == batch.count()
    assert as_set(out) == as_set(batch.select(*out.columns))


def test_dedup_stream_equals_batch(spark, tiny):
    out = streams.dedup_ttl_stream(spark, tiny)
    assert as_set(out) == as_set(click_tables.dedup_ttl(spark, tiny).select(*out.columns))


def test_alert_stream_resumes(spark, tiny):
    out = streams.trigger_to_alert_resume(spark, tiny)
    batch = trigger_tables.trigger_to_alert(spark, tiny)
    assert out.count() == batch.count()
    assert as_set(out) == as_set(batch.select(*out.columns))


def test_alert_state_survives_schema_changes(spark, tiny):
    out = streams.resume_evolved_state(spark, tiny)
    batch = trigger_tables.trigger_to_alert(spark, tiny)
    assert out.count() == batch.count()
    assert as_set(out) == as_set(batch.select(*out.columns))


def test_seeded_alert_stream_equals_batch(spark, tiny):
    out = streams.trigger_to_alert_seeded_stream(spark, tiny)
    batch = trigger_tables.trigger_to_alert_seeded(spark, tiny)
    assert out.count() == batch.count()
    assert as_set(out) == as_set(batch.select(*out.columns))


def test_seeded_click_stream_equals_batch(spark, tiny):
    out = streams.click_to_product_seeded_stream(spark, tiny)
    batch = click_tables.click_to_product_seeded(spark, tiny)
    assert out.count() == batch.count()
    assert as_set(out) == as_set(batch.select(*out.columns))


def test_a_repeated_micro_batch_adds_no_row(spark):
    path = new_run_dir(spark, "batches")
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "topic STRING, n INT")
    for batch in (0, 1, 1, 0):
        files.write_batch(rows, path, batch, "topic")
    assert sorted(r["n"] for r in files.read_batches(spark, path, rows.schema).collect()) == [1, 1, 2, 2, 3, 3]


def test_dead_letters_are_those_of_the_batch_jobs(spark, tiny):
    marked = clicks.mark_records(inputs.clicks_with_reason(inputs.click_records(spark, tiny)))
    expected = clicks.quarantined(marked).collect() + trigger_tables.quarantine_trigger_records(spark, tiny).collect()
    assert sorted(map(str, streams.stream_dead_letters(spark, tiny).collect())) == sorted(map(str, expected))


def test_topics_without_records(spark, tiny):
    """Saved alerts still fall due."""
    folder = new_run_dir(spark, "empty-topics")
    for name in ("click_records", "trigger_records"):
        spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    for name in ("dedup_snapshot", "alert_snapshot"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    assert streams.click_to_product_stream(spark, folder).count() == 0
    saved = spark.read.parquet(f"{tiny}/alert_snapshot.parquet").count()
    assert streams.trigger_to_alert_seeded_stream(spark, folder).count() == saved


@pytest.mark.parametrize("outcomes", [pipelines.click_outcomes, pipelines.trigger_outcomes])
def test_a_stream_checks_each_user_id_once(spark, outcomes):
    plan = outcomes(spark.createDataFrame([], RECORD_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[0-9a-fA-F]{12}") == 1


def test_state_has_two_partitions_a_core_at_most(spark, tiny):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    most = 2 * spark.sparkContext.defaultParallelism
    spark.conf.set(key, str(most + 5))
    try:
        run = new_run_dir(spark, "partitions")
        streams.alerts_of_replay(spark, tiny, run)
        assert spark.conf.get(key) == str(most + 5)
    finally:
        spark.conf.set(key, before)
    folders = Path(run.removeprefix("file:"), "checkpoint", "state", "0").iterdir()
    assert sum(folder.name.isdigit() for folder in folders) == most
