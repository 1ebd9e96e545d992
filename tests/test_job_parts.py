"""The single steps of both jobs, offset commits, and the jobs started together, against the model."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

import model
from folders import data_dir
from streamrelay.plans import click_tables, inputs, record_tables, state_tables, streams, trigger_tables
from streamrelay.plans.launcher import JobSettings, start_jobs
from streamrelay.session import new_run_dir
from streamrelay.sinks import files
from streamrelay.sources.kafka import starting_offsets_json

ID = ["partition", "offset"]


def rows_of(df, cols=None):
    """Sorted by text, so that repeated rows count and nulls can be ordered."""
    return sorted((tuple(r[c] for c in cols or df.columns) for r in df.collect()), key=repr)


def picked(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


def day(us: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=us // 86_400_000_000)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clicks(tables):
    return model.records(os.path.join(tables, "click_records.parquet"), "click")


@pytest.fixture(scope="module")
def triggers(tables):
    return model.records(os.path.join(tables, "trigger_records.parquet"), "trigger")


def test_click_steps(spark, tables, clicks):
    good = [r for r in clicks if r["reason"] is None]
    cols = ID + ["raw_platform", "platform"]
    assert rows_of(click_tables.normalize_platform(spark, tables), cols) == picked(good, cols)
    cols = ID + ["userId", "platform", "productTopic", "timestamp"]
    assert rows_of(click_tables.filter_clicks_table(spark, tables), cols) == picked(
        [r for r in good if r["platform"] in ("WEB", "APP")], cols)
    routes = [r | {"route": r["platform"] if r["platform"] in ("WEB", "APP") else "UNKNOWN"} for r in good]
    assert rows_of(click_tables.split_clicks(spark, tables), ID + ["route"]) == picked(routes, ID + ["route"])


def test_kept_clicks(spark, tables, clicks):
    kept, _ = model.clicks_kept(clicks)
    assert rows_of(click_tables.union_branches(spark, tables), ID + ["branch"]) == picked(kept, ID + ["platform"])
    assert rows_of(click_tables.attach_topic(spark, tables), ID + ["topic"]) == picked(kept, ID + ["productTopic"])
    cols = ID + ["userId", "productName", "object", "platform", "timestamp"]
    assert rows_of(click_tables.project_products(spark, tables), cols) == picked(model.click_to_product(clicks), cols)


def test_topic_counts(spark, tables, clicks):
    groups = defaultdict(list)
    for r in model.click_to_product(clicks):
        groups[(r["productTopic"], day(r["t"]))].append(r)
    expected = [(*k, len(v), sum(r["platform"] == "APP" for r in v), sum(r["platform"] == "WEB" for r in v),
                 len({r["userId"] for r in v} - {None})) for k, v in groups.items()]
    assert rows_of(click_tables.product_topic_counts(spark, tables)) == sorted(expected, key=repr)


def test_live_dedup_state(spark, tables, clicks):
    as_of = model.us(dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc))
    _, fate = model.clicks_kept([r for r in clicks if r["t"] <= as_of])
    by_id = {(r["partition"], r["offset"]): r for r in clicks}
    last = {}
    for record, (_, at) in fate.items():
        key = (by_id[record]["userId"], by_id[record]["timestamp"])
        last[key] = max(at, last.get(key, at))
    expected = {(*k, at) for k, at in last.items() if as_of < at + model.TTL_US}
    got = [(r.userId, r.timestamp, model.us(r.emitted_at)) for r in click_tables.dedup_state_at(spark, tables).collect()]
    assert len(got) == len(expected)
    assert set(got) == expected


def test_trigger_steps(spark, tables, triggers):
    good = [r for r in triggers if r["reason"] is None]
    cols = ID + ["raw_status", "status"]
    assert rows_of(trigger_tables.normalize_status(spark, tables), cols) == picked(good, cols)
    starts = [r | {"newField": None} for r in model.valid_triggers(triggers) if r["status"] == "START"]
    cols = ID + ["userId", "triggerName", "timestamp", "newField"]
    assert rows_of(trigger_tables.project_alert_state(spark, tables), cols) == picked(starts, cols)


def test_alert_payloads_and_counts(spark, tables, triggers):
    alerts, _ = model.alerts(triggers)
    sent = [json.loads(r.value) for r in trigger_tables.encode_alerts(spark, tables).collect()]
    assert picked(sent, ["userId", "triggerName", "timestamp"]) == sorted((a[:3] for a in alerts), key=repr)
    users = defaultdict(list)
    for user, name, _, due in alerts:
        users[(name, day(due))].append(user)
    assert rows_of(trigger_tables.alert_counts(spark, tables)) == sorted(
        ((*k, len(v), len(set(v))) for k, v in users.items()), key=repr)


def test_saved_alerts(spark, tables):
    saved = model.read(os.path.join(tables, "alert_snapshot.parquet"))
    expected = [json.loads(s["state"]) | {"due": model.us(s["timer_at"])} for s in saved]
    got = [(r.userId, r.triggerName, r.timestamp, model.us(r.due_at))
           for r in state_tables.project_alerts(spark, tables).collect()]
    assert sorted(got, key=repr) == picked(expected, ["userId", "triggerName", "timestamp", "due"])


def test_jobs_continue_at_their_commits(spark, tables, clicks, triggers):
    starts = {(r.topic, r.partition): r.start_offset for r in record_tables.starting_offsets(spark, tables).collect()}

    def rest(rows):
        return [r for r in rows if r["offset"] >= starts[(r["topic"], r["partition"])]]

    commits = new_run_dir(spark, "commits-test")
    first = click_tables.click_to_product_from_offsets(spark, tables, commits)
    assert rows_of(first, ID) == picked(model.click_to_product(rest(clicks)), ID)
    assert click_tables.click_to_product_from_offsets(spark, tables, commits).count() == 0
    alerts = trigger_tables.trigger_to_alert_from_offsets(spark, tables, commits)
    assert rows_of(alerts, ["userId", "triggerName", "timestamp"]) == sorted(
        (a[:3] for a in model.alerts(rest(triggers))[0]), key=repr)
    assert trigger_tables.trigger_to_alert_from_offsets(spark, tables, commits).count() == 0


def test_next_offsets_are_committed(spark, tables):
    commits = new_run_dir(spark, "commits-test")
    offsets = record_tables.next_offsets(spark, tables, commits)
    assert rows_of(files.read_commits(spark, commits), ["topic", "partition", "committed_offset"]) == rows_of(
        offsets, ["topic", "partition", "next_offset"])
    assert inputs.consumer_offsets(spark, tables, commits).count() == (
        inputs.consumer_offsets(spark, tables).count() + offsets.count())


def test_kafka_starts_name_one_topic(spark):
    starts = spark.createDataFrame([("a", 0, 5), ("a", 1, 7), ("b", 0, 9)], "topic string, partition int, start_offset long")
    assert json.loads(starting_offsets_json(starts, "a")) == {"a": {"0": 5, "1": 7}}


def test_alert_destination_without_alerts(spark, tmp_path):
    spark.read.parquet(os.path.join(data_dir("odd"), "trigger_records.parquet")).limit(0).write.parquet(
        f"{tmp_path}/trigger_records.parquet")
    assert rows_of(trigger_tables.fixed_sink(spark, str(tmp_path))) == [("alert-topic", 0, 0)]


def commit_times(folder: str) -> list[float]:
    commits = os.path.join(folder.removeprefix("file:"), "checkpoint", "commits")
    return [os.path.getmtime(os.path.join(commits, f)) for f in os.listdir(commits) if f.isdigit()]


def test_enabled_jobs_run_together(spark):
    tiny = data_dir("sf0.001")
    run = new_run_dir(spark, "jobs-test")
    rows = dict(rows_of(start_jobs(spark, tiny, run_dir=run)))
    clicks = model.records(os.path.join(tiny, "click_records.parquet"), "click")
    triggers = model.records(os.path.join(tiny, "trigger_records.parquet"), "trigger")
    assert rows == {"click_to_product": len(model.click_to_product(clicks)),
                    "trigger_to_alert": len(model.alerts(triggers)[0])}
    one, other = commit_times(f"{run}/click_to_product"), commit_times(f"{run}/trigger_to_alert")
    assert min(one) < max(other) and min(other) < max(one)

    # The streams keep what they reject, as the batch jobs do.
    kept = rows_of(files.read_quarantine(spark, f"{run}/trigger_to_alert/quarantine").distinct(), ID + ["reason"])
    assert kept == picked([r for r in triggers if r["reason"] not in (None, "json_null")], ID + ["reason"])
    kept = rows_of(files.read_quarantine(spark, f"{run}/click_to_product/quarantine").distinct(), ID + ["reason"])
    bad = [r for r in clicks if r["reason"] not in (None, "json_null")]
    for r in clicks:
        if r["reason"] is None and r["platform"] == "APP" and r["userId"] is None:
            bad.append(r | {"reason": "null_user"})
        elif r["reason"] is None and r["platform"] in ("WEB", "APP") and not model.TOPIC.fullmatch(r["productTopic"] or ""):
            bad.append(r | {"reason": "bad_topic"})
    assert kept == picked(bad, ID + ["reason"])


def test_only_enabled_jobs_run(spark):
    tiny = data_dir("sf0.001")
    assert start_jobs(spark, tiny, JobSettings(False, False)).count() == 0
    run = new_run_dir(spark, "jobs-test")
    assert [r.job for r in start_jobs(spark, tiny, JobSettings(click_to_product=False), run).collect()] == ["trigger_to_alert"]
    assert os.listdir(run.removeprefix("file:")) == ["trigger_to_alert"]


def test_long_wait_stream_equals_batch(spark):
    tiny = data_dir("sf0.001")
    out = streams.timeout_alerts_stream(spark, tiny)
    assert rows_of(out) == rows_of(trigger_tables.timeout_alerts(spark, tiny).select(*out.columns))
