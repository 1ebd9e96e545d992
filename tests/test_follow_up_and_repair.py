"""Outcomes of alerts, visits of users and repaired deliveries, against loops over the model's rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

import model
from streamrelay.plans import follow_up, repair
from streamrelay.session import new_run_dir
from streamrelay.sinks import files

HALF_HOUR = 30 * 60 * 1_000_000


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request):
    tables = request.getfixturevalue(request.param)
    return tables, *(model.records(os.path.join(tables, f"{kind}_records.parquet"), kind) for kind in ("click", "trigger"))


def us(time):
    """Microseconds of a collected timestamp, which is in local time."""
    return None if time is None else model.us(time.astimezone(dt.timezone.utc))


def test_alert_outcomes(spark, case):
    tables, _, triggers = case
    valid = sorted(model.valid_triggers(triggers), key=model.order)
    by_key = defaultdict(list)
    for r in valid:
        by_key[r["userId"], r["triggerName"]].append(r)
    expected = []
    for user, name, _, due in model.alerts(triggers)[0]:
        later = next((r for r in by_key[user, name] if r["t"] >= due), None)
        outcome = {"STOP": "stopped", "START": "restarted"}[later["status"]] if later else "none"
        expected.append((user, name, due, outcome, later and later["t"], later and (later["t"] - due) // 1000))
    got = [(r[0], r[1], us(r[2]), r[3], us(r[4]), r[5]) for r in follow_up.alert_outcomes(spark, tables).collect()]
    assert Counter(got) == Counter(expected)
    assert {r[3] for r in got} == {"stopped", "restarted", "none"}


def test_user_visits(spark, case):
    tables, clicks, triggers = case
    events = defaultdict(list)
    for r in model.click_to_product(clicks):
        if r["userId"] is not None:
            events[r["userId"]].append((r["t"], "click", r["productName"]))
    fates = model.alerts(triggers)[1]
    for r in model.valid_triggers(triggers):
        fired = fates.get((r["partition"], r["offset"]), ("",))[0] == "fired"
        events[r["userId"]].append((r["t"], "trigger", fired))
    expected = []
    for user, own in events.items():
        own.sort(key=lambda e: e[0])
        runs = [[own[0]]]
        for before, event in zip(own, own[1:]):
            if event[0] - before[0] > HALF_HOUR:
                runs.append([])
            runs[-1].append(event)
        for run in runs:
            names = [what for _, kind, what in run if kind == "click"]
            fired = [what for _, kind, what in run if kind == "trigger"]
            expected.append((user, run[0][0], run[-1][0], len(names), len(fired), len(set(names) - {None}), sum(fired)))
    got = [(r[0], us(r[1]), us(r[2]), *r[3:]) for r in follow_up.user_visits(spark, tables).collect()]
    assert Counter(got) == Counter(expected)


def test_a_pause_of_exactly_the_limit_stays_in_the_visit(spark):
    start = dt.datetime(2026, 3, 1, 0, 17, tzinfo=dt.timezone.utc)
    after = [0, 1800, 3600, 3600, 5400.000001]
    rows = [("u", start + dt.timedelta(seconds=s), "click", "p") for s in after]
    events = spark.createDataFrame(rows, "userId string, arrival_ts timestamp, kind string, productName string")
    assert sorted((r["clicks"], r["products"]) for r in follow_up.visits(events).collect()) == [(1, 1), (4, 1)]
    assert follow_up.visits(events.limit(0)).collect() == []


def test_repair_deliveries(spark, case):
    tables, clicks, _ = case
    log = [r for r in model.read(os.path.join(tables, "stream_batches.parquet")) if r["job"] == "click_to_product"]
    committed = {r["batch_id"] for r in log if r["committed_at"] is not None}
    reads = defaultdict(set)
    for r in log:
        if r["batch_id"] in committed:
            reads[r["topic"], r["partition"]].add((r["start_offset"], r["end_offset"], r["batch_id"]))
    expected = []
    for r in model.click_to_product(clicks):
        held = {batch for start, end, batch in reads[r["topic"], r["partition"]] if start <= r["offset"] < end}
        if len(held) != 1:
            expected.append((r["partition"], r["offset"], r["productTopic"], len(held)))
    out = new_run_dir(spark, "repair-test")
    got = repair.repair_deliveries(spark, tables, out)
    assert got.columns == ["partition", "offset", "topic", "deliveries", "value"]
    rows = got.collect()
    assert Counter(tuple(r[:4]) for r in rows) == Counter(expected)
    assert {r["deliveries"] for r in rows} >= {0, 2}
    missed = Counter((r["topic"], r["value"]) for r in rows if r["deliveries"] == 0)
    assert Counter(map(tuple, files.read_routed(spark, out).collect())) == missed
