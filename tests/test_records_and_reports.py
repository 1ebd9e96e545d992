"""Offsets, sources, arrival order checks, encodings, state migration and reports."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

import model
from streamrelay.plans import click_tables, record_tables, reports, state_tables, trigger_tables


def rows_of(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def raw(tables, name):
    return model.read(os.path.join(tables, f"{name}.parquet"))


def expected_starts(tables):
    present = defaultdict(set)
    for name in ("click_records", "trigger_records"):
        for r in raw(tables, name):
            present[(r["topic"], r["partition"])].add(r["offset"])
    commits = {}
    for c in raw(tables, "consumer_offsets"):
        if c["group_id"] != "group_id":
            continue
        k = (c["topic"], c["partition"])
        v = (c["committed_at"], c["committed_offset"])
        if k not in commits or v > commits[k]:
            commits[k] = v
    out = {}
    for k, offs in present.items():
        lo = min(offs)
        c = commits.get(k)
        out[k] = (c[1], True) if c and c[1] >= lo else (lo, False)
    return out, present


def test_starting_and_next_offsets(spark, tables):
    starts, present = expected_starts(tables)
    got = rows_of(record_tables.starting_offsets(spark, tables), ["topic", "partition", "start_offset", "from_commit"])
    assert got == {(k[0], k[1], v[0], v[1]) for k, v in starts.items()}
    got = rows_of(record_tables.next_offsets(spark, tables), ["topic", "partition", "next_offset", "records"])
    assert got == {(k[0], k[1], max(v) + 1, len(v)) for k, v in present.items()}


def test_click_source(spark, tables):
    starts, _ = expected_starts(tables)
    expected = {(r["partition"], r["offset"]) for r in raw(tables, "click_records")
                if r["offset"] >= starts[(r["topic"], r["partition"])][0]}
    out = record_tables.click_source(spark, tables)
    assert rows_of(out, ["partition", "offset"]) == expected
    assert out.count() == len(expected)


def test_late_records(spark, tables):
    expected = set()
    for name in ("click_records", "trigger_records"):
        by_part = defaultdict(dict)
        for r in raw(tables, name):
            by_part[(r["topic"], r["partition"])][r["offset"]] = model.us(r["record_ts"])
        for (topic, part), offs in by_part.items():
            prior = None
            for off in sorted(offs):
                if prior is not None and offs[off] < prior:
                    expected.add((topic, part, off, (prior - offs[off]) // 1000))
                prior = offs[off] if prior is None else max(prior, offs[off])
    got = rows_of(record_tables.late_records(spark, tables), ["topic", "partition", "offset", "lag_ms"])
    assert got == expected


def test_click_report_adds_up(spark, tables):
    rep = {r.outcome: r.records for r in reports.dropped_click_report(spark, tables).collect()}
    assert sum(rep.values()) == len(raw(tables, "click_records"))
    assert rep["routed"] == click_tables.click_to_product(spark, tables).count()
    recs = model.records(os.path.join(tables, "click_records.parquet"), "click")
    assert rep["undecodable"] == sum(1 for r in recs if r["reason"] is not None)


def test_trigger_report_adds_up(spark, tables):
    rep = {r.outcome: r.records for r in reports.dropped_trigger_report(spark, tables).collect()}
    assert sum(rep.values()) == len(raw(tables, "trigger_records"))
    assert rep["start_fired"] == trigger_tables.trigger_to_alert(spark, tables).count()
    recs = model.records(os.path.join(tables, "trigger_records.parquet"), "trigger")
    _, outcome = model.alerts(recs)
    counts = Counter(o for o, _ in outcome.values())
    assert rep.get("start_cancelled", 0) == counts["cancelled"]
    assert rep.get("start_replaced", 0) == counts["replaced"]


def test_product_payloads_round_trip(spark, tables):
    enc = click_tables.encode_products(spark, tables)
    for r in enc.limit(200).collect():
        obj = json.loads(r.value)
        assert list(obj) == ["userId", "productName", "object", "platform", "timestamp"]
        assert " " not in r.value.replace(obj.get("productName") or "", "").replace(obj.get("object") or "", "")


def test_routed_sink_holds_each_topic(spark, tables):
    products = click_tables.click_to_product(spark, tables)
    expected = {(t, n) for t, n in Counter(r.topic for r in products.collect()).items()}
    got = rows_of(click_tables.routed_sink(spark, tables), ["topic", "records"])
    assert got == expected


def test_fixed_sink(spark, tables):
    alerts = trigger_tables.trigger_to_alert(spark, tables).collect()
    got = trigger_tables.fixed_sink(spark, tables).collect()
    assert [(r.topic, r.records, r.users) for r in got] == [
        ("alert-topic", len(alerts), len({a.userId for a in alerts}))]


def test_state_migration_laws(spark, tables):
    up = state_tables.migrate_alert_state_up(spark, tables)
    down = state_tables.migrate_alert_state_down(spark, tables)
    snap = raw(tables, "alert_snapshot")
    assert up.count() == down.count() == len(snap)
    # Up then down equals down; up twice equals up.
    once_up = state_tables.state_json(up, 2)
    twice = state_tables.migrate_up(once_up)
    via_up = state_tables.migrate_down(once_up)
    cols = ["user_id", "trigger_name", "userId", "triggerName", "timestamp", "due_at"]
    assert rows_of(via_up, cols) == rows_of(down, cols)
    assert rows_of(twice, cols + ["newField"]) == rows_of(up, cols + ["newField"])
    v2 = {(s["user_id"], s["trigger_name"]): json.loads(s["state"]).get("newField") for s in snap}
    assert {(r.user_id, r.trigger_name): r.newField for r in up.collect()} == v2


def test_key_load_report(spark, tables):
    from streamrelay.plans import load
    recs = model.records(os.path.join(tables, "click_records.parquet"), "click")
    apps = [r for r in recs if r["reason"] is None and r["platform"] == "APP" and r["userId"] is not None]
    counts = Counter((r["userId"], r["timestamp"]) for r in apps)
    out = [r for r in load.key_load_report(spark, tables, top=5).collect() if r.kind == "dedup"]
    assert [r.rank for r in out] == [1, 2, 3, 4, 5]
    assert [r.rows for r in out] == sorted(counts.values(), reverse=True)[:5]
    top = json.loads(out[0].key)
    assert counts[(top["userId"], top["timestamp"])] == out[0].rows
    assert abs(out[0].share - out[0].rows / len(apps)) < 1e-12
