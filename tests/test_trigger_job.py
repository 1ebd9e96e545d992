"""The alert job and its parts against the row-by-row model."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import model
from streamrelay.plans import trigger_tables as q

UTC = dt.timezone.utc


def rows_of(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def alert_rows(df):
    return {(r.userId, r.triggerName, r.timestamp, model.us(r.due_at)) for r in df.collect()}


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request):
    tables = request.getfixturevalue(request.param)
    recs = model.records(os.path.join(tables, "trigger_records.parquet"), "trigger")
    return tables, recs


def test_decode_triggers(spark, case):
    tables, recs = case
    cols = ["partition", "offset", "userId", "triggerName", "status", "deviceType", "category",
            "count", "timestamp", "data"]
    expected = {tuple(r[c] for c in cols) for r in recs if r["reason"] is None}
    assert rows_of(q.decode_triggers(spark, tables), cols) == expected


def test_quarantine_triggers(spark, case):
    tables, recs = case
    expected = {(r["partition"], r["offset"], r["reason"]) for r in recs
                if r["reason"] not in (None, "json_null")}
    assert rows_of(q.quarantine_trigger_records(spark, tables), ["partition", "offset", "reason"]) == expected


def test_filter_triggers(spark, case):
    tables, recs = case
    expected = {(r["partition"], r["offset"]) for r in model.valid_triggers(recs)}
    assert rows_of(q.filter_triggers_table(spark, tables), ["partition", "offset"]) == expected


def test_trigger_to_alert(spark, case):
    tables, recs = case
    expected, _ = model.alerts(recs)
    out = q.trigger_to_alert(spark, tables)
    assert alert_rows(out) == set(expected)
    assert out.count() == len(expected)


def test_timeout_alerts_long_wait(spark, case):
    tables, recs = case
    expected, _ = model.alerts(recs, wait_us=30 * 60 * 1_000_000)
    assert alert_rows(q.timeout_alerts(spark, tables)) == set(expected)


def test_as_of_and_pending(spark, case):
    tables, recs = case
    as_of = model.us(dt.datetime(2026, 3, 15, tzinfo=UTC))
    expected, outcome = model.alerts(recs, as_of_us=as_of)
    assert alert_rows(q.trigger_to_alert_as_of(spark, tables)) == set(expected)
    by_id = {(r["partition"], r["offset"]): r for r in recs}
    pending = {(by_id[k]["userId"], by_id[k]["triggerName"], by_id[k]["timestamp"], by_id[k]["t"] + model.WAIT_US)
               for k, (o, _) in outcome.items() if o == "pending"}
    assert alert_rows(q.pending_alerts(spark, tables)) == pending


def test_cancelled_and_replaced(spark, case):
    tables, recs = case
    _, outcome = model.alerts(recs)
    by_id = {(r["partition"], r["offset"]): r for r in recs}
    cancelled = {(k[0], k[1], (nxt - by_id[k]["t"]) // 1000) for k, (o, nxt) in outcome.items() if o == "cancelled"}
    replaced = {(k[0], k[1], (nxt - by_id[k]["t"]) // 1000) for k, (o, nxt) in outcome.items() if o == "replaced"}
    assert rows_of(q.cancelled_starts(spark, tables), ["partition", "offset", "duration_ms"]) == cancelled
    assert rows_of(q.replaced_starts(spark, tables), ["partition", "offset", "gap_ms"]) == replaced


def test_seeded(spark, case):
    tables, recs = case
    snap = model.read(os.path.join(tables, "alert_snapshot.parquet"))
    import json
    seeds = {(s["user_id"], s["trigger_name"]): (json.loads(s["state"]).get("timestamp"), model.us(s["timer_at"]))
             for s in snap}
    expected, _ = model.alerts(recs, seeds=seeds)
    assert alert_rows(q.trigger_to_alert_seeded(spark, tables)) == set(expected)


def test_backfill(spark, case):
    tables, recs = case
    expected, _ = model.alerts(recs)
    lo = model.us(dt.datetime(2026, 3, 10, tzinfo=UTC))
    hi = model.us(dt.datetime(2026, 3, 17, tzinfo=UTC))
    week = {a for a in expected if lo <= a[3] < hi}
    assert alert_rows(q.trigger_to_alert_backfill(spark, tables)) == week


def test_slicing_does_not_change_outcomes(spark, case):
    from streamrelay.operators.timeout import timeout_marked
    from streamrelay.plans import triggers as job
    tables, _ = case
    decoded = q._decoded(spark, tables)
    valid = job.valid_triggers(decoded)
    cols = ["partition", "offset", "outcome"]
    coarse = rows_of(timeout_marked(valid), cols)
    # Slices of exactly four waits: many STARTs see their next row across a slice edge.
    fine = rows_of(timeout_marked(valid, slice_us=1), cols)
    wide = rows_of(timeout_marked(valid, slice_us=10**12), cols)
    assert coarse == fine == wide
