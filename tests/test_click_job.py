"""The click job and its parts against the row-by-row model."""

from __future__ import annotations

import os

import pytest

import model
from streamrelay.plans import click_tables as q


def rows_of(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request):
    tables = request.getfixturevalue(request.param)
    recs = model.records(os.path.join(tables, "click_records.parquet"), "click")
    return tables, recs


def test_decode_clicks(spark, case):
    tables, recs = case
    out = q.decode_clicks(spark, tables)
    cols = ["partition", "offset", "userId", "object", "platform", "productName", "productTopic", "timestamp", "data"]
    expected = {tuple(r[c] for c in cols) for r in recs if r["reason"] is None}
    got = rows_of(out, cols)
    assert got == expected
    assert out.count() == len(expected)


def test_quarantine_clicks(spark, case):
    tables, recs = case
    out = q.quarantine_click_records(spark, tables)
    expected = {(r["partition"], r["offset"], r["reason"]) for r in recs
                if r["reason"] not in (None, "json_null")}
    assert rows_of(out, ["partition", "offset", "reason"]) == expected


def test_click_to_product(spark, case):
    tables, recs = case
    cols = ["partition", "offset", "userId", "productName", "object", "platform", "timestamp"]
    expected = {tuple(r[c] for c in cols) + (r["productTopic"],) for r in model.click_to_product(recs)}
    out = q.click_to_product(spark, tables)
    got = rows_of(out, cols + ["topic"])
    assert got == expected
    assert out.count() == len(expected)


def test_dedup_ttl(spark, case):
    tables, recs = case
    _, fate = model.clicks_kept(recs)
    expected = {k for k, (emitted, _) in fate.items() if emitted}
    got = rows_of(q.dedup_ttl(spark, tables), ["partition", "offset"])
    assert got == expected


def test_duplicate_redeliveries(spark, case):
    tables, recs = case
    _, fate = model.clicks_kept(recs)
    by_id = {(r["partition"], r["offset"]): r for r in recs}
    expected = {(k[0], k[1], (by_id[k]["t"] - at) // 1000) for k, (emitted, at) in fate.items() if not emitted}
    got = rows_of(q.duplicate_redeliveries(spark, tables), ["partition", "offset", "age_ms"])
    assert got == expected
    assert all(0 <= age < 604_800_000 for _, _, age in got)


def test_click_to_product_seeded(spark, case):
    tables, recs = case
    snap = model.read(os.path.join(tables, "dedup_snapshot.parquet"))
    seeds = {(s["user_id"], s["click_ts"]): model.us(s["emitted_at"]) for s in snap}
    expected = {(r["partition"], r["offset"]) for r in model.click_to_product(recs, seeds=seeds)}
    got = rows_of(q.click_to_product_seeded(spark, tables), ["partition", "offset"])
    assert got == expected


def test_hot_keys_match_fold(spark, case):
    """Treating every key as too large for one task gives the fold's rows."""
    from streamrelay.operators.dedup import ttl_dedup_marked
    from streamrelay.plans import clicks as job
    tables, _ = case
    tagged = job.routed_branches(q._decoded(spark, tables))
    rows = job.app_candidates(tagged)
    cols = ["partition", "offset", "emitted", "emitted_at"]
    fold = rows_of(ttl_dedup_marked(rows, job.DEDUP_KEYS, carry=["productTopic"]), cols)
    every_key = rows.select(*job.DEDUP_KEYS).distinct()
    jumped = ttl_dedup_marked(rows, job.DEDUP_KEYS, carry=["productTopic"], hot_keys=every_key)
    assert rows_of(jumped, cols) == fold
    assert jumped.count() == len(fold)


def test_hot_keys_with_seeds(spark, case):
    from streamrelay.operators.dedup import ttl_dedup_marked
    from streamrelay.plans import clicks as job
    from streamrelay.plans import inputs
    tables, _ = case
    tagged = job.routed_branches(q._decoded(spark, tables))
    rows = job.app_candidates(tagged)
    seeds = job.seeds_from_snapshot(inputs.dedup_snapshot(spark, tables))
    cols = ["partition", "offset", "emitted", "emitted_at"]
    fold = rows_of(ttl_dedup_marked(rows, job.DEDUP_KEYS, seeds=seeds), cols)
    half = rows.select(*job.DEDUP_KEYS).distinct().sample(fraction=0.5, seed=3)
    mixed = ttl_dedup_marked(rows, job.DEDUP_KEYS, seeds=seeds, hot_keys=half)
    assert rows_of(mixed, cols) == fold


def test_click_job_with_every_key_hot(spark, case):
    """The click job gives the same products when every APP key counts as hot."""
    from streamrelay.plans import clicks as job
    tables, _ = case
    decoded = q._decoded(spark, tables)
    cols = ["partition", "offset", "topic"]
    assert rows_of(job.click_to_product(decoded, hot_rows=0), cols) == \
        rows_of(job.click_to_product(decoded), cols)


def test_backfill_replaces_only_its_week(spark, case, tmp_path):
    import datetime as dt
    tables, recs = case
    out = str(tmp_path / "products")
    # Made-up marker rows on a day outside the week and on a day inside it.
    schema = ("partition INT, offset BIGINT, topic STRING, userId STRING, productName STRING, "
              "object STRING, platform STRING, timestamp BIGINT, day DATE")
    markers = spark.createDataFrame(
        [(-1, -1, "marker", None, None, None, "WEB", None, dt.date(2026, 3, 2)),
         (-1, -2, "marker", None, None, None, "WEB", None, dt.date(2026, 3, 12))], schema)
    markers.write.partitionBy("day").parquet(out)
    week = q.click_to_product_backfill(spark, tables, out_dir=out)
    lo = model.us(dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc))
    hi = model.us(dt.datetime(2026, 3, 17, tzinfo=dt.timezone.utc))
    expected = {(r["partition"], r["offset"]) for r in model.click_to_product(recs) if lo <= r["t"] < hi}
    assert rows_of(week, ["partition", "offset"]) == expected
    left = {r.offset for r in spark.read.parquet(out).where("topic = 'marker'").collect()}
    assert left == {-1}


def test_outcomes_with_keys_too_large_for_a_task(spark, small):
    """Every record has the same outcome whether or not its key is spread over tasks."""
    from streamrelay.plans import clicks as job
    from streamrelay.plans import inputs
    with_reason = inputs.clicks_with_reason(inputs.click_records(spark, small))
    cols = ["partition", "offset", "outcome"]
    gathered = rows_of(job.mark_records(with_reason), cols)
    assert rows_of(job.mark_records(with_reason, hot_rows=3), cols) == gathered
