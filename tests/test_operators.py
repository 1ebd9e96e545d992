"""Operators on small hand-built rows, including the edge cases of their rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamrelay.functions.text import is_not_blank, normalize_enum
from streamrelay.operators.dedup import ttl_dedup, ttl_dedup_marked
from streamrelay.operators.joins import join_small
from streamrelay.operators.split import route_column
from streamrelay.operators.timeout import timeout_alerts, timeout_marked

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


def clicks(spark, rows):
    """rows: (user, ts, arrival_ms, offset)."""
    data = [(u, ts, at(a), 0, off) for u, ts, a, off in rows]
    return spark.createDataFrame(data, "userId STRING, timestamp BIGINT, arrival_ts TIMESTAMP, partition INT, offset BIGINT")


def triggers(spark, rows):
    """rows: (user, name, status, arrival_ms, offset, payload ts)."""
    data = [(u, n, s, at(a), 0, off, ts) for u, n, s, a, off, ts in rows]
    return spark.createDataFrame(
        data, "userId STRING, triggerName STRING, status STRING, arrival_ts TIMESTAMP, partition INT, offset BIGINT, timestamp BIGINT")


def ms(ts: dt.datetime) -> int:
    """Milliseconds after T0 of a collected timestamp (naive values are local time)."""
    return round((ts.timestamp() - T0.timestamp()) * 1000)


def emitted_arrivals(df):
    return sorted(ms(r.arrival_ts) for r in df.collect())


def test_ttl_counts_from_last_emission(spark):
    rows = [("u", 1, a, i) for i, a in enumerate([3, 9, 11, 14, 23, 24])]
    out = ttl_dedup(clicks(spark, rows), ["userId", "timestamp"], ttl_ms=10)
    assert emitted_arrivals(out) == [3, 14, 24]


def test_ttl_boundaries(spark):
    rows = [("a", 1, 0, 0), ("b", 1, 0, 1), ("a", 1, 9, 2), ("b", 1, 9, 3)]
    assert len(ttl_dedup(clicks(spark, rows), ["userId", "timestamp"], ttl_ms=10).collect()) == 2
    rows = [("a", 1, 0, 0), ("b", 1, 0, 1), ("a", 1, 10, 2), ("b", 1, 11, 3)]
    assert len(ttl_dedup(clicks(spark, rows), ["userId", "timestamp"], ttl_ms=10).collect()) == 4


def test_ttl_null_timestamp_is_one_key(spark):
    rows = [("a", None, 0, 0), ("a", None, 1, 1), ("a", 5, 2, 2), ("b", None, 3, 3)]
    out = ttl_dedup(clicks(spark, rows), ["userId", "timestamp"], ttl_ms=10)
    assert sorted(r.offset for r in out.collect()) == [0, 2, 3]


def test_ttl_copies_and_ties(spark):
    # Two copies of record 0 and a different record at the same instant: the first wins.
    rows = [("a", 1, 0, 0), ("a", 1, 0, 0), ("a", 1, 0, 1)]
    marked = ttl_dedup_marked(clicks(spark, rows), ["userId", "timestamp"], ttl_ms=10)
    assert sorted((r.offset, r.emitted) for r in marked.collect()) == [(0, True), (1, False)]


def test_ttl_seed_blocks_until_expiry(spark):
    rows = [("a", 1, 5, 0), ("a", 1, 12, 1), ("b", 1, 5, 2)]
    seeds = spark.createDataFrame([("a", 1, at(0))], "userId STRING, timestamp BIGINT, emitted_at TIMESTAMP")
    out = ttl_dedup(clicks(spark, rows), ["userId", "timestamp"], ttl_ms=10, seeds=seeds)
    assert sorted(r.offset for r in out.collect()) == [1, 2]


def alerts_of(df):
    return sorted((r.userId, r.triggerName, r.timestamp, ms(r.due_at)) for r in df.collect())


def test_timeout_fires_after_wait(spark):
    rows = [(u, "t", "START", 0, i, 123) for i, u in enumerate("abc")]
    assert len(timeout_alerts(triggers(spark, rows), wait_ms=10).collect()) == 3
    assert timeout_alerts(triggers(spark, rows), wait_ms=10, as_of=at(9)).collect() == []
    assert len(timeout_alerts(triggers(spark, rows), wait_ms=10, as_of=at(10)).collect()) == 3


def test_timeout_stop_cancels_and_start_replaces(spark):
    rows = [("a", "t", "START", 0, 0, 1), ("a", "t", "STOP", 5, 1, 2),
            ("b", "t", "START", 0, 2, 3), ("b", "t", "START", 5, 3, 4)]
    assert alerts_of(timeout_alerts(triggers(spark, rows), wait_ms=10)) == [("b", "t", 4, 15)]


def test_timeout_edges(spark):
    rows = [
        ("a", "t", "START", 0, 0, 1), ("a", "t", "START", 12, 1, 2),   # two alerts
        ("b", "t", "START", 0, 2, 3), ("b", "t", "STOP", 10, 3, 4),    # the timer wins a tie
        ("c", "t", "STOP", 0, 4, 5), ("c", "t", "START", 1, 5, 6),     # an early STOP is forgotten
        ("d", "a", "START", 0, 6, 7), ("d", "A", "STOP", 1, 7, 8),     # names are case-sensitive
    ]
    got = alerts_of(timeout_alerts(triggers(spark, rows), wait_ms=10))
    assert got == [("a", "t", 1, 10), ("a", "t", 2, 22), ("b", "t", 3, 10), ("c", "t", 6, 11), ("d", "a", 7, 10)]


def test_timeout_outcomes_and_seeds(spark):
    rows = [("a", "t", "STOP", 3, 0, 1), ("b", "t", "START", 20, 1, 2)]
    seeds = spark.createDataFrame(
        [("a", "t", 9, at(5)), ("b", "t", 8, at(5))], "userId STRING, triggerName STRING, timestamp BIGINT, due_at TIMESTAMP")
    got = alerts_of(timeout_alerts(triggers(spark, rows), wait_ms=10, seeds=seeds))
    assert got == [("b", "t", 2, 30), ("b", "t", 8, 5)]
    marked = timeout_marked(triggers(spark, [("x", "t", "START", 0, 0, 1), ("x", "t", "STOP", 4, 1, 1)]), wait_ms=10)
    assert [r.outcome for r in marked.collect()] == ["cancelled"]


def test_normalize_enum(spark):
    df = spark.createDataFrame([("\t app\n",), ("smart_tv",), (" Kiosk ",), (None,), ("web",), ("APP",)], "p STRING")
    names = ["WEB", "APP", "SMART_TV", "CONSOLE"]
    once = df.select(normalize_enum(F.col("p"), names).alias("p"))
    twice = once.select(normalize_enum(F.col("p"), names).alias("p"))
    assert [r.p for r in once.collect()] == ["APP", "SMART_TV", " Kiosk ", None, "WEB", "APP"]
    assert [r.p for r in twice.collect()] == [r.p for r in once.collect()]


def test_blank_names(spark):
    names = [None, "", " ", "\t", " ", " ", " ", "x", " y "]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r.ok for r in df.select(is_not_blank(F.col("n")).alias("ok")).collect()]
    assert got == [False, False, False, False, False, True, True, True, True]


def test_first_matching_route(spark):
    df = spark.createDataFrame([("web",), ("mobile",), ("test",), ("web",), (None,)], "p STRING")
    routes = [("web", F.col("p") == "web"), ("mobile", F.col("p") == "mobile"), ("any", F.col("p").isNotNull())]
    got = [r.route for r in df.select(route_column(routes, "default").alias("route")).collect()]
    assert got == ["web", "mobile", "any", "web", "default"]


@pytest.mark.parametrize("limits, broadcast", [({}, True), ({"row_limit": 2}, False), ({"byte_limit": 3_000}, False)])
def test_small_side_is_broadcast_within_its_limits(spark, limits, broadcast):
    big = spark.range(10).select((F.col("id") % 4).alias("k"), "id")
    small = spark.createDataFrame([(0, "x" * 1_000, None), (1, "y" * 2_000, [1]), (None, None, None)], "k long, name string, parts array<int>")
    joined = join_small(big, small, ["k"], "left", **limits)
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") == int(broadcast)
    assert sorted((r["id"], (r["name"] or "")[:1]) for r in joined.collect()) == [(i, "xy"[i % 4] if i % 4 < 2 else "") for i in range(10)]
