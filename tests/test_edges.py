"""Malformed records, hot keys, late rows in live streams and backfill windows, on built rows."""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from streamrelay.operators.dedup import ttl_dedup_marked
from streamrelay.plans import click_tables
from streamrelay.session import apply_streaming_conf, new_run_dir
from streamrelay.sinks import files
from streamrelay.sources import decode
from streamrelay.sources.records import RECORD_SCHEMA
from streamrelay.streaming import pipelines
from streamrelay.streaming.runner import start_query

START = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def records(spark, topic: str, values: list[tuple[float, str]], first: int = 0):
    rows = [(topic, 0, first + i, START + dt.timedelta(seconds=s), None, bytearray(v.encode())) for i, (s, v) in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.mark.parametrize("topic", ["click-topic", "trigger-topic"])
def test_text_around_the_object_is_not_json(spark, topic):
    """The corrupted texts are made up for the test."""
    good = json.dumps({"userId": str(uuid.uuid4()), "timestamp": 5, "status": "START", "platform": "WEB"})
    cases = {
        good: None, f" {good}\n": None, f"{good} trailing": "not_json", good + "}": "not_json", good + '{"a":2}': "not_json",
        good + "] x": "not_json", good + "]} x": "not_json", "null x": "not_json", "null": "json_null", "[1]": "not_object",
        f"[{good}]": "not_object", "7": "not_object", '"x"': "not_object", "": "not_json", good[:-1]: "not_json",
        good[:-1] + ', "z": NaN}': "not_json", good + "," + good: "not_json", good + ',"x":1': "not_json",
        good + ',"record-value":{"platform":"APP"}': "not_json", good + '],"x":[{}': "not_json", good + '],[{}': "not_json",
        good + ',{"end-of-record":"end-of-record"}': "not_json", "7,8": "not_json", good[:-1] + ', "end-of-record": 1}': None,
    }
    rows = records(spark, topic, [(0, v) for v in cases])
    with_reason = decode.decode_clicks_with_reason if topic == "click-topic" else decode.decode_triggers_with_reason
    got = {r["offset"]: r["reject"] for r in with_reason(rows).collect()}
    assert [(v, got[i]) for i, v in enumerate(cases)] == list(cases.items())


def test_hot_keys_give_the_same_rows(spark):
    rows = spark.range(4000).select(
        (F.col("id") % 3).alias("k"), F.timestamp_seconds(1_700_000_000 + F.col("id") * 7 % 500).alias("arrival_ts"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"))
    seeds = spark.createDataFrame([(0, 1_700_000_035), (1, 1_700_000_000 - 50)], "k long, t long").select(
        "k", F.timestamp_seconds("t").alias("emitted_at"))
    for saved in (None, seeds):
        folded = ttl_dedup_marked(rows, ["k"], 10_000, seeds=saved)
        jumped = ttl_dedup_marked(rows, ["k"], 10_000, seeds=saved, hot_keys=rows.select("k").distinct())
        assert sorted(folded.collect()) == sorted(jumped.select(*folded.columns).collect())


def test_a_large_key_is_marked(spark):
    rows = spark.range(100_000).select(
        F.lit(1).alias("k"), F.timestamp_seconds(1_700_000_000 + F.col("id")).alias("arrival_ts"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.repeat(F.lit("x"), 60).alias("payload"))
    marked = ttl_dedup_marked(rows, ["k"], 50_000_000, ["payload"])
    assert marked.groupBy("emitted").count().orderBy("emitted").collect() == [(False, 99_998), (True, 2)]


@pytest.mark.parametrize("query", [click_tables.duplicate_redeliveries, click_tables.click_to_product_seeded])
def test_queries_do_not_depend_on_the_hot_key_limit(spark, query):
    folder = data_dir("sf0.001")
    assert sorted(map(str, query(spark, folder).collect())) == sorted(map(str, query(spark, folder, hot_rows=4).collect()))


def run_live(spark, parts, build, wanted: int) -> list:
    """Feed record tables one micro-batch each to a wall-clock stream; collect once ``wanted`` rows are out."""
    run = new_run_dir(spark, "live-test")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{run}/in")
        time.sleep(1.1)  # the source takes files in order of their time
    apply_streaming_conf(spark, "unsaferow")
    source = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{run}/in")
    stream = build(source)
    query = start_query(stream, lambda rows, n: files.write_batch(rows, f"{run}/out", n), f"{run}/checkpoint", "1 second")
    try:
        found: list = []
        deadline = time.time() + 90
        while len(found) < wanted and time.time() < deadline and query.exception() is None:
            time.sleep(1)
            if query.lastProgress:
                found = files.read_batches(spark, f"{run}/out", stream.schema).collect()
        time.sleep(3)
        return files.read_batches(spark, f"{run}/out", stream.schema).collect()
    finally:
        query.stop()


def test_live_clicks_may_be_late(spark):
    def click(platform: str, n: int) -> str:
        return json.dumps({"userId": str(uuid.UUID(int=n)), "platform": platform, "productTopic": "t", "timestamp": n})

    first = records(spark, "click-topic", [(600, click("WEB", 1)), (600, click("APP", 2))])
    late = records(spark, "click-topic", [(300, click("WEB", 3)), (300, click("APP", 4)), (0, click("APP", 2))], 2)
    found = run_live(spark, [first, late, first], lambda s: pipelines.products(pipelines.click_outcomes(s, time_mode="ProcessingTime")), 4)
    assert sorted(r["timestamp"] for r in found) == [1, 2, 3, 4]


def test_live_alerts_fire_without_new_input_and_late_rows_count_once(spark):
    def trigger(user: int, status: str) -> str:
        return json.dumps({"userId": str(uuid.UUID(int=user)), "triggerName": "n", "status": status, "timestamp": user})

    first = records(spark, "trigger-topic", [(60, trigger(1, "START")), (60, trigger(2, "START")), (60, trigger(3, "START"))], 10)
    # Lower offsets come later: a STOP still counts, and the copies of a START change nothing.
    late = records(spark, "trigger-topic", [(50, trigger(2, "STOP"))], 5).union(first.where("offset < 12"))
    found = run_live(spark, [first, late], lambda s: pipelines.trigger_outcomes(s, 6000, time_mode="ProcessingTime"), 2)
    assert sorted((r["timestamp"], r["partition"], r["offset"]) for r in found) == [(1, 0, 10), (3, 0, 12)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_backfills_replace_exactly_their_window(spark, zone):
    """Rows ``n`` at hours after the first midnight."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _check_backfills(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _check_backfills(spark):
    def at(*hours: int):
        return spark.createDataFrame([(h, START + dt.timedelta(hours=h)) for h in hours], "n int, at timestamp")

    def hour(h: int):
        return F.lit(START + dt.timedelta(hours=h))

    path = new_run_dir(spark, "window-test")
    schema = at(0).withColumn("day", F.current_date()).schema

    def held() -> list[int]:
        return sorted(r["n"] for r in files.read_window(spark, path, schema, "at", hour(-100), hour(100)).collect())

    files.replace_window(at(1, 5, 25, 30, 49, 70), path, "at", hour(0), hour(72))
    assert held() == [1, 5, 25, 30, 49, 70]
    files.replace_window(at(6), path, "at", hour(4), hour(50))
    assert held() == [1, 6, 70]
    files.replace_window(at(6).limit(0), path, "at", hour(0), hour(24))
    assert held() == [70]
    files.replace_window(at(71), path, "at", hour(71), hour(72))
    assert held() == [70, 71]
