"""Saved job state that the seeded jobs go on from, and the last click before an alert."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from folders import data_dir
from streamrelay.operators.asof import last_before
from streamrelay.plans import click_tables, follow_up, state_tables, trigger_tables
from streamrelay.session import new_run_dir

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def rows_of(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_seeded_jobs_go_on_from_the_saved_state(spark):
    folder, out = data_dir("sf0.01"), new_run_dir(spark, "state-test")
    cut = F.lit(state_tables.SAVE_AT).cast("timestamp")
    saved = state_tables.save_job_state(spark, folder, out_dir=out)
    assert {r["job"] for r in saved.select("job").distinct().collect()} == {"click_to_product", "trigger_to_alert"}
    assert saved.where(F.coalesce("emitted_at", "due_at") <= cut - F.expr("INTERVAL 7 DAYS")).isEmpty()
    later = {}
    for name in ("click_records", "trigger_records"):
        records = spark.read.parquet(f"{folder}/{name}.parquet")
        later[name] = records.where(F.col("record_ts") > cut)
        later[name].write.parquet(f"{out}/{name}.parquet")
    record = ["partition", "offset"]
    long_run = click_tables.click_to_product_seeded(spark, folder).join(later["click_records"].select(*record).distinct(), record, "left_semi")
    assert rows_of(click_tables.click_to_product_seeded(spark, out), *long_run.columns) == rows_of(long_run, *long_run.columns)
    long_run = trigger_tables.trigger_to_alert_seeded(spark, folder).where(F.col("due_at") > cut)
    assert rows_of(trigger_tables.trigger_to_alert_seeded(spark, out), *long_run.columns) == rows_of(long_run, *long_run.columns)


def test_last_event_before_a_time(spark):
    rng = random.Random(3)
    events = [(rng.choice(["a", "a", "a", "b", None]), START + dt.timedelta(seconds=rng.randrange(40) * 30), i, rng.choice([None, "x", "y"])) for i in range(150)]
    asked = [(rng.choice(["a", "b", "c", None]), START + dt.timedelta(seconds=rng.randrange(-5, 80) * 30) if i else None, i) for i in range(60)]
    asked += asked[:5]
    expected = []
    for key, at, n in asked:
        before = [e for e in events if key is not None and at is not None and e[0] == key and e[1] <= at]
        last = max(before, key=lambda e: e[1:3], default=(None,) * 4)
        expected.append((n, last[2], last[3]))
    left = spark.createDataFrame(asked, "k string, due timestamp, n int")
    right = spark.createDataFrame(events, "k string, at timestamp, id int, what string")
    for slice_us in (60_000_000, 300_000_000, 10**12):
        got = last_before(left, right, "k", "due", ["at", "id"], ["id", "what"], slice_us).select("n", "id", "what")
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_last_product_of_each_alert(spark):
    folder = data_dir("sf0.001")
    clicks = click_tables.click_to_product(spark, folder).join(
        click_tables.decode_clicks(spark, folder).select("partition", "offset", "arrival_ts"), ["partition", "offset"]).collect()
    expected = []
    for alert in trigger_tables.trigger_to_alert(spark, folder).collect():
        own = [c for c in clicks if c["userId"] == alert["userId"] and c["arrival_ts"] <= alert["due_at"]]
        last = max(own, key=lambda c: (c["arrival_ts"], c["partition"], c["offset"]), default=None)
        found = [last[n] for n in ("productName", "object", "platform", "topic", "arrival_ts")] if last else [None] * 5
        expected.append(str((alert["userId"], alert["triggerName"], alert["due_at"], *found)))
    got = follow_up.alert_last_product(spark, folder).collect()
    assert sorted(str(tuple(r)) for r in got) == sorted(expected) and any(r["clicked_at"] for r in got)
