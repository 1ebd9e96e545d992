"""Streaming jobs over a replay of the landed tables; each takes ``(spark, tables_dir)``.

Each job replays its topic table in arrival order through a streaming query
with state in a checkpoint below ``spark.checkpoint.dir``. Each micro-batch writes
its results to their destinations and the records that the job rejects to a
quarantine; a job returns what its destination holds at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay import config
from streamrelay.functions.timecols import epoch_us
from streamrelay.plans import clicks as click_job
from streamrelay.plans import inputs
from streamrelay.plans import triggers as trigger_job
from streamrelay.session import new_run_dir
from streamrelay.sinks import encode, files
from streamrelay.sources import offsets
from streamrelay.sources.records import columns
from streamrelay.streaming import pipelines
from streamrelay.streaming.replay import ReplayFeed
from streamrelay.streaming.runner import replay

# Chunks the replay cuts a table into (one or more micro-batches each).
CHUNKS = 4

# Ticks after the last record: far enough for every timer to run out.
TAIL = dt.timedelta(days=30)

# Wait of the live variant: short, so that it passes while a finished input is still watched.
LIVE_WAIT_MS = 2_000

# Wait of the 30-minute alert variant.
LONG_WAIT_MS = 30 * 60 * 1000


def _keep(run: str, results: str, pick, *by: str):
    """Write each micro-batch's results and rejected records below ``run``."""
    def deliver(outcomes: DataFrame, batch_id: int) -> None:
        files.write_batch(pick(outcomes), f"{run}/{results}", batch_id, *by)
        files.write_batch(pipelines.rejects(outcomes), f"{run}/quarantine", batch_id)

    return deliver


def _replay_clicks(spark: SparkSession, feed: ReplayFeed, run: str, deliver, ttl_ms: int = config.DEDUP_TTL_MS,
                   segments=(), time_mode: str = "EventTime", initial: DataFrame | None = None) -> None:
    """Replay click records through the click stream, with its checkpoint below ``run``."""
    def build(stream: DataFrame, segment: int) -> DataFrame:
        # Restored state is loaded by the query's first run only.
        return pipelines.click_outcomes(stream, ttl_ms, time_mode, initial if segment == 0 else None)

    replay(spark, feed, build, deliver, f"{run}/checkpoint",
           segments=segments, tail=TAIL, wall_clock=time_mode == "ProcessingTime")


def products_of_replay(spark: SparkSession, tables_dir: str, run: str, **options) -> DataFrame:
    """Replay the click table through the click stream, with all its files below ``run``."""
    feed = ReplayFeed(spark, inputs.click_records(spark, tables_dir), run, CHUNKS)
    _replay_clicks(spark, feed, run, _keep(run, "products", pipelines.products, "topic"), **options)
    return files.read_batches(spark, f"{run}/products", pipelines.PRODUCT_SCHEMA)


def _products(spark: SparkSession, tables_dir: str, name: str, **options) -> DataFrame:
    return products_of_replay(spark, tables_dir, new_run_dir(spark, name), **options)


def click_to_product_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click job on the click table replayed as a stream, one file folder per topic."""
    return _products(spark, tables_dir, "click-stream")


def click_to_product_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click stream stopped halfway and restarted from its checkpoint."""
    return _products(spark, tables_dir, "click-resume", segments=[CHUNKS // 2])


def dedup_ttl_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The APP dedup on the click table replayed as a stream; state expires after the TTL."""
    run = new_run_dir(spark, "dedup-stream")
    feed = ReplayFeed(spark, inputs.click_records(spark, tables_dir), run, CHUNKS)
    _replay_clicks(spark, feed, run, _keep(run, "emitted", pipelines.emitted_app_clicks))
    schema = columns(partition="integer", offset="long", userId="string", timestamp="long", arrival_ts="timestamp")
    return files.read_batches(spark, f"{run}/emitted", schema)


def _replay_triggers(spark: SparkSession, feed: ReplayFeed, run: str, deliver, wait_ms: int = config.ALERT_WAIT_MS,
                     segments=(), versions=(1,), time_mode: str = "EventTime", initial: DataFrame | None = None) -> None:
    """Replay trigger records through the alert stream, with its checkpoint below ``run``."""
    def build(stream: DataFrame, segment: int) -> DataFrame:
        version = versions[min(segment, len(versions) - 1)]
        # Restored state is loaded by the query's first run only.
        return pipelines.trigger_outcomes(stream, wait_ms, version, time_mode, initial if segment == 0 else None)

    # Avro state lets the pending-alert record change version across restarts.
    replay(spark, feed, build, deliver, f"{run}/checkpoint", segments=segments, tail=TAIL,
           state_encoding="avro", wall_clock=time_mode == "ProcessingTime",
           settle_s=2 * wait_ms / 1000 + 3 if time_mode == "ProcessingTime" else 0)


def alerts_of_replay(spark: SparkSession, tables_dir: str, run: str, **options) -> DataFrame:
    """Replay the trigger table through the alert stream, with all its files below ``run``."""
    feed = ReplayFeed(spark, inputs.trigger_records(spark, tables_dir), run, CHUNKS)
    _replay_triggers(spark, feed, run, _keep(run, "alerts", pipelines.alerts), **options)
    return files.read_batches(spark, f"{run}/alerts", pipelines.ALERT_SCHEMA)


def _alerts(spark: SparkSession, tables_dir: str, name: str, **options) -> DataFrame:
    return alerts_of_replay(spark, tables_dir, new_run_dir(spark, name), **options)


def trigger_to_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job on the trigger table replayed as a stream, alerts to one destination."""
    return _alerts(spark, tables_dir, "alert-stream")


def trigger_to_alert_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert stream stopped halfway and restarted; pending timers survive the stop."""
    return _alerts(spark, tables_dir, "alert-resume", segments=[CHUNKS // 2])


def timeout_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30-minute alert variant on the trigger table replayed as a stream."""
    return _alerts(spark, tables_dir, "timeout-stream", wait_ms=LONG_WAIT_MS)


def click_to_product_seeded_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click stream started from the saved dedup state, loaded as initial state.

    Keys emitted before the snapshot stay suppressed for their remaining TTL.
    """
    seeds = click_job.seeds_from_snapshot(inputs.dedup_snapshot(spark, tables_dir))
    return _products(spark, tables_dir, "click-seeded-stream", initial=seeds)


def trigger_to_alert_seeded_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert stream started from saved pending alerts of state versions 1 and 2.

    The saved alerts are loaded into the state store as initial state, with
    their timers at the saved due times, before the first micro-batch.
    """
    seeds = trigger_job.seeds_from_snapshot(inputs.alert_snapshot(spark, tables_dir))
    initial = seeds.select("userId", "triggerName", "timestamp", epoch_us(F.col("due_at")).alias("due_us"))
    return _alerts(spark, tables_dir, "alert-seeded-stream", initial=initial)


def click_to_product_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click job on the wall clock, as deployed live: the TTL counts from processing time.

    A replay runs in minutes, so every repeat of a key falls inside the
    seven-day TTL and only each key's first APP click is routed.
    """
    return _products(spark, tables_dir, "click-live", time_mode="ProcessingTime")


def trigger_to_alert_live(spark: SparkSession, tables_dir: str, wait_ms: int = LIVE_WAIT_MS) -> DataFrame:
    """The alert job on the wall clock: a START is due ``wait_ms`` after it is processed.

    The stream runs on after its last input until the waits have passed, so
    every START that nothing followed raises its alert without new data.
    """
    return _alerts(spark, tables_dir, "alert-live", wait_ms=wait_ms, time_mode="ProcessingTime")


def resume_evolved_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert stream restarted with its pending-state record at version 2, then back at 1."""
    return _alerts(spark, tables_dir, "alert-evolve", segments=[CHUNKS // 3, 2 * CHUNKS // 3],
                   versions=(1, 2, 1))


MESSAGE_SCHEMA = columns(job="string", partition="integer", offset="long", topic="string", value="string")


def _product_messages(outcomes: DataFrame) -> DataFrame:
    return encode.encode_products(pipelines.products(outcomes))


def _alert_messages(outcomes: DataFrame) -> DataFrame:
    found = outcomes.where(F.col("reason").isNull()).withColumn("topic", F.lit(config.ALERT_TOPIC))
    return encode.encode_alerts(found, keep=("partition", "offset", "topic"))


def _deliver_and_commit(feed: ReplayFeed, run: str, job: str, messages, commits_dir: str):
    """One repeatable step for a micro-batch: write its messages to their topics, then commit its offsets.

    A crash before the end of the step repeats all of it: the messages replace
    themselves, and the same commit once more changes nothing.
    """
    keep = _keep(run, "topics", lambda outcomes: messages(outcomes).select(F.lit(job).alias("job"), "partition", "offset", "topic", "value"), "topic")

    def deliver(outcomes: DataFrame, batch_id: int) -> None:
        keep(outcomes, batch_id)
        files.append_commits(offsets.commit_rows(feed.next_offsets()), commits_dir)

    return deliver


def resume_consumer_group(spark: SparkSession, tables_dir: str, commits_dir: str | None = None) -> DataFrame:
    """Both jobs as streams from where the consumer group left off; every message they delivered.

    Each micro-batch writes its messages to one destination per topic and then
    commits its offsets to ``commits_dir``, by default a new folder. A run with
    the commits of an earlier one goes on behind the records that it read. An
    alert is named by the START that fired.
    """
    run = new_run_dir(spark, "group")
    commits = commits_dir or f"{run}/commits"
    jobs = {
        "click_to_product": (inputs.click_records, _replay_clicks, _product_messages),
        "trigger_to_alert": (inputs.trigger_records, _replay_triggers, _alert_messages),
    }
    delivered = spark.createDataFrame([], MESSAGE_SCHEMA)
    for job, (read, replay_records, messages) in jobs.items():
        committed = inputs.consumer_offsets(spark, tables_dir, commits_dir)
        records = offsets.select_from_offsets(read(spark, tables_dir), committed)
        folder = f"{run}/{job}"
        feed = ReplayFeed(spark, records, folder, CHUNKS)
        replay_records(spark, feed, folder, _deliver_and_commit(feed, folder, job, messages, commits))
        delivered = delivered.unionByName(files.read_batches(spark, f"{folder}/topics", MESSAGE_SCHEMA))
    return delivered


def stream_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that the two streaming jobs reject, with the reason, kept while the streams go on.

    The click stream is stopped halfway and restarted, and each record is there once.
    """
    run = new_run_dir(spark, "dead-letters")
    products_of_replay(spark, tables_dir, f"{run}/clicks", segments=[CHUNKS // 2])
    alerts_of_replay(spark, tables_dir, f"{run}/triggers", segments=[CHUNKS // 2])
    kept = [files.read_batches(spark, f"{run}/{job}/quarantine", pipelines.REJECT_SCHEMA) for job in ("clicks", "triggers")]
    return kept[0].unionByName(kept[1])


def click_job_on_kafka(spark: SparkSession, bootstrap: str, checkpoint: str,
                       starting_offsets: str = "earliest", live: bool = False):
    """Start the click job from the click topic to per-row product topics.

    ``live`` runs the dedup TTL on the processing-time clock, as a live
    deployment does; otherwise the record time drives it, as in a replay.
    Returns the running query.
    """
    from streamrelay.sinks import kafka as kafka_sink
    from streamrelay.sources.kafka import read_topic
    from streamrelay.session import apply_streaming_conf

    apply_streaming_conf(spark, "unsaferow")
    records = read_topic(spark, bootstrap, config.CLICK_TOPIC, starting_offsets)
    products = pipelines.products(pipelines.click_outcomes(records, time_mode="ProcessingTime" if live else "EventTime"))
    return kafka_sink.write_routed(encode.encode_products(products, keep=("topic",)), bootstrap, checkpoint)


def alert_job_on_kafka(spark: SparkSession, bootstrap: str, checkpoint: str,
                       starting_offsets: str = "earliest", live: bool = False):
    """Start the alert job from the trigger topic to the alert topic; returns the query."""
    from streamrelay.sinks import kafka as kafka_sink
    from streamrelay.sources.kafka import read_topic
    from streamrelay.session import apply_streaming_conf

    apply_streaming_conf(spark, "avro")
    records = read_topic(spark, bootstrap, config.TRIGGER_TOPIC, starting_offsets)
    alerts = pipelines.alerts(pipelines.trigger_outcomes(records, time_mode="ProcessingTime" if live else "EventTime"))
    encoded = encode.encode_alerts(alerts, keep=())
    return kafka_sink.write_fixed(encoded, bootstrap, config.ALERT_TOPIC, checkpoint)
