"""Run a streaming job over a replayed table to the end, with stops and restarts.

A run stages the replay chunks one by one and lets the query process each before
the next. Every micro-batch is handed to a function that can repeat its writes,
so a stop and restart from the same checkpoint neither loses nor repeats output.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamrelay.session import apply_streaming_conf
from streamrelay.streaming.replay import ReplayFeed

PARTITIONS_KEY = "spark.sql.shuffle.partitions"

#: Takes the rows of a micro-batch and its number.
Deliver = Callable[[DataFrame, int], None]


def start_query(stream: DataFrame, deliver: Deliver, checkpoint: str, interval: str = "0 seconds") -> StreamingQuery:
    """Start a stream that hands every micro-batch to ``deliver``.

    The rows are kept while ``deliver`` runs, so it may use them for several
    destinations without running the stateful step again.
    """
    def keep_and_deliver(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            deliver(kept, batch_id)
        finally:
            kept.unpersist()

    return (
        stream.writeStream.foreachBatch(keep_and_deliver).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(processingTime=interval).start()
    )


def _drain(query: StreamingQuery) -> None:
    query.processAllAvailable()
    if query.exception() is not None:
        raise query.exception()


def _source_offset(progress) -> int:
    """The file source's log offset a progress report ends at (-1 when none)."""
    if not progress or not progress.get("sources"):
        return -1
    found = re.search(r"logOffset\D*(\d+)", str(progress["sources"][0].get("endOffset")))
    return int(found.group(1)) if found else -1


def _drain_clocked(query: StreamingQuery, before: int) -> int:
    """Wait until a micro-batch has committed source files beyond offset ``before``.

    A query with wall-clock timers runs micro-batches without new data to
    fire them, so it is never idle; instead the file source's log offset
    shows that the newly staged files were taken.
    """
    while True:
        if query.exception() is not None:
            raise query.exception()
        done = max([_source_offset(p) for p in query.recentProgress] + [-1])
        if done > before:
            return done
        if not query.isActive:
            raise RuntimeError("the stream was stopped before it took its input")
        time.sleep(0.2)


def replay(spark: SparkSession, feed: ReplayFeed, build: Callable[[DataFrame, int], DataFrame],
           deliver: Deliver, checkpoint: str, segments: Sequence[int] = (), tail: dt.timedelta | None = None,
           state_encoding: str = "unsaferow", wall_clock: bool = False,
           settle_s: float = 0.0) -> None:
    """Replay every chunk of ``feed`` through the query ``build`` makes, then stop.

    ``build(stream, segment)`` returns the streaming result, whose micro-batches
    ``deliver`` takes; ``segments``
    lists chunk counts after which the query is stopped and started again
    from the same checkpoint (the segment number lets a restart change the
    query, e.g. its state schema). ``tail`` stages two tick records that far
    past the last record, so that event-time timers all run out.
    ``state_encoding`` is the state store row format for the whole run;
    ``wall_clock`` marks a query whose timers follow processing time; it runs
    on for ``settle_s`` seconds after the last input, so that they can fire.
    """
    apply_streaming_conf(spark, state_encoding)
    # On the record clock, timers that fall due are fired by the next batch
    # with data (the closing ticks give the last ones a batch), so batches
    # without data only add overhead. Wall-clock timers need them.
    no_data_key = "spark.sql.streaming.noDataMicroBatches.enabled"
    no_data_before = spark.conf.get(no_data_key, "true")
    spark.conf.set(no_data_key, "true" if wall_clock else "false")
    # Each partition of the state costs a Python worker and a state store commit in every
    # micro-batch, however few records it has. The query's first run settles their number.
    partitions_before = spark.conf.get(PARTITIONS_KEY)
    spark.conf.set(PARTITIONS_KEY, str(min(int(partitions_before), 2 * spark.sparkContext.defaultParallelism)))
    stops = sorted(set(segments))
    segment = 0
    interval = "1 second" if wall_clock else "0 seconds"
    offset = -1

    def start(seg: int) -> StreamingQuery:
        return start_query(build(feed.stream(), seg), deliver, checkpoint, interval)

    def drain(q: StreamingQuery) -> None:
        nonlocal offset
        if wall_clock:
            offset = _drain_clocked(q, offset)
        else:
            _drain(q)

    query = None
    try:
        query = start(segment)
        while feed.stage_next():
            drain(query)
            if stops and feed.staged == stops[0]:
                stops.pop(0)
                query.stop()
                segment += 1
                query = start(segment)
        if tail is not None:
            feed.finish(tail, 0)
            drain(query)
            feed.finish(tail, 1)
            drain(query)
        time.sleep(settle_s)
    finally:
        if query is not None:
            query.stop()
        spark.conf.set(no_data_key, no_data_before)
        spark.conf.set(PARTITIONS_KEY, partitions_before)
