"""Streaming forms of the two jobs, from a stream of landed records to outputs.

The same decode, filters and projections as the batch jobs are applied to a
streaming DataFrame. Each job reads and decodes a record once. One
``transformWithState`` step then lets it count once and applies the job's rule,
with the arrival time (``record_ts``) as event time or the wall clock. Its output
holds the results, whose ``reason`` is null, and the records that the job rejects.
The watermark is set on the raw records, so records that decode to nothing still
move time forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from streamrelay import config
from streamrelay.functions.timecols import epoch_us, us_to_ts
from streamrelay.functions.topics import is_valid_topic
from streamrelay.operators.filters import valid_trigger
from streamrelay.sources import decode
from streamrelay.sources.records import columns
from streamrelay.streaming.packs import PackedProcessor, arrow_schema, packing, unpacking
from streamrelay.streaming.processors import GROUPS, SLICE_BITS, TimeoutAlertProcessor, TtlDedupProcessor

PRODUCT_SCHEMA = columns(
    partition="integer", offset="long", topic="string", userId="string", productName="string", object="string",
    platform="string", timestamp="long")
ALERT_SCHEMA = columns(userId="string", triggerName="string", timestamp="long", due_at="timestamp")
REJECT_SCHEMA = columns(topic="string", partition="integer", offset="long", reason="string", raw="binary")

CLICK_OUTCOME = columns(
    topic="string", partition="integer", offset="long", t_us="long", userId="string", timestamp="long",
    object="string", platform="string", productName="string", productTopic="string", reason="string", raw="binary")
TRIGGER_OUTCOME = columns(
    topic="string", partition="integer", offset="long", userId="string", triggerName="string", timestamp="long",
    due_us="long", reason="string", raw="binary")

GROUP = columns(by_key="boolean", number="long")
PACK = columns(pack="binary")

# Lateness allowed for records of one instant split across micro-batches.
WATERMARK_DELAY = "1 second"


def with_clock(records: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare the record time as event time, with a small allowance for ties."""
    return records.withWatermark("record_ts", delay)


def _clocked(records: DataFrame, time_mode: str) -> DataFrame:
    return records if time_mode == "ProcessingTime" else with_clock(records)


def _clock(time_mode: str) -> str:
    return "arrival" if time_mode == "EventTime" else "processing"


def _slice_of_offsets() -> Column:
    """A number for each slice of each partition."""
    return F.shiftleft(F.col("partition").cast("bigint"), 44) + F.shiftright("offset", SLICE_BITS)


def _group_of(*keys: str) -> Column:
    """The number of the group that a key of a job belongs to."""
    return F.pmod(F.xxhash64(*keys), F.lit(GROUPS).cast("bigint"))


def _restored(initial: DataFrame, *keys: str):
    """Restored state with one row per group, whose columns hold an array each."""
    entries = initial.groupBy(F.lit(True).alias("by_key"), _group_of(*keys).alias("number")).agg(
        F.collect_list(F.struct(*initial.columns)).alias("_all"))
    return entries.select("by_key", "number", *[F.col("_all")[c].alias(c) for c in initial.columns]).groupBy("by_key", "number")


def _decoded_once(rows: DataFrame, *names: str) -> DataFrame:
    """The columns ``names`` of decoded ``rows``, each worked out once per record.

    The decode is a tree of regular expressions and member checks. Without the one-row
    ``explode``, each filter and column that uses a part of it would run that part again.
    """
    return rows.select(F.explode(F.array(F.struct(*names))).alias("_row")).select("_row.*")


def _is_rejected() -> Column:
    """Records that cannot be decoded; the skipped literal ``null`` and the ticks of a replay are none."""
    return F.col("reject").isNotNull() & (F.col("reject") != F.lit(decode.SKIPPED)) & (F.col("offset") >= 0)


def _stateful(rows: DataFrame, processor: StatefulProcessor, reads: list[str], outcome: StructType,
              time_mode: str, initial) -> DataFrame:
    """The ``outcome`` rows that ``processor`` makes of ``rows``, of which it reads the columns ``reads``.

    Records go through the stateful step in packs: a task makes one or a few of each group's records.
    """
    group = GROUP.fieldNames()
    record = arrow_schema(StructType([field for field in rows.schema if field.name not in group]))
    result = arrow_schema(outcome)
    packed = rows.mapInArrow(packing(group, record), StructType(GROUP.fields + PACK.fields))
    packs = packed.groupBy(*group).transformWithState(
        PackedProcessor(processor, reads, record, result), PACK, "Append", time_mode, initial)
    return packs.mapInArrow(unpacking(result), outcome)


def click_outcomes(records: DataFrame, ttl_ms: int = config.DEDUP_TTL_MS, time_mode: str = "EventTime",
                   initial: DataFrame | None = None) -> DataFrame:
    """What the click job makes of a stream of click records: routed clicks and rejected records.

    APP clicks with a user are in the group of their dedup key, all others in a slice
    of offsets. ``initial`` holds restored dedup state (``userId, timestamp,
    emitted_at``), loaded before the first micro-batch.
    """
    rows = _decoded_once(
        decode.decode_clicks_with_reason(_clocked(records, time_mode)), "topic", "partition", "offset", "arrival_ts", "value",
        "reject", "userId", "object", "platform", "productName", "productTopic", "timestamp")
    decodes = F.col("reject").isNull()
    is_app = decodes & (F.col("platform") == F.lit("APP"))
    routed = decodes & F.coalesce(F.col("platform").isin(*config.ROUTED_PLATFORMS), F.lit(False))
    reason = (
        F.when(~decodes, F.col("reject"))
        .when(is_app & F.col("userId").isNull(), F.lit("null_user"))
        .when(~is_valid_topic(F.col("productTopic")), F.lit("bad_topic"))
    )
    keyed = F.coalesce(is_app & F.col("userId").isNotNull(), F.lit(False))
    rows = rows.where(routed | _is_rejected()).withColumn("reason", reason).select(
        *(c for c in CLICK_OUTCOME.fieldNames() if c not in ("t_us", "raw")),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("raw"),
        epoch_us(F.col("arrival_ts")).alias("t_us"),
        keyed.alias("by_key"),
        F.when(keyed, _group_of("userId", "timestamp")).otherwise(_slice_of_offsets()).alias("number"),
    )
    if initial is not None:
        initial = _restored(initial.select("userId", "timestamp", epoch_us(F.col("emitted_at")).alias("at_us")), "userId", "timestamp")
    processor = TtlDedupProcessor(ttl_ms, ["place"], _clock(time_mode))
    return _stateful(rows, processor, ["partition", "offset", "t_us", "userId", "timestamp"], CLICK_OUTCOME, time_mode, initial)


def products(outcomes: DataFrame) -> DataFrame:
    """Product rows with their topic among the outcomes of clicks."""
    return outcomes.where(F.col("reason").isNull()).withColumn("topic", F.col("productTopic")).select(
        *PRODUCT_SCHEMA.fieldNames())


def emitted_app_clicks(outcomes: DataFrame) -> DataFrame:
    """APP clicks that the dedup let through, whatever their destination."""
    passed = F.coalesce(F.col("reason") == F.lit("bad_topic"), F.lit(True))
    return outcomes.where((F.col("platform") == F.lit("APP")) & passed).select(
        "partition", "offset", "userId", "timestamp", us_to_ts(F.col("t_us")).alias("arrival_ts"))


def rejects(outcomes: DataFrame) -> DataFrame:
    """Rejected records among the outcomes of either job: ``topic, partition, offset, reason, raw``."""
    return outcomes.where(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames())


def trigger_outcomes(records: DataFrame, wait_ms: int = config.ALERT_WAIT_MS, state_version: int = 1,
                     time_mode: str = "EventTime", initial: DataFrame | None = None) -> DataFrame:
    """What the alert job makes of a stream of trigger records: alerts and rejected records.

    An alert carries the partition and offset of the START that fired.
    ``initial`` holds restored pending alerts (``userId, triggerName, timestamp,
    due_us``), loaded into the state before the first micro-batch.
    """
    rows = _decoded_once(
        decode.decode_triggers_with_reason(_clocked(records, time_mode)), "topic", "partition", "offset", "arrival_ts", "value",
        "reject", "userId", "triggerName", "status", "timestamp")
    rejected = _is_rejected()
    valid = F.col("reject").isNull()
    rows = rows.where(rejected | (valid & valid_trigger())).select(
        "topic", "partition", "offset", "status", "timestamp",
        F.when(rejected, F.col("reject")).alias("reason"), F.when(rejected, F.col("value")).alias("raw"),
        epoch_us(F.col("arrival_ts")).alias("t_us"),
        F.lit(None).cast("bigint").alias("due_us"),
        "userId", "triggerName", valid.alias("by_key"),
        F.when(valid, _group_of("userId", "triggerName")).otherwise(_slice_of_offsets()).alias("number"),
    )
    processor = TimeoutAlertProcessor(wait_ms, ["place"], state_version, _clock(time_mode))
    initial = _restored(initial, "userId", "triggerName") if initial is not None else None
    reads = ["partition", "offset", "t_us", "userId", "triggerName", "timestamp", "status"]
    return _stateful(rows, processor, reads, TRIGGER_OUTCOME, time_mode, initial)


def alerts(outcomes: DataFrame) -> DataFrame:
    """Alert rows among the outcomes of triggers."""
    return outcomes.where(F.col("reason").isNull()).withColumn("due_at", us_to_ts(F.col("due_us"))).select(
        *ALERT_SCHEMA.fieldNames())
