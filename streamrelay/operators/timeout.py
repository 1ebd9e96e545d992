"""Timeout alerts: a START raises an alert unless its key moves on in time.

State machine per key ``(userId, triggerName)``, rows in order of
``(arrival, partition, offset)``:

* idle + START -> pending, due at arrival + wait;
* pending + START -> pending with the new payload and due time (the old START
  is *replaced*);
* pending + STOP -> idle (the START is *cancelled*);
* idle + STOP -> idle, and it is not remembered for a later START;
* pending + due time reached -> one alert carrying the START's payload.

A row arriving exactly at the due time comes too late: the timer fires first.

Batch form: the machine only ever looks one valid row ahead, so a START's
fate is decided by the next row of its key: it fires when that row is absent
or arrives at or after the due time (and the due time has passed ``as_of``,
when a cut-off is given). The next row is found with ``lead`` over bounded
time slices of the key (see :func:`_starts_with_next`): one shuffle, no
Python, and no task holds more than one slice of one key.
Saved pending alerts are decided by the first row of their key, due at their
saved timer instead of arrival + wait.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamrelay import config
from streamrelay.functions.timecols import epoch_us, us_to_ts

KEYS = ("userId", "triggerName")

# Narrowest time slice a key's rows are ordered in (one task per key and slice).
SLICE_US = 3_600 * 1_000_000


def _slice_width(wait_us: int, slice_us: int | None) -> int:
    """Slices are at least four waits wide, so copies into the previous slice stay few."""
    return max(int(slice_us or SLICE_US), 4 * wait_us)


def _starts_with_next(rows: DataFrame, keys: list[str], wait_us: int, slice_us: int) -> DataFrame:
    """Each START with the arrival and status of the next distinct row of its key, when that
    row arrives within one wait; otherwise the next row is left null.

    A key may hold a large share of all rows, so its rows are not put in one
    window: they are ordered within (key, time slice), which bounds a task
    by the rows of one key in one slice. Only a row less than one wait after
    a START can decide it, and slices are at least one wait wide, so such a
    row lies in the START's slice or early in the next one: every row within
    one wait of its slice's start is also copied into the previous slice.
    ``rows`` holds one row per record (see :func:`timeout_marked`).
    """
    into = F.pmod(F.col("_t"), F.lit(slice_us))
    slice_ = ((F.col("_t") - into) / F.lit(slice_us)).cast("bigint")
    early = into < F.lit(wait_us)
    placed = rows.select(
        "*",
        F.explode(
            F.when(early, F.array(F.struct(slice_.alias("s"), F.lit(False).alias("look")),
                                  F.struct((slice_ - 1).alias("s"), F.lit(True).alias("look"))))
            .otherwise(F.array(F.struct(slice_.alias("s"), F.lit(False).alias("look"))))
        ).alias("_place"),
    ).select("*", F.col("_place.s").alias("_slice"), F.col("_place.look").alias("_look")).drop("_place")
    w = Window.partitionBy(*keys, "_slice").orderBy("_t", "partition", "offset")
    with_next = placed.select(
        "*",
        F.lead("_t").over(w).alias("_next_t"),
        F.lead("status").over(w).alias("next_status"),
    )
    return with_next.where(~F.col("_look") & (F.col("status") == F.lit("START"))).drop("_slice", "_look")


def _seeds_with_next(rows: DataFrame, seeds: DataFrame, keys: list[str]) -> DataFrame:
    """Saved pending alerts with the first valid row of their key (if any)."""
    first = rows.groupBy(*keys).agg(F.min(F.struct("_t", "partition", "offset", "status")).alias("_f"))
    return seeds.join(first, keys, "left").select(
        *keys,
        F.lit(None).cast("bigint").alias("_t"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit("START").alias("status"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
        epoch_us(F.col("due_at")).alias("_due"),
        F.col("_f._t").alias("_next_t"),
        F.col("_f.status").alias("next_status"),
    )


def timeout_marked(valid: DataFrame, wait_ms: int = config.ALERT_WAIT_MS, as_of=None,
                   seeds: DataFrame | None = None, keys: Sequence[str] = KEYS,
                   slice_us: int | None = None) -> DataFrame:
    """Every START with its fate: ``outcome`` is fired, cancelled, replaced or pending.

    ``valid`` holds valid triggers (``keys``, ``arrival_ts``, ``partition``,
    ``offset``, ``status``, ``timestamp``). Rows after ``as_of`` are ignored and
    only alerts due by ``as_of`` fire; with ``as_of`` None every timer runs out.
    ``seeds`` holds saved pending alerts (``keys``, ``timestamp``, ``due_at``).
    Output: ``keys``, ``partition``, ``offset``, ``start_at``, ``timestamp``,
    ``due_at``, ``next_at``, ``next_status``, ``outcome``; STOP rows are dropped.
    ``next_at`` and ``next_status`` name the key's next row when it arrives
    within the wait (the only case in which it matters).
    """
    keys = list(keys)
    wait_us = int(wait_ms) * 1000
    rows = valid
    if as_of is not None:
        rows = rows.where(F.col("arrival_ts") <= F.lit(as_of).cast("timestamp"))
    t = epoch_us(F.col("arrival_ts"))
    base = rows.select(
        *keys,
        t.alias("_t"),
        "partition",
        "offset",
        "status",
        "timestamp",
        (t + F.lit(wait_us)).alias("_due"),
    )
    # Copies of a record are identical rows; they collapse map-side here, so
    # even a record landed very many times reaches one task once per map task.
    base = base.distinct()
    if seeds is not None:
        # Rows feed both the windows and the seeds' first-row aggregate: the
        # narrow rows are written once to the shared checkpoint folder.
        base = base.checkpoint()
    nxt = _starts_with_next(base, keys, wait_us, _slice_width(wait_us, slice_us))
    if seeds is not None:
        nxt = nxt.unionByName(_seeds_with_next(base, seeds, keys))
    in_time = F.col("_next_t").isNotNull() & (F.col("_next_t") < F.col("_due"))
    if as_of is None:
        due_passed = F.lit(True)
    else:
        due_passed = F.col("_due") <= epoch_us(F.lit(as_of).cast("timestamp"))
    outcome = (
        F.when(in_time & (F.col("next_status") == F.lit("STOP")), F.lit("cancelled"))
        .when(in_time, F.lit("replaced"))
        .when(due_passed, F.lit("fired"))
        .otherwise(F.lit("pending"))
    )
    return nxt.select(
        *keys,
        "partition",
        "offset",
        us_to_ts(F.col("_t")).alias("start_at"),
        "timestamp",
        us_to_ts(F.col("_due")).alias("due_at"),
        us_to_ts(F.col("_next_t")).alias("next_at"),
        "next_status",
        outcome.alias("outcome"),
    )


def timeout_alerts(valid: DataFrame, wait_ms: int = config.ALERT_WAIT_MS, as_of=None,
                   seeds: DataFrame | None = None, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per alert: ``keys``, ``timestamp`` of the firing START, ``due_at``."""
    marked = timeout_marked(valid, wait_ms, as_of, seeds, keys)
    return marked.where(F.col("outcome") == F.lit("fired")).select(*keys, "timestamp", "due_at")
