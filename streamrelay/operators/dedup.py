"""TTL deduplication: drop repeats of a key until the TTL after its last emission.

A row is emitted when its key has no emitted row yet, or when the key's last
emitted row arrived at least ``ttl`` earlier. Dropped rows never extend the
TTL, so with a TTL of 10 and arrivals 3, 9, 11, 14, 23, 24 the rows at 3, 14
and 24 are emitted. Neither ``dropDuplicates`` (never expires) nor a gap or
session window (dropped rows extend it) has this rule; each emission depends
on the one before.

Batch form: each key's rows are gathered once (one shuffle on the key), sorted
by ``(arrival, partition, offset)`` and folded with the built-in ``aggregate``
higher-order function. The fold keeps only the positions of emitted rows,
whose count is bounded by ``span / ttl + 1`` whatever the key's size, so the
fold does constant work per row. Copies of one record (identical rows) are
collapsed by ``collect_set`` on the map side, so even a record landed very
many times costs one element per map task.

A key too large for one task (one user's clicks without a payload
timestamp, say) is not gathered; see :func:`ttl_dedup_marked`.

A saved state (one row per key with the arrival of its last emission) is
folded in as a forced emission ahead of the key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamrelay import config
from streamrelay.functions.timecols import epoch_us, us_to_ts
from streamrelay.operators.joins import join_small
from streamrelay.operators.spacing import spaced_times
from streamrelay.session import written

# Rows of one key beyond which it is not gathered into one task.
HOT_KEY_ROWS = 200_000


def _fold_emissions(xs: Column, ttl_us: int) -> Column:
    """Positions (0-based) and times of the emitted elements of a sorted array of rows.

    Seed elements (``_kind`` 0) are emissions made before the input; they set
    the clock but are not rows of the output.
    """
    init = F.struct(
        F.lit(None).cast("bigint").alias("last"),
        F.lit(0).alias("i"),
        F.array().cast("array<struct<pos:int,t:bigint>>").alias("emit"),
    )

    def step(acc, x):
        fires = (x["_kind"] == 0) | acc["last"].isNull() | (x["_t"] >= acc["last"] + F.lit(ttl_us))
        return F.when(
            fires,
            F.struct(x["_t"].alias("last"), (acc["i"] + 1).alias("i"),
                     F.array_append(acc["emit"], F.struct(acc["i"].alias("pos"), x["_t"].alias("t"))).alias("emit")),
        ).otherwise(
            F.struct(acc["last"].alias("last"), (acc["i"] + 1).alias("i"), acc["emit"].alias("emit"))
        )

    return F.aggregate(xs, init, step)["emit"]


def ttl_dedup_marked(rows: DataFrame, keys: Sequence[str], ttl_ms: int = config.DEDUP_TTL_MS,
                     carry: Sequence[str] = (), seeds: DataFrame | None = None,
                     hot_keys: DataFrame | None = None) -> DataFrame:
    """Every row of ``rows`` with ``emitted`` and ``emitted_at`` (last emission before it).

    ``rows`` needs the ``keys``, ``arrival_ts``, ``partition`` and ``offset``
    columns; ``carry`` names further columns to keep. ``seeds`` holds the keys
    and ``emitted_at`` of a saved state. A null key value is a key of its own.
    ``emitted_at`` is the row's own arrival when it is emitted.

    ``hot_keys`` lists keys too large to gather in one task (see
    :func:`hot_keys_of`); their emissions are found by the doubling jumps of
    :func:`_jump_marked`, those of all other keys by the fold. Both give the same rows.
    """
    if hot_keys is None:
        return _fold_marked(rows, keys, ttl_ms, carry, seeds)
    keys = list(keys)
    # The checkpoint fixes the number that names each hot key from here on.
    tagged_keys = _nonnull_keys(hot_keys.select(*keys).distinct(), keys).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    if tagged_keys.isEmpty():
        return _fold_marked(rows, keys, ttl_ms, carry, seeds)
    tagged_rows = _nonnull_keys(rows, keys)
    kid = ["_k_" + k for k in keys] + ["_k_null"]
    hot = join_small(tagged_rows, tagged_keys.select(*kid, "_id"), kid).drop(*kid)
    cold = join_small(tagged_rows, tagged_keys.select(*kid), kid, "left_anti").drop(*kid)
    hot_seeds = cold_seeds = None
    if seeds is not None:
        tagged_seeds = _nonnull_keys(seeds, keys)
        hot_seeds = join_small(tagged_seeds, tagged_keys.select(*kid, "_id"), kid).drop(*kid)
        cold_seeds = join_small(tagged_seeds, tagged_keys.select(*kid), kid, "left_anti").drop(*kid)
    out = _fold_marked(cold, keys, ttl_ms, carry, cold_seeds)
    jumped = _jump_marked(hot, keys, ttl_ms, carry, hot_seeds)
    return out.unionByName(jumped.select(*out.columns))


def _nonnull_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add key columns that are never null (``_k_*``) plus a mask of which were null.

    Joins on them match a null key value with a null, as grouping does.
    """
    mask = F.concat(*[F.when(F.col(k).isNull(), F.lit("1")).otherwise(F.lit("0")) for k in keys])
    cols = [F.coalesce(F.col(k).cast("string"), F.lit("")).alias("_k_" + k) for k in keys]
    return df.select("*", *cols, mask.alias("_k_null"))


def hot_keys_of(rows: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame | None:
    """Keys with more than ``hot_rows`` rows, or None if there can be none.

    Most keys have few rows, so counting them all would shuffle nearly every
    row. Keys are first counted in groups by their hash, which every task
    reduces to a few rows. Only groups that are large enough to hold such a key are
    then counted key by key.
    """
    total = rows.count()
    if total <= hot_rows:
        return None
    group = F.pmod(F.xxhash64(*keys), F.lit(max(1024, 8 * total // max(hot_rows, 1))))
    large = rows.groupBy(group.alias("_hash")).agg(F.count("*").alias("n")).where(F.col("n") > hot_rows)
    counted = join_small(rows.select(*keys, group.alias("_hash")), large.select("_hash"), ["_hash"], "left_semi")
    return counted.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > hot_rows).select(*keys)


def _jump_marked(rows: DataFrame, keys: list[str], ttl_ms: int, carry: Sequence[str],
                 seeds: DataFrame | None) -> DataFrame:
    """The form for keys too large for one task, named by ``_id``; same output as the fold.

    A key emits at a chain of times, each the first that is free one TTL after
    the one before; :func:`streamrelay.operators.spacing.spaced_times` finds it
    without ordering a key's rows in one task. A seed comes before all rows of
    its key, older ones too: it suppresses every row until one TTL after it.

    Time is then cut into buckets one TTL wide. A key emits at most once per
    bucket, so a row's last emission is that of its bucket or the one before.
    """
    ttl_us = int(ttl_ms) * 1000
    carry = [c for c in carry if c not in keys and c not in ("arrival_ts", "partition", "offset")]
    t = epoch_us(F.col("arrival_ts"))
    bucket = F.floor(F.col("_t") / F.lit(ttl_us)).cast("bigint")
    # Copies of a record are identical rows: one of each is kept.
    narrow = rows.select("_id", *keys, t.alias("_t"), "partition", "offset", *carry).distinct().withColumn("_b", bucket)
    if seeds is None:
        narrow = narrow.withColumn("_seed", F.lit(None).cast("bigint"))
    else:
        saved = seeds.groupBy("_id").agg(F.max(epoch_us(F.col("emitted_at"))).alias("_seed"))
        narrow = join_small(narrow, saved, ["_id"], "left")
    narrow = written(narrow, "hot-keys")
    free = F.col("_seed").isNull() | (F.col("_t") >= F.col("_seed") + F.lit(ttl_us))
    # Of the rows that arrive at one time, the first record is the one to emit.
    firsts = written(narrow.where(free).groupBy("_id", "_t").agg(F.min(F.struct("partition", "offset")).alias("_first")), "hot-times")
    emissions = spaced_times(firsts.select("_id", "_t"), ttl_us).join(firsts, ["_id", "_t"]).select(
        "_id", bucket.alias("_b"), F.col("_t").alias("_e_t"), "_first")
    earlier = Window.partitionBy("_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    table = narrow.select("_id", "_b").distinct().join(emissions, ["_id", "_b"], "left").withColumn(
        "_prev_t", F.last("_e_t", ignorenulls=True).over(earlier))
    marked = join_small(narrow, written(table, "hot-emissions"), ["_id", "_b"], "left")
    emitted = (F.col("_t") == F.col("_e_t")) & (F.struct("partition", "offset") == F.col("_first"))
    emitted_at = F.when(F.col("_e_t") <= F.col("_t"), F.col("_e_t")).otherwise(F.coalesce("_prev_t", "_seed"))
    return marked.select(
        *keys, "partition", "offset", us_to_ts(F.col("_t")).alias("arrival_ts"), *carry,
        F.coalesce(emitted, F.lit(False)).alias("emitted"),
        us_to_ts(emitted_at).alias("emitted_at"),
    )


def _fold_marked(rows: DataFrame, keys: Sequence[str], ttl_ms: int = config.DEDUP_TTL_MS,
                 carry: Sequence[str] = (), seeds: DataFrame | None = None) -> DataFrame:
    """The fold form of :func:`ttl_dedup_marked`: one group per key."""
    ttl_us = int(ttl_ms) * 1000
    carry = [c for c in carry if c not in keys and c not in ("arrival_ts", "partition", "offset")]
    payload = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None).cast("int")
    elems = rows.select(
        *keys,
        F.struct(
            F.lit(1).alias("_kind"),
            epoch_us(F.col("arrival_ts")).alias("_t"),
            F.col("partition"),
            F.col("offset"),
            payload.alias("_row"),
        ).alias("_x"),
    )
    if seeds is not None:
        seed_elems = seeds.select(
            *keys,
            F.struct(
                F.lit(0).alias("_kind"),
                epoch_us(F.col("emitted_at")).alias("_t"),
                F.lit(None).cast("int").alias("partition"),
                F.lit(None).cast("bigint").alias("offset"),
                F.lit(None).cast(elems.schema["_x"].dataType["_row"].dataType).alias("_row"),
            ).alias("_x"),
        )
        elems = elems.unionByName(seed_elems)
    # A set drops copies of a record map-side, before the shuffle.
    grouped = elems.groupBy(*keys).agg(F.array_sort(F.collect_set("_x")).alias("_xs"))
    folded = grouped.select(*keys, "_xs", _fold_emissions(F.col("_xs"), ttl_us).alias("_emit"))
    # Only the few emissions go with every row, never the key's other rows.
    exploded = folded.select(*keys, "_emit", F.posexplode("_xs").alias("_pos", "_x"))
    last = F.array_max(F.filter("_emit", lambda e: e["pos"] <= F.col("_pos")))
    out = exploded.where(F.col("_x._kind") == 1).select(
        *keys,
        F.col("_x.partition").alias("partition"),
        F.col("_x.offset").alias("offset"),
        us_to_ts(F.col("_x._t")).alias("arrival_ts"),
        *[F.col(f"_x._row.{c}").alias(c) for c in carry],
        (last["pos"] == F.col("_pos")).alias("emitted"),
        us_to_ts(last["t"]).alias("emitted_at"),
    )
    return out


def ttl_dedup(rows: DataFrame, keys: Sequence[str], ttl_ms: int = config.DEDUP_TTL_MS,
              carry: Sequence[str] = (), seeds: DataFrame | None = None,
              hot_keys: DataFrame | None = None) -> DataFrame:
    """The emitted rows of :func:`ttl_dedup_marked`."""
    marked = ttl_dedup_marked(rows, keys, ttl_ms, carry, seeds, hot_keys)
    return marked.where("emitted").drop("emitted", "emitted_at")


def dedup_state_at(rows: DataFrame, keys: Sequence[str], as_of, ttl_ms: int = config.DEDUP_TTL_MS,
                   seeds: DataFrame | None = None, hot_keys: DataFrame | None = None) -> DataFrame:
    """Keys whose last emission at ``as_of`` still suppresses repeats.

    Only rows that arrived at or before ``as_of`` count. One row per live key
    with ``emitted_at``, the arrival of its last emitted row, or that of its
    saved state in ``seeds`` if none was emitted since.
    """
    cut = rows.where(F.col("arrival_ts") <= F.lit(as_of).cast("timestamp"))
    emitted = ttl_dedup_marked(cut, keys, ttl_ms, seeds=seeds, hot_keys=hot_keys).where("emitted").select(*keys, "emitted_at")
    if seeds is not None:
        emitted = emitted.unionByName(seeds.select(*keys, "emitted_at"))
    last = emitted.groupBy(*keys).agg(F.max("emitted_at").alias("emitted_at"))
    horizon = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(ttl_ms)} MILLISECONDS")
    return last.where(F.col("emitted_at") > horizon)
