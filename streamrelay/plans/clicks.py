"""The click job: route WEB and APP clicks to the product topic each names.

Plan: decode -> normalise platform -> keep WEB and APP -> split into the two
branches -> TTL dedup on the APP branch keyed by ``(userId, timestamp)`` ->
union with the WEB branch -> check the destination -> product payload plus
``topic``. The WEB branch never shuffles on a key; copies of a record are
dropped with a narrow shuffle on the record id (WEB) or inside the dedup
group (APP), so each row crosses the network once.

Rows that cannot be routed are rejected with a reason instead of failing the
job: undecodable records (see :mod:`streamrelay.sources.decode`), APP clicks
without a user (``null_user``), and destinations that are not legal topic
names (``bad_topic``). A rejected APP row still counts as emitted for dedup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay import config
from streamrelay.functions.topics import is_valid_topic
from streamrelay.operators.dedup import (
    HOT_KEY_ROWS,
    dedup_state_at,
    hot_keys_of,
    ttl_dedup,
    ttl_dedup_marked,
)
from streamrelay.operators.filters import filter_clicks
from streamrelay.operators.split import branch, platform_routes, split_by_predicates
from streamrelay.session import written
from streamrelay.sources import decode

DEDUP_KEYS = ["userId", "timestamp"]
CLICK_FIELDS = [
    "partition", "offset", "arrival_ts", "userId", "object", "platform",
    "productName", "productTopic", "timestamp",
]
PRODUCT_COLUMNS = [
    "partition", "offset", "topic", "userId", "productName", "object", "platform", "timestamp",
]


def routed_branches(clicks: DataFrame) -> DataFrame:
    """Decoded clicks (copies allowed) of WEB and APP, tagged with ``route``."""
    kept = filter_clicks(clicks.select("topic", *CLICK_FIELDS))
    return split_by_predicates(kept, platform_routes(), "UNKNOWN")


def app_candidates(tagged: DataFrame) -> DataFrame:
    """APP clicks with a user: the input of the dedup."""
    return branch(tagged, "APP").drop("route").where(F.col("userId").isNotNull())


def app_marked(tagged: DataFrame, ttl_ms: int = config.DEDUP_TTL_MS,
               seeds: DataFrame | None = None, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every APP click with a user, marked ``emitted`` or not, with ``emitted_at``.

    Here and below, dedup keys with more than ``hot_rows`` rows are spread over
    tasks by the dedup. They are counted in the decoded rows, which are written first,
    so that no record is decoded twice.
    """
    carry = ["topic", "object", "platform", "productName", "productTopic"]
    rows = written(app_candidates(tagged), "app-clicks")
    return ttl_dedup_marked(rows, DEDUP_KEYS, ttl_ms, carry, seeds, hot_keys_of(rows, DEDUP_KEYS, hot_rows))


def app_state_at(tagged: DataFrame, as_of: str, seeds: DataFrame | None = None, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Dedup keys that still suppress repeats at ``as_of``, and when each was last emitted."""
    rows = written(app_candidates(tagged).select(*DEDUP_KEYS, "arrival_ts", "partition", "offset"), "app-clicks")
    return dedup_state_at(rows, DEDUP_KEYS, as_of, seeds=seeds, hot_keys=hot_keys_of(rows, DEDUP_KEYS, hot_rows))


def kept_clicks(clicks: DataFrame, ttl_ms: int = config.DEDUP_TTL_MS,
                seeds: DataFrame | None = None, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """WEB clicks plus emitted APP clicks, before the destination check.

    Both branches go through one grouping, so the source is scanned and
    decoded once and every row is shuffled once: an APP row is grouped by its
    dedup key ``(userId, timestamp)``, a WEB row by its own record id, which
    only collapses copies of that record. Columns: ``CLICK_FIELDS``, ``topic``
    and ``branch``.
    """
    tagged = routed_branches(clicks).where(
        (F.col("route") == F.lit("WEB")) | F.col("userId").isNotNull()
    )
    is_app = F.col("route") == F.lit("APP")
    grouped = tagged.select(
        "*",
        F.when(is_app, F.col("userId")).alias("_k_user"),
        F.when(is_app, F.col("timestamp")).alias("_k_ts"),
        F.when(~is_app, F.col("topic")).alias("_k_topic"),
        F.when(~is_app, F.col("partition")).alias("_k_partition"),
        F.when(~is_app, F.col("offset")).alias("_k_offset"),
    )
    key_cols = ["route", "_k_user", "_k_ts", "_k_topic", "_k_partition", "_k_offset"]
    carry = ["topic", "userId", "timestamp", "object", "platform", "productName", "productTopic"]
    seed_rows = None
    if seeds is not None:
        seed_rows = seeds.select(
            F.lit("APP").alias("route"),
            F.col("userId").alias("_k_user"),
            F.col("timestamp").alias("_k_ts"),
            F.lit(None).cast("string").alias("_k_topic"),
            F.lit(None).cast("int").alias("_k_partition"),
            F.lit(None).cast("bigint").alias("_k_offset"),
            "emitted_at",
        )
    grouped = written(grouped, "routed-clicks")
    hot_groups = hot_keys_of(grouped.where(F.col("route") == F.lit("APP")), key_cols, hot_rows)
    kept = ttl_dedup(grouped, key_cols, ttl_ms, carry, seed_rows, hot_groups)
    return kept.select("topic", *CLICK_FIELDS, F.col("route").alias("branch"))


def products(kept: DataFrame) -> DataFrame:
    """Kept clicks with a legal destination, as product rows with their ``topic``."""
    return kept.where(is_valid_topic(F.col("productTopic"))).select(
        "partition", "offset", F.col("productTopic").alias("topic"), "userId",
        "productName", "object", "platform", "timestamp",
    )


def click_to_product(clicks: DataFrame, ttl_ms: int = config.DEDUP_TTL_MS,
                     seeds: DataFrame | None = None, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The click job on decoded clicks: one product row per routed click."""
    return products(kept_clicks(clicks, ttl_ms, seeds, hot_rows))


def seeds_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Dedup state saved as ``(user_id, click_ts, emitted_at)`` rows, as dedup seeds."""
    return snapshot.select(
        F.col("user_id").alias("userId"),
        F.col("click_ts").alias("timestamp"),
        "emitted_at",
    )


def mark_records(with_reason: DataFrame, ttl_ms: int = config.DEDUP_TTL_MS,
                 seeds: DataFrame | None = None, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every distinct click record with its ``outcome`` in one scan and one keyed shuffle.

    ``with_reason`` is the output of the decode (copies allowed). Outcomes:
    undecodable, platform, null_user, duplicate, bad_topic, routed. APP clicks
    with a user are grouped by their dedup key; every other record by its own
    id, which only collapses its copies. ``raw`` keeps the record value of the
    rows that are quarantined (undecodable, null_user, bad_topic).
    """
    deduped = (
        F.col("reject").isNull() & (F.col("platform") == F.lit("APP")) & F.col("userId").isNotNull()
    )
    routed = F.col("reject").isNull() & F.coalesce(F.col("platform").isin(*config.ROUTED_PLATFORMS), F.lit(False))
    may_reject = F.col("reject").isNotNull() | (routed & (F.col("userId").isNull() | ~is_valid_topic(F.col("productTopic"))))
    keyed = with_reason.select(
        "topic", *CLICK_FIELDS, "reject",
        F.when(may_reject, F.col("value")).alias("raw"),
        F.when(deduped, F.lit("APP")).otherwise(F.lit("RECORD")).alias("_group"),
        F.when(deduped, F.col("userId")).alias("_k_user"),
        F.when(deduped, F.col("timestamp")).alias("_k_ts"),
        F.when(~deduped, F.col("topic")).alias("_k_topic"),
        F.when(~deduped, F.col("partition")).alias("_k_partition"),
        F.when(~deduped, F.col("offset")).alias("_k_offset"),
    )
    key_cols = ["_group", "_k_user", "_k_ts", "_k_topic", "_k_partition", "_k_offset"]
    keyed = written(keyed, "click-records")
    hot_groups = hot_keys_of(keyed.where(F.col("_group") == F.lit("APP")), key_cols, hot_rows)
    seed_rows = None
    if seeds is not None:
        seed_rows = seeds.select(
            F.lit("APP").alias("_group"), F.col("userId").alias("_k_user"), F.col("timestamp").alias("_k_ts"),
            F.lit(None).cast("string").alias("_k_topic"), F.lit(None).cast("int").alias("_k_partition"),
            F.lit(None).cast("bigint").alias("_k_offset"), "emitted_at",
        )
    carry = ["topic", "userId", "timestamp", "object", "platform", "productName", "productTopic", "reject", "raw"]
    marked = ttl_dedup_marked(keyed, key_cols, ttl_ms, carry, seed_rows, hot_groups)
    outcome = (
        F.when(F.col("reject").isNotNull(), F.lit("undecodable"))
        .when(~F.coalesce(F.col("platform").isin(*config.ROUTED_PLATFORMS), F.lit(False)), F.lit("platform"))
        .when((F.col("platform") == F.lit("APP")) & F.col("userId").isNull(), F.lit("null_user"))
        .when(~F.col("emitted"), F.lit("duplicate"))
        .when(~is_valid_topic(F.col("productTopic")), F.lit("bad_topic"))
        .otherwise(F.lit("routed"))
    )
    return marked.select("topic", *CLICK_FIELDS, "reject", "raw", "emitted", outcome.alias("outcome"))


def routed_products(marked: DataFrame) -> DataFrame:
    """Product rows of the records marked routed."""
    return marked.where(F.col("outcome") == F.lit("routed")).select(
        "partition", "offset", F.col("productTopic").alias("topic"), "userId",
        "productName", "object", "platform", "timestamp",
    )


def quarantined(marked: DataFrame) -> DataFrame:
    """Records the job does not route for a reason worth keeping: ``topic, partition, offset, reason, raw``.

    Undecodable records (except the skipped ``null`` literal), APP clicks
    without a user and destinations that are not legal topic names.
    """
    reason = (
        F.when(F.col("outcome") == F.lit("undecodable"), F.col("reject"))
        .when(F.col("outcome").isin("null_user", "bad_topic"), F.col("outcome"))
    )
    return marked.select("topic", "partition", "offset", reason.alias("reason"), "raw").where(
        F.col("reason").isNotNull() & (F.col("reason") != F.lit(decode.SKIPPED))
    )
