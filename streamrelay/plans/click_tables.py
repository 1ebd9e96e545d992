"""Click-side jobs over a folder of input tables; each takes ``(spark, tables_dir)``.

Every function reads ``click_records`` (and, where named, ``consumer_offsets``
or ``dedup_snapshot``) from ``tables_dir`` and returns a DataFrame; jobs that
write a destination put it in a fresh folder below ``spark.checkpoint.dir``
and return what the destination holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay import config
from streamrelay.functions.timecols import epoch_us
from streamrelay.functions.topics import is_valid_topic
from streamrelay.operators.dedup import HOT_KEY_ROWS
from streamrelay.operators.filters import filter_clicks
from streamrelay.operators.split import platform_routes, split_by_predicates
from streamrelay.plans import clicks as job
from streamrelay.plans import inputs
from streamrelay.session import new_run_dir, written
from streamrelay.sinks import encode, files
from streamrelay.sources import decode
from streamrelay.sources.offsets import commit_rows, next_offsets, select_from_offsets

DECODED_COLUMNS = [
    "partition", "offset", "arrival_ts", "userId", "object", "platform",
    "productName", "productTopic", "timestamp", "data",
]

# The week a backfill recomputes: arrivals from its start (inclusive) to its end (exclusive).
BACKFILL_START = "2026-03-10T00:00:00Z"
BACKFILL_END = "2026-03-17T00:00:00Z"

# The time at which the live dedup state is shown.
STATE_AS_OF = "2026-03-15T00:00:00Z"


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded clicks of every record, copies included."""
    return decode.decoded(inputs.clicks_with_reason(inputs.click_records(spark, tables_dir)))


def _distinct(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    with_reason = inputs.clicks_with_reason(inputs.click_records(spark, tables_dir))
    return inputs.distinct_decoded(with_reason, columns).select(*columns)


def decode_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clicks, one per record that decodes."""
    return _distinct(spark, tables_dir, DECODED_COLUMNS)


def quarantine_click_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click records that cannot be decoded, with the first reason, written to quarantine."""
    with_reason = inputs.clicks_with_reason(inputs.click_records(spark, tables_dir))
    rejects = (
        decode.rejected(with_reason)
        .select("topic", "partition", "offset", F.col("reject").alias("reason"), F.col("value").alias("raw"))
        .distinct()
    )
    path = new_run_dir(spark, "click-quarantine")
    files.write_quarantine(rejects, path)
    return files.read_quarantine(spark, path)


def normalize_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and normalised platform text of every decodable click."""
    return _distinct(spark, tables_dir, ["partition", "offset", "raw_platform", "platform"])


def filter_clicks_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable clicks whose platform is WEB or APP."""
    cols = ["partition", "offset", "arrival_ts", "userId", "platform", "productTopic", "timestamp"]
    return filter_clicks(_distinct(spark, tables_dir, cols))


def split_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route of every decodable click: WEB, then APP, else UNKNOWN."""
    rows = _distinct(spark, tables_dir, ["partition", "offset", "platform"])
    return split_by_predicates(rows, platform_routes(), "UNKNOWN").select("partition", "offset", "route")


def _app_marked(spark: SparkSession, tables_dir: str, hot_rows: int) -> DataFrame:
    tagged = job.routed_branches(_decoded(spark, tables_dir))
    return job.app_marked(tagged, config.DEDUP_TTL_MS, hot_rows=hot_rows)


def dedup_ttl(spark: SparkSession, tables_dir: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """APP clicks with a user emitted by the seven-day TTL dedup."""
    marked = _app_marked(spark, tables_dir, hot_rows)
    return marked.where("emitted").select("partition", "offset", "userId", "timestamp", "arrival_ts")


def duplicate_redeliveries(spark: SparkSession, tables_dir: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """APP clicks dropped as repeats, with the emission that suppressed each and its age."""
    marked = _app_marked(spark, tables_dir, hot_rows)
    age_ms = F.floor((epoch_us(F.col("arrival_ts")) - epoch_us(F.col("emitted_at"))) / 1000).cast("bigint")
    return marked.where(~F.col("emitted")).select(
        "partition", "offset", "userId", "timestamp", "arrival_ts", "emitted_at", age_ms.alias("age_ms")
    )


def dedup_state_at(spark: SparkSession, tables_dir: str, as_of: str = STATE_AS_OF,
                   hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Dedup keys still live at ``as_of`` and when each was last emitted."""
    tagged = job.routed_branches(_decoded(spark, tables_dir))
    return job.app_state_at(tagged, as_of, hot_rows=hot_rows).select("userId", "timestamp", "emitted_at")


def union_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WEB clicks plus emitted APP clicks, each with its branch; repeats kept."""
    kept = job.kept_clicks(_decoded(spark, tables_dir))
    return kept.select("partition", "offset", "branch")


def attach_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept clicks with their own destination, unchecked."""
    kept = job.kept_clicks(_decoded(spark, tables_dir))
    return kept.select("partition", "offset", F.col("productTopic").alias("topic"))


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed product rows of the whole click table (no destinations written)."""
    return job.click_to_product(_decoded(spark, tables_dir))


def click_to_product(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The click job over the whole click table; returns the routed product rows.

    One decode of the table marks every record (routed, or dropped with a
    reason); the marked rows are written to the shared folder.
    From them the job writes each product's JSON to the destination named by
    its topic, and the undecodable and rejected records, with their reason
    and raw value, to a quarantine destination (``out_dir``, by default a
    fresh folder below the shared checkpoint folder).
    """
    records = inputs.click_records(spark, tables_dir)
    marked = written(job.mark_records(inputs.clicks_with_reason(records)), "marked-clicks")
    out = out_dir or new_run_dir(spark, "click-job")
    products = job.routed_products(marked)
    files.write_routed(encode.encode_products(products), f"{out}/topics")
    files.write_quarantine(job.quarantined(marked), f"{out}/quarantine")
    return products


def project_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five product fields of each routed click."""
    return _products(spark, tables_dir).drop("topic")


def click_to_product_seeded(spark: SparkSession, tables_dir: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The click job with dedup state restored from the saved snapshot."""
    seeds = job.seeds_from_snapshot(inputs.dedup_snapshot(spark, tables_dir))
    return job.click_to_product(_decoded(spark, tables_dir), seeds=seeds, hot_rows=hot_rows)


def click_to_product_backfill(spark: SparkSession, tables_dir: str,
                              start: str = BACKFILL_START, end: str = BACKFILL_END,
                              out_dir: str | None = None) -> DataFrame:
    """Recompute the products of one week of arrivals and swap them into the output.

    Earlier arrivals still feed the dedup, so a repeat of a click emitted
    before the week stays suppressed. Only the week's rows of the output
    (``out_dir``, a table partitioned by ``day``) are replaced.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    # Arrivals after the window cannot change it; they are not read.
    history = _decoded(spark, tables_dir).where(F.col("arrival_ts") < hi)
    kept = job.kept_clicks(history)
    window = kept.where((F.col("arrival_ts") >= lo) & (F.col("arrival_ts") < hi))
    rows = _window_products(window).drop("day")
    path = out_dir or new_run_dir(spark, "click-backfill")
    files.replace_window(rows, path, "arrival_ts", lo, hi)
    schema = rows.withColumn("day", F.current_date()).schema
    return files.read_window(spark, path, schema, "arrival_ts", lo, hi).select(*job.PRODUCT_COLUMNS)


def _window_products(window: DataFrame) -> DataFrame:
    """Routed product rows of kept clicks, with the UTC ``day`` of their arrival."""
    day = F.date_from_unix_date(F.floor(epoch_us(F.col("arrival_ts")) / 86_400_000_000).cast("int"))
    return window.where(is_valid_topic(F.col("productTopic"))).select(
        "partition", "offset", F.col("productTopic").alias("topic"), "userId",
        "productName", "object", "platform", "timestamp", "arrival_ts", day.alias("day"),
    )


def click_to_product_from_offsets(spark: SparkSession, tables_dir: str, commits_dir: str | None = None) -> DataFrame:
    """The click job from the group's committed offsets; commits the next offsets after.

    Runs that share ``commits_dir`` continue where the one before stopped.
    Without it, the commits go to a fresh folder.
    """
    records = inputs.click_records(spark, tables_dir)
    selected = select_from_offsets(records, inputs.consumer_offsets(spark, tables_dir, commits_dir))
    products = job.click_to_product(decode.decoded(inputs.clicks_with_reason(selected)))
    path = new_run_dir(spark, "click-from-offsets")
    products.write.parquet(f"{path}/products")
    files.append_commits(commit_rows(next_offsets(selected)), commits_dir or f"{path}/consumer_offsets")
    return spark.read.schema(products.schema).parquet(f"{path}/products")


def encode_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product JSON payloads of the routed clicks."""
    return encode.encode_products(_products(spark, tables_dir))


def routed_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each product to its topic's destination, then report what each holds."""
    path = new_run_dir(spark, "routed")
    files.write_routed(encode_products(spark, tables_dir), path)
    back = encode.decode_payload(files.read_routed(spark, path), encode.PRODUCT_SCHEMA)
    return back.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("userId").alias("users")
    )


def product_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed products per topic and UTC day of arrival, split by platform, with users."""
    kept = job.kept_clicks(_decoded(spark, tables_dir))
    rows = _window_products(kept)
    return rows.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("platform") == "APP").alias("app_records"),
        F.count_if(F.col("platform") == "WEB").alias("web_records"),
        F.count_distinct("userId").alias("users"),
    )
