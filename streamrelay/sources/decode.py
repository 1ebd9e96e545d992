"""Decode record values into typed click and trigger rows, or quarantine them.

Values are UTF-8 JSON objects. Members match by exact name, unknown members
are ignored and a repeated member keeps its last value. Each record gets a
``reject`` reason (null when it decodes), in this order of precedence:

``null_value``, ``not_utf8``, ``not_json`` (empty, malformed, single-quoted or
truncated text), ``not_object`` (an array or a scalar other than ``null``),
``bad_user_id``, ``bad_timestamp`` and, for triggers, ``bad_count``.

A value that is exactly the JSON literal ``null`` is a skipped record: it
decodes to nothing and is not quarantined either (reason ``json_null``).
The whole decode is built-in column expressions, so it runs vectorised in the
JVM and is pruned to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay import config
from streamrelay.functions.numbers import integer_from_variant
from streamrelay.functions.text import is_uuid_text, normalize_enum

# Parse options: reject single-quoted text and NaN.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Click members as read from JSON; timestamp stays VARIANT to check its type.
CLICK_JSON = (
    "userId STRING, object STRING, platform STRING, productName STRING, "
    "productTopic STRING, timestamp VARIANT, data STRING"
)

# Trigger members as read from JSON.
TRIGGER_JSON = (
    "userId STRING, triggerName STRING, status STRING, deviceType STRING, "
    "category STRING, count VARIANT, timestamp VARIANT, data STRING"
)

CLICK_COLUMNS = [
    "partition", "offset", "arrival_ts", "userId", "object", "platform",
    "productName", "productTopic", "timestamp", "data",
]

TRIGGER_COLUMNS = [
    "partition", "offset", "arrival_ts", "userId", "triggerName", "status",
    "deviceType", "category", "count", "timestamp", "data",
]

SKIPPED = "json_null"

# JSON's names of the VARIANT types that are not numbers.
_TYPE_NAMES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}

# A JSON parser stops after the first value it finds. Each text is therefore parsed as the first
# item of an array that ends with a mark: it is one value only if the mark is the second item and the last.
_END = "end-of-record"


def _decode(records: DataFrame, json_schema: str, members: list[tuple[str, Column]],
            checks: list[tuple[str, Column]]) -> DataFrame:
    """Shared body of the two decoders; see :func:`decode_clicks_with_reason`.

    ``members`` and ``checks`` are expressions over the parsed struct ``_j``.
    The parse sits behind a one-row ``explode``: filters on the decoded
    columns then stay above it instead of being pushed down and repeating the
    parse inside the filter.
    """
    text = F.col("value").cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f'\n,{{"{_END}":"{_END}"}}]')),
        f"ARRAY<STRUCT<{json_schema}, `{_END}` STRING>>", _JSON_OPTIONS,
    )
    staged = records.select(
        "topic", "partition", "offset", F.col("record_ts").alias("arrival_ts"), "key", "value",
        F.explode(F.array(parsed)).alias("_p"),
    ).withColumn("_j", F.try_element_at("_p", F.lit(1)))
    value = F.col("value")
    ended = (F.size("_p") == 2) & (F.try_element_at("_p", F.lit(2))[_END] == F.lit(_END))
    no_object = F.col("_j").isNull() | ~F.coalesce(ended, F.lit(False))
    # Valid JSON that is not an object is no_object too; tell the two apart.
    loose = F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit(f'\n,"{_END}"]')))
    one_value = F.coalesce(
        (F.try_variant_get(loose, "$[1]", "string") == F.lit(_END)) & F.try_variant_get(loose, "$[2]", "variant").isNull(), F.lit(False))
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(value), F.lit("not_utf8"))
        .when(no_object & ~one_value, F.lit("not_json"))
        .when(no_object & F.is_variant_null(F.try_variant_get(loose, "$[0]", "variant")), F.lit(SKIPPED))
        .when(no_object, F.lit("not_object"))
    )
    for name, bad in checks:
        reason = reason.when(bad, F.lit(name))
    return staged.select(
        "topic", "partition", "offset", "arrival_ts", "key", "value",
        reason.alias("reject"),
        *[expr.alias(name) for name, expr in members],
    )


def decode_clicks_with_reason(records: DataFrame) -> DataFrame:
    """Decode every click record; ``reject`` names why a record has no click.

    Output: record columns, ``reject`` and the click columns of :data:`CLICK_COLUMNS`.
    """
    j = F.col("_j")
    ts, ts_ok = integer_from_variant(j["timestamp"], "bigint")
    user = j["userId"]
    members = [
        ("userId", F.lower(user)),
        ("object", j["object"]),
        ("platform", normalize_enum(j["platform"], config.KNOWN_PLATFORMS)),
        ("raw_platform", j["platform"]),
        ("productName", j["productName"]),
        ("productTopic", j["productTopic"]),
        ("timestamp", ts),
        ("data", j["data"]),
    ]
    checks = [
        ("bad_user_id", user.isNotNull() & ~is_uuid_text(user)),
        ("bad_timestamp", ~ts_ok),
    ]
    return _decode(records, CLICK_JSON, members, checks)


def decode_triggers_with_reason(records: DataFrame) -> DataFrame:
    """Decode every trigger record; ``reject`` names why a record has no trigger.

    ``count`` defaults to 0 when null or missing.
    """
    j = F.col("_j")
    ts, ts_ok = integer_from_variant(j["timestamp"], "bigint")
    cnt, cnt_ok = integer_from_variant(j["count"], "int")
    user = j["userId"]
    members = [
        ("userId", F.lower(user)),
        ("triggerName", j["triggerName"]),
        ("status", normalize_enum(j["status"], config.KNOWN_STATUSES)),
        ("raw_status", j["status"]),
        ("deviceType", j["deviceType"]),
        ("category", j["category"]),
        ("count", F.coalesce(cnt, F.lit(0))),
        ("timestamp", ts),
        ("data", j["data"]),
    ]
    checks = [
        ("bad_user_id", user.isNotNull() & ~is_uuid_text(user)),
        ("bad_timestamp", ~ts_ok),
        ("bad_count", ~cnt_ok),
    ]
    return _decode(records, TRIGGER_JSON, members, checks)


def json_members(records: DataFrame) -> DataFrame:
    """The record columns and ``members`` (``member, type``) of every record whose value is a JSON object.

    A member that is repeated in the outermost object has the type of its last value.
    A record that repeats one further inside needs a session that allows
    ``spark.sql.variant.allowDuplicateKeys``; without it, the record is left out.
    """
    text = F.concat(F.lit("["), F.col("value").cast("string"), F.lit(f'\n,{{"{_END}":"{_END}"}}]'))
    parsed = records.where(F.is_valid_utf8("value")).select("*", F.explode(F.array(
        F.from_json(text, "ARRAY<MAP<STRING, VARIANT>>", _JSON_OPTIONS))).alias("_p"))
    one_object = (F.size("_p") == 2) & F.col("_p")[0].isNotNull() & (
        F.try_variant_get(F.element_at(F.col("_p")[1], _END), "$", "string") == _END)
    entries = F.map_entries(F.col("_p")[0])
    names = F.map_keys(F.col("_p")[0])
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    types = F.create_map(*[F.lit(name) for pair in _TYPE_NAMES.items() for name in pair])
    kind = lambda v: F.coalesce(F.try_element_at(types, F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)), F.lit("number"))
    return parsed.where(one_object).select(
        *records.columns, F.transform(last, lambda e: F.struct(e["key"].alias("member"), kind(e["value"]).alias("type"))).alias("members"))


def decoded(with_reason: DataFrame) -> DataFrame:
    """Keep the records that decode."""
    return with_reason.where(F.col("reject").isNull())


def rejected(with_reason: DataFrame) -> DataFrame:
    """Keep the records that cannot be decoded, skipped ``null`` literals excluded."""
    return with_reason.where(F.col("reject").isNotNull() & (F.col("reject") != F.lit(SKIPPED)))
