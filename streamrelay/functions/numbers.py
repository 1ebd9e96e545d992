"""Integers read from JSON members held as VARIANT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^-?[0-9]+\z"


def integer_from_variant(v: Column, type_name: str = "bigint") -> tuple[Column, Column]:
    """Read a JSON member as an integer of ``type_name``.

    Returns ``(value, ok)``. A JSON integer, or a string holding one, is taken as
    is; a JSON number with a fraction or exponent is truncated toward zero; JSON
    null and a missing member give a null value. Booleans, objects, arrays, other
    strings and numbers out of range give ``ok`` false.
    """
    kind = F.schema_of_variant(v)
    as_int = F.try_variant_get(v, "$", type_name)
    as_text = F.try_variant_get(v, "$", "string")
    is_missing = v.isNull() | (kind == F.lit("VOID"))
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith(
        "DECIMAL"
    )
    is_int_text = (kind == F.lit("STRING")) & as_text.rlike(_INTEGER_TEXT)
    ok = is_missing | ((is_number | is_int_text) & as_int.isNotNull())
    value = F.when(~is_missing & ok, as_int)
    return value, ok
