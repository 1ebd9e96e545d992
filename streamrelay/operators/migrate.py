"""Rewrite versioned JSON records under another version's schema.

Members are matched by exact name; members the target version lacks are
dropped; members it adds read as null, or as a default when one is given.
Migrating a record up and back down keeps every member both versions share.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def migrate_json(df: DataFrame, column: str, target: str | StructType,
                 defaults: Mapping[str, object] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The JSON records of ``column`` as rows of the ``target`` schema (DDL or StructType).

    ``defaults`` gives a value for members that are null or missing after
    the migration. ``keep`` names columns of ``df`` carried beside the record.
    """
    schema = _parse_datatype_string(target) if isinstance(target, str) else target
    parsed = F.from_json(F.col(column), schema)
    defaults = dict(defaults or {})
    fields: list[Column] = []
    for f in schema.fields:
        value = parsed[f.name]
        if f.name in defaults:
            value = F.coalesce(value, F.lit(defaults[f.name]).cast(f.dataType))
        fields.append(value.alias(f.name))
    return df.select(*keep, *fields)


def to_json_records(df: DataFrame, members: list[str], column: str = "state",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows written back as JSON records of ``members`` (nulls kept as ``null``)."""
    record = F.to_json(F.struct(*[F.col(m) for m in members]), {"ignoreNullFields": "false"})
    return df.select(*keep, record.alias(column))
