"""Conversions between Spark timestamps and epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_us(col: Column) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(col.cast("timestamp"))


def us_to_ts(col: Column) -> Column:
    """A timestamp from epoch microseconds."""
    return F.timestamp_micros(col)
