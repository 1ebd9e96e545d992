"""Destination topic names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A legal topic name: 1 to 249 ASCII letters, digits, '.', '_' or '-'.
_TOPIC = r"^[A-Za-z0-9._-]{1,249}\z"


def is_valid_topic(col: Column) -> Column:
    """True when the text can name a destination topic; false for null or empty."""
    return F.coalesce(col.rlike(_TOPIC), F.lit(False))
