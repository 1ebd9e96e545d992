"""Text rules for enum names, blank names and user ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters up to U+0020, the set Java's String.trim strips.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A user id: the 8-4-4-4-12 hexadecimal form of a UUID, in any letter case.
_UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def java_trim(col: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (tabs, newlines, spaces...)."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def normalize_enum(col: Column, names: Iterable[str]) -> Column:
    """Map text to one of ``names`` after upper-casing and trimming, else keep it.

    ``" app\\n"`` becomes ``APP`` when APP is a known name; ``" Kiosk "`` and
    ``Pause`` stay as they are; null stays null. Applying it twice changes nothing.
    """
    names = list(names)
    candidate = java_trim(F.upper(col))
    return F.when(candidate.isin(names), candidate).otherwise(col)


def is_not_blank(col: Column) -> Column:
    """False for null, empty or all-white-space text.

    White space is Java's: U+0009-U+000D, U+001C-U+001F and the Unicode space,
    line and paragraph separators except the no-break spaces U+00A0, U+2007, U+202F.
    """
    return F.coalesce(col.rlike(r"\P{javaWhitespace}"), F.lit(False))


def is_uuid_text(col: Column) -> Column:
    """True when the text is a UUID in the 8-4-4-4-12 hex form (any case)."""
    return col.rlike(_UUID)
