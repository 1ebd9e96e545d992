"""As-of joins: the last event of a key at or before a time, or the first one at or after it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamrelay.functions.timecols import epoch_us, us_to_ts

# Width of the time slices that a key's rows are ordered in.
SLICE_US = 3_600 * 1_000_000


def last_before(left: DataFrame, events: DataFrame, key: str, at: str, event_order: Sequence[str],
                values: Sequence[str], slice_us: int = SLICE_US) -> DataFrame:
    """Every row of ``left`` with the ``values`` of its key's last event at or before ``at``.

    Events are ordered by ``event_order``, whose first column is their time. The
    values are null where there is no such event, or the key or time is null.

    A busy key is not put in one window. Its rows are ordered within slices of
    time, so a task holds one slice of one key. The last event of each slice,
    found by a partial aggregate, is carried forward over the key's slices, of
    which there are few, and stands in where a slice has no earlier event.
    """
    event = F.struct(*event_order, *[c for c in values if c not in event_order])
    slice_of = lambda column: F.floor(epoch_us(F.col(column)) / slice_us)
    seen = events.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), slice_of(event_order[0]).alias("_slice"), event.alias("_event"))
    # The order columns name an event, so the largest struct is the last event.
    latest = seen.groupBy("_key", "_slice").agg(F.max("_event").alias("_event"))
    asked = left.select(F.col(key).alias("_key"), slice_of(at).alias("_slice")).where("_key is not null and _slice is not null").distinct()
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        asked.withColumn("_asked", F.lit(True)).join(latest, ["_key", "_slice"], "full")
        .withColumn("_carried", F.last("_event", ignorenulls=True).over(earlier)).where("_asked").select("_key", "_slice", "_carried")
    )
    rows = left.withColumns({"_key": F.col(key), "_slice": slice_of(at)}).join(carried, ["_key", "_slice"], "left")
    rows = rows.select("_key", "_slice", "_carried", F.struct(*left.columns).alias("_row"), F.col(at).alias("_at"))
    together = rows.unionByName(
        seen.join(asked, ["_key", "_slice"], "left_semi").withColumn("_at", F.col("_event")[event_order[0]]), allowMissingColumns=True)
    # An event at the very time asked for counts, so events come first; a null time finds nothing.
    so_far = Window.partitionBy("_key", "_slice").orderBy("_at", F.col("_row").isNotNull(), "_event").rowsBetween(Window.unboundedPreceding, 0)
    found = together.withColumn("_found", F.coalesce(F.last("_event", ignorenulls=True).over(so_far), F.col("_carried")))
    return found.where("_row is not null").select("_row.*", *(F.col("_found")[c].alias(c) for c in values))


def first_after(left: DataFrame, events: DataFrame, key: str, at: str, event_order: Sequence[str],
                values: Sequence[str], slice_us: int = SLICE_US) -> DataFrame:
    """Every row of ``left`` with the ``values`` of its key's first event at or after ``at``.

    ``event_order`` starts with the events' time; numbers may follow it. With all
    of them negated, the first event after is the last one before, so
    :func:`last_before` finds it and busy keys are split in the same way.
    """
    back = lambda column: us_to_ts(-epoch_us(F.col(column)))
    order = {f"_back_{i}": -F.col(c) if i else back(c) for i, c in enumerate(event_order)}
    found = last_before(left.withColumn("_back", back(at)), events.withColumns(order), key, "_back", list(order), values, slice_us)
    return found.drop("_back")
