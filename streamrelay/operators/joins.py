"""Joins with a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay.session import written

# Largest small side that is broadcast to every task: rows, and bytes of their values as text.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 100_000_000


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    ``small`` is a reduced table, such as one row per topic partition. It is
    computed once, into the shared folder, and measured there. Within both
    limits it is broadcast; beyond them the join is left to a shuffle join,
    which AQE may still turn into a broadcast join at run time.
    """
    small = written(small, "join-side")
    text = F.concat_ws("", *[F.col(f"`{c}`").cast("string") for c in small.columns])
    size = small.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes")).first()
    side = F.broadcast(small) if size["rows"] <= row_limit and size["bytes"] <= byte_limit else small
    return big.join(side, on=on, how=how)
