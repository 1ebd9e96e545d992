"""Send each row to exactly one named route."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_column(routes: Sequence[tuple[str, Column]], default: str) -> Column:
    """The name of the first route whose predicate holds, else ``default``.

    Routes are tried in the given order; a predicate that is null counts as false.
    """
    expr = None
    for name, predicate in routes:
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def split_by_predicates(df: DataFrame, routes: Sequence[tuple[str, Column]], default: str,
                        column: str = "route") -> DataFrame:
    """Tag every row with its route in one pass over the input.

    Use :func:`branch` to take one route's rows; branches of one tagged frame
    share its scan when the frame is reused within one plan.
    """
    return df.withColumn(column, route_column(routes, default))


def branch(tagged: DataFrame, name: str, column: str = "route") -> DataFrame:
    """The rows of one route."""
    return tagged.where(F.col(column) == F.lit(name))


def platform_routes() -> list[tuple[str, Column]]:
    """The click job's routes: WEB, then APP, on the normalised platform."""
    return [
        ("WEB", F.col("platform") == F.lit("WEB")),
        ("APP", F.col("platform") == F.lit("APP")),
    ]
