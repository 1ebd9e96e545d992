"""Mines hard negatives: vectors of another label that score close to an anchor's positives.

Scores are exact integer inner products of quantised vectors, although the matrix
products run in 32-bit floats: each is taken modulo several small primes, where
no sum leaves the range in which such floats are exact, and the Chinese
remainder theorem puts the signed score together again. How many primes are
needed follows from the longest vector.

Anchors and rows are dealt over a grid of cells of bounded size. A cell
multiplies its anchors with its rows in blocks and passes on only its best rows
of each anchor; a window over these makes the final selection.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamrelay.llm.text import stored

#: With residues of at most 510 in size, the products of 64 components add up to less than 2**24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
SLAB = 64
#: Rows and anchors of one cell, and the fewest cells that the rows are dealt over.
CELL_ROWS, CELL_ANCHORS, LEAST_CELLS = 65_536, 4_096, 32
#: Rows and anchors that are multiplied at once.
BLOCK_ROWS, BLOCK_ANCHORS = 8_192, 256
LOWEST = np.iinfo(np.int64).min


def _balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """The residue that is nearest to zero."""
    return x - np.float32(prime) * np.rint(x / np.float32(prime))


def primes_for(largest: float) -> tuple[int, ...]:
    """As many primes as tell all scores up to ``largest`` in size apart."""
    count = 1
    while math.prod(PRIMES[:count]) < 4 * largest and count < len(PRIMES):
        count += 1
    return PRIMES[:count]


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def scores(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Exact inner products of all rows of ``left`` and ``right``, given by their residues."""
    total, digits = np.int64(0), []
    for prime, a, b in zip(primes, left, right):
        rest = np.zeros((len(a), len(b)), np.float32)
        for at in range(0, a.shape[1], SLAB):
            rest += _balanced(a[:, at:at + SLAB] @ b[:, at:at + SLAB].T, prime)
        weight = 1
        for digit, base in zip(digits, primes):
            rest -= digit * np.float32((weight + prime // 2) % prime - prime // 2)
            weight = weight * base
        inverse = (pow(weight, -1, prime) + prime // 2) % prime - prime // 2
        digits.append(_balanced(_balanced(rest, prime) * np.float32(inverse), prime))
        total = total + digits[-1].astype(np.int64) * np.int64(weight)
    return total


def best(values: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed values of each row, ties by the smaller column."""
    values = np.where(allowed, values, LOWEST)
    if values.shape[1] > count:
        allowed = allowed & (values >= np.partition(values, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -values[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of one matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _in_cells(anchors: DataFrame, rows: DataFrame, grid: tuple[int, int], function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to every cell's anchors and rows; each pair of them meets in one cell."""
    across, down = grid
    place = F.xxhash64("vec_id")
    left = anchors.withColumn("down", F.pmod(place, F.lit(down))).withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
    right = rows.withColumn("across", F.pmod(place, F.lit(across)).cast("int")).withColumn(
        "down", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(down - 1).cast("long"))))
    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(function, schema)


def _blocks(anchors: pa.Table, rows: pa.Table, width: int, primes: tuple[int, ...]):
    """Scores of the cell's anchors and rows, some at a time: ``(anchor numbers, row numbers, scores)``.

    The rows come in the order of their ids.
    """
    left = residues(_matrix(anchors["vector"], width), primes)
    right = residues(_matrix(rows["vector"], width), primes)
    for low in range(0, len(rows), BLOCK_ROWS):
        own = np.arange(low, min(low + BLOCK_ROWS, len(rows)))
        for first in range(0, len(anchors), BLOCK_ANCHORS):
            some = np.arange(first, min(first + BLOCK_ANCHORS, len(anchors)))
            yield some, own, scores([a[some] for a in left], [b[own] for b in right], primes)


def _table(parts: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*parts) if parts else [[np.zeros(0, np.int64)]] * len(names)
    return pa.table({n: np.concatenate(c).astype(np.int64) for n, c in zip(names, columns)})


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
    lowest: int = 50, highest: int = 95,
) -> DataFrame:
    """The best-scoring negatives of each anchor and positive, by rank from 1, with both scores.

    ``vectors`` has ``vec_id, label, embedding``; components become
    ``floor(scale * x)``. An anchor's positives are its best other rows with its
    label. A negative has another label and ``lowest`` to ``highest`` percent of
    the positive's score. Equal scores are ordered by id.

    Rows with a null id, label, vector or component, or a component that is not
    finite, take no part; nor do vectors so long (2**31 after scaling) that a
    score may not fit 64 bits. Of rows that share an id one counts, the smallest
    by label and vector. A vector shorter than another is compared as if it
    ended in zeros. Empty tables and anchors without a positive give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = stored(
        vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
        .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
        .select("vec_id", "is_anchor", "label", scaled.alias("vector")).withColumn("squares", squares)
        .filter(F.col("squares") < 2.0**62)
        .groupBy("vec_id").agg(F.min(F.struct("label", F.col("vector").cast("array<int>").alias("vector"), "squares", "is_anchor")).alias("row"))
        .select("vec_id", "row.*"), "negatives-rows")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max("squares").alias("squares"),
                    F.max(F.size("vector")).alias("width")).first()
    width, primes = size["width"] or 0, primes_for(size["squares"] or 0)
    grid = max(math.ceil(size["rows"] / CELL_ROWS), LEAST_CELLS), max(math.ceil(size["anchors"] / CELL_ANCHORS), 1)
    places = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")

    def same_label(anchors: pa.Table, others: pa.Table) -> pa.Table:
        others, found = others.sort_by("vec_id"), []
        labels, ids = (others[n].to_numpy() for n in ("label", "vec_id"))
        anchor_labels, anchor_ids = (anchors[n].to_numpy() for n in ("label", "vec_id"))
        for label in np.intersect1d(labels, anchor_labels):
            own, theirs = (np.flatnonzero(x == label) for x in (anchor_labels, labels))
            for a, r, values in _blocks(anchors.take(own), others.take(theirs), width, primes):
                a, r = own[a], theirs[r]
                i, j = best(values, anchor_ids[a][:, None] != ids[r], positives)
                found.append((anchor_ids[a[i]], ids[r[j]], values[i, j]))
        return _table(found, ("anchor_id", "row_id", "score"))

    chosen = (
        _in_cells(rows.filter("is_anchor").select("vec_id", "label", "vector"), rows.select("vec_id", "label", "vector"),
                  grid, same_label, "anchor_id long, row_id long, score long")
        .withColumn("place", F.row_number().over(places)).filter(F.col("place") <= positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "row_id", "score"))).alias("positives"))
    )
    anchors = stored(rows.join(chosen, "vec_id").select(
        "vec_id", "label", "vector", F.col("positives.row_id").alias("positive_ids"), F.col("positives.score").alias("positive_scores")),
        "negatives-anchors")

    def other_labels(anchors: pa.Table, others: pa.Table) -> pa.Table:
        others, found = others.sort_by("vec_id"), []
        labels, ids = (others[n].to_numpy() for n in ("label", "vec_id"))
        anchor_labels, anchor_ids = (anchors[n].to_numpy() for n in ("label", "vec_id"))
        counts = anchors["positive_ids"].combine_chunks().value_lengths().to_numpy()
        positive_ids, positive_scores = (_matrix(anchors[n], positives) for n in ("positive_ids", "positive_scores"))
        # Whole scores within the percentages; Python's numbers have no largest value.
        low = np.array([[-(-lowest * s // 100) for s in own] for own in positive_scores.tolist()], np.int64)
        high = np.array([[highest * s // 100 for s in own] for own in positive_scores.tolist()], np.int64)
        for a, r, values in _blocks(anchors, others, width, primes):
            other = anchor_labels[a][:, None] != labels[r]
            for n in range(positives):
                fits = other & (values >= low[a, n, None]) & (values <= high[a, n, None]) & (counts[a] > n)[:, None]
                i, j = best(values, fits, negatives)
                found.append((anchor_ids[a[i]], positive_ids[a[i], n], ids[r[j]], positive_scores[a[i], n], values[i, j]))
        return _table(found, ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"))

    ranks = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        _in_cells(anchors, rows.select("vec_id", "label", "vector"), grid, other_labels,
                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
        .withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
