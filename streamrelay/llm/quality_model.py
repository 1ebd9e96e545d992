"""Scores the quality of documents, learnt from labelled ones.

A document is described by some statistics of its bytes, words and lines. Random
Fourier features turn these into a vector whose inner products approximate a
Gaussian kernel, so that a linear fit on it can follow curved borders. The
ridge fit needs only the normal equations: every task sums those of its own
rows, and Spark adds up the sums. An isotonic curve, fitted on labelled
documents kept out of the equations, turns the fitted value into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay.llm.text import byte_counts, map_texts, stored

#: Labelled documents used for fitting.
LABELLED = 20_000
#: Tasks that sum normal equations; each sends one small matrix.
PARTS = 32
FEATURES = 256
#: Distance, in standard deviations of the statistics, at which documents stop resembling each other.
WIDTH = 4.0
RIDGE = 1e-3
#: Statistics further than this many standard deviations from the mean count as that far.
FURTHEST = 5.0

_BYTES = np.arange(256)
_KINDS = np.stack([np.isin(_BYTES, np.frombuffer(kind, np.uint8)) for kind in (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".,", b"!?", b";:'\"-()",
    b"#*$%&|<>", b"@/\\_+=~^`[]{}",
)] + [_BYTES >= 128]).astype(np.int64)


def statistics(text: bytes) -> np.ndarray:
    """Numbers that describe a text, none of which depends on its language's words. All are 0 for an empty text."""
    words = text.split()
    n = max(len(words), 1)
    lower, upper, *others = _KINDS @ byte_counts(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return np.array([
        np.log1p(len(words)),
        upper / max(lower + upper, 1),
        *np.sqrt(np.array(others) / n),
        sum(map(len, words)) / n,
        len(set(words)) / n**0.9,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / max(len(lines), 1),
    ])


@dataclass(frozen=True)
class Model:
    """Means and deviations of the statistics, the random features, their weights, and the calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.full(1, 0.5))

    def features(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(0)
        directions = random.normal(0, 1 / WIDTH, (rows.shape[1], FEATURES - 1))
        turns = random.uniform(0, 2 * np.pi, FEATURES - 1)
        rows = np.clip((rows - self.mean) / self.deviation, -FURTHEST, FURTHEST)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(rows @ directions + turns), np.ones(len(rows))])

    def value(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.value(rows), *self.curve)


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the labels, as points to interpolate between.

    Neighbours that fall are pooled until none does; each pool gives one point.
    """
    pools: list[list[float]] = []  # labels' sum, values' sum, rows
    order = np.argsort(values, kind="stable")
    for value, label in zip(values[order].tolist(), labels[order].tolist()):
        pools.append([label, value, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][2] >= pools[-1][0] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    label, value, rows = np.array(pools).T
    return value / rows, label / rows


def _rows(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.zeros((0, 1))


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Model | None:
    """Fit on ``labels`` (``doc_id, quality``), at most ``labelled`` of them chosen by a hash of the id.

    Three quarters of the documents go into the equations, the rest into the
    calibration. Without labelled documents for both there is no model.
    """
    sample = (
        labels.filter("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
        .select("doc_id", "quality", (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) == 0).alias("held"))
    )

    def describe(texts, batch):
        return {"quality": batch.column(0), "held": batch.column(1), "stats": [statistics(t) for t in texts]}

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = stored(map_texts(chosen, describe, "quality double, held boolean, stats array<double>", "quality", "held"), "quality-sample")
    sums = (
        rows.filter("not held").select(F.posexplode("stats").alias("place", "x")).groupBy("place")
        .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation")).orderBy("place").collect()
    )
    held = rows.filter("held").select("quality", "stats").toPandas()
    if not sums or held.empty:
        return None
    mean, deviation = (np.array([r[n] for r in sums]) for n in ("mean", "deviation"))
    model = Model(mean, np.maximum(deviation, 1e-6), np.zeros(FEATURES))

    def equations(batches):
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            x = model.features(_rows(batch.column(1)))
            total += x.T @ np.column_stack([x, batch.column(0).to_numpy()])
        yield pa.RecordBatch.from_pydict({"row": np.arange(FEATURES), "part": list(total)})

    added = (
        rows.filter("not held").select("quality", "stats").coalesce(PARTS).mapInArrow(equations, "row long, part array<double>")
        .select("row", F.posexplode("part").alias("column", "x")).groupBy("row", "column").agg(F.sum("x").alias("x")).toPandas()
    )
    total = np.zeros((FEATURES, FEATURES + 1))
    total[added["row"], added["column"]] = added["x"]
    gram, target = total[:, :-1], total[:, -1]
    count = gram[-1, -1]
    model = Model(model.mean, model.deviation, np.linalg.solve(gram + RIDGE * count / FEATURES * np.eye(FEATURES), target))
    curve = isotonic(model.value(np.stack(held["stats"])), held["quality"].to_numpy())
    return Model(model.mean, model.deviation, model.weights, curve)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row: how likely its quality label is 1.

    Null and empty texts score as a text without words, and every text scores
    one half without a model. Repeated rows are scored each; an empty table
    gives no rows.
    """
    def run(texts, batch):
        found = model.probability(np.stack([statistics(t) for t in texts])) if model else np.full(len(texts), 0.5)
        return {"doc_id": batch.column(0), "score": found}

    return map_texts(docs, run, "doc_id long, score double", "doc_id")
