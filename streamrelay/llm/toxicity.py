"""Finds toxic passages and scores documents by them.

Labelled documents give each token a log-odds ratio: how much likelier a toxic
document holds it than a clean one, under a Dirichlet prior that pulls rare
tokens towards their overall frequency. Only tokens that are clearly above
chance are kept. A token is a word or the start of a longer word, so inflected
and compound forms count as well. Of near copies among the labelled documents
only one counts; otherwise every word of a text that is copied often would seem
to tell something.

Read along a text, such tokens add their log-odds and every other word takes a
little away. The passages are the maximal-scoring segments of that sequence,
all found in one linear scan (the algorithm of Ruzzo and Tompa). How high a
clean text scores by chance grows with its length and follows an extreme-value
law, whose two parameters are fitted on clean documents kept out of the token
counts. A document's evidence is the logarithm of how far its passages exceed
that law in all; a logistic curve fitted on the same documents turns it into a
probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamrelay.llm.text import map_texts, stored

#: Labelled documents used for fitting; bounds the token table and what reaches the driver.
LABELLED = 20_000
PRIOR_DOCS = 20.0
#: The least log-odds of a token that counts, and the least log-likelihood ratio against a token that tells nothing.
LEAST_ODDS = 1.0
LEAST_SURPRISE = 12.0
LEAST_DOCS = 4
#: What a word without evidence takes from a passage.
DECAY = 0.03
STARTS = (3, 4, 5, 6, 7, 8)
#: Odd factors; each orders the five-word stretches of a text anew, and near copies mostly agree on the first.
ORDERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
WORD = re.compile(r"\w+")


def tokens(word: str) -> list[str]:
    """A word and the starts of it, the most specific first."""
    return [word] + [word[:n] + "*" for n in reversed(STARTS) if len(word) > n]


@dataclass(frozen=True)
class Model:
    """Log-odds by token, the extreme-value law of clean texts, and the final curve."""

    weights: dict[str, float]
    rate: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0

    def evidence(self, scores: list[float], n_words: int) -> float:
        chance = np.log(max(self.scale * n_words, 1e-12))
        return float(np.log1p(sum(max(0.0, self.rate * s - max(chance, 0.0)) for s in scores)))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -40, 40))))


def passages(hits: list[tuple[int, float]], decay: float = DECAY) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first word, last word, score)``.

    ``hits`` are the scoring words as ``(position, positive score)`` in order;
    every word between them costs ``decay``.
    """
    found: list[tuple[float, float, int, int, int]] = []  # total before, total after, first, last, link
    total, last = 0.0, -1
    for at, score in hits:
        total -= decay * (at - last - 1)
        before, first, last = total, at, at
        total += score
        while True:
            left = len(found) - 1
            while left >= 0 and found[left][0] >= before:
                left = found[left][4]
            if left < 0 or found[left][1] >= total:
                found.append((before, total, first, at, left))
                break
            before, first = found[left][0], found[left][2]
            del found[left:]
    return [(first, end, after - before) for before, after, first, end, _ in found]


def _scan(text: bytes, known: dict[str, float], weights: dict[str, float]) -> tuple[int, list]:
    words = WORD.findall(text.decode("utf-8", "replace").lower())
    for word in set(words).difference(known):
        known[word] = next((weights[t] for t in tokens(word) if t in weights), 0.0)
    values = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
    at = np.flatnonzero(values)
    return len(words), passages(list(zip(at.tolist(), values[at].tolist()))) if len(at) else []


def _scans(texts: list[bytes], weights: dict[str, float]) -> list[tuple[int, list]]:
    known: dict[str, float] = {}
    return [_scan(t, known, weights) for t in texts]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a weak pull to zero."""
    rows, at = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -40, 40)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2),
                               rows.T @ (y - p) - 0.01 * at)
        at = at + np.clip(step, -5, 5)
    return float(at[0]), float(at[1])


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without those that share their first five-word stretch, by one of four orders, with a smaller id."""
    def first_stretches(texts, batch):
        found = []
        for text in texts:
            words = text.split()
            stretches = set(zip(*(words[n:] for n in range(5)))) or {tuple(words)}
            codes = np.array([zlib.crc32(b" ".join(s)) for s in stretches], np.uint32)
            found.append([int((codes * order).min()) for order in ORDERS])
        return {"doc_id": batch.column(0), "firsts": found}

    firsts = map_texts(docs, first_stretches, "doc_id long, firsts array<long>", "doc_id").select("doc_id", F.posexplode("firsts").alias("order", "first"))
    later = F.row_number().over(Window.partitionBy("order", "first").orderBy("doc_id")) > 1
    return docs.join(firsts.select("doc_id", later.alias("later")).filter("later"), "doc_id", "left_anti")


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Model:
    """Fit on ``labels`` (``doc_id, toxic``), at most ``labelled`` of them chosen by a hash of the id.

    Three quarters of the documents give the token counts, the rest the
    calibration. Without a label of both kinds the model finds nothing and
    gives every text the share of toxic labels, or one half.
    """
    sample = (
        labels.filter("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
        .select("doc_id", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) == 0).alias("held"))
    )
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity-sample")
    rows = stored(without_copies(rows), "toxicity-distinct")

    def count(texts, batch):
        seen = {0: Counter(), 1: Counter()}
        for text, toxic in zip(texts, batch.column(0).to_pylist()):
            words = set(WORD.findall(text.decode("utf-8", "replace").lower()))
            seen[toxic].update({t for w in words for t in tokens(w)} | {""})
        every = list(seen[0].keys() | seen[1].keys())
        return {"token": every, "toxic": [seen[1][t] for t in every], "clean": [seen[0][t] for t in every]}

    counts = stored(
        map_texts(rows.filter("not held"), count, "token string, toxic long, clean long", "toxic")
        .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= LEAST_DOCS) | (F.col("token") == "")), "toxicity-tokens",
    )
    total = counts.filter("token = ''").first()
    if total is None or not total["toxic"] or not total["clean"]:
        share = rows.agg(F.avg("toxic")).first()[0]
        share = min(max(0.5 if share is None else share, 0.01), 0.99)
        return Model({}, intercept=float(np.log(share / (1 - share))))
    prior = PRIOR_DOCS * (F.col("toxic") + F.col("clean")) / (total["toxic"] + total["clean"])

    def odds(kind: str):
        with_token = F.col(kind) + prior
        return F.log(with_token / (total[kind] + PRIOR_DOCS - with_token + 0.5))

    ratio = odds("toxic") - odds("clean")

    def surprise(kind: str):
        expected = (F.col("toxic") + F.col("clean")) * total[kind] / (total["toxic"] + total["clean"])
        return F.when(F.col(kind) > 0, F.col(kind) * F.log(F.col(kind) / expected)).otherwise(0.0)

    weights = {
        r["token"]: r["ratio"]
        for r in counts.filter("token != ''").select("token", ratio.alias("ratio"), (surprise("toxic") + surprise("clean")).alias("surprise"))
        .filter((F.col("ratio") >= LEAST_ODDS) & (F.col("surprise") >= LEAST_SURPRISE)).collect()
    }

    def scan(texts, batch):
        found = _scans(texts, weights)
        return {"toxic": batch.column(0), "n_words": [n for n, _ in found], "scores": [[s[2] for s in x] for _, x in found]}

    held = map_texts(rows.filter("held"), scan, "toxic int, n_words long, scores array<double>", "toxic").collect()
    clean = [(max(r["scores"], default=0.0), r["n_words"]) for r in held if not r["toxic"]]
    chance = [s for s, _ in clean if s > 0]
    rate = 1 / np.mean(chance) if chance else 1.0
    scale = -np.log1p(-min(len(chance) / len(clean), 0.99)) / max(np.mean([n for _, n in clean]), 1.0) if clean else 0.0
    model = Model(weights, float(rate), float(scale))
    if not held:
        return model
    slope, intercept = _logistic(
        np.array([model.evidence(r["scores"], r["n_words"]) for r in held]),
        np.array([r["toxic"] for r in held], float),
    )
    return Model(weights, model.rate, model.scale, slope, intercept)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` and ``passages`` (first and last word, score) of every row.

    Null and empty texts have no passages and the score of any text without
    one. Repeated rows are scored each; an empty table gives no rows.
    """

    def run(texts, batch):
        found = _scans(texts, model.weights)
        return {
            "doc_id": batch.column(0),
            "score": [model.probability(model.evidence([s[2] for s in x], n)) for n, x in found],
            "passages": [[{"first": a, "last": b, "score": s} for a, b, s in x] for _, x in found],
        }

    return map_texts(
        docs, run, "doc_id long, score double, passages array<struct<first:long,last:long,score:double>>", "doc_id")
