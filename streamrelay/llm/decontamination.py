"""Finds benchmark items that leaked into training documents.

The items form a small inverted index with BM25 impacts. Every passage of every
document is a query against it. Impacts are scaled so that an item scores 1
against itself, which makes one threshold fit short and long items. Postings lie
in blocks with their highest impact, so a search skips blocks that cannot reach the
threshold (block-max WAND). Most passages need no search at all: an item's rarest
terms make up most of its score, and a passage must hold enough of them.

An item found that way counts as leaked if the passage also holds the word
sequences of both its question and its answer, the last sentence.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay.llm.text import map_texts, stored

K1, B = 1.2, 0.75
THRESHOLD = 0.7
SHINGLE, OVERLAP = 5, 0.8
BLOCK = 32
#: Share of an item's score that its rarest terms make up together.
RARE = 0.65
#: Items and text bytes per index; more items take several indexes, built one after the other with the same statistics.
INDEX_ITEMS, INDEX_BYTES = 20_000, 8_000_000
WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"(?<=[.?!:])\s+")


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of five words; fewer words form one run."""
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


@dataclass(frozen=True)
class Statistics:
    """Items with words, their mean and greatest number of words, and how many items hold each word."""

    items: int
    mean: float
    longest: int
    held: dict[str, int]


class ItemIndex:
    """Inverted index over items given as ``(item id, text)``.

    An index over a part of the items takes the ``statistics`` of all of them,
    so that scores and passages do not depend on how the items are split.
    """

    def __init__(self, items: list[tuple[int, str]], statistics: Statistics | None = None):
        split = [(i, WORD.findall(text.lower()), text) for i, text in items]
        split = [s for s in split if s[1]]
        self.ids = [i for i, _, _ in split]
        self.parts = []
        for _, words, text in split:
            answer = WORD.findall(SENTENCE.split(text.strip())[-1].lower())
            self.parts.append((shingles(words[:len(words) - len(answer)] or words), shingles(answer or words)))
        held = Counter(w for _, words, _ in split for w in set(words))
        if statistics is None:
            lengths = [len(words) for _, words, _ in split]
            statistics = Statistics(len(split), sum(lengths) / max(len(lengths), 1), max(lengths, default=1), held)
        self.longest, mean = statistics.longest, statistics.mean
        rarity = {w: math.log(1 + (statistics.items - n + 0.5) / (n + 0.5)) for w in held for n in (statistics.held[w],)}
        self.terms = {w: t for t, w in enumerate(held)}
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in held]
        for item, (_, words, _) in enumerate(split):
            impact = {w: rarity[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean)) for w, n in Counter(words).items()}
            total = sum(impact.values())
            for word, value in impact.items():
                items_of, impacts = self.postings[self.terms[word]]
                items_of.append(item)
                impacts.append(value / total)
        self.block_max = [[max(v[i:i + BLOCK]) for i in range(0, len(v), BLOCK)] for _, v in self.postings]
        self.term_max = np.array([max(b) for b in self.block_max] + [0.0])
        self._keep_rare([set(words) for _, words, _ in split])

    def _keep_rare(self, words_of: list[set[str]]) -> None:
        """Postings of each item's rarest terms, one term after the other, and what other terms can add."""
        impact = [dict(zip(*p)) for p in self.postings]
        rare: list[list[tuple[int, float]]] = [[] for _ in self.postings]
        self.rest = np.ones(len(words_of))
        for item, words in enumerate(words_of):
            for word in sorted(words, key=lambda w: (len(impact[self.terms[w]]), -len(w), w)):
                if self.rest[item] <= 1 - RARE:
                    break
                rare[self.terms[word]].append((item, impact[self.terms[word]][item]))
                self.rest[item] -= impact[self.terms[word]][item]
        self.rare_count = np.array([len(r) for r in rare], np.int64)
        self.rare_start = np.cumsum(self.rare_count) - self.rare_count
        self.rare_items = np.array([i for r in rare for i, _ in r], np.int64)
        self.rare_impacts = np.array([v for r in rare for _, v in r])

    def possible(self, terms: np.ndarray, threshold: float) -> bool:
        """Whether some item could score ``threshold`` for the distinct ``terms``."""
        count = self.rare_count[terms]
        at = np.arange(count.sum()) + np.repeat(self.rare_start[terms] - np.cumsum(count) + count, count)
        return bool((np.bincount(self.rare_items[at], self.rare_impacts[at], len(self.rest)) + self.rest).max() >= threshold - 1e-9)

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` for the distinct ``terms``."""
        cursors, found = [[self.postings[t][0][0], 0, t] for t in terms], []

        def move(cursor: list, item: int) -> None:
            items_of = self.postings[cursor[2]][0]
            cursor[1] = bisect_left(items_of, item, cursor[1])
            cursor[0] = items_of[cursor[1]] if cursor[1] < len(items_of) else len(self.ids)

        while True:
            cursors = sorted(c for c in cursors if c[0] < len(self.ids))
            bound, pivot = 0.0, None
            for n, cursor in enumerate(cursors):
                bound += self.term_max[cursor[2]]
                if bound >= threshold:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return found
            while n + 1 < len(cursors) and cursors[n + 1][0] == pivot:
                n += 1
            bound, after = 0.0, cursors[n + 1][0] if n + 1 < len(cursors) else len(self.ids)
            for _, place, term in cursors[:n + 1]:
                items_of = self.postings[term][0]
                place = bisect_left(items_of, pivot, place)
                if place < len(items_of):
                    block = place // BLOCK
                    bound += self.block_max[term][block]
                    after = min(after, items_of[min((block + 1) * BLOCK, len(items_of)) - 1] + 1)
            if bound < threshold:
                for cursor in cursors[:n + 1]:
                    move(cursor, max(after, pivot + 1))
            elif cursors[0][0] == pivot:
                score = sum(self.postings[t][1][place] for _, place, t in cursors[:n + 1])
                if score >= threshold:
                    found.append((pivot, score))
                for cursor in cursors[:n + 1]:
                    move(cursor, pivot + 1)
            else:
                for cursor in cursors[:n + 1]:
                    if cursor[0] < pivot:
                        move(cursor, pivot)

    def leaks(self, text: str, threshold: float) -> list[dict]:
        """Items whose question and answer ``text`` holds, with the passage that shows it."""
        words = WORD.findall(text.lower())
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        every = np.unique(terms)
        every = every[every >= 0]
        if not len(every) or not self.possible(every, threshold):
            return []
        reach = np.concatenate(([0.0], np.cumsum(self.term_max[terms])))
        first = np.arange(0, max(len(words) - self.longest, 1), self.longest)
        last = np.minimum(first + 2 * self.longest, len(words))
        best: dict[int, dict] = {}
        for at in np.flatnonzero(reach[last] - reach[first] >= threshold - 1e-9).tolist():
            low, high = int(first[at]), int(last[at])
            distinct = np.unique(terms[low:high])
            distinct = distinct[distinct >= 0]
            if not len(distinct) or not self.possible(distinct, threshold):
                continue
            hits = self.search(distinct.tolist(), threshold)
            held = shingles(words[low:high]) if hits else set()
            for item, score in hits:
                question, answer = self.parts[item]
                if any(len(part) == 1 and len(next(iter(part))) < SHINGLE for part in (question, answer)):
                    own = held | {tuple(words[i:i + n]) for part in (question, answer) for n in {len(next(iter(part)))}
                                  for i in range(low, high - n + 1)}
                else:
                    own = held
                shares = [len(part & own) / len(part) for part in (question, answer)]
                if min(shares) >= OVERLAP and score > best.get(item, {"score": 0.0})["score"]:
                    best[item] = {"item_id": self.ids[item], "score": float(score), "question_overlap": shares[0],
                                  "answer_overlap": shares[1], "first_word": low, "last_word": high - 1}
        return list(best.values())


LEAK = ("doc_id long, item_id long, score double, question_overlap double, answer_overlap double, "
        "first_word long, last_word long")


def part_statistics(items: DataFrame) -> Callable[[int], Statistics]:
    """Statistics over all ``items`` (``part, text``), with the words that a given part needs."""

    def split(texts, batch):
        words = [WORD.findall(t.decode("utf-8", "replace").lower()) for t in texts]
        return {"part": batch.column(0), "words": [list(set(w)) for w in words], "length": [len(w) for w in words]}

    words = stored(map_texts(items, split, "part long, words array<string>, length long", "part").filter("length > 0"), "item-words")
    count, mean, longest = words.agg(F.count("*"), F.avg("length"), F.max("length")).first()
    held = stored(words.select("part", F.explode("words").alias("word")).groupBy("word")
                  .agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")), "item-word-counts")

    def of(part: int) -> Statistics:
        own = held.filter(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "n").collect()
        return Statistics(count, mean or 0.0, longest or 1, {r["word"]: r["n"] for r in own})

    return of


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document and benchmark item (``item_id, text``) that it holds.

    ``first_word`` and ``last_word`` bound the passage, counted in words of
    letters and digits. Items and texts without a word match nothing. Repeated
    rows are reported each. Without items the result is empty.
    """
    items = items.filter("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    indexes = max(1, -(-count // INDEX_ITEMS), -(-size // INDEX_BYTES))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(indexes)).cast("long"))
    statistics = part_statistics(items)
    found = []
    for number in range(indexes):
        part = items.filter(F.col("part") == number).select("item_id", "text").orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in part], statistics(number)))

        def search(texts, batch, shared=shared):
            rows = [
                {"doc_id": doc, **leak}
                for doc, text in zip(batch.column(0).to_pylist(), texts)
                for leak in shared.value.leaks(text.decode("utf-8", "replace"), threshold)
            ]
            return {name.split(" ")[0]: [r[name.split(" ")[0]] for r in rows] for name in LEAK.split(", ")}

        found.append(map_texts(docs, search, LEAK, "doc_id"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
