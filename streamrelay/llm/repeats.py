"""Finds every window of a fixed length that occurs more than once in a corpus.

Shuffling one row per window would take many times the size of the texts, so
windows travel together:

1. Each window has an anchor: of the short stretches in it, the first with the
   smallest digest. Equal windows have equal anchors at equal places.
   Neighbouring windows mostly share theirs; such a run becomes one row, named
   by the digest of all it covers.
2. Runs whose anchor occurs nowhere else hold no repeated window and go.
3. Of the others, runs that are equal as a whole repeat in all their windows.
4. What remains are the edges of repeated passages: runs that share an anchor
   but not all their text. One run of each kind brings its text along. It is cut
   into ever shorter pieces, which are compared as in steps 2 and 3, down to
   single windows.

The result is exact: no group is capped, sampled or gathered in one place.
Names are compared within an anchor, so two stretches are taken as equal only if
two 64-bit digests agree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from streamrelay.llm.sequences import Digests, sliding_min
from streamrelay.llm.text import record_batch, slices, stored

PLACE_BITS = 22
SEGMENT = 1 << 17
LAST = 2**63 - 1


@dataclass(frozen=True)
class Windows:
    """Windows of ``size`` elements, with anchors of ``anchor`` elements.

    ``values`` turns bytes into one number per element. ``spans`` gives the first
    byte and the end of every element. Undecided runs are cut into pieces of
    as many windows as ``pieces`` says, one length after the other, before
    single windows are compared.
    """

    size: int
    anchor: int
    values: Callable[[np.ndarray], np.ndarray]
    spans: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    pieces: tuple[int, ...] = ()


def runs(texts: list[bytes], windows: Windows) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor, of all ``texts``.

    ``text`` is the text's index, ``first`` the first window, ``count`` how many
    follow each other, ``lead`` the anchor's distance from ``first``.
    """
    parts, group, length = [], [], 0
    for index, text in enumerate(texts):
        values = windows.values(np.frombuffer(text, np.uint8))
        if len(values) < windows.size:
            continue
        for at in range(0, len(values) - windows.size + 1, SEGMENT):
            piece = values[at:at + SEGMENT + windows.size - 1]
            group.append((index, at, piece))
            length += len(piece)
            if length >= SEGMENT:
                parts.append(_runs(group, windows))
                group, length = [], 0
    if group:
        parts.append(_runs(group, windows))
    names = ("text", "anchor", "digest", "first", "count", "lead")
    return {n: np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i, n in enumerate(names)}


def _runs(group: list[tuple[int, int, np.ndarray]], windows: Windows) -> tuple[np.ndarray, ...]:
    lengths = np.array([len(v) for _, _, v in group])
    begin = np.cumsum(lengths) - lengths
    digests = Digests(np.concatenate([v for _, _, v in group]))
    names = digests.every(windows.anchor)
    place = np.arange(len(names), dtype=np.uint64)
    low = np.uint64((1 << PLACE_BITS) - 1)
    best = (sliding_min((names & ~low) | place, windows.size - windows.anchor + 1) & low).astype(np.int64)
    owner = np.repeat(np.arange(len(group)), lengths)[:len(best)]
    inside = np.arange(len(best)) + windows.size <= (begin + lengths)[owner]
    # A window that crosses into the next text ends the run before it and starts none.
    label = np.where(inside, best, -1 - owner)
    start = np.flatnonzero(np.concatenate(([True], label[1:] != label[:-1])))
    end = np.append(start[1:], len(label))
    start, end = start[inside[start]], end[inside[start]]
    of = owner[start]
    texts, at = np.array([i for i, _, _ in group]), np.array([a for _, a, _ in group])
    return (
        texts[of], names[best[start]].view(np.int64), digests.of(start, end + windows.size - 1).view(np.int64),
        start - begin[of] + at[of], end - start, best[start] - start,
    )


def _map(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to batches as dictionaries of Arrow columns."""
    fields = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        for batch in slices(batches):
            yield record_batch(function({n: batch.column(i) for i, n in enumerate(batch.schema.names)}), fields)

    return rows.mapInArrow(run, schema)


def numbered(docs: DataFrame, *carried: str) -> DataFrame:
    """``docs`` with a number ``doc`` for every row, which rises with ``doc_id``; null comes last.

    This is ``doc_id`` itself unless rows share one. Then all rows are sorted by
    it and their text, and numbered in that order, so that each row is a
    document of its own.
    """
    rows = docs.select("doc_id", "text", F.struct("doc_id", *carried).alias("carried"))
    if docs.groupBy("doc_id").agg(F.count("*").alias("times")).filter("times > 1").isEmpty():
        return rows.withColumn("doc", F.coalesce("doc_id", F.lit(LAST)))
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("place")]
    placed = rows.withColumn("place", F.monotonically_increasing_id())
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.withColumn("doc", F.monotonically_increasing_id()).drop("place"), "repeats-numbered")


def _texts(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select("doc", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *more)


RUN = "anchor long, digest long, doc long, first long, count int, lead int"


def _doc_runs(docs: DataFrame, windows: Windows) -> DataFrame:
    def emit(columns):
        found = runs(columns["text"].to_pylist(), windows)
        return found | {"doc": columns["doc"].to_numpy()[found["text"]]}

    return _map(_texts(docs), emit, RUN)


def _with_text(rows: DataFrame, wanted: DataFrame, windows: Windows, *keys: str) -> DataFrame:
    """``wanted`` runs with the bytes that their windows cover.

    ``rows`` (``keys``, ``text``, ``base``) hold the bytes; ``base`` is their first element's number.
    """
    def cut(columns):
        out = {n: [] for n in ("anchor", "doc", "run", "first", "count", "lead", "covered")}
        for doc, base, text, own in zip(*(columns[n].to_pylist() for n in ("doc", "base", "text", "runs"))):
            begin, end = windows.spans(np.frombuffer(text, np.uint8))
            for run in own:
                low = run["first"] - base
                last = low + run["count"] + windows.size - 2
                if last < len(end):
                    for name in ("anchor", "run", "first", "count", "lead"):
                        out[name].append(run[name])
                    out["doc"].append(doc)
                    out["covered"].append(text[begin[low]:end[last]])
        return out

    by_key = wanted.groupBy(*keys).agg(F.collect_list(F.struct("anchor", "run", "first", "count", "lead")).alias("runs"))
    return _map(rows.join(by_key, list(keys)).select("doc", "base", "text", "runs"), cut,
                "anchor long, doc long, run long, first long, count int, lead int, covered binary")


def _pieces(runs_with_text: DataFrame, windows: Windows, length: int) -> DataFrame:
    """Cut runs into pieces of ``length`` windows, at places counted from the anchor.

    ``digest`` names all that a piece covers; ``core`` what all windows between
    its two cuts have in common, even where the run ends before the cut.
    """
    def cut(columns):
        texts = columns["covered"].to_pylist()
        values = [windows.values(np.frombuffer(t, np.uint8)) for t in texts]
        sizes = np.array([len(v) for v in values])
        digests = Digests(np.concatenate(values))
        count, lead = (columns[n].to_numpy().astype(np.int64) for n in ("count", "lead"))
        skip = (lead + 1) % length  # windows before the first cut
        pieces = (skip > 0) + np.maximum(-(-(count - skip) // length), 0)
        of = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        nth = nth - (skip > 0)[of]
        slot = skip[of] + nth * length
        low, high = np.maximum(slot, 0), np.minimum(slot + length, count[of])
        begin = (np.cumsum(sizes) - sizes)[of]
        first = columns["first"].to_numpy()[of]
        return {
            "anchor": columns["anchor"].to_numpy()[of], "doc": columns["doc"].to_numpy()[of],
            "digest": digests.of(begin + low, begin + high + windows.size - 1).view(np.int64),
            "core": digests.of(begin + slot + length - 1, begin + slot + windows.size).view(np.int64),
            "run": columns["run"].to_numpy()[of], "first": first + low, "count": high - low, "lead": lead[of] - low,
        }

    return _map(runs_with_text, cut, RUN + ", core long, run long")


def _repeated(rows: DataFrame, anywhere: bool, *names: str) -> DataFrame:
    """Names that more than one row has, in different documents unless ``anywhere``."""
    groups = rows.groupBy(*names)
    if anywhere:
        return groups.agg(F.count("*").alias("times")).filter("times > 1").select(*names)
    return groups.agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest")).filter("earliest < latest").drop("latest")


def _judged(rows: DataFrame, anywhere: bool, *keys: str) -> DataFrame:
    """Runs that are ``copied`` as a whole, and those to be ``shown`` in shorter pieces.

    The latter are one of each kind, or all in the kind's first document, where
    the same ``keys`` occur with different digests.
    """
    kinds = stored(
        rows.groupBy(*keys, "digest").agg(F.min(F.struct("doc", "first")).alias("one"), F.count("*").alias("times")),
        "repeats-kinds")
    several = kinds.groupBy(*keys).agg((F.count("*") > 1).alias("mixed"), F.sum("times").alias("all")).filter("all > 1")
    if anywhere:
        copied, shown = F.col("times") > 1, F.struct("doc", "first") == F.col("one")
    else:
        copied, shown = F.col("doc") > F.col("one.doc"), F.col("doc") == F.col("one.doc")
    told = kinds.join(several, list(keys)).select(*keys, "digest", "one", "times", "mixed")
    return stored(
        rows.join(told, [*keys, "digest"])
        .select("anchor", "doc", "run", "first", "count", "lead", copied.alias("copied"), (shown & F.col("mixed")).alias("shown"))
        .filter("copied or shown"), "repeats-judged")


def repeated_windows(docs: DataFrame, windows: Windows, anywhere: bool) -> DataFrame:
    """Runs ``doc, first, count`` of all windows of ``numbered`` documents that are repeated.

    With ``anywhere`` a window counts if it starts at another place too, in the
    same document or not. Without, it counts if a document with a smaller number
    holds it.
    """
    every = _doc_runs(docs, windows)
    near = stored(every.join(_repeated(every, anywhere, "anchor").select("anchor"), "anchor"), "repeats-near")
    judged = _judged(near.withColumn("run", F.col("first")), anywhere, "anchor")
    found = [judged.filter("copied").select("doc", "first", "count")]
    whole_texts = _texts(docs).withColumn("base", F.lit(0))
    edges = stored(_with_text(whole_texts, judged.filter("shown"), windows, "doc"), "repeats-edges")
    run_texts = edges.select("doc", "run", F.col("run").alias("base"), F.col("covered").alias("text"))
    for length in windows.pieces:
        pieces = _pieces(edges, windows, length)
        judged = _judged(stored(pieces, "repeats-pieces"), anywhere, "anchor", "core")
        found.append(judged.filter("copied").select("doc", "first", "count"))
        edges = _with_text(run_texts, judged.filter("shown"), windows, "doc", "run")
    single = stored(_pieces(edges, windows, 1).select("anchor", "digest", "doc", "first", "count"), "repeats-single")
    same = single.join(_repeated(single, anywhere, "anchor", "digest"), ["anchor", "digest"])
    found.append((same if anywhere else same.filter("doc > earliest")).select("doc", "first", "count"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def cut_documents(docs: DataFrame, found: DataFrame, cut: Callable, schema: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``cut`` to every text of ``numbered`` documents and its repeated runs (null where there are none).

    ``cut`` returns the columns of ``schema`` as a tuple. They follow ``doc_id``
    in the result; the ``carried`` columns come last.
    """
    names = T.StructType.fromDDL(schema).names

    def run(columns):
        results = [cut(t, own) for t, own in zip(columns["text"].to_pylist(), columns["runs"].to_pylist())]
        return dict(zip(names, zip(*results))) | {"carried": columns["carried"]}

    by_doc = found.groupBy("doc").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    return _map(_texts(docs, "carried").join(by_doc, "doc", "left"), run, f"{schema}, carried {dict(docs.dtypes)['carried']}").select(
        "carried.doc_id", *names, *(F.col("carried")[c].alias(c) for c in carried))


def covered(n_elements: int, own: list[dict] | None, size: int) -> np.ndarray:
    """Which elements lie in a repeated window."""
    depth = np.zeros(n_elements + 1, np.int64)
    if own:
        first = np.array([r["first"] for r in own])
        end = first + np.array([r["count"] for r in own]) + size - 1
        np.add.at(depth, np.minimum(first, n_elements), 1)
        np.add.at(depth, np.minimum(end, n_elements), -1)
    return np.cumsum(depth[:-1]) > 0
