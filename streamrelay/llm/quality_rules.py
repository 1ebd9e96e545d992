"""Quality rules whose cutoffs come from the documents' own distribution.

A fixed cutoff that suits English news rejects German forums. Here every
measure is summarised per language and source, and a document is judged
against its own group: it fails where a measure lies far outside the middle
half of the group's values.

The summary is a histogram with bins of about 2 % relative width, kept as
rows ``(lang, source, measure, bin, n)``. Such sketches merge by adding counts,
do not depend on the order of the rows, and hold a bounded number of bins
however many documents a group has. Every group's sketch also takes in a fixed
number of documents that stand for its language. They shape the cutoffs of a
small group and fade as it grows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay.llm.text import SPACES, byte_counts, map_texts, stored

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
#: Per measure: the least spread that the middle half of a group is taken to have.
MEASURES = {"symbols": 0.05, "capitals": 0.05, "dup_lines": 0.05, "repeats": 0.05, "word_length": 0.5}
#: A value fails when it lies more than this many spreads outside the middle half.
REACH = 4.0
#: Documents of its language that every group's sketch takes in.
PRIOR = 50
BIN_WIDTH = 0.02

COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_capitals long, n_lines long, "
    "n_dup_lines long, n_repeat_words long"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(known) + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[starts + shift] = True
    return int(covered.sum())


def _count(text: bytes) -> tuple[int, ...]:
    words, of = text.split(), byte_counts(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    spaces = sum(int(of[b]) for b in SPACES)
    return (
        len(words),
        len(text) - int(of[0x80:0xC0].sum()) - spaces,
        sum(int(of[b]) for b in SYMBOLS),
        int(of[65:91].sum()),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def text_counts(docs: DataFrame, *keys: str) -> DataFrame:
    """The columns of ``COUNTS`` for every row, beside the ``keys`` columns."""
    names = [c.split(" ")[0] for c in COUNTS.split(", ")]

    def count(texts, batch):
        columns = np.array([_count(t) for t in texts], np.int64).T
        return dict(zip(names, columns)) | {k: batch.column(i) for i, k in enumerate(keys)}

    types = dict(docs.select(*keys).dtypes)
    schema = ", ".join([f"{k} {types[k]}" for k in keys] + [COUNTS])
    return map_texts(docs, count, schema, *keys)


def measures() -> dict[str, Column]:
    """Each measure as a share or mean per word or line."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / words,
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeats": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def _with_language(sketch: DataFrame) -> DataFrame:
    """``sketch`` with ``PRIOR`` documents more per group, at even steps through the values of its language."""
    steps = F.array(*[F.lit((i + 0.5) / PRIOR) for i in range(PRIOR)])
    typical = sketch.groupBy(F.col("lang").alias("of_lang"), F.col("measure").alias("of_measure")).agg(
        F.percentile("value", steps, F.col("n")).alias("typical"))
    prior = (
        sketch.select("lang", "source", "measure").distinct()
        .join(typical, F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("measure") == F.col("of_measure")))
        .select("lang", "source", "measure", F.explode("typical").alias("value"), F.lit(1).cast("long").alias("n"))
    )
    return sketch.unionByName(prior)


def _fences(sketch: DataFrame) -> DataFrame:
    """Per language and source, the range of each measure that passes."""
    quarters = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75)), F.col("n"))
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.element_at(
        F.create_map(*[F.lit(x) for item in MEASURES.items() for x in item]), F.col("measure")))
    return (
        sketch.groupBy("lang", "source", "measure")
        .agg(quarters.alias("q"))
        .select("lang", "source", "measure",
                (F.col("q")[0] - REACH * spread).alias("low"), (F.col("q")[1] + REACH * spread).alias("high"))
        .groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"))
        .agg(F.map_from_entries(F.collect_list(F.struct("measure", F.struct("low", "high")))).alias("fences"))
    )


def judge(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id, text, lang, source``).

    Returns ``doc_id``, the counts, ``base_failed`` (too short or repetitive
    whatever its group) and ``kept``. Null languages and sources form groups
    of their own. Documents that fail the base rules do not shape the
    cutoffs. Repeated rows are judged each; an empty table gives no rows.
    """
    counts = stored(text_counts(docs, "doc_id", "lang", "source"), "quality-counts").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    )
    values = F.explode(F.map_from_arrays(
        F.array(*map(F.lit, MEASURES)), F.array(*[measures()[m] for m in MEASURES]))).alias("measure", "exact")
    step = float(np.log1p(BIN_WIDTH))
    value = F.when(F.col("exact") < 1e-4, 0.0).otherwise(F.exp(F.round(F.log("exact") / step) * step))
    sketch = stored(
        counts.filter(~F.col("base_failed")).select("lang", "source", values)
        .groupBy("lang", "source", "measure", value.alias("value")).agg(F.count("*").alias("n")),
        "quality-sketch",
    )
    cutoffs = _fences(_with_language(sketch))
    inside = F.lit(True)
    for name, value in measures().items():
        inside = inside & value.between(F.col("fences")[name]["low"], F.col("fences")[name]["high"])
    return (
        counts.join(cutoffs, F.col("lang").eqNullSafe(F.col("of_lang"))
                    & F.col("source").eqNullSafe(F.col("of_source")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept")
    )
