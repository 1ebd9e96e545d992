"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before it kept, as ``(spark, docs,
tables_dir)``, and all but the last return them with the same columns.
``tables_dir`` also holds the ``labels`` and ``benchmark`` tables.

In every stage a null text counts as empty, and rows without a ``doc_id`` stay,
as no decision can name them. Rows that share a ``doc_id`` share decisions. An empty
table gives no rows, and columns other than those of ``documents`` are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.llm import decontamination, packing, simhash, substring_dedup, toxicity
from streamrelay.llm.queries import held_out, tokenizer_file
from streamrelay.llm.text import stored, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    Without labels of both kinds every document has the same score, and all or
    none of them stay.
    """
    labels = table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return _without(docs, toxicity.score(docs, toxicity.fit(docs, labels)).filter("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and repeated rows once.

    Texts without words form one group.
    """
    groups = simhash.near_duplicates(docs, shingle=4, radius=4)
    return _without(docs, groups.filter("doc_id != component_id")).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document that consists of them goes.

    Texts without words have nothing to cut and stay.
    """
    return (
        substring_dedup.remove_repeated_passages(docs, carried=("lang", "source"))
        .filter("n_removed = 0 or n_removed < n_words")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(COLUMNS)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, question and answer. Empty items match nothing."""
    return _without(docs, decontamination.find_leaks(docs, table(spark, tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences; an empty text is one closing token."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written before the next begins."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
