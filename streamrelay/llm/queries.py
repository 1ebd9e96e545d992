"""The operators applied to a folder of tables, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.llm import (
    byte_dedup, decontamination, license_scan, packing, quality_model, quality_rules, simhash, substring_dedup, token_counts, toxicity,
    url_filter, url_labels,
)
from streamrelay.llm.text import table

URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id) -> F.Column:
    """Every fifth document by a checksum of its id; its label is never learnt from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of ``documents`` inside repeated strings of 200 bytes, and a digest of the rest."""
    return byte_dedup.remove_repeated_bytes(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.score(docs, toxicity.fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of ``documents`` in passages of 13 words that an earlier document holds, and a digest of the rest."""
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return substring_dedup.remove_repeated_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, judged against its language and source."""
    return quality_rules.judge(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out third."""
    docs = table(spark, tables_dir, "documents")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = quality_model.fit(docs, table(spark, tables_dir, "labels").filter(~held))
    return quality_model.score(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=4, radius=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    labelled = spark.createDataFrame(url_labels.rows(), "url string, blocked int")
    return url_filter.judge(table(spark, tables_dir, "pages"), URL_RULES, url_filter.train(labelled))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, question and answer."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states."""
    return license_scan.scan(table(spark, tables_dir, "documents"))
