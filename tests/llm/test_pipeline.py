"""The training-data pipeline on the smallest tables: what each stage may and may not drop."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from helpers import documents, prose
from streamrelay.llm import queries
from streamrelay.llm.text import stored, table

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_stages_keep_the_columns_and_take_effect(spark):
    docs = table(spark, SMALL, "documents")
    kept = [{r["doc_id"] for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, SMALL), name)
        assert docs.columns == corpus_pipeline.COLUMNS
        ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= kept[-1]
        kept.append(set(ids))
    assert len(kept[-1]) > 0.5 * len(kept[0])
    sequences = defaultdict(int)
    for r in corpus_pipeline.pack_sequences(spark, docs, SMALL).collect():
        assert r["doc_id"] in kept[-1]
        sequences[r["sequence_id"]] += r["length"]
    assert sum(n != 2048 for n in sequences.values()) <= 1


def test_stages_take_odd_rows(spark):
    """Nulls, empty and repeated rows, and columns that stages use themselves."""
    rng = random.Random(8)
    texts = [prose(rng, 80) for _ in range(6)]
    rows = [(i, t) for i, t in enumerate(texts)] * 2 + [(None, prose(rng, 80)), (None, None), (10, None), (11, ""), (12, texts[3])]
    docs = documents(spark, [t for _, t in rows], [i for i, _ in rows]).withColumn("n_chars", F.lit(None).cast("long"))
    for data in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            data = stored(stage(spark, data, SMALL), "odd")
            assert data.columns == corpus_pipeline.COLUMNS
        kept = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["text"]) for r in data.collect())
        packed = corpus_pipeline.pack_sequences(spark, data, SMALL).count()
        if kept:
            assert [i for i, _ in kept] == [-1, -1, 0, 1, 2, 3, 4, 5, 10] and {t for i, t in kept if 0 <= i < 10} == set(texts)
        assert (packed > 0) == bool(kept)


@pytest.mark.parametrize("query", [
    queries.repeated_bytes, queries.toxic_documents, queries.repeated_passages, queries.piece_counts,
    queries.quality_verdicts, queries.near_duplicate_groups, queries.document_licences,
])
def test_queries_return_every_document_of_odd_tables(spark, query):
    expected = sorted(r["doc_id"] for r in table(spark, ODD, "documents").select("doc_id").collect())
    assert sorted(r["doc_id"] for r in query(spark, ODD).select("doc_id").collect()) == expected


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r["doc_id"]: r["toxic"] for r in table(spark, folder, "labels").collect()}
    rows = [(r["predicted"], labels[r["doc_id"]]) for r in queries.toxic_documents(spark, folder).collect()
            if r["held_out"] and r["doc_id"] in labels]
    assert sum(a == b for a, b in rows) / len(rows) > 0.93
