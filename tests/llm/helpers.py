"""Small documents that the tests build, with nulls, empty texts, repeats and clashing column names."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, runs string, doc long, anchor string"
WORDS = "ash birch cedar elm fir oak pine rowan willow yew hazel alder maple beech aspen larch".split()


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "s0", "x", -1, None) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(rng: random.Random, n: int) -> str:
    """``n`` made-up words, so that they hardly ever repeat by chance."""
    return " ".join(rng.choice(WORDS) + str(rng.randrange(400)) for _ in range(n))
