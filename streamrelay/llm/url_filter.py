"""Allows or blocks pages by their URL alone, before anything is fetched or parsed.

Rules for hosts and paths come first; the longest one that fits decides. All
other URLs go to a logistic regression on hashed character n-grams of host and
path, trained on a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAMS = (3, 4, 5)
FEATURES = 1 << 16


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty where there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits as ``(length, rule, verdict)``, or null."""
    fits = [
        F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
               F.struct(F.lit(len(r.name)).alias("length"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in rules
    ]
    return F.array_max(F.array_compact(F.array(*fits))) if fits else F.lit(None).cast(
        "struct<length:int,rule:string,verdict:string>")


def _ngrams(host: Column, path: Column) -> Column:
    """Distinct character n-grams, those of the host marked apart from those of the path."""
    def cut(text: Column, mark: str) -> Column:
        text = F.concat(F.lit("^"), text, F.lit("$"))
        return F.flatten(F.array(*[
            F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))),
                        lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
            for n in NGRAMS]))
    return F.array_distinct(F.concat(cut(host, "h"), cut(path, "p")))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on ``labelled`` (``url``, ``blocked`` 0 or 1); rows with a null are left out."""
    rows = labelled.filter("url is not null and blocked is not null").select(
        _ngrams(host_of(F.col("url")), path_of(F.col("url"))).alias("ngrams"), F.col("blocked").cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]).fit(rows)


def judge(pages: DataFrame, rules: list[Rule], model: PipelineModel) -> DataFrame:
    """``page_id, host, path, rule`` and ``verdict`` of every row of ``pages`` (``page_id, url``).

    Null URLs and those without ``://`` have an empty host and path, fit no
    rule and are left to the model. Repeated rows are judged each.
    """
    host, path = F.col("host"), F.col("path")
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = model.transform(parts.withColumn("ngrams", _ngrams(host, path)))
    return scored.withColumn("fit", fitting_rule(rules, host, path)).select(
        "page_id", "host", "path", F.col("fit")["rule"].alias("rule"),
        F.coalesce(F.col("fit")["verdict"], F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"),
    )
