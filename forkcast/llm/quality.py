"""A quality classifier: boosted trees over statistics of a document's text."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.labelled import held_out, training_rows
from forkcast.llm.trees import BoostedTrees

ACCEPT = 0.3
MAX_TRAINING_ROWS = 40_000

# Kinds of bytes in UTF-8: letters (all of non-ASCII), digits, white space, marks of ordinary prose, other signs.
KINDS = np.full(256, 4, dtype=np.uint8)
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 0
KINDS[48:58] = 1
KINDS[[*range(9, 14), 32]] = 2
KINDS[[ord(c) for c in ".,;:?'\"()-"]] = 3


def statistics(text: str | None) -> list[float]:
    """What the classifier knows of a text; null and empty texts are alike."""
    data = (text or "").encode("utf-8", "replace")
    kinds = np.bincount(KINDS[np.frombuffer(data, dtype=np.uint8)], minlength=5) / max(1, len(data))
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    return [
        np.log1p(len(words)), len(data) / n, *kinds,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(zip(words, words[1:], words[2:]))) / n,
        sum(map(bytes.isupper, words)) / n,
        np.log1p(len(lines)), len(set(lines)) / len(lines),
    ]


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Fit the classifier on labelled documents that aren't held out, at most ``max_rows``.
    Without labels of both kinds, it gives every text the same score."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    rows = training_rows(documents, labels, "quality", max_rows).select(measured("text").alias("x"), "label").toArrow()
    x = np.array(rows["x"].to_pylist(), dtype=float).reshape(len(rows), len(statistics("")))
    return BoostedTrees().fit(x, rows["label"].to_numpy().astype(float))


def with_quality(documents: DataFrame, model: BoostedTrees, name: str = "score") -> DataFrame:
    """Add the probability that a document is of good quality as column ``name``, in place of one of that name if there is one."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(len(texts), -1)))
    return documents.withColumn(name, score("text"))


def good_documents(documents: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The documents that the classifier accepts."""
    rows = documents.select(F.struct("*").alias("row"), "text")
    return with_quality(rows, fit_quality(documents, labels)).where(F.col("score") >= accept).select("row.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return (with_quality(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")))
