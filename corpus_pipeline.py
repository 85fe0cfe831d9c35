"""From raw documents to a training mix.

``STAGES`` lists the steps in order.  Each takes the session, the documents
its predecessor kept and the folder of the raw tables; ``run`` applies them,
writing the documents after each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.llm.decontamination import without_leaks
from forkcast.llm.line_dedup import without_repeated_lines
from forkcast.llm.mixing import mixed_documents
from forkcast.llm.quality import good_documents
from forkcast.llm.simhash import one_of_each_group
from forkcast.session import Scratch, checkpointed


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat across documents."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the sources by their weights; ``copies`` says how often a document is in the mix."""
    return mixed_documents(docs)


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the raw documents.  The tables in between are deleted."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with Scratch(spark, "corpus") as scratch:
        for _, stage in STAGES:
            docs = scratch.keep(stage(spark, docs, data_dir))
        return checkpointed(docs)
