"""Readers for the raw tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files).  Readers always pass the declared schema, so Parquet column
pruning and filter push-down apply and no schema inference job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, d).business`` reads ``business``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
