"""Loading the raw exports: the published inspection CSV, and business, tip
and check-in records as JSON."""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.functions.parsing import slash_date
from forkcast.sources.export import read_csv
from forkcast.sources.schemas import SCHEMAS
from forkcast.sources.tables import Tables, table_path

# Columns of the inspection CSV that hold whole numbers; all others are text.
INSPECTION_NUMBERS = {"demerits", "demerits_1"}

# Columns of the JSON exports that are lists; every other value stands in a list of one.
LISTS = {"business": {"attributes", "categories", "hours"}, "tips": set(), "checkins": {"time"}}


def clean_names(headings: list[str]) -> list[str]:
    """Column names from headings: apostrophes go, letters become lower case,
    and whatever is neither letter nor digit becomes one ``_``.  A name that is
    taken gets ``_1``, ``_2`` and so on."""
    names: list[str] = []
    for heading in headings:
        name = re.sub(r"[\W_]+", "_", re.sub("['’]", "", heading).lower()).strip("_")
        free, n = name, 0
        while free in names:
            n += 1
            free = f"{name}_{n}"
        names.append(free)
    return names


def read_inspection_csv(spark: SparkSession, path: str) -> DataFrame:
    """The inspection CSV (a file, or a folder of files with the same heading
    line) under clean column names, with ``inspection_date`` as a date.

    An empty field is null, a quoted empty one an empty text.  Dates that are
    missing or don't exist are null."""
    first_line = spark.read.text(path).first()
    names = clean_names(next(csv.reader([first_line.value])))
    schema = T.StructType([T.StructField(n, T.IntegerType() if n in INSPECTION_NUMBERS else T.StringType()) for n in names])
    return read_csv(spark, path, schema).withColumn("inspection_date", slash_date(F.col("inspection_date")))


def read_json_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One raw table from its JSON lines, in the columns and types of ``SCHEMAS[table]``."""
    fields, lists = SCHEMAS[table].fields, LISTS[table]
    written = T.StructType([f if f.name in lists else T.StructField(f.name, T.ArrayType(f.dataType)) for f in fields])
    rows = spark.read.schema(written).option("mode", "FAILFAST").json(path)
    return rows.select(*(F.col(f.name) if f.name in lists else F.get(f.name, F.lit(0)).alias(f.name) for f in fields))


def load_json_exports(spark: SparkSession, raw_dir: str, data_dir: str) -> Tables:
    """Write the JSON exports ``<raw_dir>/<table>.json`` as typed tables to
    ``data_dir``, where all jobs can read them.  Existing tables are kept: the
    load then fails."""
    for table in LISTS:
        read_json_export(spark, f"{raw_dir}/{table}.json", table).write.parquet(table_path(data_dir, table))
    return Tables(spark, data_dir)
