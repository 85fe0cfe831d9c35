"""Dropping lines that repeat across documents.

The lines seen so far live in levelled runs: written tables of line hashes in
hash order, each with the number of documents that hold the line and the one
that keeps it.  A new batch of documents is matched against the runs and makes
a run of its own, which marks the lines that an earlier run has already.  When
a level has filled up, its runs merge into one run of the next level, so a line
hash is rewritten only a logarithmic number of times however many batches
arrive.  Runs in a folder of the caller's outlast the job: the next delivery of
documents is matched against them without reading the earlier ones again.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.session import Scratch, checkpointed

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["h1", "h2"]
BATCHES = 4


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(documents: DataFrame, min_chars: int = 20) -> DataFrame:
    """``doc_id``, ``position`` (from 0) and two hashes of each line whose key has
    at least ``min_chars`` characters.  Documents without an id have none."""
    return (documents.where("doc_id is not null")
            .select("doc_id", F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
            .select("doc_id", "position", line_key(F.col("line")).alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select("doc_id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))


class Run(NamedTuple):
    first: int
    last: int
    path: str


class LineRuns:
    """The levelled runs of line hashes in ``folder``.  ``fan_out`` runs of one
    level merge into one of the next.

    A run is named after the first and last batch that it holds.  It counts
    once it is written whole, and then stands for all runs within its span, so
    a job that breaks off leaves the runs as they were before or after a step.
    Merged runs are left in place, as others may be reading them.  Only one job
    at a time may add batches.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = 4):
        self.spark, self.folder, self.fan_out = spark, folder, fan_out

    def runs(self) -> list[Run]:
        """The runs in use, in the order of their batches."""
        marks = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*-*/_SUCCESS")
        found = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
        names = [mark.getPath().getParent().getName() for mark in found]
        whole = [Run(*map(int, name.split("-")[:2]), f"{self.folder}/{name}") for name in names]
        used: list[Run] = []
        for run in sorted(whole, key=lambda run: (run.first, -run.last)):
            if not used or run.first > used[-1].last:
                used.append(run)
        return used

    def read(self, run: Run) -> DataFrame:
        return self.spark.read.parquet(run.path)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows.sortWithinPartitions(*HASH).write.parquet(f"{self.folder}/{first}-{last}-{uuid.uuid4().hex[:12]}")

    @staticmethod
    def merge(tables: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, tables).groupBy(*HASH).agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"), F.min("known").alias("known"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch's lines (``doc_id``, ``h1``, ``h2``); no document may be in two batches."""
        runs = self.runs()
        batch = (lines.groupBy(*HASH, "doc_id").agg(F.lit(1).alias("one")).groupBy(*HASH)
                 .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper")))
        if runs:
            # Each line is new in one run only.  Lines without a partner there are new now.
            seen = reduce(DataFrame.union, [self.read(run).where("not known").select(*HASH, F.lit(True).alias("known")) for run in runs])
            batch = batch.join(seen, HASH, "left").withColumn("known", F.coalesce("known", F.lit(False)))
        else:
            batch = batch.withColumn("known", F.lit(False))
        number = runs[-1].last + 1 if runs else 0
        self._write(batch, number, number)
        while len(full := self.runs()[-self.fan_out:]) == self.fan_out and len({run.last - run.first for run in full}) == 1:
            self._write(self.merge([self.read(run) for run in full]), full[0].first, full[-1].last)

    def seen(self, among: DataFrame | None = None) -> DataFrame:
        """One row per line hash: ``h1``, ``h2``, ``documents``, ``keeper``; of the hashes in ``among`` only, if given."""
        tables = [self.read(run) for run in self.runs()]
        if among is not None:
            tables = [rows.join(among, HASH, "left_semi") for rows in tables]
        return (tables[0] if len(tables) == 1 else self.merge(tables)).select(*HASH, "documents", "keeper")


def repeated_lines(documents: DataFrame, min_documents: int = 3, min_chars: int = 20, runs: LineRuns | None = None) -> DataFrame:
    """``doc_id`` and ``dropped``: the positions (from 0) of the lines that a document loses.

    Lines are equal if their keys are (see ``line_key``).  A key of at least
    ``min_chars`` characters that at least ``min_documents`` documents hold
    stays in the document with the largest id only.  Documents that lose
    nothing have no row.  Rows with the same id count as one document, and
    documents without an id neither count nor lose lines.

    With ``runs``, to which the ``hashed_lines`` of ``documents`` must have been
    added, the documents of all batches in them count.
    """
    spark = documents.sparkSession
    with Scratch(spark, "lines") as scratch:
        lines = scratch.keep(hashed_lines(documents, min_chars))
        if runs is None:
            runs = LineRuns(spark, f"{scratch.folder}/runs")
            for batch in range(BATCHES):
                runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == batch))
            seen = runs.seen().withColumn("here", F.col("documents"))
        else:
            here = scratch.keep(lines.groupBy(*HASH).agg(F.count("*").alias("here")))
            seen = runs.seen(among=here).join(here, HASH)
        repeated = scratch.keep(seen.where(F.col("documents") >= min_documents))
        # At most a thousand lines can each be a thousandth of all: these few are
        # broadcast, so that no task gets all copies of a very common line.
        common = F.col("here") * 1000 >= lines.count()
        few = F.broadcast(repeated.where(common))
        matched = lines.join(few, HASH).union(lines.join(few, HASH, "left_anti").join(repeated.where(~common), HASH))
        return checkpointed(matched.where("doc_id <> keeper")
                            .groupBy("doc_id").agg(F.array_sort(F.collect_set("position")).alias("dropped")))


def drop_repeated_lines(documents: DataFrame, min_documents: int = 3, min_chars: int = 20, runs: LineRuns | None = None) -> DataFrame:
    """One row per row of ``documents`` with columns ``row`` (the whole input
    row), ``n_lines`` (before dropping), ``n_dropped`` and ``kept`` (the
    remaining lines joined by line breaks).

    A null text counts as an empty one, which is one empty line.  A document
    that loses every line has an empty ``kept``.  For ``runs``, see ``repeated_lines``.
    """
    rows = documents.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    lost = repeated_lines(documents, min_documents, min_chars, runs).withColumnRenamed("doc_id", "id")
    lines = text_lines(F.col("row.text"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped")),
                       lambda i: F.get(F.col("lines"), i))
    return (rows.join(lost, "id", "left")
            .select("row", "dropped", F.when(F.col("dropped").isNotNull(), lines).alias("lines"),
                    F.size(lines).cast("long").alias("n_lines"))
            .select("row", "n_lines", F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit("")))
                    .otherwise(F.array_join(kept, "\n")).alias("kept")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated lines gone from ``text``.  Documents of
    which nothing but white space is left go, unless they were so before."""
    out = drop_repeated_lines(documents)
    blank = F.btrim("kept", F.lit(WHITE_SPACE)) == ""
    columns = [F.col("kept").alias(c) if c == "text" else F.char_length("kept").cast("long").alias(c) if c == "n_chars"
               else F.col("row").getField(c).alias(c) for c in documents.columns]
    return out.where(~blank | (F.col("n_dropped") == 0)).select(columns)


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated lines does to each document: line counts and a digest of the kept text."""
    out = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
