"""Incremental tip roll-ups.

Tips arrive as files in a folder and are read as a stream with the declared
schema.  Aggregation state lives in the state store under the query's
checkpoint folder, so a stopped query resumes where it left off.

Each micro-batch adds the rows of the keys that it changed, with its number, to
the result folder, and readers take the newest row of each key.  A batch that is
replayed after a failure adds equal rows, which changes nothing.  Results whose
rows can also vanish are replaced as a whole instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from forkcast.plans.flatten import is_restaurant
from forkcast.plans.text import lexicon_hits, polar_counts, tip_date
from forkcast.functions.text import tokens
from forkcast.sources.schemas import TIPS


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows from one Parquet file or from a folder to which part files are added."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a plain path, a stream takes folders only; as a pattern, files too.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def tip_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, TIPS, max_files_per_trigger)


def tip_totals_state(stream: DataFrame) -> DataFrame:
    """Running tips and likes per business (likes null once any is null)."""
    return stream.groupBy("business_id").agg(
        F.when(F.count_if(F.col("likes").isNull()) > 0, F.lit(None))
        .otherwise(F.sum(F.col("likes").cast("double"))).cast("double").alias("total_num_tip_likes"),
        F.count(F.lit(1)).alias("total_num_tips"))


def yearly_sentiment_state(stream: DataFrame, business: DataFrame, words: DataFrame) -> DataFrame:
    """Running tip count and sentiment sum per (restaurant, year).  No
    watermark: late tips of any year still count (state is one row per
    business-year)."""
    rest = business.where(is_restaurant()).select("business_id")
    # Tips with no lexicon hit add nothing; keeping them out of the state
    # needs a filter, done inside a one-element array so tokens are built once.
    packed = F.array(F.struct(F.col("business_id"), F.year(tip_date()).alias("year"),
                              lexicon_hits(tokens(F.col("text")), polar_counts(words)).alias("h")))
    kept = F.filter(packed, lambda r: ((r["h"]["positive"] + r["h"]["negative"]) > 0) & r["year"].isNotNull())
    scored = (stream.join(rest, on="business_id", how="left_semi").select(F.inline(kept))
              .select("business_id", "year", (F.col("h.positive") - F.col("h.negative")).alias("sentiment")))
    return scored.groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("tip_count"), F.sum("sentiment").alias("sentiment_sum"))


def follow(state: DataFrame, changes_path: str, checkpoint_path: str) -> None:
    """Process everything available now, keep progress in ``checkpoint_path``
    and add the changed rows of ``state`` to ``changes_path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(changes_path)
    _run(state.writeStream.outputMode("update").foreachBatch(write), checkpoint_path)


def newest(changes: DataFrame, *keys: str) -> DataFrame:
    """The rows as they are now, from all changes written by ``follow``."""
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row")).select(*keys, "row.*")


def _overwrite_sink(result_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)
    return write


def run_to_end(state: DataFrame, result_path: str, checkpoint_path: str) -> None:
    """Process everything available now, keep progress in ``checkpoint_path``
    and leave the full current state in ``result_path``."""
    _run(state.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(result_path)), checkpoint_path)


def _run(writer: DataStreamWriter, checkpoint_path: str) -> None:
    q = writer.option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
