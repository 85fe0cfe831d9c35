"""Writers: the restaurant summary as CSV (exact round trip) and a summary
table refreshed by upserting batches of business records."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.plans.flatten import activity_rollup, is_restaurant

CSV_SUMMARY_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("total_num_tip_likes", T.DoubleType()), T.StructField("total_num_tips", T.LongType()),
    T.StructField("num_checkins", T.DoubleType()),
])

# CSV options shared by writer and reader so text survives unchanged: quoted
# fields may hold commas, quotes (doubled) and newlines; blanks are kept.  A
# null is an empty field and an empty text a quoted one.
CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
WRITTEN = {"nullValue": "", "emptyValue": '""'}
# The reader turns empty fields into a mark that no text holds, and that into null.
READ = {"nullValue": "\x00", "emptyValue": ""}


def restaurant_summary(business: DataFrame, tips: DataFrame, checkins: DataFrame) -> DataFrame:
    """Restaurants left-joined to tip and check-in totals (a business with
    two check-in rows appears twice)."""
    rest = business.where(is_restaurant()).select(
        "business_id", "name", "address", "city", "state", "stars", "review_count")
    return rest.join(activity_rollup(tips, checkins), on="business_id", how="left").select(
        *[f.name for f in CSV_SUMMARY_SCHEMA.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a UTF-8 CSV folder with a header; replaces ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, **WRITTEN).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = CSV_SUMMARY_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, **READ).csv(path)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


# -------------------------------------------------------------------- upsert

def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the summary table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    done = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
    return spark.read.schema(CSV_SUMMARY_SCHEMA).parquet(max(d.getPath().getParent().toString() for d in done))


def write_summary(summary: DataFrame, path: str) -> None:
    """Add a version of the summary table.  Readers see the old one until it is complete."""
    summary.write.parquet(f"{path}/version-{time.time_ns():020d}")


def upsert_summary(spark: SparkSession, path: str, batch: DataFrame, tips: DataFrame, checkins: DataFrame) -> DataFrame:
    """Merge a batch of business records into the summary table at ``path``.

    All rows of a batch business_id are replaced together, and a business that
    is no restaurant any more loses its rows.  A business_id repeated in the
    batch raises ``ValueError`` before anything is written.  Rerunning a batch
    gives the same table."""
    dup = batch.groupBy("business_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if not dup.isEmpty():
        raise ValueError("batch repeats a business_id; nothing written")
    kept = read_summary(spark, path).join(batch.select("business_id"), on="business_id", how="left_anti")
    write_summary(kept.unionByName(restaurant_summary(batch, tips, checkins)), path)
    return read_summary(spark, path)
