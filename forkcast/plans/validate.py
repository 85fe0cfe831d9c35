"""Tip validation: rows later jobs cannot use, one row per failed check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.plans.text import tip_date
from forkcast.session import broadcast_if_small

REASONS = ["bad_date", "empty_text", "unknown_business", "null_likes"]


def failed_tips(tips: DataFrame, business: DataFrame, broadcast_rows: int = 2_000_000) -> DataFrame:
    """(business_id, user_id, date, reason) for every failed check."""
    known = broadcast_if_small(business.select("business_id").distinct()
                               .withColumn("__known", F.lit(True)), broadcast_rows)
    rows = tips.join(known, on="business_id", how="left")
    checks = F.array(
        F.when(tip_date().isNull(), F.lit("bad_date")),
        F.when(F.col("text").isNull() | F.col("text").rlike(r"^\s*$"), F.lit("empty_text")),
        F.when(F.col("__known").isNull(), F.lit("unknown_business")),
        F.when(F.col("likes").isNull(), F.lit("null_likes")),
    )
    reasons = F.filter(checks, lambda r: r.isNotNull())
    return rows.select("business_id", "user_id", "date", F.explode(reasons).alias("reason"))


def reason_counts(failed: DataFrame) -> DataFrame:
    return failed.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
