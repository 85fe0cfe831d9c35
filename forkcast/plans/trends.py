"""Tip sentiment over time: quartiles by state from stored monthly summaries,
and the month in which a restaurant turned better or worse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTERS = (0.25, 0.5, 0.75)
# Items a summary keeps on each level: with 1,600, a quantile's rank is off by
# about 0.2% of the tips, and exact up to 1,600 tips.
SUMMARY_SIZE = 1600


def monthly_sentiment_summaries(scored: DataFrame, business: DataFrame) -> DataFrame:
    """One row per state and month with tips: their number and a quantile
    sketch of their sentiment, of bounded size, which can be merged with others."""
    dated = scored.where("tip_date is not null").select("business_id", F.year("tip_date").alias("year"), F.month("tip_date").alias("month"), "sentiment")
    return dated.join(business.select("business_id", "state"), on="business_id").groupBy("state", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("sentiment", SUMMARY_SIZE).alias("summary"))


def sentiment_quartiles(summaries: DataFrame) -> DataFrame:
    """Quartiles per state and month, and per state and year with ``month``
    null, from the summaries alone."""
    years = summaries.groupBy("state", "year").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("summary", SUMMARY_SIZE).alias("summary"))
    cuts = F.kll_sketch_get_quantile_bigint("summary", F.array(*map(F.lit, QUARTERS)))
    return (summaries.unionByName(years.withColumn("month", F.lit(None).cast("int"))).withColumn("cuts", cuts)
            .select("state", "year", "month", "n", F.col("cuts")[0].alias("q1"), F.col("cuts")[1].alias("median"), F.col("cuts")[2].alias("q3")))


def restaurant_turning_points(scored: DataFrame, min_tips: int = 10, sure: float = 16.0) -> DataFrame:
    """For each restaurant, the month that best parts its tips into an earlier
    and a later period: the cut with the smallest sum of squared differences
    from the mean of each part, with more than ``min_tips`` tips on both sides.

    ``strength`` compares what the cut explains with what is left (an F value);
    up to ``sure`` it counts as no turn.  Tips are added up by month first, and
    a cut's squares follow from the sums on either side of it."""
    s = F.col("sentiment")
    months = (scored.where("tip_date is not null").groupBy("business_id", F.trunc("tip_date", "month").alias("turn_month"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(s).alias("s"), F.sum(s * s).alias("q")))
    whole = Window.partitionBy("business_id")
    before = whole.orderBy("turn_month").rowsBetween(Window.unboundedPreceding, -1)
    cuts = months.select("business_id", "turn_month", *(F.sum(c).over(w).alias(f"{c}_{name}") for c in ("n", "s", "q") for name, w in (("all", whole), ("before", before))))
    cuts = cuts.where((F.col("n_before") > min_tips) & (F.col("n_all") - F.col("n_before") > min_tips))
    n, n1, s1 = F.col("n_all"), F.col("n_before"), F.col("s_before")
    n2, s2 = n - n1, F.col("s_all") - s1
    cuts = cuts.withColumns({"total": F.col("q_all") - F.col("s_all") * F.col("s_all") / n, "left": F.col("q_all") - s1 * s1 / n1 - s2 * s2 / n2,
                             "mean_before": s1 / n1, "mean_after": s2 / n2})
    cuts = cuts.withColumn("left", F.when(F.col("left") > 1e-9, F.col("left")).otherwise(0.0)).withColumn("least", F.min("left").over(whole))
    best = (cuts.where(F.col("left") <= F.col("least") + 1e-9).groupBy("business_id")
            .agg(F.min(F.struct("turn_month", "n_all", "total", "left", "mean_before", "mean_after")).alias("cut")).select("business_id", "cut.*"))
    gain = F.col("total") - F.col("left")
    return best.select(
        "business_id", n.alias("tip_count"), "turn_month", "mean_before", "mean_after",
        F.when(F.col("left") > 0, (n - 2) * gain / F.col("left")).alias("strength"),
        F.when(gain <= sure * F.col("left") / (n - 2) + 1e-9, "none").when(F.col("mean_after") > F.col("mean_before"), "better").otherwise("worse").alias("turn"))
