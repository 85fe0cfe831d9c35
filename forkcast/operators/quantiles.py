"""Quantile bins that cut by value, so equal values always share a bin.

The cut points come from one global aggregate (``percentile`` or
``percentile_approx``) evaluated as a scalar subquery; every row is then
binned in place, so binning never sorts or gathers the table into one
partition (a global ``ntile`` window would).

Exact ``percentile`` keeps one counter per *distinct* value in its buffer;
use it where the number of distinct values is bounded (rounded rates,
per-state figures) and ``exact=False`` otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.session import checkpointed


def cut_probabilities(n_bins: int) -> list[float]:
    return [i / n_bins for i in range(1, n_bins)]


def quantile_cuts(df: DataFrame, value: str, n_bins: int, exact: bool = True,
                  accuracy: int = 10000) -> Column:
    """Scalar-subquery column holding the ``n_bins - 1`` cut points of
    ``value`` (linear interpolation at position ``1 + (n-1)p`` when exact)."""
    probs = F.array(*[F.lit(p) for p in cut_probabilities(n_bins)])
    v = F.col(value).cast("double")
    agg = F.percentile(v, probs) if exact else F.percentile_approx(v, probs, accuracy)
    return df.select(agg.alias("cuts")).scalar()


def bin_by_cuts(value: Column, cuts: Column, n_cuts: int) -> Column:
    """``1 + number of cut points strictly below value`` (null stays null)."""
    below = [F.when(cuts.getItem(i) < value, 1).otherwise(0) for i in range(n_cuts)]
    return F.when(value.isNotNull(), F.lit(1) + reduce(lambda a, b: a + b, below)).cast("int")


def with_quantile_bin(df: DataFrame, value: str, n_bins: int, out: str,
                      reverse: bool = False, exact: bool = True, over: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = value bin 1..n_bins (``reverse``: n_bins+1-bin, so the
    highest values get 1).  Cut points are computed over ``over`` (default
    ``df``) so bins can be fixed on one set of rows and applied to another."""
    cuts = quantile_cuts(over if over is not None else df, value, n_bins, exact)
    b = bin_by_cuts(F.col(value).cast("double"), cuts, n_bins - 1)
    return df.withColumn(out, (F.lit(n_bins + 1) - b).cast("int") if reverse else b)


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    accuracy: int = 10000) -> DataFrame:
    """Exact interpolated quantiles (position ``1 + (n-1)p`` over the
    non-null values) of several columns without buffering every distinct
    value in one task.

    Values are stacked into (column_name, v) and counted, so that ties are one
    row from there on.  A quantile sketch brackets the order statistics that
    each probability needs.  One counting pass checks the bracket, and only the
    different values inside it are put in order.  Where a bracket misses (a
    column so small that one rank is wider than it), all values of the column
    are.  Output: column_name, p_index, value; no row for a column without values.
    """
    delta = 3.0 / accuracy
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ]))).where(F.col("v").isNotNull())
    fractions = [x for p in probs for x in (max(0.0, p - delta), min(1.0, p + delta))]
    stats = stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", F.array(*map(F.lit, fractions)), accuracy).alias("brackets"))
    position = [F.lit(1.0) + (F.col("n") - 1) * F.lit(p) for p in probs]
    # One row per column and probability.  A sketch can answer differently when
    # it is evaluated again, so its answer is kept for the two passes below.
    targets = checkpointed(stats.select("column_name", F.inline(F.array(*[
        F.struct(F.lit(i).alias("p_index"), F.floor(at).alias("first"), F.ceil(at).alias("second"), (at - F.floor(at)).alias("part"),
                 F.col("brackets")[2 * i].alias("low"), F.col("brackets")[2 * i + 1].alias("high"))
        for i, at in enumerate(position)]))))
    counted = stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("ties"))
    checks = counted.join(F.broadcast(targets), on="column_name").groupBy("column_name", "p_index").agg(
        F.sum(F.when(F.col("v") < F.col("low"), F.col("ties")).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("v") <= F.col("high"), F.col("ties")).otherwise(0)).alias("upto"))
    holds = (F.col("below") < F.col("first")) & (F.col("upto") >= F.col("second"))
    bounds = targets.join(checks, on=["column_name", "p_index"]).withColumn("holds", holds)
    inside = ~F.col("holds") | F.col("v").between(F.col("low"), F.col("high"))
    in_order = Window.partitionBy("column_name", "p_index").orderBy("v")
    last = F.when(F.col("holds"), F.col("below")).otherwise(0) + F.sum("ties").over(in_order)
    ranked = counted.join(F.broadcast(bounds), on="column_name").where(inside).withColumn("last", last)

    def value_at(rank: str) -> Column:
        return F.min(F.when(F.col("last") >= F.col(rank), F.col("v")))

    low, high = value_at("first"), value_at("second")
    return ranked.groupBy("column_name", "p_index", "part").agg((low + F.col("part") * (high - low)).alias("value")).drop("part")
