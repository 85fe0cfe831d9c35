"""Profiles and distributions: frequency tables, null profiles, histograms,
six-number summaries.  All are single aggregates with partial (map-side)
aggregation; totals come from scalar subqueries, not global windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.operators.quantiles import exact_quantiles


def total_rows(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar-subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def frequency(df: DataFrame, column: str, percent_of: Column | None = None) -> DataFrame:
    """One row per distinct value (null its own row): ``n`` and ``percent``."""
    total = percent_of if percent_of is not None else total_rows(df)
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("percent", F.lit(100.0) * F.col("n") / total))


def frequency_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long frequency table over several columns: (column_name, value, n, percent).
    Values are compared as text; one pass over ``df``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    long = df.select(F.inline(pairs))
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("percent", F.lit(100.0) * F.col("n") / total_rows(df)))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, empties ('' after trimming white space for strings,
    no elements for arrays, 0 otherwise) and rows, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            empty = F.count_if(c.rlike(r"^\s*$"))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
            empty = F.count_if(F.size(c) == 0)
        else:
            empty = F.lit(0).cast("long")
        aggs.append(empty.alias(f"e__{f.name}"))
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.col(f"`n__{f.name}`").alias("nulls"),
                              F.col(f"`e__{f.name}`").alias("empties"),
                              F.col("__rows").alias("rows")) for f in df.schema.fields])
    return one.select(F.inline(rows))


def six_number_summary(df: DataFrame, columns: list[str], exact: bool = True) -> DataFrame:
    """min, q1, median, mean, q3, max and nulls per numeric column.

    Quartiles interpolate linearly at position ``1 + (n-1)p``.  Exact
    quartiles come from ``exact_quantiles`` (sketch-bracketed order
    statistics), so no task buffers every distinct value; ``exact=False``
    uses ``percentile_approx``."""
    probs = [0.25, 0.5, 0.75]
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        parts = [F.lit(c).alias("column_name"), F.min(v).alias("min"), F.avg(v).alias("mean"),
                 F.max(v).alias("max"), F.count_if(v.isNull()).alias("nulls")]
        if not exact:
            q = F.percentile_approx(v, F.array(*[F.lit(p) for p in probs]), 10000).cast("array<double>")
            parts += [q.getItem(i).alias(n) for i, n in enumerate(["q1", "median", "q3"])]
        aggs.append(F.struct(*parts).alias(c))
    one = df.agg(*aggs).select(F.inline(F.array(*[F.col(c) for c in columns])))
    if exact:
        q = exact_quantiles(df, columns, probs).groupBy("column_name").agg(
            *[F.max(F.when(F.col("p_index") == i, F.col("value"))).alias(n)
              for i, n in enumerate(["q1", "median", "q3"])])
        one = one.join(q, on="column_name", how="left")
    return one.select("column_name", "min", "q1", "median", "mean", "q3", "max", "nulls")


def histogram(df: DataFrame, value: str, breaks: list[float], group_cols: list[str] | None = None,
              density: bool = False) -> DataFrame:
    """Counts in right-closed bins ``(b[i-1], b[i]]``, the lowest bin also
    closed on the left; values outside the breaks (or null) are dropped.

    Returns group columns, ``bin_low``, ``bin_high``, ``n`` and, with
    ``density``, ``n / (group rows kept * bin width)``."""
    group_cols = group_cols or []
    v = F.col(value).cast("double")
    edges = F.array(*[F.lit(float(b)) for b in breaks])
    idx = F.greatest(F.lit(1), F.size(F.filter(edges, lambda b: b < v)))
    kept = df.where(v.isNotNull() & (v >= breaks[0]) & (v <= breaks[-1]))
    binned = kept.select(*group_cols, idx.alias("__bin"))
    counts = binned.groupBy(*group_cols, "__bin").agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(*group_cols,
                        F.element_at(edges, F.col("__bin")).alias("bin_low"),
                        F.element_at(edges, F.col("__bin") + 1).alias("bin_high"), "n")
    if density:
        # The grouped result is tiny (groups x bins), so a window over it is cheap.
        from pyspark.sql import Window
        w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
        width = F.col("bin_high") - F.col("bin_low")
        out = out.withColumn("density", F.col("n") / (F.sum("n").over(w) * width))
    return out
