"""The first rows of every group, with all that tie for a place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _equal(columns: list[str], suffix: str) -> Column:
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(c + suffix))
    return same


def leaders_with_ties(rows: DataFrame, group: list[str], order: list[str], k: int, rank: str = "rank", parts: int = 32) -> DataFrame:
    """``rows`` on the first ``k`` places of their group, largest values of
    ``order`` first, with their place ``rank``.

    Equal rows share a place and the places after them are skipped (1, 2, 2, 4).
    All rows that tie for the last place stay, so there can be more than ``k``.

    Rows are counted by value before they are ranked.  The values of a group
    are first ranked in ``parts`` parts of their own: a value that isn't among
    the first ``k`` of its part isn't among those of the group.  So neither the
    rows nor the values of a large group are gathered in one task.
    """
    values = (rows.groupBy(*group, *order).agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts))))
    best = [F.desc_nulls_last(c) for c in order]
    in_part = F.row_number().over(Window.partitionBy(*group, "__part").orderBy(*best))
    better = F.sum("__n").over(Window.partitionBy(*group).orderBy(*best).rowsBetween(Window.unboundedPreceding, -1))
    places = (values.withColumn("__place", in_part).where(F.col("__place") <= k)
              .withColumn(rank, (F.coalesce(better, F.lit(0)) + 1).cast("int")).where(F.col(rank) <= k)
              .select(*(F.col(c).alias(f"{c}__of") for c in [*group, *order]), rank))
    return rows.join(places, _equal([*group, *order], "__of")).select(*rows.columns, rank)
