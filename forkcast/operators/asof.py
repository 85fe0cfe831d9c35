"""The last known value at a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(rows: DataFrame, facts: DataFrame, key: str, date: str, fact: str, span: str = "month") -> DataFrame:
    """``rows`` with ``fact``: that of the latest row of ``facts`` (``key``,
    ``date``, ``fact``) with the same key and an earlier date, else null.  Of
    several facts on one date the largest counts.

    Rows and facts of one key and ``span`` are put in order together, and the
    last fact of the spans before is carried over into each.  So a key with
    very many rows is spread over as many tasks as it has spans.
    """
    start = F.trunc(date, span).alias("__span")
    daily = facts.groupBy(key, date).agg(F.max(fact).alias(fact)).select(key, date, fact, start)
    latest = F.max(F.when(F.col(fact).isNotNull(), F.struct(date, fact)))
    spans = (daily.select(key, "__span", date, fact).unionByName(rows.select(key, start).distinct(), allowMissingColumns=True)
             .groupBy(key, "__span").agg(latest.alias("last")))
    earlier = Window.partitionBy(key).orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(key, "__span", F.last(f"last.{fact}", ignorenulls=True).over(earlier).alias(fact)).where(F.col(fact).isNotNull())
    # A date's own facts come after its rows; what is carried over has no date and comes first.
    events = (rows.select(key, date, start, F.struct("*").alias("__row"), F.lit(0).alias("__turn"))
              .unionByName(daily.withColumn("__turn", F.lit(1)), allowMissingColumns=True)
              .unionByName(carried.withColumn("__turn", F.lit(0)), allowMissingColumns=True))
    so_far = Window.partitionBy(key, "__span").orderBy(F.asc_nulls_first(date), "__turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn(fact, F.last(fact, ignorenulls=True).over(so_far)).where("__row is not null").select("__row.*", fact)
