"""Pairs and triples of items that many baskets share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.session import Scratch, checkpointed


def _longer(sets: DataFrame) -> DataFrame:
    """Each set (``items``) with each of the items in ``after``, which come after its last one."""
    grown = sets.select("items", "after", F.posexplode("after").alias("place", "item"))
    return grown.select(F.concat("items", F.array("item")).alias("items"), F.slice("after", F.col("place") + 2, F.size("after")).alias("after"))


def frequent_sets(baskets: DataFrame, support: float, size: int = 3) -> DataFrame:
    """``items`` (ascending), ``n``, ``support`` and ``lift`` for all sets of
    two to ``size`` items that at least a share ``support`` of the baskets hold.

    ``baskets`` has one row each with an array ``items`` of strings; repeated
    and null items don't count.  A set can only be frequent if its items, and
    all smaller sets of them, are, so sets grow by one item a round from
    frequent ones.  There are few of these: single ones at most 1/``support``
    times as many as a basket has items.
    """
    with Scratch(baskets.sparkSession, "baskets") as scratch:
        baskets = scratch.keep(baskets.select(F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items")))
        total = baskets.count()
        least = F.lit(total * support - 1e-9)
        single = scratch.keep(baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
        frequent = F.array(*(F.lit(r.item) for r in single.select("item").collect())).cast("array<string>")
        kept = _longer(baskets.select(F.array().cast("array<string>").alias("items"), F.array_intersect("items", frequent).alias("after")))
        found = None
        for _ in range(size - 1):
            grown = _longer(kept)
            counts = scratch.keep(grown.groupBy("items").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
            found = counts if found is None else found.union(counts)
            # As few as the frequent sets are, however many baskets there are.
            kept = grown.join(F.broadcast(counts.select("items")), on="items", how="left_semi")
        share = F.map_from_entries(F.array(*(F.struct(F.lit(r.item), F.lit(r.n / total)) for r in single.collect())).cast("array<struct<item:string,share:double>>"))
        by_chance = F.aggregate("items", F.lit(1.0), lambda product, item: product * F.element_at(share, item))
        return checkpointed(found.select("items", "n", (F.col("n") / total).alias("support")).withColumn("lift", F.col("support") / by_chance))
