"""Statistics over all ordered pairs of distinct texts within a group,
without materializing the pairs.

Distinct texts of a group are spread over hash blocks of about
``block_size`` texts; each pair of blocks of one group is a row of its own,
which sums its edit distances with nested array aggregates.  Work stays k^2 distance evaluations,
but rows emitted per group are (k / block_size)^2 block pairs, and no task
holds more than two blocks, so one hot group is split across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.session import broadcast_if_small


def _pair_sums(a, b):
    """struct(s1, s2): the sums of d and d^2 over all (x in a, y in b) with ``levenshtein``."""
    zero = F.struct(F.lit(0).cast("long").alias("s1"), F.lit(0).cast("long").alias("s2"))

    def add(acc, d):
        return F.struct((acc["s1"] + d).alias("s1"), (acc["s2"] + d * d).alias("s2"))

    return F.aggregate(a, zero, lambda acc, x: F.aggregate(F.transform(b, lambda y: F.levenshtein(x, y).cast("long")), acc, add))


def pairwise_edit_distance(df: DataFrame, group_cols: list[str], text: str,
                           block_size: int = 64) -> DataFrame:
    """Per group with distinct texts T (k = |T|): over all k*k ordered pairs
    (self-pairs included) -> ``pairs``, ``mean_distance``, ``sd_distance``
    (sample sd, null when there is one pair).  Distances are Levenshtein
    over code points, case-sensitive."""
    distinct = df.select(*group_cols, text).where(F.col(text).isNotNull()).distinct()
    sizes = distinct.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__k"))
    sizes = sizes.withColumn("__nb", F.greatest(F.lit(1), F.ceil(F.col("__k") / F.lit(block_size))))
    blocked = (distinct.join(broadcast_if_small(sizes, 1_000_000), on=group_cols)
               .withColumn("__blk", F.pmod(F.xxhash64(text), F.col("__nb"))))
    # Every text goes to each pair of blocks that its own is part of.  The pairs
    # of one group have keys of their own, so they spread over all tasks.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("__nb") - 1))
    sent = (blocked.withColumn("__other", other)
            .withColumn("__lo", F.least("__blk", "__other")).withColumn("__hi", F.greatest("__blk", "__other")))
    pairs = sent.groupBy(*group_cols, "__k", "__lo", "__hi").agg(
        F.collect_list(F.when(F.col("__blk") == F.col("__lo"), F.col(text))).alias("__a"),
        F.collect_list(F.when(F.col("__blk") == F.col("__hi"), F.col(text))).alias("__b"))
    weight = F.when(F.col("__lo") == F.col("__hi"), 1).otherwise(2)
    sums = (pairs.withColumn("__s", _pair_sums(F.col("__a"), F.col("__b")))
            .select(*group_cols, "__k", (F.col("__s.s1") * weight).alias("__s1"), (F.col("__s.s2") * weight).alias("__s2")))
    agg = sums.groupBy(*group_cols).agg(F.first("__k").alias("__k"), F.sum("__s1").alias("__s1"),
                                        F.sum("__s2").alias("__s2"))
    n = (F.col("__k") * F.col("__k")).cast("double")
    mean = F.col("__s1") / n
    var = (F.col("__s2") - F.col("__s1") * F.col("__s1") / n) / (n - 1)
    return agg.select(*group_cols, (F.col("__k") * F.col("__k")).cast("long").alias("pairs"),
                      mean.alias("mean_distance"),
                      F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("sd_distance"))
