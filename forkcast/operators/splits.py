"""Repeatable train/held-out splits keyed on a row id.

Both splits are functions of (key, seed) only, so they do not depend on how
the input is partitioned or ordered, and they are recomputed identically after
an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.session import broadcast_if_small, checkpointed


def key_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.col(key), F.lit(seed))


def hash_split(df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = 1234,
               out: str = "split", labels: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Each key goes to ``labels[0]`` with probability ``train_fraction``
    (Bernoulli on a seeded hash of the key); no shuffle."""
    bucket = F.pmod(key_hash(key, seed), F.lit(1_000_000))
    return df.withColumn(out, F.when(bucket < int(round(train_fraction * 1_000_000)), labels[0])
                         .otherwise(labels[1]))


def stratified_split(df: DataFrame, key: str, label: str, train_fraction: float = 0.7,
                     seed: int = 7, out: str = "split",
                     labels: tuple[str, str] = ("train", "validation"),
                     accuracy: int = 10000) -> DataFrame:
    """Exactly ``ceil(train_fraction * n_c)`` rows of every class ``c`` go to
    ``labels[0]``: those with the smallest ``(hash(key, seed), key)``.

    A per-class window sort would put a whole class into one task.  Instead an
    approximate quantile sketch (rank error at most ``n/accuracy``) brackets
    the cut in a narrow band of hash values; rows below the band are train,
    rows above are held out, and only the band (about ``6n/accuracy`` rows per
    class) is sorted to place the cut exactly.  One counting pass checks that
    the cut row lies inside each class's band; where it does not (a class so
    small that one rank is wider than the bracket), the whole class is the
    band, which is cheap precisely because the class is small.
    """
    delta = 3.0 / accuracy
    h = key_hash(key, seed)
    hashed = df.withColumn("__h", h)
    stats = (hashed.groupBy(label).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__h", F.array(F.lit(max(0.0, train_fraction - delta)),
                                           F.lit(min(1.0, train_fraction + delta))), accuracy)
        .alias("__b")))
    stats = stats.select(label, F.col("__b").getItem(0).alias("__lo"),
                         F.col("__b").getItem(1).alias("__hi"),
                         F.ceil(F.col("__n") * F.lit(train_fraction)).alias("__k"))
    # A sketch can answer differently when it is evaluated again, so its answer
    # is kept: every branch below sees the same bounds.  One row per class.
    stats = checkpointed(stats)
    tagged = hashed.join(broadcast_if_small(stats, 10_000), on=label, how="inner")
    checks = tagged.groupBy(label).agg(
        F.count_if(F.col("__h") < F.col("__lo")).alias("__below"),
        F.count_if(F.col("__h") <= F.col("__hi")).alias("__upto"))
    ok = (F.col("__below") < F.col("__k")) & (F.col("__upto") >= F.col("__k"))
    bounds = stats.join(checks, on=label).select(
        label, "__k",
        F.when(ok, F.col("__lo")).alias("__lo"), F.when(ok, F.col("__hi")).alias("__hi"),
        F.when(ok, F.col("__below")).otherwise(F.lit(0)).alias("__c"))
    placed = hashed.join(broadcast_if_small(bounds, 10_000), on=label, how="inner")
    # A null bound (class failed the check) leaves every row of it in the band.
    below = F.coalesce(F.col("__h") < F.col("__lo"), F.lit(False))
    above = F.coalesce(F.col("__h") > F.col("__hi"), F.lit(False))
    band = (placed.where(~below & ~above)
            .withColumn("__r", F.col("__c")
                        + F.row_number().over(Window.partitionBy(label).orderBy("__h", key)))
            .withColumn(out, F.when(F.col("__r") <= F.col("__k"), labels[0]).otherwise(labels[1]))
            .drop("__r"))
    rest = placed.where(below | above).withColumn(out, F.when(below, labels[0]).otherwise(labels[1]))
    return rest.unionByName(band).drop("__h", "__lo", "__hi", "__k", "__c")
