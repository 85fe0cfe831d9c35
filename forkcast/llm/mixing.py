"""Mixing document sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order that is the same on each
run.  A document's virtual finish time is the number of words its source has
sent up to it, divided by the words the source should send in all.  Taken in
the order of these times, all sources reach their targets together, and the
mix ends where the total number of words is reached.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forkcast.session import Scratch, checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """``source``, ``source_size``, ``target`` from documents with ``source``, ``size``.

    The sources, in the order of their names (null last), take the weights in
    turn and divide ``share`` times all words.  No target exceeds ``repeats``
    times its source; what a source can't take goes to the others by weight.
    That is one level per unit of weight that is common to all sources below
    their limit, found in one pass over the sources in the order in which they
    reach their limits.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limits = (sources.select("source", "source_size", weight.alias("weight"))
              .withColumn("limit", F.col("source_size") * float(repeats)))
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = full_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = limits.withColumn("level", level)
    common = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return (levels.withColumn("common", common.getField("level"))
            .select("source", "source_size",
                    F.coalesce(F.least("limit", F.col("common") * F.col("weight")), F.col("limit")).alias("target")))


def _sum_before(rows: DataFrame, scratch: Scratch, keys: list[str], order: list[str], amount: str, name: str) -> DataFrame:
    """Add the running total of ``amount`` in the order of ``slice`` and then of
    ``order``, the row itself left out.  Only the rows of one slice are sorted
    in one task; the slices before it enter as one sum each."""
    slices = rows.groupBy(*keys, "slice").agg(F.sum(amount).alias("slice_sum"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = scratch.keep(slices.select(*[F.col(k).alias(f"{k}_of") for k in keys], F.col("slice").alias("slice_of"),
                                         F.coalesce(F.sum("slice_sum").over(earlier), F.lit(0)).alias("offset")))
    same = F.col("slice") == F.col("slice_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_of"))
    within = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    run = rows.withColumn("within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return (run.join(offsets, same).withColumn(name, F.col("offset") + F.col("within"))
            .drop("slice", "within", "offset", *offsets.columns))


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``copies`` (how often the mix takes the document) for each row of ``documents``.

    Documents are taken whole, up to ``repeats`` times, and count in the mix
    from the moment at which half of their words fit, so a source misses its
    target by half a document at most, plus its part of the last document
    overall.  A null text has no words.  Documents without words are never
    taken, and a null source is a source like any other.
    """
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return _mixed(rows.withColumn("turn", F.xxhash64(F.lit("turn"), "doc_id", "size")), weights, share, repeats)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _mixed(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """The mix of documents given by ``doc_id``, ``source``, ``size`` and their ``turn``, a random long."""
    with Scratch(sizes.sparkSession, "mix") as scratch:
        sizes = scratch.keep(sizes)
        targets = scratch.keep(source_targets(sizes, weights, share, repeats))
        # As many slices as a slice has rows: neither the sums of the slices nor
        # the rows of one slice, each in one task, grow faster than the root of all rows.
        n_slices = isqrt(sizes.count()) + 1
        # The shuffled order of a source is that of a hash, cut into slices of even width.
        sliced = sizes.withColumn("slice", F.floor((F.col("turn") / 2.0**64 + 0.5) * n_slices).cast("long"))
        sent = _sum_before(sliced, scratch, ["source"], ["turn", "doc_id"], "size", "sent")
        goals = targets.withColumnRenamed("source", "of")
        half = F.col("sent") + F.col("size") / 2
        queue = scratch.keep(sent.join(goals, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
                             .withColumn("finish", F.when(F.col("size") > 0, (half + F.col("copy") * F.col("source_size")) / F.col("target"))))
        budget = targets.agg(F.sum("target")).first()[0] or 0.0
        # Finish times up to the targets lie between 0 and 1, evenly by words.
        timed = queue.where("finish is not null").withColumn("slice", F.floor(F.col("finish") * n_slices).cast("long"))
        order = _sum_before(timed, scratch, [], ["finish", "doc_id", "copy"], "size", "before")
        taken = F.when(F.col("before") + F.col("size") / 2 <= budget, 1).otherwise(0)
        keys = ["doc_id", "source", "size", "source_size", "target"]
        nothing = queue.where("finish is null and copy = 0").select(*keys, F.lit(0).cast("long").alias("copies"))
        return checkpointed(order.groupBy(*keys, "sent").agg(F.sum(taken).alias("copies")).drop("sent").union(nothing))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The rows that the mix takes, with ``copies``: how often it takes each.

    Every row counts by itself, also without an id or with that of another
    one.  A column ``copies`` that is there already is replaced.
    """
    with Scratch(documents.sparkSession, "mixed_rows") as scratch:
        # Written once, so that the numbers of the rows hold.
        rows = scratch.keep(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")))
        name, text = F.col("row.doc_id"), F.xxhash64("row.text")
        size = word_count(F.col("row.text"))
        sizes = rows.select(F.struct(name.alias("id"), text.alias("hash"), "at").alias("doc_id"), F.col("row.source").alias("source"), size.alias("size"),
                            F.xxhash64(F.lit("turn"), F.coalesce(name.cast("string"), text.cast("string")), size).alias("turn"))
        taken = _mixed(sizes, weights, share, repeats).where("copies > 0").select("doc_id.at", F.col("copies").cast("int").alias("n"))
        kept = [F.col("row").getField(c).alias(c) for c in documents.columns if c != "copies"]
        return checkpointed(rows.join(taken, "at").select(*kept, F.col("n").alias("copies")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    taken = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
