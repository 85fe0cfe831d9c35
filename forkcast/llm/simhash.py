"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints meet in the middle: two of them that differ in at most 2r bits
share a value that lies within r bits of both.  Every fingerprint sends out
the whole ball of values within r bits, and those that arrive at one value are
linked.  For r = 2 that is 2,081 values each, so a first pass finds out which
fingerprints have a neighbour at all: split into three blocks of bits, two of
the blocks together hold at most two of four differing bits, and there one
changed bit on either side is enough to meet (132 values each).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forkcast.operators.components import connected_components
from forkcast.session import Scratch, checkpointed

BITS = 64
RADIUS = 2


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, as an unsigned number; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a (signed) long."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))
    return of(text)


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _meeting(fingerprints: DataFrame) -> DataFrame:
    """The fingerprints (column ``f``) that share two of three blocks, but for
    one bit on either side, with another one: all that have a link are among them."""
    edges = [0, 21, 42, 64]
    probes = []
    for gone in range(3):
        bits = [b for b in range(BITS) if not edges[gone] <= b < edges[gone + 1]]
        mask = sum(1 << b for b in bits)
        probes += [(signed(mask), signed(flip)) for flip in [0, *(1 << b for b in bits)]]
    table = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(x).cast("long").alias("flip")) for m, x in probes))
    sent = (fingerprints.select("f", F.explode(table).alias("p"))
            .select("f", F.col("f").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("value")))
    met = Window.partitionBy("value").orderBy("f")
    return (sent.select("f", F.coalesce(F.lag("f").over(met), F.lead("f").over(met)).alias("other"))
            .where("other is not null").select("f").distinct())


def _ball_links(fingerprints: DataFrame) -> DataFrame:
    """Links between fingerprints whose balls meet.  A value has at most 2,081
    different fingerprints around it, and each is linked to the smallest one:
    both lie within the radius of the value, so they differ in few enough bits."""
    flips = [signed(sum(1 << b for b in some)) for n in range(RADIUS + 1) for some in combinations(range(BITS), n)]
    sent = fingerprints.select("f", F.explode(F.array(*map(F.lit, flips)).cast("array<long>")).alias("flip"))
    lowest = F.min("f").over(Window.partitionBy("value"))
    return (sent.select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("value")).select("f", lowest.alias("lowest"))
            .where("f <> lowest").distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for each row of
    ``documents``: the smallest id that is reachable over fingerprints which
    differ in at most four bits, the document itself included.

    Texts without words (null, empty, blank) have fingerprint zero and are
    linked like any other.  Equal rows give equal results; a document without
    an id gets the component of its fingerprint, but lends it no id.
    """
    with Scratch(documents.sparkSession, "simhash") as scratch:
        prints = scratch.keep(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("f")))
        groups = scratch.keep(prints.groupBy("f").agg(F.min("doc_id").alias("least")))
        links = connected_components(_ball_links(scratch.keep(_meeting(groups.select("f")))))
        joined = groups.join(links, groups.f == links.node, "left").select("f", "least", F.coalesce("component", "f").alias("component"))
        least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
        component = joined.join(least, "component").select("f", "component_id")
        return checkpointed(prints.join(component, "f").select("doc_id", F.col("f").alias("fingerprint"), "component_id"))


def one_of_each_group(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id.

    A row without an id stays only if no row of its group has one.  Of several
    rows with the smallest id, or without any, one stays.
    """
    with Scratch(documents.sparkSession, "groups") as scratch:
        # Written once, so that the numbers of the rows hold.
        rows = scratch.keep(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")))
        order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("hash"), "at")
        found = near_duplicates(rows.select(order.alias("doc_id"), F.col("row.text").alias("text")), shingle_words)
        first = found.where("doc_id.at = component_id.at").select("doc_id.at")
        return checkpointed(rows.join(first, "at", "left_semi").select("row.*"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
