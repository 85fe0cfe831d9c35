"""Joining texts that differ by one typing mistake at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(text: Column) -> Column:
    """Hashes of a text and of all that is left of it without one of its code points."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), without))


def within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """``edits`` (0 or 1) for all pairs of a text of ``left`` and one of
    ``right`` (one column each, no text twice, names that differ) that are
    equal or one added, missing or replaced code point apart.

    Two such texts become equal when each loses one code point at most.  They
    are joined on what is left of them then, and compared exactly.
    """
    a, b = left.columns[0], right.columns[0]
    met = (left.select(a, F.explode(_shortened(F.col(a))).alias("__rest"))
           .join(right.select(b, F.explode(_shortened(F.col(b))).alias("__rest")), "__rest"))
    edits = F.levenshtein(a, b, 1)
    return met.where(edits >= 0).select(a, b).distinct().withColumn("edits", edits)
