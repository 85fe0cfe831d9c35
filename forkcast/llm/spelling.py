"""Grouping spelling variants: words that one typing mistake turns into another.

A word's letters are a set in which an "e" that comes twice is two members.
One added, missing or wrong letter changes at most two members.  With the
alphabet in five parts, two words one mistake apart therefore agree in three
parts or more, and as the mistake is in one half of the word, the other half
is the same.  Words that share three parts and a half meet in a join on these
signatures, and only those are compared letter by letter: none is missed.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.session import Scratch, checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS, CHANGED = 5, 2


def letter_runs(text: Column, min_chars: int = 1) -> Column:
    """The longest runs of Latin letters (up to U+00FF) in a text, A-Z in lower
    case, without those under ``min_chars``.  None for null."""
    runs = F.coalesce(F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{min_chars},}}"), F.lit(0)), F.array().cast("array<string>"))
    return F.transform(runs, lambda run: F.when(F.octet_length(run) == F.char_length(run), F.lower(run)).otherwise(F.translate(run, UPPER, LOWER)))


def word_counts(words: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` for the words (column ``word``) that are long and frequent enough to be compared."""
    return (words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _signatures(words: DataFrame, length: Column) -> DataFrame:
    """``word`` with each ``signature`` by which it meets words one mistake
    away.  ``length`` is that of the shorter word of a pair."""
    letters = F.filter(F.split("word", ""), lambda c: c != "")
    parts = [F.array_join(F.array_sort(F.filter("letters", _in_part(part))), "") for part in range(PARTS)]
    half = F.floor(F.col("length") / 2).cast("int")
    halves = [F.substring("word", F.lit(1), half), F.substring("word", F.char_length("word") - F.col("length") + half + 1, F.col("length") - half)]
    kept = list(combinations(range(PARTS), PARTS - CHANGED))
    signatures = [F.xxhash64(F.lit(i), F.lit(side), "length", F.get("halves", F.lit(side)), *(F.get("parts", F.lit(p)) for p in some))
                  for i, some in enumerate(kept) for side in (0, 1)]
    return (words.select("word", letters.alias("letters"), length.cast("int").alias("length"))
            .select("word", "length", F.array(*parts).alias("parts"), F.array(*halves).alias("halves"))
            .select("word", F.explode(F.array(*signatures)).alias("signature")))


def _in_part(part: int):
    return lambda letter: F.ascii(letter) % PARTS == part


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all pairs of different words (column ``word``,
    none twice) that one added, missing or replaced code point turns into each other, both ways round."""
    size = F.char_length("word")
    shorter = _signatures(words, size)
    longer = _signatures(words, size - 1).toDF("near", "signature")
    alike = shorter.toDF("near", "signature")
    one_mistake = F.levenshtein("word", "near", 1) == 1
    pairs = (shorter.join(longer.union(alike), "signature")
             .where(((F.char_length("near") > F.char_length("word")) | (F.col("near") > F.col("word"))) & one_mistake)
             .select("word", "near").distinct())
    return pairs.union(pairs.select("near", "word"))


def spelling_forms(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """For each word of ``counts`` (``word``, ``n``; none twice or null): ``form``,
    ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n_near`` counts the words one mistake away.  The most frequent of them
    (the first in code-point order of equal ones) is the word's ``form`` if it
    comes at least ``ratio`` times as often, with ``form_n`` occurrences; else
    form and form_n are null.  ``root`` is where following the forms ends, or the word itself.
    """
    with Scratch(counts.sparkSession, "spelling") as scratch:
        counts = scratch.keep(counts.select("word", "n"))
        near = near_words(counts.select("word")).join(counts.toDF("near", "near_n"), "near")
        best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best"))
        frequent = -F.col("best.minus_n") >= F.col("n") * ratio
        words = scratch.keep(counts.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
            F.when(frequent, -F.col("best.minus_n")).alias("form_n")))
        # Each step from form to form multiplies the count, which bounds their
        # number; every round doubles the steps taken.
        steps = log(max(words.agg(F.max("n")).first()[0] or 1, 2), ratio) + 1
        roots = words.where("form is not null").select("word", F.col("form").alias("root"))
        for _ in range(ceil(log2(steps))):
            roots = scratch.keep(roots)
            onward = roots.toDF("root", "further")
            roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        return checkpointed(words.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
