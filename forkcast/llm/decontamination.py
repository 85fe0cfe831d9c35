"""Finding test items that leaked into training documents.

An item counts as leaked if the document holds a passage within a small edit
distance of it.  With a budget of k edits, an item cut into k+1 pieces keeps
at least one piece unchanged, so one scan of the document for all pieces of
all items finds every place worth a closer look.  There, Myers' bit-parallel
algorithm computes the edit distance.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
ERROR_RATE = 0.07
# Shorter items are only found as they are, word for word: with edits, or within words, any text may hold them.
EDITED_WORDS = 5
BLOCK_CHARS = 4_000_000


def normal(text: str | None) -> str:
    """The words of a text in lower case, with one blank between them."""
    return " ".join(WORDS.findall(text or "")).lower()


def nearest(pattern: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """The smallest edit distance between ``pattern`` and a part of ``text``,
    and where the first such part ends.  ``anchored`` parts begin with the text."""
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    every = (1 << len(pattern)) - 1
    last = 1 << len(pattern) - 1
    plus, minus, distance = every, 0, len(pattern)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        down = same | minus
        across = ((same & plus) + plus ^ plus) | same
        up, off = minus | every & ~(across | plus), plus & across
        distance += bool(up & last) - bool(off & last)
        up, off = up << 1 | anchored, off << 1
        plus, minus = (off | ~(down | up)) & every, up & down & every
        if distance < best[0]:
            best = (distance, end)
    return best


class PassageFinder:
    """Finds the given test items, ``(id, text)``, in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE, min_words: int = 1):
        words = [(i, normal(text)) for i, text in items]
        # A budget of -1 edits stands for whole words.
        self.items = [(i, text, int(len(text) * error_rate) if text.count(" ") >= EDITED_WORDS - 1 else -1)
                      for i, text in words if text and text.count(" ") >= min_words - 1]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            parts = max(budget, 0) + 1
            cuts = [len(text) * p // parts for p in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """Item number, distance, start and end in the normal text, for the
        nearest passage of each item that the text holds."""
        if not self.items:
            return
        text = normal(text)
        best: dict[int, tuple[int, int]] = {}
        looked: set[tuple[int, int]] = set()
        for end, places in self.pieces.iter(text):
            for n, piece_end in places:
                _, item, budget = self.items[n]
                start = end + 1 - piece_end
                if budget < 0:
                    if n not in best and text[start - 1:start] in ("", " ") and text[end + 1:end + 2] in ("", " "):
                        best[n] = (0, end + 1)
                    continue
                # Places less than budget+1 apart share one window of comparison.
                window = start // (budget + 1)
                if (n, window) in looked or best.get(n, (1,))[0] == 0:
                    continue
                looked.add((n, window))
                left = max(0, (window - 1) * (budget + 1))
                distance, stop = nearest(item, text[left:(window + 2) * (budget + 1) + len(item)])
                if distance <= budget and (distance, left + stop) < best.get(n, (budget + 1, 0)):
                    best[n] = (distance, left + stop)
        for n, (distance, stop) in best.items():
            _, item, budget = self.items[n]
            part = text[max(0, stop - len(item) - max(budget, 0)):stop]
            yield n, distance, stop - nearest(item[::-1], part[::-1], anchored=True)[1], stop


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks.  A block has about
    ``BLOCK_CHARS`` characters, whatever the size of the benchmark."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, min_words: int = 1) -> DataFrame:
    """``doc_id``, ``item_id``, ``distance``, ``start``, ``end``: the nearest
    passage (code points of ``text``, end exclusive) for each test item that a
    document holds within ``error_rate`` edits a character.

    Case, white space and punctuation don't count.  Items of fewer than five
    words have to stand there word for word, and those under ``min_words`` are
    not looked for.  Null texts hold nothing and are held by nothing.  A
    repeated row gives repeated results.
    """
    found = None
    for items in _blocks(benchmark):
        def search(batches: Iterator[pd.DataFrame], items=items) -> Iterator[pd.DataFrame]:
            finder = PassageFinder(items, error_rate, min_words)
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    hits = list(finder.find(text))
                    if hits:
                        words = [m.span() for m in WORDS.finditer(text)]
                        starts = list(accumulate((len(text[a:b].lower()) + 1 for a, b in words), initial=0))
                        rows += [(doc_id, finder.items[n][0], distance, words[bisect_right(starts, start) - 1][0],
                                  words[bisect_right(starts, end - 1) - 1][1]) for n, distance, start, end in hits]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "start", "end"]).astype({"doc_id": "Int64", "item_id": "Int64"})
        part = documents.select("doc_id", "text").mapInPandas(search, "doc_id long, item_id long, distance int, start int, end int")
        found = part if found is None else found.union(part)
    return found


def _holds_none(text: Column, items: list[tuple[int, str]], error_rate: float, min_words: int) -> Column:
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = PassageFinder(items, error_rate, min_words)
        for texts in batches:
            yield pd.Series([next(finder.find(t), None) is None for t in texts], dtype=bool)
    return clean(text)


def without_leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, min_words: int = 1) -> DataFrame:
    """The documents that hold no test item.  Raise ``min_words`` if the
    benchmark has items that many clean texts hold, such as single words."""
    for items in _blocks(benchmark):
        documents = documents.where(_holds_none(F.col("text"), items, error_rate, min_words))
    return documents


def leaked_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test item of the benchmark in every document that holds it."""
    return leaks(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
