"""A toxicity classifier around a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and beginnings of
words, that toxic documents hold far more often than others.  Its trie is
intersected with the automaton of all strings within one edit, so one walk
over a word's letters compares it with every term at once.  Around each term
found, a window of words tells abuse from quotation, and trees weigh up what
a document's windows add up to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.labelled import held_out, training_rows
from forkcast.llm.trees import BoostedTrees

TOXIC = 0.5
MAX_TRAINING_ROWS = 40_000
WINDOW = 4
REMEMBERED = 200_000
WORD = re.compile(r"\w+")
QUOTES = re.compile("[\"“”„«»]")
# Words that announce a quotation or the mention of a term.
REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "quoting", "word", "term", "phrase", "slur"}
SHORTEST_STEM, LONGEST_STEM, SHORTEST_FUZZY = 4, 12, 5


def learn_lexicon(rows: DataFrame, min_share: float = 0.01, min_odds: float = 2.0) -> dict[str, float]:
    """Terms and their log odds from ``text``, ``label``.  A term that ends in
    ``*`` stands for all words that begin so.

    A term has to be in at least three toxic texts and ``min_share`` of them,
    with odds that are no accident: at least twice their standard error.
    Equal texts count once.  As each term is in a share of the toxic texts, the
    lexicon is at most ``1 / min_share`` times as long as such a text has terms.
    """
    rows = rows.where("text is not null").distinct()
    n = rows.groupBy("label").count().toArrow().to_pylist()
    n = {0: 0, 1: 0} | {r["label"]: r["count"] for r in n}
    words = (rows.select("label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)")))).alias("word"))
             .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")))
    stems = F.transform(F.sequence(F.lit(SHORTEST_STEM), F.least(F.char_length("word") - 1, F.lit(LONGEST_STEM))),
                        lambda k: F.concat(F.substring("word", F.lit(1), k), F.lit("*")))
    terms = words.select(F.explode(F.when(F.char_length("word") > SHORTEST_STEM, F.concat(F.array("word"), stems))
                                   .otherwise(F.array("word"))).alias("term"), "toxic", "all")
    odds = F.log((F.col("toxic") + 0.5) / (n[1] + 1.0)) - F.log((F.col("all") - F.col("toxic") + 0.5) / (n[0] + 1.0))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("all") - F.col("toxic") + 0.5))
    chosen = (terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
              .where(F.col("toxic") >= max(3.0, min_share * n[1])).withColumn("odds", odds)
              .where((F.col("odds") >= min_odds) & (F.col("odds") >= 2 * error)).orderBy(F.desc("odds"), "term"))
    return {r["term"]: r["odds"] for r in chosen.select("term", "odds").toArrow().to_pylist()}


class FuzzyLexicon:
    """Looks words up in the lexicon, one edit allowed in longer whole words.

    A state is the set of trie nodes that the letters read so far lead to,
    each with the edits spent.  States and their steps are worked out when
    first needed and kept."""

    def __init__(self, terms: dict[str, float]):
        self.stems = {t[:-1]: w for t, w in terms.items() if t.endswith("*")}
        self.words = {t: w for t, w in terms.items() if not t.endswith("*")}
        self.children: list[dict[str, int]] = [{}]
        self.weight = [0.0]
        for word, weight in self.words.items():
            if len(word) >= SHORTEST_FUZZY:
                node = 0
                for c in word:
                    if c not in self.children[node]:
                        self.children[node][c] = len(self.children)
                        self.children.append({})
                        self.weight.append(0.0)
                    node = self.children[node][c]
                self.weight[node] = weight
        self.start = self._with_omissions({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _with_omissions(self, state: set[tuple[int, int]]) -> frozenset:
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})

    def _step(self, state: frozenset, c: str) -> frozenset:
        after = set()
        for node, edits in state:
            if c in self.children[node]:
                after.add((self.children[node][c], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        return self._with_omissions(after)

    def near(self, word: str) -> float:
        """The weight of the heaviest whole term within one edit, or 0."""
        state = self.start
        for c in word:
            after = self.steps.get((state, c))
            if after is None:
                if len(self.steps) >= REMEMBERED:
                    self.steps.clear()
                after = self.steps[state, c] = self._step(state, c)
            if not after:
                return 0.0
            state = after
        return max((self.weight[node] for node, _ in state), default=0.0)

    def look_up(self, word: str) -> tuple[float, bool] | None:
        """The weight of the best term for a word, and whether it is misspelled."""
        weight = self.words.get(word, 0.0)
        for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM + 1)):
            weight = max(weight, self.stems.get(word[:k], 0.0))
        if weight:
            return weight, False
        near = self.near(word) if len(word) >= SHORTEST_FUZZY - 1 else 0.0
        return (near, True) if near else None


class ToxicityScorer:
    """Turns a text into what its windows around lexicon terms add up to."""

    def __init__(self, terms: dict[str, float]):
        self.lexicon = FuzzyLexicon(terms)
        self.found: dict[str, tuple[float, bool]] = {}
        self.clean: set[str] = set()

    def measure(self, text: str | None) -> list[float]:
        """Null and empty texts are alike: nothing found."""
        text = (text or "").lower()
        words = WORD.findall(text)
        different = set(words)
        for word in different - self.clean:
            if word not in self.found:
                hit = self.lexicon.look_up(word)
                if hit:
                    self.found[word] = hit
                else:
                    self.clean.add(word)
        if len(self.clean) > REMEMBERED:
            self.clean.clear()
        hits = different & self.found.keys()
        if not hits:
            return [0.0] * 8
        abuse, quoted, misspelled, strongest, densest = 0.0, 0.0, 0.0, 0.0, 0.0
        places = [i for i, w in enumerate(words) if w in hits]
        spans = [m.span() for m in WORD.finditer(text)] if QUOTES.search(text) else []
        weights = {}
        for i in places:
            weight, fuzzy = self.found[words[i]]
            around = words[max(0, i - WINDOW):i + WINDOW + 1]
            if not REPORTING.isdisjoint(around) or spans and self._in_quotes(text, spans, i):
                quoted += weight
            elif fuzzy:
                misspelled += weight
            else:
                abuse += weight
                strongest = max(strongest, weight)
                weights[i] = weight
        for i in weights:
            densest = max(densest, sum(weights.get(k, 0.0) for k in range(i, i + 5 * WINDOW)))
        return [abuse, 100 * abuse / len(words), strongest, densest, misspelled, 100 * misspelled / len(words), quoted, float(len(hits))]

    @staticmethod
    def _in_quotes(text: str, spans: list[tuple[int, int]], i: int) -> bool:
        before = text[spans[max(0, i - WINDOW)][0]:spans[i][0]]
        after = text[spans[i][1]:spans[min(len(spans) - 1, i + WINDOW)][1]]
        return len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after + text[spans[i][1]:spans[i][1] + 2]) is not None


class ToxicityModel:
    def __init__(self, terms: dict[str, float], trees: BoostedTrees):
        self.terms, self.trees = terms, trees


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn lexicon and trees from labelled documents that aren't held out, at
    most ``max_rows``.  Without labels of both kinds, all texts score alike."""
    rows = training_rows(documents, labels, "toxic", max_rows)
    terms = learn_lexicon(rows)

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ToxicityScorer(terms)
        for texts in batches:
            yield texts.map(scorer.measure)

    table = rows.select(measured("text").alias("x"), "label").toArrow()
    x = np.array(table["x"].to_pylist(), dtype=float).reshape(len(table), 8)
    return ToxicityModel(terms, BoostedTrees(depth=3, trees=40).fit(x, table["label"].to_numpy().astype(float)))


def with_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the probability that a document is toxic as column ``name``, in place of one of that name if there is one."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ToxicityScorer(model.terms)
        for texts in batches:
            yield pd.Series(model.trees.score(np.array([scorer.measure(t) for t in texts]).reshape(len(texts), 8)))
    return documents.withColumn(name, score("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it counts as toxic."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return (with_toxicity(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")))
