"""Text jobs whose output is not fixed row by row, checked against direct
computations over the same scored tips."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from forkcast import jobs
from forkcast.functions.text import tokens
from forkcast.plans.text import score_tips
from forkcast.sources.tables import Tables


def test_extreme_tips_sentiment_sequences(spark, sf001):
    scored = sorted(r.sentiment for r in jobs.tip_sentiment_score(spark, sf001).collect())
    got = jobs.extreme_tips(spark, sf001).collect()
    best = [r.sentiment for r in sorted((r for r in got if r.side == "best"), key=lambda r: r.rank)]
    worst = [r.sentiment for r in sorted((r for r in got if r.side == "worst"), key=lambda r: r.rank)]
    assert best == sorted(scored, reverse=True)[:6]
    assert worst == scored[:6]
    assert [r.rank for r in got if r.side == "best"] and all(1 <= r.rank <= 6 for r in got)


def test_whole_text_job_matches_single_jobs(spark, sf001):
    counts = {r.output: r.rows for r in jobs.tip_text_analysis(spark, sf001).collect()}
    for name in ("tip_sentiment_score", "top_words", "smiley_counts", "yearly_business_sentiment",
                 "reviewer_deviation", "flagged_reviewer_tips", "near_duplicate_tips",
                 "leader_sentiment_history", "signed_top_words", "extreme_tips"):
        assert counts[name] == getattr(jobs, name)(spark, sf001).count(), name


def word_pairs(text):
    words = text.split()
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def test_near_duplicate_search_finds_every_pair(spark, sf0001):
    texts = {" ".join(r.w) for r in Tables(spark, sf0001).tips.select(tokens(F.col("text")).alias("w")).collect() if r.w}
    sets = [(t, word_pairs(t)) for t in sorted(texts)]
    want = {(a, b) for (a, x), (b, y) in combinations(sets, 2) if len(x & y) >= 0.6 * len(x | y)}
    got = {tuple(sorted((p.text_a, p.text_b))) for p in jobs.near_duplicate_candidates(spark, sf0001).collect()}
    assert want and got == want


def test_scores_do_not_depend_on_the_size_of_the_lexicon(spark):
    # Tips and words made up for this test; "fine" is listed twice as positive.
    tips = spark.createDataFrame([("b", "u", "Fine, FINE food but awful service", None, 2016), ("b", "u", "nothing here", None, 2016)],
                                 "business_id string, user_id string, text string, tip_date date, year int")
    listed = [("fine", "positive", "polar")] * 2 + [("awful", "negative", "polar")]
    for more in (0, 5000):
        words = spark.createDataFrame(listed + [(f"w{'x' * (i % 7)}{chr(97 + i % 26)}{'y' * (i // 26)}", "positive", "polar") for i in range(more // 50)],
                                      "word string, sentiment string, lexicon string")
        assert [(r.positive, r.negative, r.sentiment) for r in score_tips(tips, words).collect()] == [(4, 1, 3)]
