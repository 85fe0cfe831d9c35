"""Trends and item sets on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from forkcast import jobs
from forkcast.operators.itemsets import frequent_sets
from forkcast.plans import activity, trends
from forkcast.session import Scratch

SCORED = "business_id string, user_id string, tip_date date, sentiment long"


def rank_errors(values, n, cuts):
    """By how much of all values each quartile misses its share."""
    for p, cut in zip(trends.QUARTERS, cuts):
        assert cut in values
        yield max(sum(v < cut for v in values) / n - p, p - sum(v <= cut for v in values) / n)


def test_quartiles_of_months_and_years(spark, sf001):
    scored = jobs.tip_sentiment_score(spark, sf001)
    state = {r.business_id: r.state for r in spark.read.parquet(f"{sf001}/business.parquet").collect()}
    spans = defaultdict(list)
    for r in scored.where("tip_date is not null").collect():
        for month in (r.tip_date.month, None):
            spans[state[r.business_id], r.tip_date.year, month].append(r.sentiment)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.sentiment_quartiles_by_state(spark, sf001).collect()}
    assert {k: len(v) for k, v in spans.items()} == {k: v[0] for k, v in got.items()}
    assert max(e for k, v in spans.items() for e in rank_errors(v, len(v), got[k][1:])) <= 1e-9


def test_merged_summaries_stay_close_to_the_ranks(spark):
    rnd = random.Random(7)
    rows = [("b", "u", dt.date(2015, 1 + i % 12, 1), int(rnd.random() ** 2 * 10_000)) for i in range(60_000)]
    summaries = trends.monthly_sentiment_summaries(spark.createDataFrame(rows, SCORED), spark.createDataFrame([("b", "NV")], "business_id string, state string"))
    year = trends.sentiment_quartiles(summaries).where("month is null").collect()
    values = [r[3] for r in rows]
    assert len(year) == 1 and year[0].n == len(rows)
    assert max(rank_errors(values, len(values), year[0][4:])) <= 0.01


def test_turning_points(spark):
    rnd = random.Random(8)
    month = lambda i: dt.date(2014 + i // 12, 1 + i % 12, 1 + rnd.randint(0, 27))
    rows = []
    for i in range(36):
        rows += [("better", "u", month(i), (3 if i >= 20 else 0) + rnd.randint(-1, 1)) for _ in range(3)]
        rows += [("worse", "u", month(i), (-2 if i >= 9 else 2) + rnd.randint(-1, 1)) for _ in range(3)]
        rows += [("flat", "u", month(i), 1), ("noise", "u", month(i), rnd.choice([-1, 1])), ("step", "u", month(i), int(i >= 18))]
    rows += [("few", "u", month(i), i) for i in range(21)] + [("undated", "u", None, 1)] * 50
    got = {r.business_id: r for r in trends.restaurant_turning_points(spark.createDataFrame(rows, SCORED)).collect()}
    assert set(got) == {"better", "worse", "flat", "noise", "step"}
    assert (got["better"].turn, got["better"].turn_month) == ("better", dt.date(2015, 9, 1))
    assert (got["worse"].turn, got["worse"].turn_month) == ("worse", dt.date(2014, 10, 1))
    assert got["noise"].turn == "none"
    # Without any difference the first allowed cut is reported; with nothing left to explain there is no strength.
    assert tuple(got["flat"])[2:] == (dt.date(2014, 12, 1), 1.0, 1.0, None, "none")
    assert tuple(got["step"])[2:] == (dt.date(2015, 7, 1), 0.0, 1.0, None, "better")


@pytest.mark.parametrize("support", [0.1, 0.5])
def test_frequent_sets_equal_counting_all(spark, support):
    rnd = random.Random(9)
    baskets = [[x for x in "abcdéf" if rnd.random() < 0.5] + rnd.choice([[], ["a"], [None]]) for _ in range(60)] + [None, []]
    counts = Counter(s for b in baskets for k in (1, 2, 3) for s in combinations(sorted(set(b or []) - {None}), k))
    n = len(baskets)
    want = {s: (c, c / n) for s, c in counts.items() if len(s) > 1 and c >= support * n}
    got = {tuple(r["items"]): r for r in frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), support).collect()}
    assert {s: (r.n, r.support) for s, r in got.items()} == want
    for s, r in got.items():
        chance = 1.0
        for x in s:
            chance *= counts[(x,)] / n
        assert r.lift == pytest.approx(r.support / chance)


def test_sets_of_a_basket_are_rows(spark, monkeypatch):
    # Lists of lists can only be compared one by one, which takes the time of all sets times all frequent ones.
    written, keep = [], Scratch.keep
    monkeypatch.setattr(Scratch, "keep", lambda self, df: written.append(df.schema.simpleString()) or keep(self, df))
    baskets = [(["b", "a", None, "b"],), (["c", "a", "b"],), (["c", "a", "b"],), (None,), ([],), (["d"],)]
    got = frequent_sets(spark.createDataFrame(baskets, "items array<string>"), 0.3, 4)
    assert {"".join(r["items"]): r.n for r in got.collect()} == {"ab": 3, "ac": 2, "bc": 2, "abc": 2}
    assert written and not any("array<array" in schema for schema in written)


def test_no_frequent_sets(spark):
    assert frequent_sets(spark.createDataFrame([(["a"],), (["b"],)], "items array<string>"), 0.9).count() == 0
    assert frequent_sets(spark.createDataFrame([], "items array<string>"), 0.1).count() == 0


def test_checkins_after_midnight_are_at_open_doors(spark):
    business = spark.createDataFrame([("a", "NV", ["Restaurants", "Pizza"], ["Sunday 22:30-1:01", "Monday 9:00-9:00"]), ("shop", "NV", ["Shopping"], ["Monday 9:00-17:00"])],
                                     "business_id string, state string, categories array<string>, hours array<string>")
    visits = (["Mon-0:2", "Mon-1:3", "Mon-2:5", "Mon-24:9", "Mon-3", "Sun-22:1", "x", None, "Sun-23:+1"])
    checkins = spark.createDataFrame([("a", visits, "checkin"), ("a", visits, "checkin"), ("shop", visits, "checkin"), ("a", None, "checkin")], "business_id string, time array<string>, type string")
    got = {(r.day, r.hour): tuple(r)[3:] for r in activity.checkins_by_open_hour(business, checkins).collect()}
    assert got == {("Sunday", 22): (1, 1, 0), ("Sunday", 23): (1, 0, 0), ("Monday", 0): (1, 2, 0), ("Monday", 1): (1, 3, 0), ("Monday", 2): (0, 5, 5)}
