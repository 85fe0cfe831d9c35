"""Distributed joins and rankings against plain loops, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from forkcast.operators.asof import last_known
from forkcast.operators.cells import adaptive_cells, grid_index
from forkcast.operators.edits import within_one_edit
from forkcast.operators.leaders import leaders_with_ties
from forkcast.streaming import sprees
from forkcast.streaming import tips as streaming

DAY = dt.date(2015, 1, 1)


def rows(df):
    return Counter(map(tuple, df.collect()))


# ------------------------------------------------------------------- ranking

def test_leaders_keep_all_ties_and_null_groups(spark):
    rnd = random.Random(1)
    data = [(g, rnd.choice([None, 1, 2, 3, 4]), rnd.choice([1, 2]), i) for i, g in enumerate(["hot"] * 300 + ["a"] * 4 + [None] * 5 + ["one"])]
    value = lambda r: tuple(-1 if v is None else v for v in r[1:3])
    want = Counter()
    for r in data:
        place = 1 + sum(value(o) > value(r) for o in data if o[0] == r[0])
        if place <= 3:
            want[(*r, place)] += 1
    df = spark.createDataFrame(data, "g string, x int, y int, id int")
    assert rows(leaders_with_ties(df, ["g"], ["x", "y"], 3, parts=2)) == want
    assert leaders_with_ties(df.limit(0), ["g"], ["x", "y"], 3).count() == 0


# ---------------------------------------------------------------------- cells

def test_borders_belong_to_the_upper_cell(spark):
    width = 180 / 2**20
    values = [-90.0, 90.0, 0.0, -1e-17, 1e-17, *(i * width for i in (1, 3, 77_777, -524_287)), *(i * width - 1e-11 for i in (1, 3, 77_777))]
    want = [0, 2**20 - 1, 2**19, 2**19 - 1, 2**19, *(i + 2**19 for i in (1, 3, 77_777, -524_287)), *(i + 2**19 - 1 for i in (1, 3, 77_777))]
    got = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").select("i", grid_index(F.col("v"), 90.0))
    assert [c for _, c in sorted(map(tuple, got.collect()))] == want


def test_cells_hold_every_point_once_and_few_each(spark):
    rnd = random.Random(2)
    points = [("a", rnd.gauss(36, 0.01), rnd.gauss(-115, 0.01), rnd.choice([1.0, 2.0, None])) for _ in range(500)]
    points += [("a", 10.5, 20.5, 3.0)] * 60 + [("b", 0.0, 0.0, 1.0), ("b", 91.0, 0.0, 1.0), ("b", None, 0.0, 1.0), ("b", float("nan"), 0.0, 1.0)]

    def cut(inside, layer, depth, y, x):
        if len(inside) <= 50 or depth == 20:
            return Counter((layer, depth, y, x, p[3]) for p in inside)
        parts = defaultdict(list)
        for p in inside:
            parts[(int(p[1] >= -90 + (2 * y + 1) * 90 / 2**depth), int(p[2] >= -180 + (2 * x + 1) * 180 / 2**depth))].append(p)
        return sum((cut(some, layer, depth + 1, 2 * y + a, 2 * x + b) for (a, b), some in parts.items()), Counter())

    want = cut([p for p in points if p[0] == "a"], "a", 0, 0, 0) + cut(points[-4:-3], "b", 0, 0, 0)
    got = adaptive_cells(spark.createDataFrame(points, "layer string, lat double, lon double, facet double"), "layer", "facet")
    assert {tuple(r)[:5]: r.n for r in got.collect()} == want
    assert max(depth for _, depth, *_ in want) == 20


# ---------------------------------------------------------------------- edits

def test_one_edit_join_misses_nothing(spark):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("aéb😀") for _ in range(rnd.randint(0, 5)))
    left, right = {word() for _ in range(150)}, {word() for _ in range(150)}

    def edits(a, b):
        if a == b:
            return 0
        near = {b[:i] + b[i + 1:] for i in range(len(b))}
        return 1 if a in near or b in {a[:i] + a[i + 1:] for i in range(len(a))} or (
            len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1) else None

    want = Counter((a, b, edits(a, b)) for a in left for b in right if edits(a, b) is not None)
    got = within_one_edit(spark.createDataFrame([(w,) for w in left], "typed string"), spark.createDataFrame([(w,) for w in right], "known string"))
    assert rows(got) == want


# ----------------------------------------------------------------- as of dates

def test_last_known_value_comes_from_earlier_dates_only(spark):
    rnd = random.Random(5)
    day = lambda: DAY + dt.timedelta(rnd.randint(0, 400))
    tips = [(i, rnd.choice("abc"), day()) for i in range(300)] + [(300, "none", DAY)]
    grades = [(rnd.choice("ab"), day(), rnd.randint(0, 9)) for _ in range(40)] + [("c", DAY, 5), ("c", DAY, 7)]
    want = Counter()
    for i, key, date in tips:
        known = [(d, g) for k, d, g in grades if k == key and d < date]
        want[(i, key, date, max(known)[1] if known else None)] += 1
    got = last_known(spark.createDataFrame(tips, "id int, k string, d date"), spark.createDataFrame(grades, "k string, d date, g int"), "k", "d", "g")
    assert rows(got) == want


# ------------------------------------------------------------------ copy rings


# --------------------------------------------------------------------- sprees

def test_late_tips_join_sprees_after_a_restart(spark, tmp_path):
    start = dt.datetime(2017, 3, 1, 23, 0)
    # Twelve restaurants an hour apart; the sixth tip comes last, and one arrives twice.
    tips = [(i, "u", f"b{i}", start + dt.timedelta(hours=i)) for i in range(12)]
    shop, other = (50, "u", "shop", start), [(100 + i, "v", f"b{i}", start + dt.timedelta(minutes=61 * i)) for i in range(12)]
    parts = [tips[:5] + [shop], tips[6:] + tips[:1] + other, [tips[5]]]
    business = spark.createDataFrame([(f"b{i}", ["Restaurants"]) for i in range(12)] + [("shop", ["Shopping"])], "business_id string, categories array<string>")
    inbox, result, ckpt = (str(tmp_path / name) for name in ("inbox", "result", "checkpoint"))
    for part, want in zip(parts, ([], [], [("u", start, start + dt.timedelta(hours=11), 12, 12)])):
        spark.createDataFrame(part, "tip_id long, user_id string, business_id string, tip_time timestamp_ntz").coalesce(1).write.mode("append").parquet(inbox)
        streaming.run_to_end(sprees.tip_sprees(sprees.tip_feed_stream(spark, inbox), business), result, ckpt)
        assert list(map(tuple, spark.read.parquet(result).collect())) == want
