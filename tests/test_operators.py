"""Distributed operators checked against brute-force versions on small
rows built here."""

from __future__ import annotations

import math
import random
import statistics
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from forkcast import session
from forkcast.operators.components import connected_components
from forkcast.operators.pairs import pairwise_edit_distance
from forkcast.operators.quantiles import with_quantile_bin
from forkcast.operators.splits import hash_split, stratified_split


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_stratified_split_is_exact_per_class(spark):
    sizes = {"one": 1, "ten": 10, "big": 3001}
    rows = [(f"{c}-{i}", c) for c, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id string, label string").repartition(7)
    # A coarse sketch forces the band-sorting path to do real work.
    out = stratified_split(df, "id", "label", 0.7, seed=7, accuracy=50)
    got = {(r.id, r.split) for r in out.collect()}
    assert len(got) == len(rows)
    hashed = {r.id: r.h for r in df.select("id", F.xxhash64("id", F.lit(7)).alias("h")).collect()}
    for c, n in sizes.items():
        ids = sorted((i for i, lab in rows if lab == c), key=lambda i: (hashed[i], i))
        want_train = set(ids[:math.ceil(0.7 * n)])
        assert {i for i, s in got if s == "train" and i.startswith(c + "-")} == want_train


def test_stratified_split_ignores_partitioning(spark):
    rows = [(f"id{i}", "a" if i % 3 else "b") for i in range(500)]
    df = spark.createDataFrame(rows, "id string, label string")
    one = sorted(stratified_split(df.coalesce(1), "id", "label").collect())
    many = sorted(stratified_split(df.repartition(9), "id", "label").collect())
    assert one == many


def test_hash_split_repeatable_and_near_fraction(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    a = hash_split(df, "k", 0.8, seed=1234)
    b = hash_split(df.repartition(5), "k", 0.8, seed=1234)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("split = 'train'").count() / 20000
    assert abs(share - 0.8) < 0.02


def test_pairwise_edit_distance_matches_brute_force(spark):
    rnd = random.Random(3)
    # Made-up short texts; group g3 is one text repeated, g4 holds a null.
    words = ["good food", "good mood", "bad food", "Good food", "naïve café", "", "ok"]
    rows = [("g1", rnd.choice(words)) for _ in range(40)]
    rows += [("g2", w) for w in words]
    rows += [("g3", "same"), ("g3", "same")]
    rows += [("g4", None), ("g4", "x")]
    df = spark.createDataFrame(rows, "g string, t string")
    for block in (1, 2, 64):
        got = {r.g: r for r in pairwise_edit_distance(df, ["g"], "t", block_size=block).collect()}
        for g in ("g1", "g2", "g3", "g4"):
            texts = sorted({t for gg, t in rows if gg == g and t is not None})
            d = [levenshtein(a, b) for a in texts for b in texts]
            assert got[g].pairs == len(texts) ** 2
            assert math.isclose(got[g].mean_distance, statistics.fmean(d))
            if len(d) > 1:
                assert math.isclose(got[g].sd_distance, statistics.stdev(d), abs_tol=1e-9)
            else:
                assert got[g].sd_distance is None


def _jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)



def test_quantile_bins_cut_by_value(spark):
    vals = [1.0] * 30 + [2.0, 3.0, 4.0, 5.0, 6.0, 7.0] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    out = with_quantile_bin(df, "v", 5, "q").collect()
    cuts = np.percentile([v for v in vals if v is not None], [20, 40, 60, 80])
    for r in out:
        if r.v is None:
            assert r.q is None
        else:
            assert r.q == 1 + int(sum(c < r.v for c in cuts))
    # Equal values share a bin.
    assert len({r.q for r in out if r.v == 1.0}) == 1


def test_stratified_split_small_classes_default_sketch(spark):
    # Every class size from 1 to 60: one rank is wider than the sketch bracket.
    rows = [(f"c{n}-{i}", f"c{n}") for n in range(1, 61) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, label string")
    out = stratified_split(df, "id", "label", 0.7, seed=7)
    counts = {r.label: r.n for r in out.where("split = 'train'").groupBy("label").count()
              .withColumnRenamed("count", "n").collect()}
    assert out.count() == len(rows)
    for n in range(1, 61):
        assert counts.get(f"c{n}", 0) == math.ceil(0.7 * n), n


def test_exact_quantiles_match_numpy(spark):
    from forkcast.operators.quantiles import exact_quantiles

    rnd = random.Random(9)
    big = [float(rnd.randint(0, 500)) for _ in range(5000)]        # heavy ties
    rows = [(big[i], float(i) if i < 3 else None, 7.0 if i % 2 else None, None) for i in range(5000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(6)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    for accuracy in (20, 10000):
        got = {(r.column_name, r.p_index): r.value
               for r in exact_quantiles(df, ["a", "b", "c", "d"], probs, accuracy).collect()}
        for col, vals in (("a", big), ("b", [0.0, 1.0, 2.0]), ("c", [7.0] * 2500)):
            want = np.percentile(vals, [100 * p for p in probs])
            for i, w in enumerate(want):
                assert math.isclose(got[(col, i)], w, rel_tol=1e-12, abs_tol=1e-12), (col, i, accuracy)
        assert not any(k[0] == "d" for k in got)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 50)] + [(None, 3), (7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(50)} | {200: 200, 201: 200}


def test_a_large_group_spreads_over_many_tasks(spark):
    texts = spark.range(600).select(F.lit(1).alias("g"), F.concat(F.lit("text "), "id").alias("t"))
    sums = pairwise_edit_distance(texts, ["g"], "t", 20)
    assert sums.first().pairs == 600 * 600


def test_broadcasts_are_checked_by_rows_and_bytes(spark):
    df = spark.createDataFrame([(1, "x" * 1000), (2, None)], "id int, text string")
    assert session.fits(df, 2) and not session.fits(df, 1)
    assert session.fits(df, 2, max_bytes=1100) and not session.fits(df, 2, max_bytes=1000)
    assert session.fits(df.limit(0), 0)
