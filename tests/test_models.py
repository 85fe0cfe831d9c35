"""Model fits against direct numerical solutions, and the classifier
evaluation tables against the predictions they summarise."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forkcast import jobs
from forkcast.plans import classify, regress
from forkcast.plans.flatten import flat_restaurants
from forkcast.session import Scratch


def _lstsq(y, cols):
    X = np.column_stack([np.ones(len(y)), *cols])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    return beta


def test_grade_rating_ols_matches_lstsq(spark, sf001):
    joined = jobs.grade_vs_rating(spark, sf001).toPandas()
    got = {(r.model, r.term): r.estimate for r in jobs.grade_rating_ols(spark, sf001).collect()}
    d = joined[["stars", "review_count", "a_rate"]].dropna().astype(float)
    b = _lstsq(d.stars.values, [d.review_count.values, d.a_rate.values])
    assert np.allclose([got[("stars", t)] for t in ("intercept", "review_count", "a_rate")], b,
                       rtol=1e-6, atol=1e-9)
    d2 = joined[["review_count", "a_rate"]].dropna().astype(float)
    b2 = _lstsq(d2.review_count.values, [d2.a_rate.values])
    assert np.allclose([got[("review_count", t)] for t in ("intercept", "a_rate")], b2,
                       rtol=1e-6, atol=1e-9)


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "test") as scratch:
        yield scratch


def test_star_ols_matches_lstsq_on_design(spark, sf001, scratch):
    train = jobs._regression_train(spark, sf001, scratch)
    design_model, model, used, names = regress.fit_ols(train, scratch)
    rows = scratch.keep(regress._ols_rows(train))
    design = design_model.transform(rows).select("__all", "stars").collect()
    X = np.array([r["__all"].toArray() for r in design])[:, used]
    y = np.array([r.stars for r in design])
    b = _lstsq(y, X.T)
    assert math.isclose(model.intercept, b[0], rel_tol=1e-6, abs_tol=1e-8)
    assert np.allclose(model.coefficients.toArray(), b[1:], rtol=1e-5, atol=1e-8)
    table = {r.term: r.estimate for r in regress.ols_coefficients(train, scratch).collect()}
    for j, i in enumerate(used):
        assert math.isclose(table[names[i]], b[j + 1], rel_tol=1e-5, abs_tol=1e-8)


def test_logistic_matches_newton(spark):
    rng = np.random.default_rng(5)
    n = 600
    data = {f: rng.integers(0, 2, n).astype(float) for f in classify.FEATURES}
    data["openhours_per_week"] = rng.normal(70, 15, n)
    logit = -0.5 + 0.04 * (data["openhours_per_week"] - 70) + 0.8 * data["pizza"] - 0.6 * data["wifi"]
    low = rng.random(n) < 1 / (1 + np.exp(-logit))
    pdf = pd.DataFrame(data)
    pdf["business_id"] = [f"b{i}" for i in range(n)]
    pdf["label"] = np.where(low, "low", "high")
    pdf["split"] = "train"
    pdf["is_low"] = low.astype(float)
    design = spark.createDataFrame(pdf)
    table = {r.term: r for r in classify.logistic_coefficients(design).collect()}

    X = pdf[classify.FEATURES].values
    Z = (X - X.mean(axis=0)) / X.std(axis=0, ddof=1)
    A = np.column_stack([Z, np.ones(n)])
    beta = np.zeros(A.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-A @ beta))
        w = p * (1 - p)
        beta += np.linalg.solve(A.T @ (A * w[:, None]), A.T @ (low - p))
    for j, f in enumerate(classify.FEATURES):
        assert math.isclose(table[f].estimate, beta[j], rel_tol=1e-4, abs_tol=1e-6)
        assert math.isclose(table[f].odds_ratio, math.exp(table[f].estimate), rel_tol=1e-12)
        assert table[f].std_error > 0


def test_classifier_tables_agree(spark, sf001):
    design = classify._design(jobs.classification_features(spark, sf001), jobs.stratified_split(spark, sf001))
    preds = classify.predictions(design, repeats=1, folds=2).cache()
    rows = design.count()
    conf = classify.confusion_counts(preds).collect()
    for model in ("logistic", "forest"):
        assert sum(r.n for r in conf if r.model == model) == rows
    comp = {(r.model, r.split): r for r in classify.model_comparison(preds).collect()}
    for (model, split), r in comp.items():
        cells = [c for c in conf if c.model == model and c.split == split]
        assert r.n == sum(c.n for c in cells)
        right = sum(c.n for c in cells if c.predicted == c.actual)
        assert math.isclose(r.accuracy, right / r.n)
    preds.unpersist()


def test_stratified_split_counts(spark, sf001):
    split = jobs.stratified_split(spark, sf001)
    counts = {(r.label, r.split): r.n for r in split.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    for label in {k[0] for k in counts}:
        total = counts.get((label, "train"), 0) + counts.get((label, "validation"), 0)
        assert counts.get((label, "train"), 0) == math.ceil(0.7 * total)


def test_error_table_matches_direct_errors(spark, sf001, scratch):
    features = scratch.keep(jobs.regression_features(spark, sf001))
    split = regress.regression_split(features)
    got = {(r.model, r.data): r for r in regress.error_table(features, split, scratch).collect()}
    assert set(got) == {(m, d) for m in ("Linear", "Random Forest") for d in ("Train", "Test")}
    rows = features.join(split, on="business_id")
    train = rows.where("split = 'train'")
    design_model, ols, used, _ = regress.fit_ols(train, scratch)
    for data in ("Train", "Test"):
        part = rows.where(F.col("split") == data.lower())
        d = regress.ols_predict(design_model, ols, used, part, scratch).select("stars", "prediction").toPandas()
        r = got["Linear", data]
        assert r.n == len(d) and math.isclose(r.mse, ((d.stars - d.prediction) ** 2).mean(), rel_tol=1e-6)
    for r in got.values():
        assert math.isclose(r.rmse, math.sqrt(r.mse))
    # A forest fits its own training rows better than their mean does.
    spread = train.where("price_range is not null").agg(F.var_pop("stars")).first()[0]
    assert got["Random Forest", "Train"].mse < spread


def test_forest_importances_are_shares(spark, sf001):
    got = {r.feature: r.importance for r in jobs.star_forest_regression(spark, sf001).collect()}
    assert set(got) == {*regress.CUISINES, "price_range", "gdp_quintile", "census_quintile"}
    assert min(got.values()) >= 0 and math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_other_cities_are_scored_with_the_saved_model(spark, sf001, scratch):
    got = {r.business_id: r for r in jobs.star_class_scoring(spark, sf001).collect()}
    business = spark.read.parquet(f"{sf001}/business.parquet")
    rows = flat_restaurants(business).where("city <> 'Las Vegas'")
    assert {k: (r.city, r.label) for k, r in got.items()} == {r.business_id: (r.city, "high" if r.stars >= 4 else "low") for r in rows.collect()}
    # The same scores from the reported coefficients and the training rows' means and deviations.
    design = jobs._class_design(spark, sf001, scratch)
    terms = {r.term: r.estimate for r in classify.logistic_coefficients(design).collect() if r.estimate is not None}
    train = design.where("split = 'train'").toPandas()
    model, _ = classify.fit_logistic(design)
    features = classify.star_features(rows).toPandas().set_index("business_id")
    logit = model.stages[-1].intercept + sum(b * (features[t] - train[t].mean()) / train[t].std() for t, b in terms.items())
    want = 1 - 1 / (1 + np.exp(-logit))
    assert all(abs(got[k].probability_high - p) < 1e-6 for k, p in want.items())
    assert all(r.predicted == ("low" if 1 - r.probability_high >= 0.5 else "high") for r in got.values())
    # A restaurant's score is its own.
    one = business.where(F.col("business_id") == next(iter(got)))
    assert classify.score_elsewhere(one, model).first().probability_high == pytest.approx(got[next(iter(got))].probability_high)
