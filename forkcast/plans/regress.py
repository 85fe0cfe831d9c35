"""Star regression with state economics: design table, repeatable 80/20
split, OLS with an economy-by-price interaction (tidy coefficient table),
a random-forest regression with importances, and their squared errors."""

from __future__ import annotations

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.splits import hash_split
from forkcast.plans.flatten import CATEGORY_COLUMNS, LISTED_CATEGORIES
from forkcast.session import Scratch

# The 24 cuisine predictors: the listed categories except Bars, Diners, Food
# and Nightlife.
EXCLUDED = {"Bars", "Diners", "Food", "Nightlife"}
CUISINES = {n: c for c, n in zip(LISTED_CATEGORIES, CATEGORY_COLUMNS) if c not in EXCLUDED}


def regression_features(econ: DataFrame) -> DataFrame:
    """``state_economics`` rows (with ``categories``) with 0/1 cuisine flags; price_range stays text."""
    flags = [F.when(F.array_contains("categories", c), 1).otherwise(0).alias(n) for n, c in CUISINES.items()]
    return econ.select("business_id", "state", "stars", *flags, "price_range", "gdp_quintile", "census_quintile")


def regression_split(features: DataFrame, seed: int = 1234, train_fraction: float = 0.8) -> DataFrame:
    return hash_split(features.select("business_id"), "business_id", train_fraction, seed)


def _design_pipeline(numeric: list[str]):
    """Price range as indicators with the smallest level as reference (indexed
    alphabetically descending, so one-hot coding drops the smallest level),
    and gdp_quintile times each indicator."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler

    return Pipeline(stages=[
        StringIndexer(inputCol="price_range", outputCol="__price_idx", stringOrderType="alphabetDesc",
                      handleInvalid="skip"),
        OneHotEncoder(inputCol="__price_idx", outputCol="__price", dropLast=True),
        VectorAssembler(inputCols=["gdp_quintile"], outputCol="__gdp"),
        Interaction(inputCols=["__gdp", "__price"], outputCol="__gdp_x_price"),
        VectorAssembler(inputCols=[*numeric, "__price", "__gdp_x_price"], outputCol="__all"),
    ])


OLS_NUMERIC = [*CUISINES, "census_quintile", "gdp_quintile"]


def _ols_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with every predictor present, predictors as doubles."""
    return rows.select("business_id", *keep, F.col("stars").cast("double").alias("stars"), "price_range",
                       *[F.col(c).cast("double").alias(c) for c in OLS_NUMERIC]).dropna()


def fit_ols(train_rows: DataFrame, scratch: Scratch):
    """OLS with intercept over the train rows: cuisine flags, quintiles, price
    indicators and their product with gdp_quintile.  Terms without variation
    on the train rows are sliced out before the fit (reported as null).
    Returns (design model, regression model, used indices, term names).  The
    model's summary reads the rows again, so ``scratch`` has to be open then."""
    from pyspark.ml.feature import VectorSlicer
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.stat import Summarizer

    rows = scratch.keep(_ols_rows(train_rows))
    design_model = _design_pipeline(OLS_NUMERIC).fit(rows)
    levels = design_model.stages[0].labels            # descending; the last is the reference
    kept = levels[:-1]
    names = [*OLS_NUMERIC, *[f"price_range_{lv}" for lv in kept],
             *[f"gdp_quintile:price_range_{lv}" for lv in kept]]
    design = design_model.transform(rows)
    var = design.select(Summarizer.variance(F.col("__all")).alias("v")).first().v.toArray()
    used = [i for i, v in enumerate(var) if v > 0]
    sliced = VectorSlicer(inputCol="__all", outputCol="features", indices=used).transform(design)
    lr = LinearRegression(featuresCol="features", labelCol="stars", solver="normal",
                          regParam=0.0, fitIntercept=True, standardization=False)
    return design_model, lr.fit(sliced), used, names


def ols_predict(design_model, model, used: list[int], rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Predictions for ``rows`` (keeping a ``split`` column when present)."""
    from pyspark.ml.feature import VectorSlicer
    keep = ("split",) if "split" in rows.columns else ()
    design = design_model.transform(scratch.keep(_ols_rows(rows, keep)))
    sliced = VectorSlicer(inputCol="__all", outputCol="features", indices=used).transform(design)
    return model.transform(sliced)


def ols_coefficients(train_rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Tidy table: term, estimate, std_error, t_value, p_value."""
    _, model, used, names = fit_ols(train_rows, scratch)
    s = model.summary
    k = len(used)
    try:
        se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    except UnsupportedOperationException:  # singular design: estimates only
        se = tv = pv = [None] * (k + 1)
    coef = model.coefficients.toArray()
    stat = {i: (float(coef[j]), _f(se[j]), _f(tv[j]), _f(pv[j])) for j, i in enumerate(used)}
    rows = [("intercept", float(model.intercept), _f(se[k]), _f(tv[k]), _f(pv[k]))]
    rows += [(n, *stat[i]) if i in stat else (n, None, None, None, None) for i, n in enumerate(names)]
    return train_rows.sparkSession.createDataFrame(
        rows, "term string, estimate double, std_error double, t_value double, p_value double")


def _f(x):
    return None if x is None else float(x)


def forest_features(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    names = [*CUISINES, "price_range", "gdp_quintile", "census_quintile"]
    kept = rows.select("business_id", F.col("stars").cast("double").alias("stars"), *CUISINES,
                       "price_range", "gdp_quintile", "census_quintile").dropna()
    return kept, names


def fit_forest(train_rows: DataFrame, scratch: Scratch, seed: int = 1234):
    """Regression forest (default size) with price_range as a categorical
    feature.  Returns (pipeline model, feature names)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    kept, names = forest_features(train_rows)
    kept = scratch.keep(kept)
    inputs = [n if n != "price_range" else "price_range_idx" for n in names]
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="price_range", outputCol="price_range_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=inputs, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="stars", seed=seed),
    ])
    return pipe.fit(kept), names


def forest_importances(train_rows: DataFrame, scratch: Scratch, seed: int = 1234) -> DataFrame:
    model, names = fit_forest(train_rows, scratch, seed)
    imp = model.stages[-1].featureImportances.toArray()
    rows = [(n, float(v)) for n, v in zip(names, imp)]
    return train_rows.sparkSession.createDataFrame(rows, "feature string, importance double")


def error_table(features: DataFrame, split: DataFrame, scratch: Scratch, seed: int = 1234) -> DataFrame:
    """n, MSE and RMSE of both models on train and test rows."""
    rows = scratch.keep(features.join(split, on="business_id"))
    train = rows.where(F.col("split") == "train")
    design_model, ols, used, _ = fit_ols(train, scratch)
    lin = ols_predict(design_model, ols, used, rows, scratch).select(
        F.lit("Linear").alias("model"), "split", "stars", "prediction")
    forest, _ = fit_forest(train, scratch, seed)
    kept, _ = forest_features(rows)
    rf = forest.transform(scratch.keep(kept.join(split, on="business_id"))).select(
        F.lit("Random Forest").alias("model"), "split", "stars", "prediction")
    both = lin.unionByName(rf).where(F.col("prediction").isNotNull())
    err = both.groupBy("model", F.initcap("split").alias("data")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("stars") - F.col("prediction"), 2)).alias("mse"))
    return err.withColumn("rmse", F.sqrt("mse"))
