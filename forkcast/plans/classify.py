"""Star classification for one city's restaurants: features from hours and
amenities, a two-class label, an exact stratified split, a logistic model
reported as odds ratios and a random forest tuned by repeated
cross-validation, then confusion tables, accuracy and ROC areas."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.errors import UnsupportedOperationException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions import parsing as P
from forkcast.operators.splits import stratified_split as _stratified_split
from forkcast.operators.stats import total_rows
from forkcast.plans.flatten import HOURS_ENTRIES, flat_restaurants, with_hours_entries
from forkcast.session import Scratch

# Yes/no amenities: output column -> attribute key (nested keys as Parent.key).
YES_NO_AMENITIES = {
    "dessert": "GoodForMeal.dessert", "dj": "Music.dj", "garage": "BusinessParking.garage",
    "romantic": "Ambience.romantic",
    **{P.snake_name(k): k for k in [
        "BikeParking", "BusinessAcceptsCreditCards", "Caters", "CoatCheck", "DogsAllowed",
        "DriveThru", "GoodForDancing", "GoodForKids", "HappyHour", "HasTV", "OutdoorSeating",
        "RestaurantsDelivery", "RestaurantsGoodForGroups", "RestaurantsReservations",
        "RestaurantsTableService", "RestaurantsTakeOut", "WheelchairAccessible"]},
}

# Features kept for the classifier after dropping sparse and insignificant
# ones: weekly hours and two day flags, 12 cuisine flags, 14 amenity flags.
HOUR_FEATURES = ["openhours_per_week", "friday_open", "sunday_open"]
CUISINE_FEATURES = {
    "american_new": "American (New)", "american_traditional": "American (Traditional)",
    "asian_fusion": "Asian Fusion", "barbeque": "Barbeque", "chinese": "Chinese",
    "fast_food": "Fast Food", "indian": "Indian", "japanese": "Japanese", "mexican": "Mexican",
    "pakistani": "Pakistani", "pizza": "Pizza", "vegetarian": "Vegetarian",
}
AMENITY_FEATURES = ["dessert", "garage", "bike_parking", "caters", "dogs_allowed", "drive_thru",
                    "good_for_kids", "has_tv", "restaurants_table_service", "wheelchair_accessible",
                    "alcohol_full_bar", "noise_loud", "attire_casual", "wifi"]
FEATURES = HOUR_FEATURES + list(CUISINE_FEATURES) + AMENITY_FEATURES


def city_restaurants(business: DataFrame, city: str = "Las Vegas") -> DataFrame:
    return flat_restaurants(business).where(F.col("city") == city)


def label_of(stars: Column, threshold: float = 4.0) -> Column:
    return F.when(stars >= threshold, "high").when(stars < threshold, "low")


def star_label(business: DataFrame, city: str = "Las Vegas") -> DataFrame:
    return city_restaurants(business, city).select("business_id", "stars",
                                                   label_of(F.col("stars")).alias("label"))


def class_share(labels: DataFrame) -> DataFrame:
    return (labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("percent", F.lit(100.0) * F.col("n") / total_rows(labels)))


def open_hours_columns(entries: Column | None = None) -> list[Column]:
    """Weekly open hours at hour precision (missing side = 99, so a closed day
    adds 0 and a day with one side adds abs(99 - h)) and weekend day flags.
    ``entries`` is the parsed hours column (see ``with_parsed``)."""
    entries = P.hours_entries(F.col("hours")) if entries is None else entries
    hour = {}
    for day in P.WEEKDAYS:
        hour[(day, "open")] = P.clock_hour(P.day_open_text(entries, day))
        hour[(day, "close")] = P.clock_hour(P.day_close_text(entries, day))
    total = None
    for day in P.WEEKDAYS:
        d = F.abs(hour[(day, "close")] - hour[(day, "open")])
        total = d if total is None else total + d
    flags = [F.when(hour[(d, "open")] != 99, 1).otherwise(0).alias(f"{d.lower()}_open")
             for d in ("Friday", "Saturday", "Sunday")]
    return [total.cast("double").alias("openhours_per_week"), *flags]


def open_hours_per_week(business: DataFrame, city: str = "Las Vegas") -> DataFrame:
    return with_hours_entries(city_restaurants(business, city)).select(
        "business_id", *open_hours_columns(F.col(HOURS_ENTRIES)))


ATTRIBUTE_ENTRIES = "__attribute_entries"


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (null counts as 0)."""
    return F.when(cond, 1).otherwise(0)


def with_parsed(df: DataFrame) -> DataFrame:
    """Parse hours and attributes once into columns, so the many feature
    columns read them instead of each re-parsing the texts."""
    return with_hours_entries(df).withColumn(ATTRIBUTE_ENTRIES, P.attribute_entries(F.col("attributes")))


def amenity_columns(entries: Column | None = None) -> list[Column]:
    """0/1 amenity features and the numeric price range from attribute texts."""
    e = P.attribute_entries(F.col("attributes")) if entries is None else entries
    cols = [flag(P.attribute_is(e, key, "True")).alias(name) for name, key in YES_NO_AMENITIES.items()]
    price = F.array_max(F.transform(P.attribute_values(e, "RestaurantsPriceRange2"),
                                    lambda v: v.try_cast("int")))
    cols += [
        flag(P.attribute_is(e, "Alcohol", "beer_and_wine")).alias("alcohol_beer_wine"),
        flag(P.attribute_is(e, "Alcohol", "full_bar")).alias("alcohol_full_bar"),
        flag(P.attribute_is(e, "NoiseLevel", "loud", "very_loud")).alias("noise_loud"),
        flag(P.attribute_is(e, "NoiseLevel", "quiet")).alias("noise_quiet"),
        flag(P.attribute_is(e, "RestaurantsAttire", "casual")
             | ~P.attribute_present(e, "RestaurantsAttire")).alias("attire_casual"),
        F.coalesce(price, F.lit(0)).cast("int").alias("price_range"),
        flag(P.attribute_is(e, "WiFi", "free") | P.attribute_is(e, "RestaurantsAttire", "paid")).alias("wifi"),
    ]
    return cols


def amenity_flags(business: DataFrame, city: str = "Las Vegas") -> DataFrame:
    return with_parsed(city_restaurants(business, city)).select(
        "business_id", *amenity_columns(F.col(ATTRIBUTE_ENTRIES)))


def classification_features(business: DataFrame, city: str = "Las Vegas") -> DataFrame:
    """One row per labelled restaurant of the city: label and the 29 features."""
    return star_features(city_restaurants(business, city).where(F.col("stars").isNotNull()))


def star_features(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label and features of flat restaurants, all computed on the business row
    itself (no joins), with the business columns named by ``keep``."""
    cuisines = [F.when(F.array_contains("categories", c), 1).otherwise(0).alias(n)
                for n, c in CUISINE_FEATURES.items()]
    wide = with_parsed(rows).select("business_id", *keep, label_of(F.col("stars")).alias("label"),
                                    *open_hours_columns(F.col(HOURS_ENTRIES)), *cuisines,
                                    *amenity_columns(F.col(ATTRIBUTE_ENTRIES)))
    return wide.select("business_id", *keep, "label", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def stratified_split(labels: DataFrame, seed: int = 7, train_fraction: float = 0.7) -> DataFrame:
    kept = labels.where(F.col("label").isNotNull()).select("business_id", "label")
    return _stratified_split(kept, "business_id", "label", train_fraction, seed)


# -------------------------------------------------------------------- models

def _design(features: DataFrame, split: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    rows = features.join(split.select("business_id", "split"), on="business_id")
    vec = VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep").transform(rows)
    return vec.withColumn("is_low", (F.col("label") == "low").cast("double")) \
              .withColumn("is_high", (F.col("label") == "high").cast("double"))


def _varying(train: DataFrame, names: list[str]) -> list[str]:
    """Feature names whose values vary on the training rows (one aggregate)."""
    stats = train.agg(*[F.stddev_samp(F.col(n)).alias(n) for n in names]).first()
    return [n for n in names if stats[n] is not None and stats[n] > 0]


def fit_logistic(design: DataFrame):
    """Binomial GLM with logit link for P(low) on features standardized over
    the training rows.  Returns (model pipeline, used feature names)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    train = design.where(F.col("split") == "train")
    used = _varying(train, FEATURES)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=used, outputCol="raw_used"),
        StandardScaler(inputCol="raw_used", outputCol="scaled", withMean=True, withStd=True),
        GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="scaled",
                                    labelCol="is_low", predictionCol="p_low", maxIter=100),
    ])
    return pipe.fit(train), used


def logistic_coefficients(design: DataFrame) -> DataFrame:
    """Estimate, standard error, p-value and odds ratio per feature (features
    without variation on the training rows get nulls), by odds ratio desc."""
    model, used = fit_logistic(design)
    glm = model.stages[-1]
    try:
        s = glm.summary
        se, pv = list(s.coefficientStandardErrors), list(s.pValues)
    except UnsupportedOperationException:
        # Too few rows for the information matrix: estimates only.
        se = pv = [None] * (len(used) + 1)
    coef = dict(zip(used, zip(glm.coefficients.toArray(), se[:len(used)], pv[:len(used)])))
    rows = []
    for name in FEATURES:
        if name in coef:
            b, e, p = (None if x is None else float(x) for x in coef[name])
            rows.append((name, b, e, p, math.exp(b)))
        else:
            rows.append((name, None, None, None, None))
    out = design.sparkSession.createDataFrame(
        rows, "term string, estimate double, std_error double, p_value double, odds_ratio double")
    return out.orderBy(F.desc_nulls_last("odds_ratio"), "term")


def fit_forest(design: DataFrame, candidates=(7, 9, 11), folds: int = 5, repeats: int = 3,
               seed: int = 7, min_leaf: int = 5, parallelism: int = 8):
    """Random forest (Gini, at least ``min_leaf`` rows per leaf) tuned over
    features-per-split by ``repeats`` x ``folds`` cross-validation on
    accuracy, then refit on all training rows.  Returns (model, chosen).
    A restaurant's id decides on its folds; folds without rows don't count."""
    from pyspark.ml.classification import RandomForestClassifier

    n_features = len(FEATURES)
    rf = RandomForestClassifier(featuresCol="raw", labelCol="is_high", impurity="gini",
                                minInstancesPerNode=min_leaf, seed=seed)
    forests = [rf.copy({rf.featureSubsetStrategy: str(min(c, n_features))}) for c in candidates]
    with Scratch(design.sparkSession, "forest_training") as scratch:
        train = scratch.keep(design.where(F.col("split") == "train").select("business_id", "raw", "is_high"))

        def accuracy(forest: RandomForestClassifier, repeat: int, fold: int) -> float | None:
            held_out = F.pmod(F.xxhash64("business_id", F.lit(seed + repeat)), F.lit(folds)) == fold
            scored = forest.fit(train.where(~held_out)).transform(train.where(held_out))
            return scored.agg(F.avg((F.col("prediction") == F.col("is_high")).cast("double"))).first()[0]

        parts = list(product(range(repeats), range(folds)))
        with ThreadPoolExecutor(parallelism) as pool:
            runs = [[pool.submit(inheritable_thread_target(design.sparkSession)(accuracy), forest, *part) for part in parts] for forest in forests]
            totals = [sum(run.result() or 0.0 for run in of_one) for of_one in runs]
        best = max(range(len(forests)), key=lambda i: (totals[i], -i))
        return forests[best].fit(train), candidates[best]


def logistic_predictions(design: DataFrame) -> DataFrame:
    """The logistic model's predictions for train and validation rows:
    business_id, model, split, label, predicted, p_high, chosen_features."""
    logit, _ = fit_logistic(design)
    return logit.transform(design).select(
        "business_id", F.lit("logistic").alias("model"), "split", "label",
        F.when(F.col("p_low") >= 0.5, "low").otherwise("high").alias("predicted"),
        (F.lit(1.0) - F.col("p_low")).alias("p_high"), F.lit(None).cast("int").alias("chosen_features"))


def score_elsewhere(business: DataFrame, model: PipelineModel, city: str = "Las Vegas") -> DataFrame:
    """Score the flat restaurants of all other cities with a model of ``fit_logistic``.

    Features are centred and scaled as in training, so a restaurant's score
    doesn't depend on which others are scored."""
    rows = flat_restaurants(business).where(F.col("city") != city)
    return model.transform(star_features(rows, ("city", "state"))).select(
        "business_id", "city", "state", "label", (F.lit(1.0) - F.col("p_low")).alias("probability_high"),
        F.when(F.col("p_low") >= 0.5, "low").otherwise("high").alias("predicted"))


def accuracy_by_state(scored: DataFrame) -> DataFrame:
    return scored.groupBy("state").agg(F.count(F.lit(1)).alias("restaurants"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))


def forest_predictions(design: DataFrame, **tuning) -> DataFrame:
    """The forest's predictions, in the columns of ``logistic_predictions``."""
    from pyspark.ml.functions import vector_to_array

    forest, chosen = fit_forest(design, **tuning)
    return forest.transform(design).select(
        "business_id", F.lit("forest").alias("model"), "split", "label",
        F.when(F.col("prediction") == 1.0, "high").otherwise("low").alias("predicted"),
        # A training set with one class yields a one-element probability.
        F.coalesce(F.get(vector_to_array("probability"), 1), F.col("prediction")).alias("p_high"),
        F.lit(chosen).cast("int").alias("chosen_features"))


def predictions(design: DataFrame, **tuning) -> DataFrame:
    """Predictions of both models."""
    return logistic_predictions(design).unionByName(forest_predictions(design, **tuning))


def confusion_counts(preds: DataFrame) -> DataFrame:
    return preds.groupBy("model", "split", "predicted", F.col("label").alias("actual")) \
                .agg(F.count(F.lit(1)).alias("n"))


def model_comparison(preds: DataFrame) -> DataFrame:
    """Per (model, split): n, accuracy, area under the curve of the hard 0/1
    prediction ((TPR + TNR) / 2, 'high' positive) and of the probability."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    pos, neg = F.col("label") == "high", F.col("label") == "low"
    hard = preds.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.try_divide(F.count_if(pos & (F.col("predicted") == "high")), F.count_if(pos)).alias("tpr"),
        F.try_divide(F.count_if(neg & (F.col("predicted") == "low")), F.count_if(neg)).alias("tnr"))
    hard = hard.withColumn("auc_hard", (F.col("tpr") + F.col("tnr")) / 2).drop("tpr", "tnr")
    scored = preds.withColumn("is_high", pos.cast("double"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_high", labelCol="is_high",
                                       metricName="areaUnderROC", numBins=0)
    rows = []
    for r in hard.select("model", "split").collect():
        part = scored.where((F.col("model") == r.model) & (F.col("split") == r.split))
        rows.append((r.model, r.split, float(ev.evaluate(part))))
    auc = preds.sparkSession.createDataFrame(rows, "model string, split string, auc_score double")
    return hard.join(auc, on=["model", "split"]).select(
        "model", "split", "n", "accuracy", "auc_hard", "auc_score")
