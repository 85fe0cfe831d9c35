"""Restaurants grouped by what they are: state, star rating and cuisine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.plans.flatten import flat_restaurants
from forkcast.plans.regress import CUISINES
from forkcast.session import Scratch

ATTEMPTS = 20


def restaurant_segments(business: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """``business_id`` and ``segment`` (0 to k-1) for each flat restaurant, by k-means.

    The features are indicators of state, stars and cuisines.  The fit runs
    over the different feature rows, weighted by their restaurants, until no
    centre moves; a fit that leaves a segment empty is repeated with the next
    seed.  With fewer than ``k`` different rows, each is a segment.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    features = ["state", "stars", *CUISINES]
    rows = flat_restaurants(business).select(
        "business_id", F.coalesce("state", F.lit("")).alias("state"), F.coalesce(F.col("stars").cast("string"), F.lit("")).alias("stars"),
        *(F.array_contains("categories", c).cast("double").alias(n) for n, c in CUISINES.items()))
    counted = rows.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("restaurants"))
    with Scratch(business.sparkSession, "segments") as scratch:
        # In a fixed order, so that the fit draws the same first centres on every run.
        different = scratch.keep(counted.repartitionByRange(*features).sortWithinPartitions(*features))
        n = min(k, different.count())
        if n < 2:
            return rows.select("business_id", F.lit(0).alias("segment"))
        design = Pipeline(stages=[
            StringIndexer(inputCols=["state", "stars"], outputCols=["state_index", "stars_index"], stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=["state_index", "stars_index"], outputCols=["state_flags", "stars_flags"], dropLast=False),
            VectorAssembler(inputCols=["state_flags", "stars_flags", *CUISINES], outputCol="features"),
        ]).fit(different)
        points = scratch.keep(design.transform(different).select("features", "restaurants"))
        for attempt in range(ATTEMPTS):
            model = KMeans(k=n, seed=seed + attempt, weightCol="restaurants", maxIter=500, tol=0.0, predictionCol="segment").fit(points)
            if model.transform(points).select("segment").distinct().count() == n:
                return model.transform(design.transform(rows)).select("business_id", "segment")
    raise RuntimeError(f"no grouping into {n} segments found in {ATTEMPTS} attempts")
