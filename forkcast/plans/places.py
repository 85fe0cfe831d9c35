"""Restaurants by rating, cuisine, city and state economy, plus profiles of
the raw business records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions import parsing as P
from forkcast.operators.cells import adaptive_cells
from forkcast.operators.itemsets import frequent_sets
from forkcast.operators.leaders import leaders_with_ties
from forkcast.operators.quantiles import with_quantile_bin
from forkcast.operators.stats import frequency_profile as _frequency_profile
from forkcast.operators.stats import histogram, null_profile as _null_profile, six_number_summary
from forkcast.plans.flatten import flat_restaurants
from forkcast.session import broadcast_if_small

# The 21 cuisines of the cuisine ranking (category text as listed).
RANKED_CUISINES = [
    "American (New)", "American (Traditional)", "Asian Fusion", "Burgers", "Chinese", "Greek",
    "Indian", "Italian", "Japanese", "Korean", "Mediterranean", "Mexican", "Middle Eastern",
    "Pakistani", "Pizza", "Sandwiches", "Seafood", "Sushi Bars", "Thai", "Vegetarian", "Vietnamese",
]

# The nine cities compared in the cuisine-share view.
SHARE_CITIES = ["Las Vegas", "Phoenix", "Toronto", "Tempe", "Pittsburgh", "Cleveland",
                "Scottsdale", "Charlotte", "Henderson"]

# Fixed histogram breaks of the state-economy view.
CENSUS_BREAKS = [2_000_000.0 * i for i in range(1, 11)]   # 2,000,000 .. 20,000,000
GDP_BREAKS = [35_000.0 + 5_000.0 * i for i in range(7)]    # 35,000 .. 65,000
STAR_BREAKS = [1.0 + 0.5 * i for i in range(9)]            # 1.0 .. 5.0


def star_count(business: DataFrame) -> DataFrame:
    return flat_restaurants(business).groupBy("stars").agg(F.count(F.lit(1)).alias("n"))


def restaurant_cuisines_long(business: DataFrame, min_reviews: int = 200) -> DataFrame:
    """Flat restaurants with more than ``min_reviews`` reviews, one row per
    ranked cuisine they list (wide flags unpivoted, absent flags dropped)."""
    ranked = F.array(*[F.lit(c) for c in RANKED_CUISINES])
    kept = flat_restaurants(business).where(F.col("review_count") > min_reviews)
    cuisines = F.array_distinct(F.filter("categories", lambda c: F.array_contains(ranked, c)))
    return kept.select("business_id", F.explode(cuisines).alias("cuisine"),
                       "name", "city", "stars", "review_count")


def cuisine_rating_by_state(economics: DataFrame) -> DataFrame:
    """Mean stars and review volume per ranked cuisine and state, with the
    state's economy quintiles, from ``state_economics`` with ``categories`` and ``review_count``."""
    cuisines = F.array_intersect("categories", F.array(*[F.lit(c) for c in RANKED_CUISINES]))
    return economics.withColumn("cuisine", F.explode(cuisines)).groupBy("cuisine", "state").agg(
        F.count(F.lit(1)).alias("restaurants"), F.avg("stars").alias("mean_stars"), F.sum("review_count").alias("total_reviews"),
        F.max("gdp_quintile").alias("gdp_quintile"), F.max("census_quintile").alias("census_quintile"))


def best_restaurant_per_cuisine(cuisines_long: DataFrame) -> DataFrame:
    """Per cuisine: the top-rated restaurant, most reviews breaking ties; a
    cuisine whose top review count is shared yields no row (average-tie rank
    1.5 or worse).

    Done with two partial aggregations instead of a per-cuisine window, so a
    cuisine holding a large share of rows is never sorted in one task."""
    per_value = cuisines_long.groupBy("cuisine", "stars", "review_count").agg(
        F.count(F.lit(1)).alias("ties"),
        F.min(F.struct("business_id", "name", "city")).alias("who"))
    top = per_value.groupBy("cuisine").agg(
        F.max(F.struct("stars", "review_count", "ties", "who")).alias("t"))
    return top.where(F.col("t.ties") == 1).select(
        "cuisine", F.col("t.who.business_id").alias("business_id"), F.col("t.who.name").alias("name"),
        F.col("t.who.city").alias("city"), F.col("t.stars").alias("max_stars"),
        F.col("t.review_count").alias("review_count"))


def top_restaurants_per_city(business: DataFrame, k: int = 3) -> DataFrame:
    """The best flat restaurants of each city by stars, then by reviews, with all that tie for a place."""
    rows = flat_restaurants(business).select("state", "city", "business_id", "name", "stars", "review_count")
    return leaders_with_ties(rows, ["state", "city"], ["stars", "review_count"], k).select(
        "state", "city", "rank", "business_id", "name", "stars", "review_count")


def restaurant_map_cells(business: DataFrame, grades: DataFrame, limit: int = 50) -> DataFrame:
    """Restaurants by map cell and facet on two layers: flat restaurants by
    stars, and inspected ones (from ``grade_summary``) by A-rate quintile.
    Cells with more than ``limit`` restaurants are cut into four."""
    stars = flat_restaurants(business).select(F.lit("stars").alias("layer"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("stars").alias("facet"))
    graded = grades.select(F.lit("grade").alias("layer"), "lat", "lon", F.col("a_quintile").cast("double").alias("facet"))
    return adaptive_cells(stars.union(graded), "layer", "facet", limit).withColumnRenamed("n", "restaurants")


def category_amenity_sets(business: DataFrame, support: float = 0.05) -> DataFrame:
    """Pairs and triples of categories and amenities that a share ``support`` of the flat restaurants have."""
    amenities = F.transform(F.filter(P.attribute_entries(F.col("attributes")), lambda e: e["value"] == "True"), lambda e: F.concat(e["attribute"], F.lit("=True")))
    items = F.concat(F.filter("categories", lambda c: c != "Restaurants"), amenities)
    sets = frequent_sets(flat_restaurants(business).select(items.alias("items")), support)
    return sets.select(*(F.get("items", F.lit(i)).alias(f"item_{i + 1}") for i in range(3)), F.col("n").alias("restaurants"), "support", "lift")


def city_cuisine_share(cuisines_long: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Each cuisine's share of review volume per city; the leading cuisine is
    named on one row per city (ties: alphabetically first cuisine)."""
    rows = cuisines_long.where(F.col("city").isin(*(cities or SHARE_CITIES)))
    per = rows.groupBy("city", "cuisine").agg(F.sum("review_count").alias("cuisine_reviews"))
    # per has at most cities x cuisines rows; windows over it are cheap.
    w = Window.partitionBy("city")
    lead = F.row_number().over(w.orderBy(F.desc("cuisine_reviews"), "cuisine"))
    total = F.sum("cuisine_reviews").over(w)
    return per.select(
        "city", "cuisine", total.cast("long").alias("total_reviews"),
        F.col("cuisine_reviews").cast("long").alias("cuisine_reviews"),
        (F.col("cuisine_reviews") / total).alias("share"),
        F.when(lead == 1, F.col("cuisine")).otherwise(F.lit("")).alias("top_cuisine"))


def price_range_text() -> Column:
    """RestaurantsPriceRange2 value (largest if listed twice), null if absent."""
    vals = P.attribute_values(P.attribute_entries(F.col("attributes")), "RestaurantsPriceRange2")
    return F.array_max(vals)


def state_economics(business: DataFrame, gdp: DataFrame, census: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat restaurants with their state's output per head and population,
    both binned into quintiles over restaurant rows.  ``keep`` names further
    business columns that a later step needs, so that it needn't join them."""
    states = census.select(F.regexp_replace("state", r"\.", "").alias("state"), "census").join(
        gdp.select("state", "gdp", "state_abbr"), on="state")
    rest = flat_restaurants(business).select("business_id", F.col("state").alias("state_abbr"),
                                             "stars", price_range_text().alias("price_range"), *keep)
    # The state tables hold one row per region: checked small, then broadcast.
    joined = rest.join(broadcast_if_small(states.select("state_abbr", "gdp", "census"), 10_000),
                       on="state_abbr")
    joined = joined.select("business_id", F.col("state_abbr").alias("state"), "stars", "price_range",
                           "gdp", "census", *keep)
    joined = with_quantile_bin(joined, "gdp", 5, "gdp_quintile")
    return with_quantile_bin(joined, "census", 5, "census_quintile")


def stars_histogram_by_price(econ: DataFrame) -> DataFrame:
    return histogram(econ, "stars", STAR_BREAKS, ["price_range"], density=True)


def economics_histograms(econ: DataFrame) -> DataFrame:
    census = histogram(econ, "census", CENSUS_BREAKS).withColumn("variable", F.lit("census"))
    gdp = histogram(econ, "gdp", GDP_BREAKS).withColumn("variable", F.lit("gdp"))
    return census.unionByName(gdp).select("variable", "bin_low", "bin_high", "n")


def null_profile(business: DataFrame) -> DataFrame:
    return _null_profile(business)


def frequency_profile(business: DataFrame) -> DataFrame:
    return _frequency_profile(flat_restaurants(business), ["stars", "is_open", "state", "city"])


def column_summary(business: DataFrame, exact: bool = True) -> DataFrame:
    return six_number_summary(business, ["stars", "review_count", "latitude", "longitude"], exact=exact)
