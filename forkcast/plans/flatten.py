"""Flattening: nested business, tip and check-in records -> one wide
restaurant table.

A business row is unique by ``business_id``, so everything derived from one
business (its attributes, categories and opening hours) is computed on the
row itself with array functions: no explode-and-regroup, no shuffle.  Only
the tip and check-in roll-ups aggregate across rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions import parsing as P

# The 28 cuisine categories that get a flag column, in the order of the
# flat table.
LISTED_CATEGORIES = [
    "Sandwiches", "Fast Food", "Nightlife", "Pizza", "Bars", "Mexican", "Food",
    "American (Traditional)", "Burgers", "Chinese", "Italian", "American (New)",
    "Breakfast & Brunch", "Thai", "Indian", "Sushi Bars", "Korean", "Mediterranean",
    "Japanese", "Seafood", "Middle Eastern", "Pakistani", "Barbeque", "Vietnamese",
    "Asian Fusion", "Diners", "Greek", "Vegetarian",
]
CATEGORY_COLUMNS = [P.category_column(c) for c in LISTED_CATEGORIES]


def _listed() -> Column:
    return F.array(*[F.lit(c) for c in LISTED_CATEGORIES])


def is_restaurant(categories: Column | None = None) -> Column:
    categories = F.col("categories") if categories is None else categories
    return F.coalesce(F.array_contains(categories, "Restaurants"), F.lit(False))


def has_listed_category(categories: Column | None = None) -> Column:
    categories = F.col("categories") if categories is None else categories
    return F.coalesce(F.arrays_overlap(categories, _listed()), F.lit(False))


def has_resolved_hours(hours: Column | None = None) -> Column:
    hours = F.col("hours") if hours is None else hours
    return F.exists(F.coalesce(hours, F.array().cast("array<string>")), lambda e: e.rlike(P.HOURS_PATTERN))


def flat_restaurant_filter() -> Column:
    """A "flat restaurant": a restaurant with a listed category, at least one
    attributes element and at least one parsable hours entry."""
    return (is_restaurant() & has_listed_category()
            & (F.coalesce(F.size("attributes"), F.lit(0)) > 0) & has_resolved_hours())


def flat_restaurants(business: DataFrame) -> DataFrame:
    return business.where(flat_restaurant_filter())


# ----------------------------------------------------------------- attributes

def business_attributes_long(business: DataFrame) -> DataFrame:
    """One row per distinct (business_id, attribute, value), dictionary-valued
    attributes expanded to ``Parent.key`` rows."""
    entries = business.select("business_id", F.explode(P.attribute_entries(F.col("attributes"))).alias("e"))
    return entries.select("business_id", F.col("e.attribute").alias("attribute"),
                          F.col("e.value").alias("value")).distinct()


def attribute_key_counts(business: DataFrame) -> DataFrame:
    """Catalogue of (attribute, value) pairs with the number of businesses."""
    return (business_attributes_long(business).groupBy("attribute", "value")
            .agg(F.count(F.lit(1)).alias("businesses")))


# ----------------------------------------------------------------- categories

def category_flag_columns(categories: Column | None = None) -> list[Column]:
    categories = F.col("categories") if categories is None else categories
    return [F.when(F.array_contains(categories, c), F.lit(True)).alias(name)
            for c, name in zip(LISTED_CATEGORIES, CATEGORY_COLUMNS)]


def restaurant_category_flags(business: DataFrame) -> DataFrame:
    """Restaurants with at least one listed category; one flag per category,
    true when listed, else null."""
    rest = business.where(is_restaurant() & has_listed_category())
    return rest.select("business_id", *category_flag_columns())


# ---------------------------------------------------------------------- hours

HOURS_ENTRIES = "__hours_entries"


def with_hours_entries(df: DataFrame) -> DataFrame:
    """Parse ``hours`` once into a column; the per-day columns then read it
    instead of each re-parsing the texts."""
    return df.withColumn(HOURS_ENTRIES, P.hours_entries(F.col("hours")))


def opening_hours_resolved(business: DataFrame) -> DataFrame:
    """Per (business_id, day): earliest open and latest close in minutes."""
    rest = with_hours_entries(business.where(is_restaurant() & has_listed_category()))
    days = P.resolved_days(F.col(HOURS_ENTRIES))
    return rest.select("business_id", F.inline(days))


def hours_wide_columns(entries: Column | None = None) -> list[Column]:
    entries = P.hours_entries(F.col("hours")) if entries is None else entries
    cols = []
    for day in P.WEEKDAYS:
        cols.append(P.day_open_text(entries, day).alias(f"{day.lower()}_open"))
        cols.append(P.day_close_text(entries, day).alias(f"{day.lower()}_close"))
    return cols


HOURS_WIDE_COLUMNS = [f"{d.lower()}_{s}" for d in P.WEEKDAYS for s in ("open", "close")]


def opening_hours_wide(business: DataFrame) -> DataFrame:
    """One row per restaurant with a resolved day: the chosen open/close texts
    per weekday (as written in the source), null when the day is absent."""
    rest = business.where(is_restaurant() & has_listed_category() & has_resolved_hours())
    return with_hours_entries(rest).select("business_id", *hours_wide_columns(F.col(HOURS_ENTRIES)))


# ---------------------------------------------------------- tips and checkins

def checkin_totals(checkins: DataFrame) -> DataFrame:
    """Per check-in row: the total of its slot counts (no aggregation)."""
    return checkins.select("business_id", P.slot_count_total(F.col("time")).alias("num_checkins"),
                           F.col("type").alias("type_of_checkins"))


def tip_totals(tips: DataFrame) -> DataFrame:
    """Per business: number of tips and total likes (null if any like is null).

    Partial aggregation runs before the shuffle, so a business holding a large
    share of all tips costs one partial row per input partition."""
    return tips.groupBy("business_id").agg(
        F.when(F.count_if(F.col("likes").isNull()) > 0, F.lit(None))
        .otherwise(F.sum(F.col("likes").cast("double"))).cast("double").alias("total_num_tip_likes"),
        F.count(F.lit(1)).alias("total_num_tips"),
    )


def activity_rollup(tips: DataFrame, checkins: DataFrame) -> DataFrame:
    """Tip totals full-outer-joined to check-in totals on business_id."""
    return tip_totals(tips).join(checkin_totals(checkins), on="business_id", how="full")


# ----------------------------------------------------------------- flat table



def flat_restaurant_table(business: DataFrame, tips: DataFrame, checkins: DataFrame) -> DataFrame:
    """The wide restaurant table later jobs read: business columns, the 14
    weekday open/close texts, the 28 category flags, all attributes as a
    ``map<attribute, array<value>>``, and tip / check-in totals."""
    flat = with_hours_entries(flat_restaurants(business)) \
        .withColumn("__attribute_entries", P.attribute_entries(F.col("attributes")))
    entries = F.col("__attribute_entries")
    keys = F.array_distinct(F.transform(entries, lambda e: e["attribute"]))
    attr_map = F.map_from_arrays(
        keys, F.transform(keys, lambda k: F.array_distinct(
            F.transform(F.filter(entries, lambda e: e["attribute"] == k), lambda e: e["value"]))))
    wide = flat.select(
        "business_id", "name", "neighborhood", "address", "city", "state", "postal_code",
        "latitude", "longitude", "stars", "review_count", "is_open", "type",
        *hours_wide_columns(F.col(HOURS_ENTRIES)), *category_flag_columns(), attr_map.alias("attributes"),
    )
    # Joined one by one, tables in buckets of the id keep their order; a full join of both totals would lose it.
    return wide.join(tip_totals(tips), on="business_id", how="left").join(checkin_totals(checkins), on="business_id", how="left")
