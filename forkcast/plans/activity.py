"""Check-ins beside opening hours and tips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions import parsing as P
from forkcast.plans.flatten import checkin_totals, has_listed_category, is_restaurant, tip_totals

SLOT_PATTERN = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)-(?:[0-9]|0[0-9]|1[0-9]|2[0-3]):[0-9]+$"
HOURS_A_WEEK = 7 * 24


def _day_number(day: Column, names: list[str]) -> Column:
    return F.array_position(F.array(*map(F.lit, names)), day).cast("int") - 1


def open_slots(hours: Column) -> Column:
    """The hours of the week (0: Monday from midnight to one) with an open
    minute.  Closing before opening means the next day; equal times mean closed."""
    days = F.filter(P.resolved_days(P.hours_entries(hours)), lambda d: d["day"].isin(P.WEEKDAYS) & (d["open_minute"] != d["close_minute"]))

    def slots(d: Column) -> Column:
        end = d["close_minute"] + F.when(d["close_minute"] < d["open_minute"], 24 * 60).otherwise(0)
        first = _day_number(d["day"], P.WEEKDAYS) * 24
        within = F.sequence(F.floor(d["open_minute"] / 60), F.floor((end - 1) / 60))
        return F.transform(within, lambda h: ((first + h) % HOURS_A_WEEK).cast("int"))

    return F.array_distinct(F.flatten(F.transform(days, slots)))


def checkins_by_open_hour(business: DataFrame, checkins: DataFrame) -> DataFrame:
    """Open restaurants and check-ins per state and hour of the week, and how
    many of the check-ins were at restaurants that are closed then."""
    listed = business.where(is_restaurant() & has_listed_category() & (F.size(P.hours_entries(F.col("hours"))) > 0))
    places = listed.select("business_id", "state", open_slots(F.col("hours")).alias("open"))
    visits = (checkins.select("business_id", "time", "type").distinct().join(places, on="business_id")
              .select("state", "open", F.explode(F.filter("time", lambda t: t.rlike(SLOT_PATTERN))).alias("visit")))
    day = _day_number(F.substring("visit", 1, 3), [d[:3] for d in P.WEEKDAYS])
    slot = day * 24 + F.regexp_extract("visit", "-([0-9]+):", 1).cast("int")
    number = F.substring_index("visit", ":", -1).try_cast("long")
    closed = F.when(F.array_contains("open", F.col("slot")), 0).otherwise(F.col("checkins"))
    counted = visits.select("state", "open", slot.alias("slot"), number.alias("checkins")).select(
        "state", "slot", F.lit(0).alias("open_restaurants"), "checkins", closed.alias("checkins_closed"))
    opened = places.select("state", F.explode("open").alias("slot"), F.lit(1).alias("open_restaurants"), F.lit(0).cast("long").alias("checkins"), F.lit(0).cast("long").alias("checkins_closed"))
    return opened.union(counted.select(opened.columns)).groupBy("state", "slot").agg(*(F.sum(c).alias(c) for c in ("open_restaurants", "checkins", "checkins_closed"))).select(
        "state", F.get(F.array(*map(F.lit, P.WEEKDAYS)), F.floor(F.col("slot") / 24).cast("int")).alias("day"), (F.col("slot") % 24).alias("hour"),
        "open_restaurants", F.coalesce("checkins", F.lit(0)).alias("checkins"), F.coalesce("checkins_closed", F.lit(0)).alias("checkins_closed"))


def checkin_tip_ratio(tips: DataFrame, checkins: DataFrame, business: DataFrame, min_tips: int = 10) -> DataFrame:
    """Businesses with more than ``min_tips`` tips and fewer check-ins than tips.
    Those of which a check-in count is unknown are left out."""
    many = tip_totals(tips).where(F.col("total_num_tips") > min_tips).select("business_id", F.col("total_num_tips").alias("num_tips"))
    totals = (checkin_totals(checkins.select("business_id", "time", "type").distinct()).groupBy("business_id")
              .agg(F.sum("num_checkins").alias("num_checkins"), F.bool_or(F.col("num_checkins").isNull()).alias("unknown")))
    found = F.coalesce("num_checkins", F.lit(0.0))
    return (many.join(totals, on="business_id", how="left").where(~F.coalesce("unknown", F.lit(False)) & (found < F.col("num_tips")))
            .join(business.select("business_id", "name", "city"), on="business_id")
            .select("business_id", "name", "city", "num_tips", found.alias("num_checkins"), F.when(found != 0, F.col("num_tips") / found).alias("tips_per_checkin")))
