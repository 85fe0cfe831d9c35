"""Users who tip very many restaurants in one go, found while tips arrive.

Each user's tips are kept as sessions in the state of the query.  There is no
watermark, as a tip counts however late it comes: it may lengthen a session or
join two.  State therefore grows with all tips ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.plans.flatten import is_restaurant
from forkcast.sources.schemas import TIP_FEED
from forkcast.streaming.tips import file_stream


def tip_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, TIP_FEED, max_files_per_trigger)


def tip_sprees(feed: DataFrame, business: DataFrame, limit: int = 10, pause_minutes: int = 60) -> DataFrame:
    """Longest runs of a user's tips on restaurants, each at most
    ``pause_minutes`` after the one before, with more than ``limit`` different
    restaurants.  ``feed`` may be a stream or a table.

    A tip that arrives again has the same time, so it lands in the session of
    the first one, where ids are counted once."""
    # Sessions end before their gap does: a pause of just the limit still belongs to them.
    sessions = F.session_window("tip_time", f"{pause_minutes} minutes 1 microsecond")
    tips = feed.join(business.where(is_restaurant()).select("business_id"), on="business_id", how="left_semi")
    runs = tips.groupBy("user_id", sessions.alias("run")).agg(
        F.min("tip_time").alias("start_time"), F.max("tip_time").alias("end_time"),
        F.size(F.collect_set("business_id")).cast("long").alias("n_restaurants"), F.size(F.collect_set("tip_id")).cast("long").alias("n_tips"))
    return runs.where(F.col("n_restaurants") > limit).select("user_id", "start_time", "end_time", "n_restaurants", "n_tips")
