"""Runnable jobs: one ``(spark, data_dir) -> DataFrame`` function per job.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that write
tables put them under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from forkcast.plans import activity, classify, flatten, inspections, places, regress, reviewers, segments, text, trends, validate
from forkcast.session import Scratch, checkpointed, new_work_path, shared_dir
from forkcast.sources import export
from forkcast.sources.tables import Tables, table_path
from forkcast.streaming import sprees
from forkcast.streaming import tips as streaming

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ flatten

def business_attributes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.business_attributes_long(Tables(spark, data_dir).business)


def attribute_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.attribute_key_counts(Tables(spark, data_dir).business)


def restaurant_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.restaurant_category_flags(Tables(spark, data_dir).business)


def opening_hours_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.opening_hours_resolved(Tables(spark, data_dir).business)


def opening_hours_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.opening_hours_wide(Tables(spark, data_dir).business)


def checkin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.checkin_totals(Tables(spark, data_dir).checkins)


def tip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.tip_totals(Tables(spark, data_dir).tips)


def checkins_by_open_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.checkins_by_open_hour(t.business, t.checkins)


def checkin_tip_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.checkin_tip_ratio(t.tips, t.checkins, t.business)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return flatten.activity_rollup(t.tips, t.checkins)


# -------------------------------------------------------------- inspections

def inspections_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.inspections_clean(Tables(spark, data_dir).inspections)


def grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.grade_summary(inspections_clean(spark, data_dir))


def grade_quintiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.grade_quintiles(inspections_clean(spark, data_dir))


def grade_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.grade_vs_rating(Tables(spark, data_dir).business, grade_summary(spark, data_dir))


def grade_rating_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    # Two fits and their summaries each scan the joined rows: written once.
    with Scratch(spark, "grade_vs_rating") as scratch:
        return inspections.grade_rating_ols(scratch.keep(grade_vs_rating(spark, data_dir)))


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.violation_counts(inspections_clean(spark, data_dir),
                                        Tables(spark, data_dir).violation_codes)


def inspection_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.inspection_grid_counts(grade_summary(spark, data_dir))


def inspection_point_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.inspection_point_parse(Tables(spark, data_dir).inspections)


def inspection_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.inspection_grade_counts(Tables(spark, data_dir).inspections)


def inspection_business_link(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inspections.inspection_business_link(t.inspections, t.business)


def misspelled_name_link(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inspections.misspelled_name_link(t.inspection_log, t.business)


def tip_known_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade known when each tip was written; tips and mean sentiment per grade are logged."""
    t = Tables(spark, data_dir)
    with Scratch(spark, "known_grades") as scratch:
        tips = scratch.keep(inspections.tip_known_grade(t.tip_log, t.inspection_log, t.business, t.sentiment_words))
        for r in inspections.sentiment_by_known_grade(tips).orderBy("grade").collect():
            log.info("tips under grade %s: %d, mean sentiment %s", r.grade, r.tips, r.mean_sentiment)
        return checkpointed(tips)


# ------------------------------------------------------------------- places

def top_restaurants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.top_restaurants_per_city(Tables(spark, data_dir).business)


def restaurant_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.restaurant_map_cells(Tables(spark, data_dir).business, grade_summary(spark, data_dir))


def restaurant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.restaurant_segments(Tables(spark, data_dir).business)


def category_amenity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.category_amenity_sets(Tables(spark, data_dir).business)


def star_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.star_count(Tables(spark, data_dir).business)


def restaurant_cuisines_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.restaurant_cuisines_long(Tables(spark, data_dir).business)


def best_restaurant_per_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.best_restaurant_per_cuisine(restaurant_cuisines_long(spark, data_dir))


def city_cuisine_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.city_cuisine_share(restaurant_cuisines_long(spark, data_dir))


def state_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _economics(spark, data_dir)


def _economics(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return places.state_economics(t.business, t.state_gdp, t.state_census, keep)


def stars_histogram_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.stars_histogram_by_price(state_economics(spark, data_dir))


def economics_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.economics_histograms(state_economics(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.null_profile(Tables(spark, data_dir).business)


def frequency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.frequency_profile(Tables(spark, data_dir).business)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.column_summary(Tables(spark, data_dir).business)


# --------------------------------------------------------------------- text

def restaurant_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant tips; the number of tips without a valid date is logged."""
    log.info("tips without a valid date: %d", text.unparsed_date_count(Tables(spark, data_dir).tips))
    return _restaurant_tips(spark, data_dir)


def _restaurant_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return text.restaurant_tips(t.tips, t.business)


def tip_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.score_tips(_restaurant_tips(spark, data_dir), Tables(spark, data_dir).sentiment_words)


def _scored_with_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.score_tips(_restaurant_tips(spark, data_dir), Tables(spark, data_dir).sentiment_words,
                           keep_tokens=True)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = text.stop_word_list(Tables(spark, data_dir).stop_words)
    return text.top_words(_restaurant_tips(spark, data_dir), stop)


def smiley_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.smiley_counts(_restaurant_tips(spark, data_dir))


def extreme_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both ends of the ranking read the scored tips: written once.
    with Scratch(spark, "scored_tips") as scratch:
        return checkpointed(text.extreme_tips(scratch.keep(tip_sentiment_score(spark, data_dir))))


def signed_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = text.stop_word_list(Tables(spark, data_dir).stop_words)
    with Scratch(spark, "tip_tokens") as scratch:
        return checkpointed(text.signed_top_words(scratch.keep(_scored_with_tokens(spark, data_dir)), stop))


# ---------------------------------------------------------------- reviewers

def yearly_business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewers.yearly_business_sentiment(tip_sentiment_score(spark, data_dir),
                                               Tables(spark, data_dir).business)


def top_sentiment_businesses_2016(spark: SparkSession, data_dir: str) -> DataFrame:
    with Scratch(spark, "yearly_sentiment") as scratch:
        return checkpointed(reviewers.top_sentiment_businesses(scratch.keep(yearly_business_sentiment(spark, data_dir))))


def bottom_sentiment_businesses_2016(spark: SparkSession, data_dir: str) -> DataFrame:
    with Scratch(spark, "yearly_sentiment") as scratch:
        return checkpointed(reviewers.bottom_sentiment_businesses(scratch.keep(yearly_business_sentiment(spark, data_dir))))


def leader_sentiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    # The yearly table feeds three branches: written once.
    with Scratch(spark, "yearly_sentiment") as scratch:
        yearly = scratch.keep(yearly_business_sentiment(spark, data_dir))
        return checkpointed(reviewers.leader_sentiment_history(
            yearly, reviewers.top_sentiment_businesses(yearly), reviewers.bottom_sentiment_businesses(yearly)))


def reviewer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewers.reviewer_deviation(tip_sentiment_score(spark, data_dir))


def flagged_reviewer_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    # Scored tips are read once for the groups and once for their texts.
    with Scratch(spark, "scored_tips") as scratch:
        scored = scratch.keep(tip_sentiment_score(spark, data_dir))
        return checkpointed(reviewers.flagged_reviewer_tips(scored, reviewers.reviewer_deviation(scored)))


def near_duplicate_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewers.near_duplicate_tips(flagged_reviewer_tips(spark, data_dir))


def tip_text_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    with Scratch(spark, "scored_tips") as scratch:
        scored = scratch.keep(tip_sentiment_score(spark, data_dir))
        return checkpointed(reviewers.tip_text_lookup(scored, reviewers.reviewer_deviation(scored)))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewers.near_duplicate_clusters(Tables(spark, data_dir).tip_log)


def tip_copy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewers.tip_copy_timeline(Tables(spark, data_dir).tip_log)


def reviewer_tip_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reviewers.reviewer_tip_bursts(t.tip_log, t.business)


def sentiment_quartiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles from the monthly summaries, which are written to the shared
    folder: a later span can be made of them without the tips."""
    path = new_work_path(spark, "sentiment_summaries")
    trends.monthly_sentiment_summaries(tip_sentiment_score(spark, data_dir), Tables(spark, data_dir).business).write.parquet(path)
    return trends.sentiment_quartiles(spark.read.parquet(path))


def restaurant_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.restaurant_turning_points(tip_sentiment_score(spark, data_dir))


def sentiment_without_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole spam job.  The suspected users with their reasons and the tips of
    all others are written to the shared folder for later jobs."""
    run = new_work_path(spark, "tips_without_suspects")
    with Scratch(spark, "scored_tips") as scratch:
        scored = scratch.keep(tip_sentiment_score(spark, data_dir))
        reviewers.suspected_users(reviewers.reviewer_deviation(scored), reviewer_tip_bursts(spark, data_dir)).write.parquet(f"{run}/suspected_users")
        suspects = spark.read.parquet(f"{run}/suspected_users")
        scored.join(suspects, on="user_id", how="left_anti").write.parquet(f"{run}/scored_tips")
        return checkpointed(reviewers.sentiment_without_suspects(scored, suspects))


def consistently_negative_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewers.consistently_negative_reviewers(tip_sentiment_score(spark, data_dir))


def sentiment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.sentiment_calendar(tip_sentiment_score(spark, data_dir))


def cuisine_rating_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.cuisine_rating_by_state(_economics(spark, data_dir, "categories", "review_count"))


def grade_trend_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.grade_trend_per_restaurant(
        inspections_clean(spark, data_dir), Tables(spark, data_dir).business, tip_sentiment_score(spark, data_dir))


def near_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewers.near_duplicate_candidates(Tables(spark, data_dir).tips)


# ----------------------------------------------------------- classification

def star_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.star_label(Tables(spark, data_dir).business)


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.class_share(star_label(spark, data_dir))


def open_hours_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.open_hours_per_week(Tables(spark, data_dir).business)


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.amenity_flags(Tables(spark, data_dir).business)


def classification_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.classification_features(Tables(spark, data_dir).business)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.stratified_split(star_label(spark, data_dir))


def _class_design(spark: SparkSession, data_dir: str, scratch: Scratch) -> DataFrame:
    # Written once: every solver iteration and every fold re-reads it.
    return scratch.keep(classify._design(classification_features(spark, data_dir), stratified_split(spark, data_dir)))


def logistic_star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    with Scratch(spark, "class_design") as scratch:
        return classify.logistic_coefficients(_class_design(spark, data_dir, scratch))


def star_class_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole scoring job: fit the logistic model on one city, save it with its
    feature preparation, and score all other cities with the loaded model.
    The accuracy per state is logged."""
    path = new_work_path(spark, "star_model")
    with Scratch(spark, "class_design") as scratch:
        classify.fit_logistic(_class_design(spark, data_dir, scratch))[0].save(path)
        scored = scratch.keep(classify.score_elsewhere(Tables(spark, data_dir).business, PipelineModel.load(path)))
        for r in classify.accuracy_by_state(scored).orderBy("state").collect():
            log.info("accuracy in %s: %.3f of %d restaurants", r.state, r.accuracy, r.restaurants)
        return checkpointed(scored.drop("state"))


def forest_star_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    with Scratch(spark, "class_design") as scratch:
        return checkpointed(classify.forest_predictions(_class_design(spark, data_dir, scratch)).select(
            "business_id", "split", "label", "predicted", "chosen_features"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    with Scratch(spark, "class_design") as scratch:
        return checkpointed(classify.confusion_counts(classify.predictions(_class_design(spark, data_dir, scratch))))


def star_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole classification job; the comparison table is written to the
    shared folder and returned as read back."""
    path = new_work_path(spark, "star_model_comparison")
    with Scratch(spark, "class_design") as scratch:
        both = scratch.keep(classify.predictions(_class_design(spark, data_dir, scratch)))
        classify.model_comparison(both).write.parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------- regression

def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return regress.regression_features(_economics(spark, data_dir, "categories"))


def regression_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return regress.regression_split(regression_features(spark, data_dir))


def _regression_train(spark: SparkSession, data_dir: str, scratch: Scratch) -> DataFrame:
    # Materialized once: model fits re-scan their input many times.
    feats = scratch.keep(regression_features(spark, data_dir))
    split = regress.regression_split(feats)
    return feats.join(split.where("split = 'train'"), on="business_id").drop("split")


def star_ols_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    with Scratch(spark, "regression") as scratch:
        return regress.ols_coefficients(_regression_train(spark, data_dir, scratch), scratch)


def star_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    with Scratch(spark, "regression") as scratch:
        return regress.forest_importances(_regression_train(spark, data_dir, scratch), scratch)


def regression_error_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole regression job; the error table is written to the shared folder
    and returned as read back."""
    path = new_work_path(spark, "regression_error_table")
    with Scratch(spark, "regression") as scratch:
        feats = scratch.keep(regression_features(spark, data_dir))
        regress.error_table(feats, regress.regression_split(feats), scratch).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------- whole-job runs

def flat_restaurant_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole flattening job: the wide restaurant table, written as Parquet to
    the shared folder for later jobs and returned as read back."""
    t = Tables(spark, data_dir)
    path = new_work_path(spark, "flat_restaurant_table")
    flatten.flat_restaurant_table(t.business, t.tips, t.checkins).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _tag(data_dir: str) -> str:
    """Names what belongs to one folder of tables, the same on every run."""
    return hashlib.sha1(data_dir.encode()).hexdigest()[:12]


def restaurant_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary of the closed businesses, then merge all businesses into it as one batch."""
    t = Tables(spark, data_dir)
    path = new_work_path(spark, "restaurant_summary")
    export.write_summary(export.restaurant_summary(t.business.where("is_open = 0"), t.tips, t.checkins), path)
    return export.upsert_summary(spark, path, t.business, t.tips, t.checkins)


def flat_table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    path = f"{shared_dir(spark)}/restaurant_summary_csv-{_tag(data_dir)}"
    return export.csv_round_trip(export.restaurant_summary(t.business, t.tips, t.checkins), path)


def tip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing tip rows are written to a quarantine table (returned as read
    back); the count per reason is logged."""
    t = Tables(spark, data_dir)
    path = new_work_path(spark, "tip_quarantine")
    validate.failed_tips(t.tips, t.business).write.mode("overwrite").parquet(path)
    quarantine = spark.read.parquet(path)
    for r in validate.reason_counts(quarantine).collect():
        log.info("quarantined tips: %s = %d", r.reason, r.n)
    return quarantine


def _stream_paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    base = f"{shared_dir(spark)}/streams/{name}-{_tag(data_dir)}"
    return f"{base}/result", f"{base}/checkpoint"


def tip_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tips folder into running per-business totals; progress and
    state persist under the shared folder, so a rerun resumes."""
    changes, ckpt = _stream_paths(spark, "tip_totals_by_change", data_dir)
    streaming.follow(streaming.tip_totals_state(streaming.tip_stream(spark, table_path(data_dir, "tips"))), changes, ckpt)
    return streaming.newest(spark.read.parquet(changes), "business_id")


def yearly_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    changes, ckpt = _stream_paths(spark, "yearly_sentiment_by_change", data_dir)
    state = streaming.yearly_sentiment_state(streaming.tip_stream(spark, table_path(data_dir, "tips")),
                                             t.business, t.sentiment_words)
    streaming.follow(state, changes, ckpt)
    from pyspark.sql import functions as F
    return streaming.newest(spark.read.parquet(changes), "business_id", "year").select(
        "business_id", "year", "tip_count", "sentiment_sum",
        (F.col("sentiment_sum") / F.col("tip_count")).alias("mean_sentiment"))


def tip_spree_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tip feed into the sprees of single users; progress and state
    persist under the shared folder, so a rerun resumes."""
    result, ckpt = _stream_paths(spark, "tip_sprees", data_dir)
    feed = sprees.tip_feed_stream(spark, table_path(data_dir, "tip_feed"))
    streaming.run_to_end(sprees.tip_sprees(feed, Tables(spark, data_dir).business), result, ckpt)
    return spark.read.parquet(result)


def tip_text_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole text job: restaurant tips are scored once (written to the shared
    folder), then every text output is derived from that one frame and
    written under one run folder.  Outputs that feed others (yearly means,
    deviations, flagged tips) are read back from where they were written, so
    nothing upstream is computed twice.  Returns (output, rows) per output."""
    from functools import reduce

    from pyspark.sql import functions as F

    t = Tables(spark, data_dir)
    run = new_work_path(spark, "tip_text_analysis")
    names: list[str] = []

    def save(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{run}/{name}")
        names.append(name)
        return spark.read.parquet(f"{run}/{name}")

    stop = text.stop_word_list(t.stop_words)
    rtips = text.restaurant_tips(t.tips, t.business)
    with Scratch(spark, "tip_tokens") as scratch:
        scored_tokens = scratch.keep(text.score_tips(rtips, t.sentiment_words, keep_tokens=True))
        scored = save("tip_sentiment_score", scored_tokens.drop("__tokens"))
        save("signed_top_words", text.signed_top_words(scored_tokens, stop))
    save("top_words", text.top_words(rtips, stop))
    save("smiley_counts", text.smiley_counts(rtips))
    save("extreme_tips", text.extreme_tips(scored))
    yearly = save("yearly_business_sentiment", reviewers.yearly_business_sentiment(scored, t.business))
    top = save("top_sentiment_businesses_2016", reviewers.top_sentiment_businesses(yearly))
    bottom = save("bottom_sentiment_businesses_2016", reviewers.bottom_sentiment_businesses(yearly))
    save("leader_sentiment_history", reviewers.leader_sentiment_history(yearly, top, bottom))
    deviation = save("reviewer_deviation", reviewers.reviewer_deviation(scored))
    flagged = save("flagged_reviewer_tips", reviewers.flagged_reviewer_tips(scored, deviation))
    save("near_duplicate_tips", reviewers.near_duplicate_tips(flagged))
    counts = [spark.read.parquet(f"{run}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("output"), "rows") for name in names]
    return reduce(lambda a, b: a.unionByName(b), counts)
