"""Written tables: what goes in comes back, and a merge replaces whole businesses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forkcast import jobs
from forkcast.plans.flatten import flat_restaurant_table
from forkcast.sources import export
from forkcast.sources.buckets import BucketedTables
from forkcast.sources.schemas import SCHEMAS
from forkcast.sources.tables import Tables


def rows(df):
    return sorted(map(repr, df.collect()))


def test_csv_keeps_odd_texts_apart(spark, tmp_path):
    # Texts made up to look like the marks of CSV writers.
    texts = ["\\N", "", None, '""', '"', "a,b", "a\nb", " x ", "null", "\\", "é“”"]
    df = spark.createDataFrame([(str(i), t, None if i % 2 else 1.5) for i, t in enumerate(texts)], "id string, t string, n double")
    for _ in range(2):
        assert rows(export.csv_round_trip(df, str(tmp_path / "csv"))) == rows(df)


def test_merge_rejects_repeated_ids_and_can_be_repeated(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    path = str(tmp_path / "summary")
    export.write_summary(export.restaurant_summary(t.business, t.tips, t.checkins), path)
    before = rows(export.read_summary(spark, path))
    batch = t.business.orderBy("business_id").limit(5)
    with pytest.raises(ValueError):
        export.upsert_summary(spark, path, batch.union(batch), t.tips, t.checkins)
    assert rows(export.read_summary(spark, path)) == before
    shut = batch.withColumn("categories", F.array(F.lit("Shopping")))
    gone = {r.business_id for r in batch.collect()}
    for _ in range(2):
        merged = export.upsert_summary(spark, path, shut, t.tips, t.checkins)
        assert rows(merged) == rows(export.restaurant_summary(t.business, t.tips, t.checkins).where(~F.col("business_id").isin(gone)))


def test_streams_read_tables_made_of_part_files(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    for name in ("business", "sentiment_words"):
        getattr(t, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    t.tips.repartition(4).write.parquet(str(tmp_path / "tips.parquet"))
    for _ in range(2):
        for stream, batch in ((jobs.tip_totals_stream, jobs.tip_totals), (jobs.yearly_sentiment_stream, None)):
            got = stream(spark, str(tmp_path))
            if batch:
                assert rows(got.select("business_id", "total_num_tips")) == rows(batch(spark, str(tmp_path)).select("business_id", "total_num_tips"))
            else:
                scored = jobs.tip_sentiment_score(spark, str(tmp_path)).where("year is not null")
                assert got.agg(F.sum("tip_count")).first()[0] == scored.count()
        t.tips.limit(50).coalesce(1).write.mode("append").parquet(str(tmp_path / "tips.parquet"))


def test_wide_table_of_one_restaurant(spark, tmp_path):
    place = dict(business_id="a", name="Pho", neighborhood="", address="1 Main St", city="Reno", state="NV", postal_code="89501", latitude=39.5, longitude=-119.8,
                 stars=4.5, review_count=7, is_open=1, type="business", attributes=["WiFi: free", "Music: {'dj': False, 'live': True}", "WiFi: no"],
                 categories=["Restaurants", "Vietnamese", "Food"], hours=["Monday 11:00-21:00", "Monday 9:05-15:00", "Friday 17:00-2:00"])
    # Each of these lacks one thing that the wide table asks for.
    others = [place | {"business_id": "b", "categories": ["Shopping", "Food"]}, place | {"business_id": "c", "attributes": []},
              place | {"business_id": "d", "hours": ["Monday closed"]}, place | {"business_id": "e", "categories": ["Restaurants"]}]
    quiet = place | {"business_id": "f"}
    tables = {"business": [place, quiet, *others],
              "tips": [dict(text="x", date=None, likes=n, business_id="a", user_id="u") for n in (1, 2)] + [dict(text="x", date=None, likes=1, business_id="b", user_id="u")],
              "checkins": [dict(business_id="a", time=["Mon-1:2", "Tue-3:4"], type="checkin")]}
    for name, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.business_id: r.asDict() for r in jobs.flat_restaurant_table(spark, str(tmp_path)).collect()}
    assert set(got) == {"a", "f"}
    row = got["a"]
    same = ["name", "neighborhood", "address", "city", "state", "postal_code", "latitude", "longitude", "stars", "review_count", "is_open", "type"]
    assert {c: row.pop(c) for c in same} == {c: place[c] for c in same}
    assert row.pop("attributes") == {"WiFi": ["free", "no"], "Music.dj": ["False"], "Music.live": ["True"]}
    filled = {c: v for c, v in row.items() if v is not None}
    assert filled == {"business_id": "a", "monday_open": "9:05", "monday_close": "21:00", "friday_open": "17:00", "friday_close": "2:00",
                      "vietnamese": True, "food": True, "total_num_tip_likes": 3.0, "total_num_tips": 2, "num_checkins": 6.0, "type_of_checkins": "checkin"}
    assert len(row) == 1 + 14 + 28 + 4
    assert [got["f"][c] for c in ("total_num_tips", "num_checkins")] == [None, None]


def test_bucketed_tables_are_joined_without_a_shuffle(spark, sf0001, tmp_path):
    plain = Tables(spark, sf0001)
    BucketedTables(spark, str(tmp_path / "buckets"), 4).write(sf0001)
    t = BucketedTables(spark, str(tmp_path / "buckets"), 4)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = flat_restaurant_table(t.business, t.tips, t.checkins)
        plan = wide._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and plan.count("Join") == 2
        assert rows(wide) == rows(flat_restaurant_table(plain.business, plain.tips, plain.checkins))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
