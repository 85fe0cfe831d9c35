"""Row-level parsers on small hand-made rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from forkcast.functions import parsing as P
from forkcast.functions import text as X


def _one(spark, schema, rows, col):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_attribute_entries(spark):
    rows = [(["Alcohol: full_bar", "BusinessParking: {'garage': False, 'street': True}",
              "Note: a: b", "Ambience: {'casual': True}", "GoodForMeal: {'casual': False}"],),
            ([],), (None,)]
    got = _one(spark, "a array<string>", rows, P.attribute_entries(F.col("a")))
    first = [(e.attribute, e.value) for e in got[0]]
    assert first == [("Alcohol", "full_bar"), ("BusinessParking.garage", "False"),
                     ("BusinessParking.street", "True"), ("Note", "a: b"),
                     ("Ambience.casual", "True"), ("GoodForMeal.casual", "False")]
    assert got[1] == [] and got[2] == []


def test_attribute_lookups(spark):
    df = spark.createDataFrame([(["NoiseLevel: very_loud", "WiFi: free"],), (None,)], "a array<string>")
    e = P.attribute_entries(F.col("a"))
    got = df.select(P.attribute_is(e, "NoiseLevel", "loud", "very_loud").alias("loud"),
                    P.attribute_present(e, "WiFi").alias("wifi")).collect()
    assert (got[0].loud, got[0].wifi) == (True, True)
    assert (got[1].loud, got[1].wifi) == (False, False)


def test_clock_hour(spark):
    got = _one(spark, "t string", [("11:30",), ("2:05",), (None,), ("x:00",)], P.clock_hour(F.col("t")))
    assert got == [11, 2, 99, 99]


def test_slot_count_total(spark):
    rows = [(["Mon-0:5", "Tue-13:2"],), ([],), (["Wed-1"],), (None,), (["Fri-2:x"],)]
    got = _one(spark, "t array<string>", rows, P.slot_count_total(F.col("t")))
    assert got == [7.0, 0.0, None, None, None]


def test_point_parse_any_width(spark):
    rows = [("(36.12345, -115.12345678)",), ("(36.1234567, 115.1234567)",), ("(3x, 1)",), (None,),
            ("( 36.1 , -115.2 )",)]
    df = spark.createDataFrame(rows, "p string")
    got = df.select(P.point_latitude(F.col("p")).alias("lat"),
                    P.point_longitude(F.col("p")).alias("lon")).collect()
    assert (got[0].lat, got[0].lon) == (36.12345, -115.12345678)
    assert (got[1].lat, got[1].lon) == (36.1234567, -115.1234567)
    assert (got[2].lat, got[2].lon) == (None, None)
    assert (got[3].lat, got[3].lon) == (None, None)
    assert (got[4].lat, got[4].lon) == (36.1, -115.2)


def test_names():
    assert P.snake_name("American (Traditional)") == "american_traditional"
    assert P.snake_name("BusinessAcceptsCreditCards") == "business_accepts_credit_cards"
    assert P.category_column("Breakfast & Brunch") == "breakfast_brunch"


def test_smileys_and_tokens(spark):
    # Made-up tip texts for the test.
    rows = [("Great :) :D ;| =(",), ("don't go!",), ("Café 42 | nice",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(X.smileys(F.col("t")).alias("s"), X.tokens(F.col("t")).alias("w"),
                    X.smileys(F.col("t"), fold_case=False).alias("raw")).collect()
    # Lower-casing comes first, so ':D' no longer matches.
    assert got[0].s == [":)", ";|", "=("]
    assert got[0].raw == [":)", ":D", ";|", "=("]
    assert "great" in got[0].w
    assert got[1].s == []
    assert all(not any(ch.isdigit() for ch in w) for w in got[2].w)
