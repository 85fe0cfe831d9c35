"""Declared schemas of the raw input tables.

Sources are always read with these schemas, never inferred, so a job fails
fast on a drifted file instead of silently changing types.
"""

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
ARR = T.ArrayType(T.StringType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BUSINESS = _struct(
    ("business_id", S), ("name", S), ("neighborhood", S), ("address", S),
    ("city", S), ("state", S), ("postal_code", S), ("latitude", D),
    ("longitude", D), ("stars", D), ("review_count", L), ("is_open", I),
    ("type", S), ("attributes", ARR), ("categories", ARR), ("hours", ARR),
)

TIPS = _struct(
    ("text", S), ("date", S), ("likes", I), ("business_id", S), ("user_id", S),
)

CHECKINS = _struct(("business_id", S), ("time", ARR), ("type", S))

INSPECTIONS = _struct(
    ("serial_number", S), ("restaurant_name", S), ("location_name", S),
    ("category_name", S), ("address", S), ("city", S), ("zip", S),
    ("zip_codes", S), ("location_1", S), ("current_demerits", I),
    ("current_grade", S), ("employee_id", S), ("inspection_type", S),
    ("inspection_demerits", I), ("inspection_grade", S),
    ("inspection_result", S), ("permit_status", S), ("violations", S),
    ("inspection_date", S),
)

VIOLATION_CODES = _struct(
    ("violation_id", L), ("violation_code", S), ("violation_demerits", I),
    ("violation_description", S),
)

STATE_GDP = _struct(("state", S), ("gdp", D), ("state_abbr", S))

STATE_CENSUS = _struct(("state", S), ("census", L))

SENTIMENT_WORDS = _struct(
    ("word", S), ("sentiment", S), ("lexicon", S), ("score", I),
)

STOP_WORDS = _struct(("word", S), ("lexicon", S))

TIP_LOG = T.StructType([
    T.StructField("tip_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()), T.StructField("tip_date", T.DateType()),
    T.StructField("text", T.StringType()), T.StructField("likes", T.IntegerType()),
])

INSPECTION_LOG = _struct(
    ("inspection_id", L), ("business_id", S), ("restaurant_name", S),
    ("inspection_date", T.DateType()), ("grade", S), ("demerits", I),
)

TIP_FEED = _struct(("tip_id", L), ("user_id", S), ("business_id", S), ("tip_time", T.TimestampNTZType()))

SCHEMAS = {
    "tip_log": TIP_LOG,
    "inspection_log": INSPECTION_LOG,
    "tip_feed": TIP_FEED,
    "business": BUSINESS,
    "tips": TIPS,
    "checkins": CHECKINS,
    "inspections": INSPECTIONS,
    "violation_codes": VIOLATION_CODES,
    "state_gdp": STATE_GDP,
    "state_census": STATE_CENSUS,
    "sentiment_words": SENTIMENT_WORDS,
    "stop_words": STOP_WORDS,
}
