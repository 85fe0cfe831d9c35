"""Parsers for the text-encoded fields of the raw records.

All of them work on one row at a time with higher-order array functions, so a
business's attributes, hours or check-in slots are parsed where the row lives,
without exploding and re-grouping (no shuffle).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ----------------------------------------------------------------- attributes

ATTRIBUTE_ENTRY = "struct<attribute:string,value:string>"


def _dictionary_entries(parent: Column, body: Column) -> Column:
    """``{'k': v, 'k2': v2}`` -> array of (parent.k, v) entries."""
    inner = F.substring(body, F.lit(2), F.length(body) - F.lit(2))
    pieces = F.filter(F.split(inner, ","), lambda x: F.trim(x) != F.lit(""))
    return F.transform(
        pieces,
        lambda x: F.struct(
            F.concat(
                parent,
                F.lit("."),
                F.trim(F.regexp_replace(F.substring_index(x, ":", 1), "['\"]", "")),
            ).alias("attribute"),
            F.when(F.instr(x, ":") > 0,
                   F.trim(F.substring(x, F.instr(x, ":") + 1, 1 << 30)))
            .otherwise(F.lit(""))
            .alias("value"),
        ),
    )


def attribute_entries(attributes: Column) -> Column:
    """Parse ``"Key: value"`` texts into ``array<struct<attribute, value>>``.

    The part before the first ``": "`` is the key; a dictionary value
    ``{'k': v, ...}`` gives one ``Key.k`` entry per item.  Keys keep their
    case; values are trimmed; text after a second ``:`` stays in the value.
    Null or empty arrays give an empty result.
    """

    def one(e: Column) -> Column:
        pos = F.instr(e, ": ")
        parent = F.trim(F.when(pos > 0, F.substring(e, F.lit(1), pos - 1)).otherwise(e))
        rest = F.when(pos > 0, F.trim(F.substring(e, pos + 2, 1 << 30))).otherwise(F.lit(""))
        is_dict = rest.startswith("{") & rest.endswith("}")
        single = F.array(F.struct(parent.alias("attribute"), rest.alias("value")))
        return F.when(parent == F.lit(""), F.array().cast(f"array<{ATTRIBUTE_ENTRY}>")) \
            .when(is_dict, _dictionary_entries(parent, rest)) \
            .otherwise(single)

    return F.flatten(F.transform(F.coalesce(attributes, F.array().cast("array<string>")), one))


def attribute_values(entries: Column, key: str) -> Column:
    """All values of one attribute key in a parsed entry array."""
    return F.transform(F.filter(entries, lambda x: x["attribute"] == F.lit(key)),
                       lambda x: x["value"])


def attribute_is(entries: Column, key: str, *values: str) -> Column:
    """True when some entry of ``key`` has one of ``values`` (exact text)."""
    wanted = F.array(*[F.lit(v) for v in values])
    return F.exists(entries, lambda x: (x["attribute"] == F.lit(key)) & F.array_contains(wanted, x["value"]))


def attribute_present(entries: Column, key: str) -> Column:
    return F.exists(entries, lambda x: x["attribute"] == F.lit(key))


# ---------------------------------------------------------------------- hours

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
HOURS_PATTERN = r"^(\S+) (\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$"


def hours_entries(hours: Column) -> Column:
    """Parse ``"Day H:MM-H:MM"`` texts into an array of
    ``struct<day, open_minute, close_minute, open_text, close_text>``.
    Elements that do not match are skipped."""
    p = HOURS_PATTERN

    def one(e: Column) -> Column:
        def g(i: int) -> Column:
            return F.regexp_extract(e, p, i)

        def as_int(i: int) -> Column:
            return g(i).cast("int")

        return F.struct(
            g(1).alias("day"),
            (as_int(2) * 60 + as_int(3)).alias("open_minute"),
            (as_int(4) * 60 + as_int(5)).alias("close_minute"),
            F.concat(g(2), F.lit(":"), g(3)).alias("open_text"),
            F.concat(g(4), F.lit(":"), g(5)).alias("close_text"),
        )

    parsed = F.filter(F.coalesce(hours, F.array().cast("array<string>")), lambda e: e.rlike(p))
    return F.transform(parsed, one)


def resolved_days(entries: Column) -> Column:
    """Per distinct day: earliest open minute and latest close minute,
    each chosen independently.  ``array<struct<day, open_minute, close_minute>>``."""
    days = F.array_distinct(F.transform(entries, lambda x: x["day"]))

    def per_day(d: Column) -> Column:
        same = F.filter(entries, lambda x: x["day"] == d)
        return F.struct(
            d.alias("day"),
            F.array_min(F.transform(same, lambda x: x["open_minute"])).alias("open_minute"),
            F.array_max(F.transform(same, lambda x: x["close_minute"])).alias("close_minute"),
        )

    return F.transform(days, per_day)


def day_open_text(entries: Column, day: str) -> Column:
    """Opening text of the earliest opening of ``day``; ties -> smallest text."""
    same = F.filter(entries, lambda x: x["day"] == F.lit(day))
    return F.array_min(F.transform(same, lambda x: F.struct(x["open_minute"], x["open_text"])))["open_text"]


def day_close_text(entries: Column, day: str) -> Column:
    """Closing text of the latest closing of ``day``; ties -> smallest text."""
    same = F.filter(entries, lambda x: x["day"] == F.lit(day))
    return F.array_min(F.transform(same, lambda x: F.struct(-x["close_minute"], x["close_text"])))["close_text"]


def clock_hour(text: Column, missing: int = 99) -> Column:
    """Hour of an ``"H:MM"`` text (the integer before ``:``); ``missing`` when
    the text is null or has no integer hour."""
    return F.coalesce(F.split_part(text, F.lit(":"), F.lit(1)).try_cast("int"), F.lit(missing))


# ------------------------------------------------------------------- checkins

def slot_count_total(time: Column) -> Column:
    """Sum of the integer after the last ``:`` over ``"Day-H:n"`` slot texts.

    A slot with no ``:`` or a non-integer count makes the total null, an empty
    array gives 0 and a null array gives null (missing values propagate).
    """
    def count_of(x: Column) -> Column:
        piece = F.substring_index(x, ":", -1)
        return F.when((F.instr(x, ":") > 0) & piece.rlike(r"^[+-]?[0-9]+$"), piece.cast("double"))

    return F.aggregate(time, F.lit(0.0), lambda acc, x: acc + count_of(x))


# --------------------------------------------------------------------- points

POINT_PATTERN = r"^\([ \t]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[ \t]*,[ \t]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[ \t]*\)$"


def point_latitude(text: Column) -> Column:
    """Latitude of a ``"(lat, lon)"`` text of any width; null if unparsable."""
    return F.when(text.rlike(POINT_PATTERN), F.regexp_extract(text, POINT_PATTERN, 1).cast("double"))


def point_longitude(text: Column, force_west: bool = True) -> Column:
    """Longitude of a ``"(lat, lon)"`` text; with ``force_west`` the sign is
    forced negative (a missing minus sign is a known export fault)."""
    v = F.when(text.rlike(POINT_PATTERN), F.regexp_extract(text, POINT_PATTERN, 2).cast("double"))
    return -F.abs(v) if force_west else v


def with_leading_minus(text: Column) -> Column:
    """Prefix ``-`` unless the text already starts with it."""
    return F.when(F.substring(text, 1, 1) != F.lit("-"), F.concat(F.lit("-"), text)).otherwise(text)


# ---------------------------------------------------------------------- dates

def slash_date(text: Column) -> Column:
    """The date that a text like ``"07/04/2016 12:00:00 AM"`` begins with; null
    if there is none or it doesn't exist."""
    date = F.substring(text, 1, 10)
    return F.when(date.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(date, "MM/dd/yyyy"))


# ---------------------------------------------------------------------- names

def business_name_key(name: Column) -> Column:
    """A business name without what varies between records: case, double
    quotes, white space and a branch number (``#12``) at the end."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(name), '"', ""), r"\s+", " ")
    return F.trim(F.regexp_replace(F.trim(plain), "#[0-9]+$", ""))


def snake_name(label: str) -> str:
    """``"American (Traditional)"`` -> ``"american_traditional"``;
    ``"BusinessAcceptsCreditCards"`` -> ``"business_accepts_credit_cards"``."""
    s = re.sub(r"(?<=[a-z])(?=[A-Z])", "_", label)
    s = re.sub(r"[^A-Za-z]+", "_", s).strip("_")
    return s.lower()


def category_column(label: str) -> str:
    """Category label to column name: lower case, runs of non-letters -> ``_``."""
    return re.sub(r"[^a-z]+", "_", label.lower()).strip("_")
