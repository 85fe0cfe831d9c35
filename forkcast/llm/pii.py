"""Finding personal data in texts.

Regular expressions propose spans, checks confirm them (Luhn's for cards,
mod 97 for bank accounts, ranges for addresses), and words near a span raise its
score; a list of numbers shares the words before it.  Kinds whose pattern says enough by itself are always
reported; the others need such a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The length of bank account numbers (IBAN) by country code.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO FK GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO EG GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
ACCOUNTS = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+" for length, codes in ACCOUNT_LENGTHS.items())
# Quantifiers are possessive and runs are entered at their start only, which
# keeps long runs of letters or digits linear.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
MORE = {
    "iban": rf"(?<![A-Za-z0-9])(?:{ACCOUNTS})(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
}
KINDS = [*BASE, *MORE]
# Cheap tests that a text has to pass before a pattern is run over it.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9][0-9 -]{10}", "phone": r"\+[0-9]",
         "iban": r"[A-Z]{2}[0-9]{2}[ A-Z0-9]{11}", "ssn": r"[0-9]-[0-9]{2}-[0-9]", "local_phone": r"[0-9]{3}[ .-][0-9]{4}"}
CONTEXT = {"email": "mail|contact|write", "ip": r"\bip\b|address|host|server", "card": "card|visa|credit|pay", "phone": r"phone|call|\btel|mobile|fax",
           "iban": "iban|account|bank|konto", "ssn": r"ssn|social security|tax id|\bsin\b", "local_phone": r"phone|call|\btel|mobile|fax|cell"}
SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3, "local_phone": 0.3}
CONTEXT_SCORE, REPORTED, NEAR = 0.3, 0.5, 40
PIECE, LIST_LENGTH = 500, 500
# What stands between the numbers of a list: marks, item numbers, "and", "or" and names.
LISTED = r"^(?:[\s,;:/|&•*·()\[\]-]++|[0-9]{1,4}[.)]|(?:and|or)\b|\p{Lu}[\p{L}']*+\.?){1,12}+$"

SPAN = "struct<start:int,rank:int,end:int,score:double>"


def digit_sum(digits: Column) -> Column:
    """Luhn's sum: every second digit from the right counts double, less 9 if over 9."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))


def account_remainder(account: Column) -> Column:
    """The account number modulo 97: its first four signs go last, and letters count from A = 10."""
    signs = F.split(F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4)), "")
    return F.aggregate(signs, F.lit(0), lambda rest, c: F.when(c == "", rest)
                       .when(c < "A", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return digit_sum(digits) % 10 == 0
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    if kind == "iban":
        return account_remainder(F.regexp_replace(found, " ", "")) == 1
    return F.lit(True)


def _found(kind: str) -> Column:
    """The matches of a kind's pattern and the texts between them, in turn."""
    pattern = F.lit((BASE | MORE)[kind])
    hint = F.contains("text", F.lit("@")) if kind == "email" else F.col("text").rlike(HINTS[kind])
    return F.when(hint, F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("match")))


def _excerpt(start: Column, length: Column) -> Column:
    """Part of the text, cut out of the column ``pieces`` so that the text isn't walked through from its start."""
    first = F.floor(start / PIECE).cast("int")
    near = F.concat(F.coalesce(F.get("pieces", first), F.lit("")), F.coalesce(F.get("pieces", first + 1), F.lit("")))
    return F.substring(near, (start - first * PIECE + 1).cast("int"), length)


def _spans(kind: str) -> Column:
    """The confirmed spans of a kind with their scores, from its column of matches and the text's ``pieces``."""
    none = F.array().cast(f"array<{SPAN}>")
    start = F.lit(0).alias("at"), F.lit(False).alias("labelled"), none.alias("spans"), F.array().cast(f"array<array<{SPAN}>>").alias("full")

    def add(so_far: Column, piece: Column) -> Column:
        gap, match = piece.getField("gap"), piece.getField("match")
        begin = so_far.getField("at") + F.char_length(gap)
        end = begin + F.coalesce(F.char_length(match), F.lit(0))
        before = _excerpt(F.greatest(begin - NEAR, F.lit(0)), F.least(begin, F.lit(NEAR)))
        labelled = match.isNotNull() & (F.lower(before).rlike(CONTEXT[kind]) | (so_far.getField("labelled") & gap.rlike(LISTED)))
        score = F.lit(SCORE[kind]) + F.when(labelled | F.lower(_excerpt(end, F.lit(NEAR))).rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
        good = match.isNotNull() & confirmed(kind, match)
        # Adding to an array copies it, so spans are collected in lists of limited length.
        spans, full = so_far.getField("spans"), so_far.getField("full")
        filled = F.size(spans) >= LIST_LENGTH
        return F.struct(end.alias("at"), labelled.alias("labelled"),
                        F.when(good, F.concat(F.when(filled, none).otherwise(spans), F.array(span.cast(SPAN)))).otherwise(spans).alias("spans"),
                        F.when(good & filled, F.concat(full, F.array(spans))).otherwise(full).alias("full"))

    found = F.aggregate(F.col(f"found_{kind}"), F.struct(*start), add, lambda end: F.concat(F.flatten(end.getField("full")), end.getField("spans")))
    return F.coalesce(found, none)


def personal_data(documents: DataFrame) -> DataFrame:
    """``row`` (the input row), ``base`` and ``spans`` for each row: arrays of
    start, rank (the place in ``KINDS``), end and score, in the order of the text.

    Positions count code points, ends are exclusive.  ``base`` holds the kinds
    of ``BASE``; ``spans`` adds those of ``MORE`` that score at least
    ``REPORTED`` and overlap none of ``base``.  A null text has no spans.
    """
    rows = documents.select(F.struct("*").alias("row"), "text")
    found = rows.select("row", "text", *(_found(kind).alias(f"found_{kind}") for kind in KINDS))
    # The last gap is there without any match.
    some = F.greatest(*(F.size(f"found_{kind}") for kind in KINDS)) > 1
    found = found.withColumn("pieces", F.when(some, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))))
    spans = found.select("row", *(_spans(kind).alias(kind) for kind in KINDS))
    both = spans.select("row", F.array_sort(F.concat(*BASE)).alias("base"), F.concat(*MORE).alias("more"))
    free = F.filter("more", lambda m: (m["score"] >= REPORTED) & ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return both.select("row", "base", F.array_sort(F.concat("base", free)).alias("spans"))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def _of_rank(rank: int):
    return lambda span: span["rank"] == rank


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    counts = [F.size(F.filter("base", _of_rank(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(BASE)]
    return found.select("row.doc_id", *counts, F.sha2(as_text(F.col("base")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
