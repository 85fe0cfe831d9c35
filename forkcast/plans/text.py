"""Tip text analysis: restaurant tips, lexicon sentiment scores, word and
emoticon frequencies, the most positive and negative tips.

Scoring is a per-row expression: the polarity lexicon is a parameter table
that goes into the plan as hash sets, so every tip is scored where it is read,
with no join or shuffle of tip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.text import smileys, strip_punctuation, tokens, without_words
from forkcast.plans.flatten import is_restaurant
from forkcast.session import broadcast_if_small

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def tip_date(date: Column | None = None) -> Column:
    """Strict yyyy-MM-dd calendar date; null for missing or invalid text."""
    date = F.col("date") if date is None else date
    return F.when(date.rlike(DATE_PATTERN), F.try_to_date(date, "yyyy-MM-dd"))


def restaurant_ids(business: DataFrame) -> DataFrame:
    return business.where(is_restaurant()).select("business_id")


def restaurant_tips(tips: DataFrame, business: DataFrame, broadcast_rows: int = 2_000_000) -> DataFrame:
    """Tips of restaurants (repeats kept) with the parsed date and its year.

    The restaurant id set is broadcast when it is proven small; otherwise the
    semi join shuffles, and adaptive execution splits the partition of a
    business holding a large share of tips."""
    ids = broadcast_if_small(restaurant_ids(business), broadcast_rows)
    kept = tips.join(ids, on="business_id", how="left_semi")
    d = tip_date()
    return kept.select("business_id", "user_id", "text", "likes", d.alias("tip_date"),
                       F.year(d).alias("year"))


def unparsed_date_count(tips: DataFrame) -> int:
    """Number of tip rows whose date is missing or not a valid calendar date."""
    return tips.where(tip_date().isNull()).count()


# ------------------------------------------------------------------- lexicons

def polar_counts(words: DataFrame, lexicon: str = "polar") -> DataFrame:
    """(word, pos, neg): how many lexicon rows list the word per polarity
    (a row listed twice counts twice)."""
    lex = words.where(F.col("lexicon") == lexicon)
    return lex.groupBy("word").agg(
        F.count_if(F.col("sentiment") == "positive").alias("pos"),
        F.count_if(F.col("sentiment") == "negative").alias("neg"))


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """The stop words of every list."""
    return [r.word for r in stop_words.select("word").distinct().collect()]


def lexicon_hits(toks: Column, counts: DataFrame) -> Column:
    """struct(positive, negative): lexicon hits of a token array.

    The words go into the plan as hash sets, one for each polarity and number
    of listings, so a token is looked up in constant time whatever the size of
    the lexicon."""
    sets: dict[str, dict[int, list[str]]] = {"pos": {}, "neg": {}}
    for r in counts.collect():
        for side, by_count in sets.items():
            if r[side]:
                by_count.setdefault(r[side], []).append(r.word)

    def among(words: list[str]):
        return lambda t: t.isin(words)

    def hits(side: str) -> Column:
        total = F.lit(0).cast("long")
        for n, words in sorted(sets[side].items()):
            total = total + F.size(F.filter(toks, among(words))) * F.lit(n)
        return total

    return F.struct(hits("pos").alias("positive"), hits("neg").alias("negative"))


def sentiment_of(text: Column, words: DataFrame) -> Column:
    """A text's positive minus negative lexicon hits; null without any hit."""
    hits = F.array(lexicon_hits(tokens(text), polar_counts(words)))
    return F.transform(hits, lambda h: F.when(h["positive"] + h["negative"] > 0, h["positive"] - h["negative"]))[0]


SCORED_COLUMNS = ["business_id", "user_id", "text", "tip_date", "year"]


def score_tips(rtips: DataFrame, words: DataFrame, keep_tokens: bool = False) -> DataFrame:
    """Sentiment = positive - negative lexicon hits per tip; tips with no hit
    are dropped.  Adds ``positive``, ``negative``, ``sentiment`` (and the
    internal ``__tokens`` when ``keep_tokens``).

    Each row is packed into a one-element array, scored and filtered inside
    it, and unpacked with ``inline``: the tokens are built once per tip, where
    a plain ``where`` on the counts would be pushed below the projection and
    re-tokenize the text."""
    counts = polar_counts(words)
    packed = F.array(F.struct(*[F.col(c) for c in SCORED_COLUMNS], tokens(F.col("text")).alias("__tokens")))
    hits = F.transform(packed, lambda r: r.withField("__h", lexicon_hits(r["__tokens"], counts)))
    kept = F.filter(hits, lambda r: (r["__h"]["positive"] + r["__h"]["negative"]) > 0)
    scored = rtips.select(F.inline(kept)).select(
        *SCORED_COLUMNS, "__tokens", F.col("__h.positive").alias("positive"), F.col("__h.negative").alias("negative"))
    scored = scored.withColumn("sentiment", F.col("positive") - F.col("negative"))
    cols = [*SCORED_COLUMNS, "positive", "negative", "sentiment"]
    return scored.select(*cols, *(["__tokens"] if keep_tokens else []))


def cleaned_text(text: Column | None = None) -> Column:
    """Tip text with ASCII punctuation and digits removed (case kept)."""
    text = F.col("text") if text is None else text
    return strip_punctuation(text)


def sentiment_calendar(scored: DataFrame) -> DataFrame:
    """Number and mean sentiment of tips per day, month and year.  Months and
    years are summed from the days, so the tips are aggregated once."""
    d = F.col("tip_date")
    days = (scored.where(d.isNotNull()).groupBy("tip_date").agg(F.count(F.lit(1)).alias("n"), F.sum("sentiment").alias("total"))
            .select(F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"), "n", "total"))
    return days.rollup("year", "month", "day").agg(
        F.sum("n").alias("tip_count"), (F.sum("total") / F.sum("n")).alias("mean_sentiment")).where("year is not null")


# --------------------------------------------------------------- frequencies

def top_words(rtips: DataFrame, stop: list[str]) -> DataFrame:
    """Token frequencies over tips with stop words removed."""
    toks = without_words(tokens(F.col("text")), stop)
    return (rtips.select(F.explode(toks).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def smiley_counts(rtips: DataFrame, fold_case: bool = True) -> DataFrame:
    return (rtips.select(F.explode(smileys(F.col("text"), fold_case)).alias("smiley"))
            .groupBy("smiley").agg(F.count(F.lit(1)).alias("n")))


def extreme_tips(scored: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` highest- and ``k`` lowest-scored tips (a top-k report: the
    limit is the feature).  Ties are broken by business, user and text."""
    from pyspark.sql import Window

    tie = [F.col("business_id"), F.col("user_id"), F.col("text")]
    best = scored.orderBy(F.desc("sentiment"), *tie).limit(k).withColumn("side", F.lit("best"))
    worst = scored.orderBy(F.asc("sentiment"), *tie).limit(k).withColumn("side", F.lit("worst"))
    both = best.unionByName(worst)
    # At most 2k rows here.
    order = F.when(F.col("side") == "best", -F.col("sentiment")).otherwise(F.col("sentiment"))
    rank = F.row_number().over(Window.partitionBy("side").orderBy(order, *tie))
    return both.select("side", rank.alias("rank"), "sentiment", "text", "business_id")


def signed_top_words(scored_with_tokens: DataFrame, stop: list[str], k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-stop words in positive and in negative
    tips (ties at the cut: word ascending)."""
    from pyspark.sql import Window

    side = F.when(F.col("sentiment") > 0, "positive").when(F.col("sentiment") < 0, "negative")
    words = (scored_with_tokens.where(F.col("sentiment") != 0)
             .select(side.alias("side"), F.explode("__tokens").alias("word")))
    counts = words.groupBy("side", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where(~F.col("word").isin(*stop)) if stop else counts
    # Per side: distributed top-k (TakeOrderedAndProject), then rank the
    # at most 2k survivors.
    tops = None
    for name in ("positive", "negative"):
        top = counts.where(F.col("side") == name).orderBy(F.desc("n"), "word").limit(k)
        tops = top if tops is None else tops.unionByName(top)
    rank = F.row_number().over(Window.partitionBy("side").orderBy(F.desc("n"), "word"))
    return tops.select("side", rank.alias("rank"), "word", "n")
