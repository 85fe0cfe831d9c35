"""Text expressions for tip analysis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation (Java's \p{Punct}) and the digits 0-9 are removed before
# tokenizing; curly quotes and other non-ASCII symbols stay.
PUNCT_AND_DIGITS = r"[\p{Punct}0-9]"

# An emoticon: eye ':' ';' or '=' followed by a mouth ')' '(' 'D' 'P' or '|'.
SMILEY_PATTERN = r"[:;=][)(DP|]"


def strip_punctuation(text: Column) -> Column:
    """Remove ASCII punctuation and digits, keeping case and other characters."""
    return F.regexp_replace(text, PUNCT_AND_DIGITS, "")


def tokens(text: Column) -> Column:
    """Lower-cased word tokens: strip punctuation and digits, lower-case
    (Unicode-aware), split on runs of white space, drop empty pieces.
    ``"don't"`` becomes ``"dont"``.  Null text gives null."""
    cleaned = F.lower(strip_punctuation(text))
    return F.filter(F.split(cleaned, r"\s+"), lambda t: t != F.lit(""))


def smileys(text: Column, fold_case: bool = True) -> Column:
    """All non-overlapping emoticon matches, scanning left to right.  With
    ``fold_case`` the text is lower-cased first, so ``:D``/``:P`` cannot match."""
    src = F.lower(text) if fold_case else text
    return F.regexp_extract_all(src, F.lit(SMILEY_PATTERN), 0)


def without_words(toks: Column, words: list[str]) -> Column:
    """Drop tokens found in a word list."""
    return F.filter(toks, lambda t: ~t.isin(sorted(set(words)))) if words else toks
