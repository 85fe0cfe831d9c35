"""Rendering preference pairs for training: one prompt, two completions.

The turns that the preferred and the rejected conversation begin with in
common are the prompt.  What follows on either side is a completion, of which
only the assistant's own words count in training.  Control marks within a role
or a text are broken up, so that no text can pass itself off as a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def plain(text: Column) -> Column:
    """The text (empty for null) with a blank after the ``<`` of each ``<|``, which begins control marks."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rendered(turns: Column) -> Column:
    """The turns (structs of ``role``, ``text``) as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END))), "")


def learned_spans(turns: Column) -> Column:
    """Where the assistant's words and end marks lie in the rendered turns (code points, end exclusive)."""
    spans = "array<struct<start:int,end:int>>"

    def add(so_far: Column, turn: Column) -> Column:
        begin = so_far["at"] + len(START) + F.char_length(turn["role"]) + 1
        end = begin + F.char_length(turn["text"]) + len(END)
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end"))).cast(spans)
        return F.struct(end.alias("at"), F.when(turn["role"] == LEARNED_ROLE, F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")), add, lambda end: end["spans"])


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per ``pair_id`` from turns with ``pair_id``, ``preferred``
    (boolean), ``turn``, ``role`` and ``text``.

    Returns ``pair_id``, ``prompt``, ``n_prompt_turns``, ``chosen``,
    ``rejected`` and for both completions the spans to learn from
    (``chosen_learned``, ``rejected_learned``).  Turns are in the order of
    ``turn``, null first; exactly repeated turns count once.  Null roles and
    texts are rendered as empty ones, ``<|`` in them as ``< |``.  Rows without a pair or a side are left
    out, and a missing side is an empty conversation.  Equal conversations are
    all prompt, with empty completions.
    """
    turn = F.struct("turn", plain(F.col("role")).alias("role"), plain(F.col("text")).alias("text"))
    sides = {"c": "preferred", "r": "not preferred"}
    pairs = (turns.where("pair_id is not null and preferred is not null").groupBy("pair_id")
             .agg(*(F.array_sort(F.collect_set(F.when(F.expr(side), turn))).alias(name) for name, side in sides.items())))
    said = pairs.select("pair_id", *(F.transform(name, lambda t: F.struct(t["role"], t["text"])).alias(name) for name in sides))
    differs = F.array_position(F.zip_with("c", "r", lambda c, r: ~c.eqNullSafe(r)), True)
    common = F.when(differs > 0, differs - 1).otherwise(F.least(F.size("c"), F.size("r"))).cast("int")
    rest = {name: F.slice(name, F.col("n") + 1, F.size(name) + 1) for name in sides}
    split = said.withColumn("n", common).select("pair_id", "n", F.slice("c", 1, F.col("n")).alias("shared"), *(part.alias(name) for name, part in rest.items()))
    return split.select("pair_id", rendered(F.col("shared")).alias("prompt"), F.col("n").alias("n_prompt_turns"),
                        rendered(F.col("c")).alias("chosen"), rendered(F.col("r")).alias("rejected"),
                        learned_spans(F.col("c")).alias("chosen_learned"), learned_spans(F.col("r")).alias("rejected_learned"))
