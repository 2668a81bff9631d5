"""Preference data from pairs of conversations, one answered better than the other.

The turns both conversations begin with become one prompt; what follows in each
becomes a completion, of which only the assistant's words are learnt from.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its turns in order, from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Turns with the same number are ordered by role and text; exact repeats count once.
    """
    turn = F.struct(F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.select("conv_id", turn.alias("t")).distinct().groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("turns"))


def _rendered(turns: Column) -> Column:
    """Turns as text: each one opens with its role and ends with a mark of its own."""
    return F.array_join(F.transform(turns, _turn_text), "")


def _turn_text(turn: Column) -> Column:
    return F.concat(_opening(turn), turn["text"], F.lit("<|end|>\n"))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _segments(turns: Column) -> Column:
    """The completion in segments with ``learn``: 1 for what the assistant says, end mark included, 0 for the rest."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_opening(t).alias("text"), F.lit(0).alias("learn")),
        F.struct(F.concat(t["text"], F.lit("<|end|>\n")).alias("text"), (t["role"] == "assistant").cast("int").alias("learn")))))


def preference_pairs(pairs: DataFrame) -> DataFrame:
    """``pair_id``, ``prompt``, and per side the completion text and its masked segments.

    ``pairs`` has ``pair_id`` and the turn lists ``chosen`` and ``rejected``.
    ``shared_turns`` is the length of the longest common beginning; a turn is
    common if role and text agree.  If one conversation is the beginning of the
    other, its completion is empty.  A missing conversation counts as one
    without turns.
    """
    empty = F.array().cast("array<struct<turn:bigint,role:string,text:string>>")
    rows = pairs.select("pair_id", F.coalesce("chosen", empty).alias("chosen"), F.coalesce("rejected", empty).alias("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    rows = rows.withColumn("shared_turns", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0)))

    return rows.select("pair_id", "shared_turns", _rendered(F.slice("chosen", 1, F.col("shared_turns"))).alias("prompt"),
                       _rendered(rest("chosen")).alias("chosen"), _segments(rest("chosen")).alias("chosen_segments"),
                       _rendered(rest("rejected")).alias("rejected"), _segments(rest("rejected")).alias("rejected_segments"))
