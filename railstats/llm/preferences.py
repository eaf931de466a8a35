"""Preference pairs for training: one shared prompt and two masked completions.

A chosen and a rejected conversation usually start alike. Their longest common
run of first turns is rendered once, as the prompt; what follows on either side
becomes a completion, cut into segments that say whether a model should learn
from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END))), "")


def _segments(turns: Column) -> Column:
    """Each turn's header, never learned, and its text with the end mark, learned if the assistant speaks."""

    def of_turn(t: Column) -> Column:
        return F.array(
            F.struct(_header(t).alias("text"), F.lit(False).alias("learn")),
            F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == "assistant").alias("learn")),
        )

    return F.flatten(F.transform(turns, of_turn))


def format_preferences(turns: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """One row per pair: ``prompt``, ``prompt_turns``, ``chosen`` and ``rejected``.

    ``turns`` has the pair's id, ``chosen`` (boolean: the side), ``turn`` (order),
    ``role`` and ``text``. Completions are arrays of ``struct<text, learn>``.

    Turns are equal if role and text are. Equal turn numbers rank by role and
    text, NULL numbers come first, and repeated rows are repeated turns. A NULL
    role counts as ``user``, a NULL text as empty. A missing side gives an empty
    completion and no common prompt. Equal sides give two empty completions.
    Rows without a pair id or a side belong to no pair.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = (
        turns.where(F.col(pair_col).isNotNull() & F.col("chosen").isNotNull())
        .groupBy(pair_col)
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("chosen"), turn))).alias("_chosen"),
            F.sort_array(F.collect_list(F.when(~F.col("chosen"), turn))).alias("_rejected"),
        )
    )
    same = F.zip_with("_chosen", "_rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    # The first difference ends the common run; the added one stands for the end of both sides.
    common = (F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)) - 1).cast("int")

    def rest(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))

    return sides.withColumn("prompt_turns", common).select(
        pair_col,
        _rendered(F.slice("_chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        "prompt_turns",
        _segments(rest("_chosen")).alias("chosen"),
        _segments(rest("_rejected")).alias("rejected"),
    )
