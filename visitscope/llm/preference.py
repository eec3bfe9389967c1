"""Formatting preference data: two conversations that part at some turn become one prompt and two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written; the model learns the text and the end mark of the turns it should write itself.
HEADER, END = "<|{role}|>\n", "<|end|>\n"


def _turns(df: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return df.where("pair_id IS NOT NULL").groupBy("pair_id").agg(F.array_sort(F.collect_set(turn)).alias(name))


def _header(turn: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _masked(turns: Column, learned_role: str) -> Column:
    """Segments of text in order, each with whether the model learns it."""

    def segments(turn: Column) -> Column:
        body = F.struct(F.concat(turn["text"], F.lit(END)).alias("text"), (turn["role"] == learned_role).alias("learn"))
        return F.array(F.struct(_header(turn).alias("text"), F.lit(False).alias("learn")), body)

    return F.flatten(F.transform(turns, segments))


def format_preferences(chosen: DataFrame, rejected: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training example for every pair_id found in both tables of turns (pair_id, turn, role, text).

    Turns are taken in order of ``turn``.  The longest run of equal turns (role and text) at the beginning
    of both conversations is rendered once as ``prompt``; what follows becomes the segments of ``chosen``
    and ``rejected``, where only turns of ``learned_role`` are learned.  A null role or text counts as
    empty, exactly repeated turns count once, turns with equal numbers go by role and text.  ``usable`` is
    false if either completion has nothing to learn, as when the conversations are equal.  Rows with a
    null pair_id and other columns are ignored.  A conversation must fit in a row.

    Columns: pair_id, shared_turns, prompt, chosen, rejected, usable.
    """
    both = _turns(chosen, "a").join(_turns(rejected, "b"), "pair_id")
    shorter = F.least(F.size("a"), F.size("b"))
    equal = F.zip_with(
        F.slice("a", F.lit(1), shorter),
        F.slice("b", F.lit(1), shorter),
        lambda x, y: (x["role"] == y["role"]) & (x["text"] == y["text"]),
    )
    first_other = F.array_position(equal, False)
    split = both.withColumn("shared_turns", F.when(first_other > 0, first_other - 1).otherwise(shorter).cast("int"))
    rest = lambda side: F.slice(F.col(side), F.col("shared_turns") + 1, F.size(side))
    whole = lambda turn: F.concat(_header(turn), turn["text"], F.lit(END))
    return split.select(
        "pair_id",
        "shared_turns",
        F.array_join(F.transform(F.slice("a", F.lit(1), F.col("shared_turns")), whole), "").alias("prompt"),
        _masked(rest("a"), learned_role).alias("chosen"),
        _masked(rest("b"), learned_role).alias("rejected"),
    ).withColumn("usable", F.exists("chosen", lambda s: s["learn"]) & F.exists("rejected", lambda s: s["learn"]))
