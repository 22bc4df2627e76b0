"""Preference pairs for chat models: one prompt, a chosen and a rejected completion.

Both conversations of a pair are compared turn by turn.  The turns they share
from the start become the prompt, rendered once; what follows in each becomes
its completion.  A completion comes with the spans a model learns from: what the
assistant says and the mark that ends it.  Role headers and other speakers' turns
stay masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
TURN = "struct<turn:bigint,role:string,text:string>"


def _turns(side: str) -> Column:
    """One side's turns in order; exact repeats of a turn count once."""
    held = F.collect_set(F.when(F.col("side") == side, F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-1).cast("long")).alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    return F.sort_array(held)


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(END))), "")


def _learned(turns: Column) -> Column:
    """``start, end`` of the assistant's words in the rendered turns, in characters."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        first = state["at"] + F.length(_header(t))
        last = first + F.length(t["text"]) + len(END)
        own = F.when(t["role"] == "assistant", F.array(F.struct(first.alias("start"), last.alias("end")))) \
            .otherwise(F.array().cast("array<struct<start:bigint,end:bigint>>"))
        return F.struct(last.alias("at"), F.concat(state["spans"], own).alias("spans"))
    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id, shared_turns, prompt, chosen, chosen_spans, rejected, rejected_spans``.

    ``turns`` has ``pair_id, side, turn, role, text``, with ``side`` either
    ``chosen`` or ``rejected``.  Turns are equal if role and text are.  Equal
    conversations give two empty completions, and a missing side an empty
    prompt and completion.  A null role is the user's, a null text empty, a null turn comes
    first; rows without a pair id form one pair.  An empty table gives no rows.
    """
    same = lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"])
    pairs = turns.select("pair_id", "side", "turn", "role", "text").groupBy("pair_id").agg(
        _turns("chosen").alias("c"), _turns("rejected").alias("r"))
    shorter = F.least(F.size("c"), F.size("r"))
    # The first place where the two differ; beyond the shorter one they always do.
    differ = F.transform("c", lambda t, i: F.when((i >= F.size("r")) | ~F.coalesce(same(t, F.get("r", i)), F.lit(False)), i))
    cut = pairs.withColumn("shared_turns", F.coalesce(F.array_min(differ), shorter))
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    return (cut.select("pair_id", "shared_turns", F.slice("c", F.lit(1), F.col("shared_turns")).alias("p"),
                       rest("c").alias("c"), rest("r").alias("r"))
            .select("pair_id", "shared_turns", _rendered(F.col("p")).alias("prompt"),
                    _rendered(F.col("c")).alias("chosen"), _learned(F.col("c")).alias("chosen_spans"),
                    _rendered(F.col("r")).alias("rejected"), _learned(F.col("r")).alias("rejected_spans")))
