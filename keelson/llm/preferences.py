"""Preference pairs for training: one prompt and two completions with loss masks.

Everything runs as built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|{}|>\n", "\n<|end|>\n"
LEARNED_ROLE = "assistant"


def rendered(turn: Column) -> Column:
    """A turn as text: its role, what was said, and an end mark."""
    before, after = START.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after), turn["text"], F.lit(END))


def spans(turns: Column) -> Column:
    """Where the learned parts of the rendered turns lie: (start, length) in characters.

    A learned part is what the assistant said, with its end mark."""
    head = lambda t: F.length(t["role"]) + len(START) - 2
    none = F.array().cast("array<struct<start:int,length:int>>")
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(acc: Column, t: Column) -> Column:
        own = F.array(F.struct((acc["at"] + head(t)).alias("start"), (F.length(t["text"]) + len(END)).alias("length")))
        return F.struct((acc["at"] + F.length(rendered(t))).alias("at"),
                        F.when(t["role"] == LEARNED_ROLE, F.concat(acc["spans"], own)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(turns, state, add, lambda acc: acc["spans"])


def preference_examples(turns: DataFrame) -> DataFrame:
    """A training example for each pair of a chosen and a rejected conversation.

    ``turns`` has pair_id, side ("chosen" or "rejected"), turn, role and text.  The longest
    run of first turns that both sides share is rendered once as the prompt; what follows
    on each side is its completion.  Nothing is learned from the prompt; in a completion
    only what the assistant said is, as told by the spans of its mask.

    Turns are ordered by number, then role and text; repeated rows count once.  A null role
    or text counts as empty, rows with a null pair, side or turn are left out, and a side
    without turns has an empty completion.  Other columns aren't read.  A conversation
    becomes one row, so each has to fit one.

    Returns pair_id, shared_turns, prompt, and for each side completion and mask."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    pairs = (turns.filter("pair_id is not null and turn is not null and side in ('chosen', 'rejected')")
             .groupBy("pair_id").agg(side("chosen"), side("rejected")))
    said = lambda t: F.struct(t["role"], t["text"])
    differs = F.zip_with("chosen", "rejected", lambda a, b: ~F.coalesce(said(a) == said(b), F.lit(False)))
    first = F.array_position(differs, True).cast("int")
    shared = F.when(first > 0, first - 1).otherwise(F.size("chosen"))
    pairs = pairs.withColumn("shared_turns", shared)
    rest = lambda name: F.slice(name, F.col("shared_turns") + 1, F.greatest(F.size(name), F.lit(1)))
    text = lambda part: F.array_join(F.transform(part, rendered), "")
    return pairs.select(
        "pair_id", "shared_turns", text(F.slice("chosen", F.lit(1), F.col("shared_turns"))).alias("prompt"),
        text(rest("chosen")).alias("chosen_completion"), spans(rest("chosen")).alias("chosen_mask"),
        text(rest("rejected")).alias("rejected_completion"), spans(rest("rejected")).alias("rejected_mask"))
