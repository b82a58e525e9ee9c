"""Formatting pairs of a preferred and a rejected conversation for training.

The turns that both conversations open with are rendered once as the prompt.
What follows becomes two completions in parts, each marked as trained on or
not: only what the assistant says, and the end of its turn, is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def conversations(turns: DataFrame, name: str) -> DataFrame:
    """(conv_id, name), the latter the turns in order.  A turn that occurs twice
    in all its columns counts once; null roles count as user, null texts as
    empty; markers inside a text are broken up so that they can't open or end a turn."""
    text = F.coalesce(F.col("text"), F.lit(""))
    for marker in (START, END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("<|", "< |")))
    turn = F.struct("turn", F.coalesce(F.col("role"), F.lit("user")).alias("role"), text.alias("text"))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias(name))


def shared_turns(one: Column, other: Column) -> Column:
    """How many turns the two conversations have in common before they differ."""
    length = F.least(F.size(one), F.size(other))
    same = F.zip_with(F.slice(one, 1, length), F.slice(other, 1, length), lambda a, b: (a.role == b.role) & (a.text == b.text))
    first_other = F.array_position(same, False).cast("int")
    return F.when(first_other > 0, first_other - 1).otherwise(length)


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), t.role, F.lit("\n"), t.text, F.lit(f"{END}\n"))), "")


def masked_parts(turns: Column) -> Column:
    """array<struct<text, trained>> whose texts join to the rendered turns."""
    part = lambda text, trained: F.struct(text.alias("text"), F.lit(trained).alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.when(
        t.role == "assistant",
        F.array(part(F.lit(f"{START}assistant\n"), False), part(F.concat(t.text, F.lit(END)), True), part(F.lit("\n"), False)),
    ).otherwise(F.array(part(F.concat(F.lit(START), t.role, F.lit("\n"), t.text, F.lit(f"{END}\n")), False)))))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the turns (conv_id, turn, role, text) of both tables by conv_id and
    return conv_id, prompt, chosen, rejected and the number of prompt_turns.

    Conversations found in only one table make no pair.  Where one conversation
    is the beginning of the other, its completion is empty; equal conversations
    have two empty completions.  Other columns are ignored."""
    pairs = conversations(chosen, "good").join(conversations(rejected, "bad"), "conv_id")
    pairs = pairs.withColumn("prompt_turns", shared_turns(F.col("good"), F.col("bad")))
    rest = lambda name: masked_parts(F.slice(name, F.col("prompt_turns") + 1, F.size(name)))
    return pairs.select("conv_id", rendered(F.slice("good", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
                        rest("good").alias("chosen"), rest("bad").alias("rejected"), "prompt_turns")
