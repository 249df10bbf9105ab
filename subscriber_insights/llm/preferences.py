"""Preference examples from pairs of conversations.

The turns that both conversations begin with are rendered once, as the prompt. What
follows becomes a pair of completions, each a list of rendered parts with a mark for those
a model is trained on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def _same(x: Column, y: Column) -> Column:
    return x.isNotNull() & y.isNotNull() & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"])


def _header(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _parts(turn: Column) -> Column:
    """Header and body of a turn; only what the assistant says is trained on."""
    spoken = F.coalesce(turn["role"] == "assistant", F.lit(False))
    return F.array(
        F.struct(_header(turn).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(turn).alias("text"), spoken.alias("trained")),
    )


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One example for each `conv_id` of the two tables of turns (conv_id, turn, role, text).

    Returns conv_id, shared_turns, prompt, and chosen and rejected as lists of (text,
    trained). Turns are ordered by number, then role, then text, nulls first, and a null
    role or text is rendered as empty. A conversation that one table lacks, or that goes no
    further than the shared turns, has an empty completion. Nothing says which rows without
    conv_id belong together, so each row of either table is an example of its own, with one
    completion empty. A conversation is one record and must fit into a row.
    """
    turn = F.struct("turn", "role", "text")
    sides = chosen.select("conv_id", turn.alias("a"), F.lit(None).cast(chosen.select(turn).schema[0].dataType).alias("b")).unionByName(
        rejected.select("conv_id", F.lit(None).cast(chosen.select(turn).schema[0].dataType).alias("a"), turn.alias("b"))
    )
    pairs = sides.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.sort_array(F.collect_list("a")).alias("a"), F.sort_array(F.collect_list("b")).alias("b")
    )
    single = [F.array_compact(F.array(side)).alias(side) for side in ("a", "b")]
    pairs = pairs.unionByName(sides.where("conv_id IS NULL").select("conv_id", *single))
    differs = F.array_position(F.zip_with("a", "b", _same), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int")
    rest = lambda side: F.flatten(F.transform(F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1))), _parts))
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("shared_turns")), lambda x: F.concat(_header(x), _body(x))), "")
    return pairs.withColumn("shared_turns", shared).select(
        "conv_id", "shared_turns", prompt.alias("prompt"), rest("a").alias("chosen"), rest("b").alias("rejected")
    )
