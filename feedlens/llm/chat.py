"""Chat transcripts for training, from logs that repeat a conversation after every turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import written


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For each conversation and position: a fingerprint of all turns up to there, and whether it is the last.

    The fingerprint is the XOR of two 64-bit hashes of each turn with its position, so a
    running window computes it in one pass over the sorted turns.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.withColumn("position", F.row_number().over(ordered)).withColumn(
        "is_last", F.lead(F.lit(False), 1, True).over(ordered)
    )

    def rolled(seed: int) -> Column:
        one = F.xxhash64(F.lit(seed), "position", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        running = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
        return F.bit_xor(one).over(running)

    return numbered.select("conv_id", "position", "is_last", rolled(1).alias("a"), rolled(2).alias("b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies of each conversation that isn't the start of a longer one.

    Of equal conversations the smallest conv_id stays; n_copies counts them.
    """
    prefixes = written(turn_prefixes(turns), "prefixes")
    whole = (
        prefixes.where("is_last")
        .groupBy("position", "a", "b")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    )
    continued = prefixes.where("NOT is_last").select("position", "a", "b").distinct()
    return whole.join(continued, ["position", "a", "b"], "left_anti").select(
        "conv_id", F.col("position").cast("long").alias("n_turns"), "n_copies"
    )


def render_turn(turn: Column) -> Column:
    """One turn in ChatML; a NULL role is ``user``, a NULL text is empty."""
    role, text = F.coalesce(turn["role"], F.lit("user")), F.coalesce(turn["text"], F.lit(""))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Each maximal conversation as one ChatML text: conv_id, n_turns, n_copies, text.

    A snapshot that begins a longer conversation, turn by turn with equal roles and texts,
    is dropped.  Turns are ordered by ``turn`` (NULL first), then role and text; rows that
    repeat a turn exactly count once.  Rows without a conv_id belong to no conversation and
    are left out.  Other columns are ignored.
    """
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
    kept = maximal_conversations(turns)
    rendered = (
        turns.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .select("conv_id", F.array_join(F.transform("turns", render_turn), "").alias("text"))
    )
    return kept.join(rendered, "conv_id").select("conv_id", "n_turns", "n_copies", "text")
