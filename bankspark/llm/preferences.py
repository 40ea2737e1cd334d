"""Formatting preference pairs for training.

A pair is a chosen and a rejected conversation. The turns they share from the
start become the prompt, which is written once; what follows becomes two
completions, each with the part of every turn that counts for the loss.

The result has one row per turn, so a conversation of any length is spread over
tasks. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("pair_id", "turn", "role", "text")


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """(pair_id, part, turn, role, rendered, loss_start, loss_end) of every turn of every pair.

    ``part`` is ``prompt``, ``chosen`` or ``rejected``; the rendered turns of a
    part in the order of ``turn`` are its text. The characters from ``loss_start``
    up to ``loss_end`` are trained on: the text and end mark of the trained role's
    turns in completions; elsewhere both are 0.

    The prompt ends before the first turn number at which the sides differ, and
    a pair without a difference is all prompt. A side that is missing has no
    turns. Repeated rows of a turn are one turn as long as both sides repeat them
    alike, and several different rows of one turn stay together, in the order of
    role and text. Null texts are empty, null roles are ``unknown``, null turns come
    last, and rows with a null id are left out.
    """
    def side(turns: DataFrame, name: str) -> DataFrame:
        return turns.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("pair_id"), F.coalesce(F.col(turn_col).cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
            F.coalesce(role_col, F.lit("unknown")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
            F.lit(name).alias("side"))

    turns = (side(chosen, "chosen").union(side(rejected, "rejected")).groupBy(*KEYS)
             .agg(F.count_if(F.col("side") == "chosen").alias("n_chosen"),
                  F.count_if(F.col("side") == "rejected").alias("n_rejected")))
    forks = turns.where("n_chosen <> n_rejected").groupBy("pair_id").agg(F.min("turn").alias("fork"))
    parts = F.when(F.col("fork").isNull() | (F.col("turn") < F.col("fork")), F.array(F.lit("prompt"))).otherwise(
        F.array_compact(F.array(F.when(F.col("n_chosen") > 0, "chosen"), F.when(F.col("n_rejected") > 0, "rejected"))))
    head = F.concat(F.lit("<|"), "role", F.lit("|>\n"))
    trained = (F.col("part") != "prompt") & (F.col("role") == trained_role)
    return (turns.join(forks, "pair_id", "left").withColumn("part", F.explode(parts))
            .withColumn("rendered", F.concat(head, "text", F.lit("<|end|>\n")))
            .select("pair_id", "part", "turn", "role", "rendered",
                    F.when(trained, F.length(head)).otherwise(0).alias("loss_start"),
                    F.when(trained, F.length("rendered") - 1).otherwise(0).alias("loss_end")))
