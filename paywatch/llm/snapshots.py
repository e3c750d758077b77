"""Collapse of logged conversation snapshots, and chat formatting of what is left.

A chat that is logged after every turn leaves a row of ever longer copies. Hashes of all turn
prefixes find the conversations that another one continues; only the longest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

TURN = "<|{role}|>\n{text}<|end|>\n"


def collapse_snapshots(turns: DataFrame, template: str = TURN) -> DataFrame:
    """Renders every conversation that is no prefix of another; one row per conversation.

    Takes conv_id, turn, role and text; returns conv_id, n_turns, n_copies and rendered. Equal
    conversations count as one: the smallest conv_id stands for all, and `n_copies` counts them. A
    repeated row is one turn; different rows with the same turn number follow each other by role
    and text. A null role or text is an empty one. Rows without a conv_id belong to no conversation
    and are left out. A conversation must fit in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    logs = (turns.where("conv_id IS NOT NULL").groupBy("conv_id")
            .agg(F.sort_array(F.collect_set(turn)).alias("turns")))
    steps = (logs.select("conv_id", F.size("turns").alias("n_turns"), F.posexplode("turns").alias("i", "turn"))
             .select("conv_id", "n_turns", "i", *(
                 F.xxhash64(F.lit(seed), "i", "turn.role", "turn.text").alias(f"h{seed}") for seed in (1, 2))))
    so_far = Window.partitionBy("conv_id").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = steps.select("conv_id", "n_turns", (F.col("i") + 1).alias("length"), F.struct(
        F.bit_xor("h1").over(so_far).alias("a"), F.bit_xor("h2").over(so_far).alias("b")).alias("prefix"))
    whole = (prefixes.where("length = n_turns").groupBy("prefix", "length")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    continued = prefixes.where("length < n_turns").select("prefix", "length").distinct()
    longest = whole.join(continued, ["prefix", "length"], "left_anti").select("conv_id", "n_copies")

    opening, between, closing = template.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    rendered = F.array_join(F.transform("turns", lambda t: F.concat(
        F.lit(opening), t.role, F.lit(between), t.text, F.lit(closing))), "")
    return logs.join(longest, "conv_id").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), "n_copies", rendered.alias("rendered"))


def rendered_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """All logged conversations in chat format, without those that a longer one contains."""
    return collapse_snapshots(spark.read.parquet(f"{source_dir}/conversations.parquet"))
