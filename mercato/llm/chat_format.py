"""Keep the longest logged state of every conversation and render it as training text.

Chat services log a conversation again after each turn, so most logged conversations are prefixes
of longer ones. A rolling hash of the turns names every prefix; a logged conversation whose whole
hash is a proper prefix of another is a snapshot and is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.storage import read_table, stored


def rolling_prefixes(turns: DataFrame) -> DataFrame:
    """Turns with `at` (1, 2, ... within the conversation) and the hash of the turns up to here.

    The hash combines the hashes of (place, role, text) by exclusive or, so a running aggregate
    gives it for every prefix. Two independent 64-bit hashes stand for one of 128 bits.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return (turns.withColumn("at", F.row_number().over(order))
            .withColumn("hash_a", F.bit_xor(F.xxhash64("at", role, text)).over(upto))
            .withColumn("hash_b", F.bit_xor(F.xxhash64(F.lit("b"), text, role, "at")).over(upto)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no longer one continues: conv_id, n_turns, n_copies.

    Equal conversations count as one, under their smallest conv_id; n_copies counts them. Exact
    repeats of a turn row count once. Different rows under one turn number are put in order of
    role and text. NULL roles and texts count as empty ones, rows without a conv_id are left out.
    """
    rows = (turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull())
            .distinct())
    prefixes = stored(rolling_prefixes(rows).select(
        "conv_id", "at", "hash_a", "hash_b",
        F.lead("at").over(Window.partitionBy("conv_id").orderBy("at")).isNull().alias("last")))
    state = ["at", "hash_a", "hash_b"]
    whole = (prefixes.where("last").groupBy(*state)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    continued = prefixes.where(~F.col("last")).select(*state).distinct()
    return (whole.join(continued, state, "left_anti")
            .select("conv_id", F.col("at").alias("n_turns"), "n_copies"))


def render(turns: DataFrame) -> DataFrame:
    """Conversations as one text each, every turn between role and end marks."""
    marked = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"),
                      F.coalesce("text", F.lit("")), F.lit("\n<|end|>"))
    line = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"), marked.alias("marked"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(line)).alias("lines"))
            .select("conv_id", F.array_join(F.col("lines.marked"), "\n").alias("text")))


def training_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations with their rendered text: conv_id, n_turns, n_copies, text."""
    kept = stored(maximal_conversations(turns))
    rows = turns.select("conv_id", "turn", "role", "text").join(
        kept.select("conv_id"), "conv_id", "left_semi")
    return kept.join(render(rows), "conv_id")


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all logged conversations, snapshots of longer ones left out."""
    return training_chats(read_table(spark, folder, "conversations"))
