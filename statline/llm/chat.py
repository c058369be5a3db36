"""Chat transcripts for training, without snapshots that a longer log contains.

Chat logs are often cumulative: each turn saves the conversation so far as a
conversation of its own. A rolling hash over turns gives every prefix of every
conversation a key, so the snapshots are those whose whole key is another's
prefix. Anti-joins drop them, and what remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.session import shared_dir
from statline.sources.tables import read_table

# Turns per block: a very long conversation is hashed and rendered block by block, in many tasks.
BLOCK_TURNS = 1024
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _turn_keys(turns: DataFrame) -> DataFrame:
    """Turns with a null conv_id left out, and the block and two content hashes of each."""
    said = (F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(2**62)).alias("block"),  # turns without a number come last
        F.xxhash64(F.lit("a"), *said).alias("h1"),
        F.xxhash64(F.lit("b"), *said).alias("h2"),
    )


def prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: conv_id, block, place (turns so far), and its keys k1 and k2.

    Turns are ordered by number, then content; exact repeats count once. A
    prefix's keys are the exclusive-or of its turns' hashes, each mixed with its
    place, so they add up block by block without the whole conversation in one task.
    """
    rows = turns.select("conv_id", "block", "turn", "h1", "h2").distinct()
    within = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_last(), "h1", "h2")
    ranked = rows.withColumn("place", F.row_number().over(within))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("conv_id", "block").agg(F.count("*").alias("size"))
    offsets = counts.select("conv_id", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    placed = ranked.join(offsets, ["conv_id", "block"]).select(
        "conv_id", "block", (F.col("place") + F.col("offset")).alias("place"), "h1", "h2"
    )
    placed = placed.select(
        "conv_id", "block", "place", F.xxhash64("place", "h1", "h2").alias("m1"), F.xxhash64("h2", "place", "h1").alias("m2")
    )
    running = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.select(
        "conv_id", "block", "place", F.bit_xor("m1").over(running).alias("k1"), F.bit_xor("m2").over(running).alias("k2")
    )
    blocks = placed.groupBy("conv_id", "block").agg(F.bit_xor("m1").alias("b1"), F.bit_xor("m2").alias("b2"))
    carried = blocks.select(
        "conv_id",
        "block",
        F.coalesce(F.bit_xor("b1").over(before), F.lit(0)).alias("c1"),
        F.coalesce(F.bit_xor("b2").over(before), F.lit(0)).alias("c2"),
    )
    return keyed.join(carried, ["conv_id", "block"]).select(
        "conv_id", "block", "place", F.col("k1").bitwiseXOR(F.col("c1")).alias("k1"), F.col("k2").bitwiseXOR(F.col("c2")).alias("k2")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: conv_id, n_turns and copies.

    Of equal conversations the smallest conv_id stands for all; ``copies`` says how many there are.
    """
    shared_dir(turns.sparkSession)
    steps = prefixes(turns).checkpoint()  # used four times below
    lengths = steps.groupBy("conv_id").agg(F.max("place").alias("n_turns"))
    steps = steps.join(lengths, "conv_id")
    key = ["place", "k1", "k2"]
    whole = steps.where("place = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    parts = steps.where("place < n_turns").select(*key).distinct()
    return whole.join(parts, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "copies")


def render(conversations: DataFrame, split: bool = False) -> DataFrame:
    """Transcripts of the maximal conversations in ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, copies and transcript, one row for each
    conversation. With ``split``, a conversation has one row for each 1,024 turn
    numbers, numbered by a further column ``part``: for logs too long for one
    value. Rows without a conv_id belong to no conversation and are left out. A
    null role is written as ``unknown``, a null text as empty, and the turn
    markers are taken apart where a text itself contains them.
    """
    turns = _turn_keys(conversations)
    kept = maximal_conversations(turns)
    role = F.coalesce(F.lower(F.trim("role")), F.lit("unknown"))
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")
    line = F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END + "\n"))
    said = turns.select("conv_id", "block", F.struct(F.col("turn").isNull().alias("last"), "turn", "h1", "h2", line.alias("line")).alias("said"))
    whole = ["conv_id", "n_turns", "copies"]
    parts = (
        said.join(kept, "conv_id")
        .groupBy(*whole, "block")
        .agg(F.array_sort(F.collect_set("said")).alias("said"))
        .select(*whole, "block", F.array_join(F.col("said.line"), "").alias("transcript"))
    )
    if split:
        part = F.row_number().over(Window.partitionBy("conv_id").orderBy("block")).alias("part")
        return parts.select(*whole, part, "transcript")
    in_order = F.array_sort(F.collect_list(F.struct("block", "transcript")))
    return parts.groupBy(*whole).agg(in_order.alias("parts")).select(*whole, F.array_join("parts.transcript", "").alias("transcript"))


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transcripts of all logged conversations that no longer one contains as its beginning."""
    return render(read_table(spark, sf_dir, "conversations"))
