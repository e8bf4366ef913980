"""Chat formatting of logged conversations, after collapsing cumulative snapshots.

Chat services log a conversation again after every turn, so most logged conversations are the
beginning of a longer one. A rolling hash over the turns names every beginning of every
conversation; those whose whole hash is also a beginning of a longer one are dropped, and of equal
ones the smallest id stays. What remains is rendered for training.

Turns are hashed in parts of ``PART`` turns, so that a conversation of any length is spread
over tasks: hashes are summed up inside the parts and then over the few parts before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = 1024
START, END = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")) \
        .withColumn("part", F.coalesce(F.floor(F.col("turn") / PART), F.lit(-(1 << 62))))


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[x for c in ("turn", "role", "text") for x in (F.col(c).isNull(), F.col(c))])


def beginnings(conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation: ``conv_id``, its turns ``n``, its hash ``h1``, ``h2``, and whether it is the ``whole``."""
    turns = _turns(conversations).select("conv_id", "part", "turn", _turn_hash(1).alias("h1"), _turn_hash(2).alias("h2")).distinct()
    parts = turns.groupBy("conv_id", "part").agg(*[F.bit_xor(h).alias(h) for h in ("h1", "h2")], F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max("part").over(Window.partitionBy("conv_id"))
    parts = parts.select("conv_id", "part", F.coalesce(F.bit_xor("h1").over(before), F.lit(0)).alias("b1"),
                         F.coalesce(F.bit_xor("h2").over(before), F.lit(0)).alias("b2"),
                         F.coalesce(F.sum("n").over(before), F.lit(0)).alias("bn"), (F.col("part") == last).alias("last"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn")
    follows = F.lead(F.lit(1)).over(so_far).isNotNull()
    inside = turns.select("conv_id", "part", "turn", F.bit_xor("h1").over(so_far).alias("h1"), F.bit_xor("h2").over(so_far).alias("h2"),
                          F.count("*").over(so_far).alias("n"), follows.alias("follows"))
    return inside.join(parts, (inside.conv_id.eqNullSafe(parts.conv_id)) & (inside.part == parts.part)).select(
        inside.conv_id, (F.col("n") + F.col("bn")).alias("n"), F.col("h1").bitwiseXOR(F.col("b1")).alias("h1"),
        F.col("h2").bitwiseXOR(F.col("b2")).alias("h2"), (F.col("last") & ~F.col("follows")).alias("whole"))


def longest_conversations(conversations: DataFrame) -> DataFrame:
    """The ids of conversations that are not the beginning or a copy of another."""
    every = beginnings(conversations)
    name = ["n", "h1", "h2"]
    wholes = every.where("whole and conv_id is not null").groupBy(*name).agg(F.min("conv_id").alias("conv_id"))
    return wholes.join(every.where("not whole").select(*name).distinct(), name, "left_anti").select("conv_id")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Rendered training texts of all conversations that no longer one contains as its beginning.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Columns returned:
    ``conv_id``; ``n_turns``; ``text``. Each conversation is one row, however many turns it has; as one value of Spark its
    text can reach 2 GB.

    Turns compare by number, role and text, nulls equal. Repeated rows count once; different turns with the same number
    stand in the order of role and text. Turns without a number come first, a null role is written ``user`` and a null
    text as empty. Rows without a conversation id are left out. Turn markers inside a text are taken apart, so
    they cannot pose as turns. An empty table gives no rows.
    """
    def line(turn: Column) -> Column:
        marked = F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")
        return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"), marked, F.lit(END + "\n"))

    turns = _turns(conversations).where("conv_id is not null").join(longest_conversations(conversations), "conv_id", "left_semi")
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.array_join(F.transform("turns", line), "").alias("text"))
