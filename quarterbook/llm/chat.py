"""Chat logs rendered for training, each conversation once.

Chat services log a conversation anew after every turn, so most logged ones
are the beginning of a longer one.  A hash of every beginning, rolled along
the turns, finds them by equality, and only conversations that nothing
continues are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.llm.shared import CONVERSATIONS
from quarterbook.tables import read_table

_HASH = ["hash_a", "hash_b"]


def _turn_hash(seed: int) -> Column:
    """A hash of the turn and its position; xor over a beginning then depends on the order of its turns."""
    return F.xxhash64(F.lit(seed), "position", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def _unmarked(text: str) -> Column:
    """Text in which nothing reads as one of the template's marks."""
    return F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, rendered`` for each conversation of ``conv_id, turn, role, text`` that no other continues.

    Turns are ordered by number, then role and text, nulls first; a row that
    repeats another one exactly counts once.  Of equal conversations the one
    with the smallest id stays, and a null id is a conversation like any other.
    A turn is written as its role and text between marks; null roles are
    ``unknown``, null texts empty.  Other columns are ignored.
    """
    inside = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    fields = F.struct("turn", "role", "text")
    numbered = (
        turns.select("conv_id", "turn", "role", "text")
        .withColumn("repeated", F.lag(fields).over(inside).eqNullSafe(fields))
        .filter(~F.col("repeated"))
        .withColumn("position", F.row_number().over(inside))
        .withColumns({name: _turn_hash(k) for k, name in enumerate(_HASH)})
    )
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolled = numbered.withColumns({name: F.bit_xor(name).over(so_far) for name in _HASH}).withColumn(
        "n_turns", F.count("*").over(Window.partitionBy("conv_id"))
    )
    ends = F.col("position") == F.col("n_turns")
    beginnings = rolled.groupBy("position", *_HASH).agg(
        F.max("n_turns").alias("longest"),
        F.min(F.when(ends, F.struct(F.col("conv_id").isNull(), F.col("conv_id")))).alias("keeper"),
    )
    continued = F.col("longest") > F.col("n_turns")
    copied = F.col("keeper") < F.struct(F.col("c.conv_id").isNull(), F.col("c.conv_id"))
    whole = rolled.filter(ends).select("conv_id", "n_turns", *_HASH).alias("c")
    same = (F.col("n_turns") == F.col("position")) & (F.col("c.hash_a") == F.col("b.hash_a")) & (F.col("c.hash_b") == F.col("b.hash_b"))
    maximal = whole.join(beginnings.alias("b"), same & (continued | copied), "left_anti").select(
        F.col("conv_id").alias("kept_id")
    )
    turn = F.concat(F.lit("<|im_start|>"), _unmarked("role"), F.lit("\n"), _unmarked("text"), F.lit("<|im_end|>\n"))
    return (
        numbered.withColumn("role", F.coalesce("role", F.lit("unknown")))
        .join(maximal, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi")
        .groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("position", turn.alias("written")))).alias("turns"))
        .select("conv_id", "n_turns", F.array_join("turns.written", "").alias("rendered"))
    )


def render_conversations_job(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal conversation of the log, rendered."""
    return render_conversations(read_table(spark, root, CONVERSATIONS))
