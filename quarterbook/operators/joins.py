"""Joins of large fact tables to small dimension tables.

A dimension is broadcast only after counting that it holds at most
``max_broadcast_rows`` rows.  Beyond that the join falls back to a shuffle join
whose keys are salted, so that a hot key (one operator holding a large share
of all rows) is spread over several tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every task.
DEFAULT_MAX_BROADCAST_ROWS = 500_000

# Number of salt values used when the dimension is too large to broadcast.
DEFAULT_SALT_BUCKETS = 16


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Count at most ``max_rows + 1`` rows of ``df`` to decide whether it may be broadcast."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[str] | Column,
    how: str = "left",
    *,
    keys: Sequence[str] | None = None,
    spread: Column | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``facts`` to ``dim``, broadcasting ``dim`` when its size allows.

    ``on`` is a list of shared column names or a join condition.  For the salted
    fallback, ``keys`` names the fact-side columns of an equality condition and
    ``spread`` is a fact-side expression that differs between rows of one key
    (a line number or row id); rows of one key are spread over ``salt_buckets``
    tasks by it, and every dimension row is repeated once per salt value.

    The dimension is cached before it is counted, so the size check and the
    join read it once; a lost cached block is recomputed from its lineage.
    """
    dim = dim.cache()
    if fits_broadcast(dim, max_broadcast_rows):
        return facts.join(F.broadcast(dim), on, how)
    if spread is None or salt_buckets <= 1:
        return facts.join(dim, on, how)
    salted_facts = facts.withColumn("__salt", F.pmod(F.xxhash64(spread), F.lit(salt_buckets)))
    salted_dim = dim.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    if isinstance(on, Column):
        cond = on & (salted_facts["__salt"] == salted_dim["__salt"])
        joined = salted_facts.join(salted_dim, cond, how)
        return joined.drop(salted_facts["__salt"]).drop(salted_dim["__salt"])
    joined = salted_facts.join(salted_dim, [*on, "__salt"], how)
    return joined.drop("__salt")
