"""Surrogate keys and global positions without a single-partition window.

A row's number is its rank inside its bucket plus the number of rows in all
earlier buckets.  The per-bucket counts form a table with one row per bucket,
so broadcasting it is bounded by the bucket count, not by the data.

Buckets must be the same in the branch that numbers rows and in the branch
that counts them.  Spark's own range partitioning samples with a seed that
changes between executions, so it cannot be used twice.  Instead:

* for one numeric key (``assign_row_ids``), bucket boundaries are quantiles
  computed once and applied with a binary search (``Bucketizer``), a
  deterministic function of the key;
* for any other total order (``number_rows``), the range-partitioned data is
  checkpointed to the shared checkpoint folder and both branches read the
  same stored partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.tables import shared_folder


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism)


def _with_offsets(numbered: DataFrame, bucket: str, rank: str, start: int | Column, out: str) -> DataFrame:
    counts = numbered.groupBy(bucket).agg(F.count("*").alias("__n"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__o"))
    base = start if isinstance(start, Column) else F.lit(start)
    joined = numbered.join(F.broadcast(offsets), bucket)
    return joined.withColumn(out, (base.cast("bigint") + F.col("__o") + F.col(rank)).cast("bigint")).drop(
        bucket, rank, "__o"
    )


def assign_row_ids(
    df: DataFrame,
    order_col: str = "line_id",
    start: int | Column = 0,
    out: str = "row_id",
    buckets: int | None = None,
) -> DataFrame:
    """Unique, gapless keys increasing with the unique numeric ``order_col``, after ``start``.

    Quantile boundaries (one small aggregate) split the keys into balanced
    buckets; rows are ranked inside their bucket and offset by the counts of
    earlier buckets.  Keys do not depend on how the input is partitioned.
    """
    n = _partitions(df, buckets)
    probs = [i / n for i in range(1, n)]
    bounds = df.agg(F.percentile_approx(F.col(order_col), probs, 10_000).alias("b")).first()["b"] or []
    inner = sorted({float(b) for b in bounds}) or [0.0]
    splits = [float("-inf"), *inner, float("inf")]
    keyed = df.withColumn("__x", F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="__x", outputCol="__b", handleInvalid="keep").transform(keyed)
    ranked = bucketed.drop("__x").withColumn(
        "__r", F.row_number().over(Window.partitionBy("__b").orderBy(F.col(order_col)))
    )
    return _with_offsets(ranked, "__b", "__r", start, out)


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    out: str = "position",
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = ``start`` + 1 + the number of rows before this one in ``order``.

    ``order`` must be a total order (end it with a unique column).  The range
    partitioned, sorted rows are checkpointed once, then numbered by their
    index inside their stored partition.
    """
    shared_folder(df.sparkSession)
    n = _partitions(df, partitions)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    stored = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    pid = F.spark_partition_id().cast("bigint")
    numbered = stored.withColumn("__p", pid).withColumn(
        "__r", F.monotonically_increasing_id() - F.shiftleft(pid, 33) + 1
    )
    return _with_offsets(numbered, "__p", "__r", start, out)
