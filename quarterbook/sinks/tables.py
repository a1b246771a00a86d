"""Typed tables stored as Parquet, partitioned by period.

Facts are appended per batch or per quarter; rewriting a quarter replaces
only its own partition (dynamic partition overwrite), so other quarters stay
readable while a run is in progress and after a failed one.  Constraints are
checked with one aggregate before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.schemas import schema

FACT_SCHEMA = schema(
    "line_id bigint, row_id bigint, operator_id string, legal_name string, quarter smallint, "
    "year smallint, amount decimal(20,2), suspicious boolean"
)

EXPENSE_ROW_SCHEMA = schema(
    "archive string, member string, line_no int, operator_id string, legal_name string, "
    "year smallint, quarter smallint, amount decimal(20,2), suspicious boolean"
)


class ConstraintViolation(ValueError):
    pass


def fact_violations(df: DataFrame) -> dict[str, int]:
    """Counts of rows breaking the fact table's NOT NULL, range and length rules."""
    row = df.agg(
        F.count_if(F.col("operator_id").isNull()).alias("operator_required"),
        F.count_if(F.length("operator_id") > 20).alias("operator_length"),
        F.count_if(F.length("legal_name") > 255).alias("name_length"),
        F.count_if(F.col("quarter").isNull() | ~F.col("quarter").between(1, 4)).alias("quarter_range"),
        F.count_if(F.col("year").isNull()).alias("year_required"),
        F.count_if(F.col("amount").isNull()).alias("amount_required"),
        F.count_if(F.col("suspicious").isNull()).alias("suspicious_required"),
    ).first()
    return {k: int(v) for k, v in row.asDict().items()}


def check_fact_constraints(df: DataFrame) -> None:
    broken = {k: v for k, v in fact_violations(df).items() if v}
    if broken:
        raise ConstraintViolation(f"fact rows break constraints: {broken}")


def write_fact_batch(df: DataFrame, path: str, mode: str = "append", check: bool = True) -> None:
    """Append (or overwrite) typed facts, partitioned by year and quarter."""
    if check:
        check_fact_constraints(df)
    df.select(*FACT_SCHEMA.fieldNames()).write.mode(mode).partitionBy("year", "quarter").parquet(path)


def in_even_tasks(df: DataFrame, *key: str) -> DataFrame:
    """Deal rows by ``key``, which should be unique, to tasks of bounded size, however large the table.

    A partitioned write sorts all rows of a task, so its memory follows the
    largest task.  Adaptive execution sets the number of tasks by the size of the rows.
    """
    return df.hint("rebalance", *key)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a period-partitioned table back with its declared types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str] = ("year", "quarter")) -> None:
    """Write ``df`` replacing only the partitions it holds rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
