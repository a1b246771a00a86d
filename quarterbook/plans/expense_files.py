"""Consolidated expense files from disk to the typed fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.plans.warehouse import AMOUNT_READERS, Load, typed_expenses
from quarterbook.schemas import schema
from quarterbook.sinks.tables import in_even_tasks, read_partitioned
from quarterbook.sources.delimited import read_staging

# Columns of an expense file by position, under the names that the typed load reads.
FILE_COLUMNS = ["cnpj", "razao_social", "trimestre", "ano", "valor_despesas", "suspeito"]

FILE_FACT_SCHEMA = schema(
    "file_name string, row_id bigint, operator_id string, legal_name string, quarter smallint, "
    "year smallint, amount decimal(20,2), suspicious boolean"
)


def read_expense_files(
    spark: SparkSession, folder: str, number_formats: Mapping[str, str] | None = None, default_format: str = "br"
) -> Load:
    """Typed rows of the ``.csv`` files in ``folder``, and the rejected ones with their file and reason.

    ``number_formats`` maps a file's base name, spaces kept, to how it writes
    amounts: ``plain`` (``1234.56``) or ``br`` (``1.234,56``); the others use
    ``default_format``.  The format is told, never guessed: ``1.234`` is valid in
    both.  An amount that is missing or no number is 0.00.  Rejected are rows
    with another number of fields and those the fact table doesn't take.
    """
    formats = dict(number_formats or {})
    unknown = {*formats.values(), default_format} - set(AMOUNT_READERS)
    if unknown:
        raise ValueError(f"unknown number formats: {sorted(unknown)}")
    staged = read_staging(spark, folder, FILE_COLUMNS, glob="*.csv", with_file=True)
    told = spark.createDataFrame(list(formats.items()), "file_name string, number_format string")
    rows = staged.rows.join(F.broadcast(told), "file_name", "left").withColumns(
        {"number_format": F.coalesce("number_format", F.lit(default_format)), "line_id": F.monotonically_increasing_id()}
    )
    typed = typed_expenses(rows.select("line_id", *FILE_COLUMNS, "number_format", "file_name"), F.col("number_format"), ("file_name",))
    accepted = typed.filter(F.col("reason").isNull()).withColumnRenamed("line_id", "row_id")
    text = F.to_json(F.struct("cnpj", "trimestre", "ano"))
    rejected = typed.filter(F.col("reason").isNotNull()).select("file_name", "reason", text.alias("record"))
    broken = staged.rejected.select("file_name", F.lit("field_count").alias("reason"), F.col("raw_record").alias("record"))
    return Load(accepted.select(*FILE_FACT_SCHEMA.fieldNames()), rejected.unionByName(broken))


def load_expense_files(
    spark: SparkSession,
    folder: str,
    out: str,
    number_formats: Mapping[str, str] | None = None,
    default_format: str = "br",
) -> DataFrame:
    """Load expense files into ``out/expenses``, partitioned by year and quarter, and return that table.

    ``row_id`` is unique within a load; it is fixed by storing the table.
    Rejected rows go to ``out/rejected``.  See ``read_expense_files``.
    """
    load = read_expense_files(spark, folder, number_formats, default_format)
    in_even_tasks(load.accepted, "row_id").write.mode("overwrite").partitionBy("year", "quarter").parquet(f"{out}/expenses")
    load.rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return read_partitioned(spark, f"{out}/expenses", FILE_FACT_SCHEMA)
