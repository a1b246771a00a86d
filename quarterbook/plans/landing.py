"""Landed files to expense rows: archives, CSV files and workbooks, some of them damaged."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.operators import ledger
from quarterbook.operators.joins import join_dimension
from quarterbook.sinks.delimited import write_semicolon_csv
from quarterbook.sources.statements import STATEMENT_SCHEMA, statement_lines
from quarterbook.tables import LANDING_FILES, read_table, run_folder


class LandedStatements(NamedTuple):
    rows: DataFrame
    unreadable: DataFrame
    rejected: DataFrame


def consolidate_statements(lines: DataFrame) -> LandedStatements:
    """Expense rows of all statements in ``lines`` (as ``statement_lines`` gives them).

    Statements are accepted and their lines parsed as ledger members are, a
    workbook counting as a CSV file; the base name gives the period.
    ``unreadable`` lists files and members that could not be read, none of whose
    lines count, and ``rejected`` the readable statements that hold no usable
    header, each with a reason.  ``lines`` is read several times, so store it first.
    """
    key = ["path", "member"]
    unreadable = lines.filter(F.col("error").isNotNull()).select(*key, F.col("error").alias("reason"))
    keyed = lines.filter(F.col("error").isNull()).select(F.col("path").alias("archive"), "member", "line_no", "line")
    name = F.when(F.col("member") == "", F.col("archive")).otherwise(F.col("member"))
    described = ledger.member_catalog_from_headers(keyed, file_name=F.regexp_replace(name, r"(?i)\.xlsx$", ".csv"))
    damaged = unreadable.select(F.col("path").alias("archive"), "member").distinct()
    catalog = join_dimension(described, damaged, ledger.MEMBER_KEY, "left_anti")
    rows = ledger.expense_rows(ledger.expense_fields(keyed, catalog)).withColumnRenamed("archive", "path")
    # A sheet whose first row is empty has lines, but no header to describe it.
    headless = keyed.groupBy(*ledger.MEMBER_KEY).agg(F.min("line_no").alias("first")).filter(F.col("first") > 1)
    headless = join_dimension(headless, damaged, ledger.MEMBER_KEY, "left_anti")
    rejected = (
        catalog.filter(~F.col("accepted")).select(F.col("archive").alias("path"), "member", "reason")
        .unionByName(headless.select(F.col("archive").alias("path"), "member", F.lit("no_header").alias("reason")))
    )
    return LandedStatements(rows, unreadable, rejected)


def ingest_files(files: DataFrame, out: str) -> DataFrame:
    """Expense rows of landed files (``path, content``), stored under ``out`` and read back.

    Archives and workbooks are opened once, into ``out/lines``; everything else
    starts from those lines.  ``out`` also gets the rows as ``;`` CSV and the
    lists of unreadable files and rejected statements.
    """
    spark = files.sparkSession
    statement_lines(files).write.mode("overwrite").parquet(f"{out}/lines")
    result = consolidate_statements(spark.read.schema(STATEMENT_SCHEMA).parquet(f"{out}/lines"))
    result.unreadable.write.mode("overwrite").parquet(f"{out}/unreadable")
    result.rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    result.rows.write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.schema(result.rows.schema).parquet(f"{out}/rows")
    write_semicolon_csv(rows, f"{out}/expenses")
    return rows


def ingest_landing_files_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Expense rows of every statement among ``landing_files``."""
    return ingest_files(read_table(spark, root, LANDING_FILES), out or run_folder(spark, "landing"))
