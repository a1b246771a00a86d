"""Ingest stage: quarterly ledger lines to consolidated expense rows.

``consolidate`` reads every ledger member with its own delimiter and header
order, keeps every data line (identical lines stay separate rows), computes
``amount = closing - opening`` and flags suspicious rows.  Members that cannot
be consolidated are listed with a reason instead of failing the run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.periods import base_name, parse_period
from quarterbook.operators import ledger
from quarterbook.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from quarterbook.operators.quality import validate_rows
from quarterbook.sinks import delimited as delimited_sink
from quarterbook.sinks.archives import zip_single_file
from quarterbook.tables import LEDGER_LINES, read_table, run_folder, stored_rows


class Consolidation(NamedTuple):
    rows: DataFrame
    catalog: DataFrame
    rejected: DataFrame


def consolidate(
    lines: DataFrame,
    *,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> Consolidation:
    """Consolidate raw ledger lines into expense rows.

    ``lines`` has columns archive, member, line_no, line.  Returns the expense
    rows (``ledger.EXPENSE_COLUMNS``), the member catalog and the rejected
    members with their reason.
    """
    catalog = ledger.member_catalog_from_headers(lines)
    fields = ledger.expense_fields(lines, catalog, max_broadcast_rows=max_broadcast_rows)
    rows = ledger.expense_rows(fields)
    rejected = catalog.filter(~F.col("accepted")).select(*ledger.MEMBER_KEY, "year", "quarter", "delimiter", "reason")
    return Consolidation(rows, catalog, rejected)


def member_catalog(lines: DataFrame) -> DataFrame:
    """One row per ledger file: period, delimiter, non-empty data lines and acceptance.

    A member without a line 1 has no header, so it is reported as ``no_delimiter``
    (or ``not_csv`` when its name is not a CSV name).
    """
    cleaned = ledger.clean_lines(lines.select(*ledger.LINE_KEY, "line"))
    counts = cleaned.groupBy(*ledger.MEMBER_KEY).agg(
        F.count_if((F.col("line_no") > 1) & (F.col("text") != "")).cast("bigint").alias("data_lines")
    )
    headers = ledger.member_catalog_from_headers(lines).select(
        *ledger.MEMBER_KEY, "delimiter", "reason", F.lit(True).alias("has_header")
    )
    out = counts.join(headers, ledger.MEMBER_KEY, "left")
    period = parse_period(base_name(F.col("member")))
    is_csv = F.lower(F.col("member")).endswith(".csv")
    reason = (
        F.when(~is_csv, F.lit("not_csv"))
        .when(F.col("has_header").isNull(), F.lit("no_delimiter"))
        .otherwise(F.col("reason"))
    )
    return out.select(
        *ledger.MEMBER_KEY,
        period["year"].alias("year"),
        period["quarter"].alias("quarter"),
        "delimiter",
        "data_lines",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def balance_delta_rows(lines: DataFrame) -> DataFrame:
    """Opening, closing and amount of every data line of accepted members."""
    catalog = ledger.member_catalog_from_headers(lines)
    fields = ledger.balance_delta(ledger.expense_fields(lines, catalog))
    return fields.select(*ledger.LINE_KEY, "opening", "closing", "amount")


def period_mismatch_rows(lines: DataFrame) -> DataFrame:
    catalog = ledger.member_catalog_from_headers(lines)
    fields = ledger.flag_period_mismatch(ledger.expense_fields(lines, catalog))
    return fields.select(*ledger.LINE_KEY, "mismatch")


def suspicious_rows(lines: DataFrame) -> DataFrame:
    return consolidate(lines).rows.select(*ledger.LINE_KEY, "suspicious")


def union_periods(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per period: accepted members, rows (repeats counted) and distinct operators.

    Members come from the catalog, so one without data lines counts too.  The
    counts are taken by narrow aggregations joined on the period, instead of
    one aggregation that would expand every row per count.
    """
    members = catalog.filter("accepted").groupBy("year", "quarter").agg(F.count("*").alias("members"))
    lines = rows.groupBy("year", "quarter").agg(F.count("*").alias("rows"))
    members = members.join(lines, ["year", "quarter"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    operators = (
        rows.filter(F.col("operator_id").isNotNull())
        .groupBy("year", "quarter", "operator_id")
        .agg(F.count("*").alias("n"))
        .groupBy("year", "quarter")
        .agg(F.count("*").alias("distinct_operators"))
    )
    joined = members.join(operators, ["year", "quarter"], "left")
    return joined.select(
        F.col("year").cast("smallint"),
        F.col("quarter").cast("smallint"),
        "members",
        "rows",
        F.coalesce(F.col("distinct_operators"), F.lit(0)).cast("bigint").alias("distinct_operators"),
    )


def quality_flag_counts(rows: DataFrame) -> DataFrame:
    """Per period: rows, suspicious rows, invalid ids, invalid, missing amounts and invalid rows."""
    flagged = validate_rows(rows)
    return flagged.groupBy("year", "quarter").agg(
        F.count("*").alias("rows"),
        F.count_if("suspicious").alias("suspicious"),
        F.count_if(~F.col("id_valid")).alias("invalid_id"),
        F.count_if(~F.col("amount_valid")).alias("invalid_amount"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(~F.col("row_valid")).alias("invalid_row"),
    )


def latest_periods_of(catalog: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` latest (year, quarter) among accepted members, chosen from headers only."""
    periods = catalog.filter(F.col("accepted")).select("year", "quarter").distinct()
    return periods.orderBy(F.desc("year"), F.desc("quarter")).limit(n)


def latest_quarter_rows(lines: DataFrame, n: int = 3) -> Consolidation:
    """Consolidated rows of the ``n`` latest available quarters, every file of them included.

    The periods are chosen from the member catalog, before any data line is
    parsed; the data lines of other periods are dropped by a semi join on the
    member before the field extraction.
    """
    catalog = ledger.member_catalog_from_headers(lines)
    chosen = latest_periods_of(catalog, n)
    kept = catalog.join(F.broadcast(chosen), ["year", "quarter"], "left_semi")
    fields = ledger.expense_fields(lines, kept)
    rows = ledger.expense_rows(fields)
    rejected = catalog.filter(~F.col("accepted")).select(*ledger.MEMBER_KEY, "year", "quarter", "delimiter", "reason")
    return Consolidation(rows, catalog, rejected)


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def consolidate_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Consolidate ``ledger_lines`` under ``root``; store the rows, write them as ``;`` CSV and list the rejects.

    Returns the stored rows, so the ledger is parsed once.
    """
    result = consolidate(read_table(spark, root, LEDGER_LINES))
    out = out or run_folder(spark, "consolidate")
    result.rejected.write.mode("overwrite").parquet(f"{out}/rejected_members")
    rows = stored_rows(result.rows, f"{out}/rows")
    delimited_sink.write_semicolon_csv(rows, f"{out}/consolidated")
    return rows


def validate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    rows = consolidate(read_table(spark, root, LEDGER_LINES)).rows
    return validate_rows(rows).select(*ledger.LINE_KEY, "id_valid", "amount_valid", "name_valid", "row_valid")


def member_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return member_catalog(read_table(spark, root, LEDGER_LINES))


def balance_delta_job(spark: SparkSession, root: str) -> DataFrame:
    return balance_delta_rows(read_table(spark, root, LEDGER_LINES))


def flag_period_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return period_mismatch_rows(read_table(spark, root, LEDGER_LINES))


def flag_suspicious_job(spark: SparkSession, root: str) -> DataFrame:
    return suspicious_rows(read_table(spark, root, LEDGER_LINES))


def union_periods_job(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, LEDGER_LINES)
    return union_periods(consolidate(lines).rows, ledger.member_catalog_from_headers(lines))


def quality_flag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    rows = consolidate(read_table(spark, root, LEDGER_LINES)).rows
    return quality_flag_counts(rows)


def ingest_latest_quarters_job(spark: SparkSession, root: str, out: str | None = None, n: int = 3) -> DataFrame:
    """Ingest stage: choose the latest quarters, consolidate them, deliver one zipped ``;`` CSV."""
    result = latest_quarter_rows(read_table(spark, root, LEDGER_LINES), n)
    out = out or run_folder(spark, "ingest")
    result.rejected.write.mode("overwrite").parquet(f"{out}/rejected_members")
    rows = stored_rows(result.rows, f"{out}/rows")
    csv_file = delimited_sink.write_single_csv(spark, rows, f"{out}/consolidado_despesas.csv")
    zip_single_file(spark, csv_file, f"{out}/consolidado_despesas.zip", "consolidado_despesas.csv")
    return rows
