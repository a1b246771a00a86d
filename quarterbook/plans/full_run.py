"""Ingest, refine, load and report in one run that is published whole or not at all.

Each stage hands typed tables to the next, so no value passes through text on
its way: ``1234.56`` stays that, codes keep their leading zeros and missing
figures stay missing.  The CSV files and archives are written from the same
tables for readers outside.  All outputs go to a folder of the run's own; only
when the last is written does the run record point to it.  A run that fails in
any stage raises, and readers keep seeing the outputs of the one before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook import storage
from quarterbook.functions.numbers import MONEY
from quarterbook.operators import ledger
from quarterbook.operators.keys import number_rows
from quarterbook.operators.quality import validate_rows
from quarterbook.plans import reports
from quarterbook.plans.ingest import latest_quarter_rows
from quarterbook.plans.refine import enrich, store_summary
from quarterbook.plans.warehouse import load_registry, table_counts
from quarterbook.schemas import schema
from quarterbook.sinks.archives import zip_single_file
from quarterbook.sinks.delimited import write_semicolon_csv, write_single_csv
from quarterbook.sinks.tables import read_partitioned
from quarterbook.sources.archives import qualified
from quarterbook.tables import LEDGER_LINES, OPERATOR_REGISTRY, read_table, run_folder, stored_rows

RUN_FACT_SCHEMA = schema(
    "row_id bigint, archive string, member string, line_no int, operator_id string, legal_name string, "
    "quarter smallint, year smallint, amount decimal(20,2), suspicious boolean"
)
_RECORD = "published_run"


def published_run(spark: SparkSession, folder: str) -> str | None:
    """Folder of the last run that completed under ``folder``; null if none did."""
    record = f"{qualified(spark, folder)}/{_RECORD}"
    if not storage.exists(record):
        return None
    with storage.open_input(record) as file:
        return f"{folder}/{file.read().decode()}"


def _publish(spark: SparkSession, folder: str, run: str) -> None:
    """Point the run record to ``run`` in one step, by renaming a finished file over it."""
    record = f"{qualified(spark, folder)}/{_RECORD}"
    with storage.open_output(f"{record}.{run}") as file:
        file.write(run.encode())
    storage.move(f"{record}.{run}", record)


def ingest_stage(lines: DataFrame, out: str, quarters: int) -> DataFrame:
    """Expense rows of the latest quarters, also delivered as a zipped CSV; rejected members are listed."""
    spark = lines.sparkSession
    latest = latest_quarter_rows(lines, quarters)
    stored_rows(latest.rejected, f"{out}/rejected_members")
    rows = stored_rows(latest.rows, f"{out}/rows")
    file = write_single_csv(spark, rows, f"{out}/consolidado_despesas.csv")
    zip_single_file(spark, file, f"{out}/consolidado_despesas.zip", "consolidado_despesas.csv")
    return rows


def refine_stage(rows: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """The summary per legal name and state; validated and enriched rows are written as CSV."""
    write_semicolon_csv(validate_rows(rows), f"{out}/validated")
    enriched = stored_rows(enrich(rows, registry), f"{out}/enriched_rows")
    write_semicolon_csv(enriched, f"{out}/enriched")
    return store_summary(rows.sparkSession, enriched, out)


def load_stage(rows: DataFrame, summary: DataFrame, registry: DataFrame, out: str) -> dict[str, DataFrame]:
    """The typed tables ``expenses``, ``summary`` and ``registry``; rejected rows are listed with reasons.

    Facts are numbered from 1 by archive, member and line; a missing amount
    becomes 0.00, and a row without an operator code is rejected.
    """
    spark = rows.sparkSession
    numbered = number_rows(rows.filter(F.col("operator_id").isNotNull()), ledger.LINE_KEY, out="row_id")
    facts = numbered.withColumn("amount", F.coalesce("amount", F.lit(0).cast(MONEY))).select(*RUN_FACT_SCHEMA.fieldNames())
    facts.write.partitionBy("year", "quarter").parquet(f"{out}/expenses")
    missing = rows.filter(F.col("operator_id").isNull()).select(*ledger.LINE_KEY, F.lit("missing_operator").alias("reason"))
    stored_rows(missing, f"{out}/expenses_rejected")
    operators = load_registry(registry)
    stored_rows(operators.rejected, f"{out}/registry_rejected")
    return {
        "expenses": read_partitioned(spark, f"{out}/expenses", RUN_FACT_SCHEMA),
        "summary": stored_rows(summary.withColumnRenamed("position", "row_id"), f"{out}/summary"),
        "registry": stored_rows(operators.accepted, f"{out}/registry"),
    }


def measures_of(section: str, report: DataFrame, order: list[Column], label: str, measures: list[str]) -> DataFrame:
    """A report of few rows with one row per measure: section, position, label, measure and value."""
    placed = report.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    each = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(38,2)").try_cast(MONEY).alias("value")) for m in measures]
    stacked = placed.select(F.lit(section).alias("section"), "position", F.col(label).alias("label"), F.explode(F.array(*each)).alias("m"))
    return stacked.select("section", "position", "label", "m.measure", "m.value")


def report_stage(expenses: DataFrame, summary: DataFrame, registry: DataFrame) -> DataFrame:
    """Row counts of the three tables and the growth, state and above-average reports, one row per measure."""
    parts = [
        measures_of("tables", table_counts(expenses, summary, registry), [F.asc("table_name")], "table_name", ["rows"]),
        measures_of(
            "top_growth", reports.top_growth(expenses, registry), [F.desc("growth_pct"), F.asc("operator_id")],
            "label", ["first_amount", "last_amount", "growth_pct"],
        ),
        measures_of(
            "state_distribution", reports.state_distribution(expenses, registry), [F.desc("total"), F.asc("state")],
            "state", ["total", "operator_count", "mean_per_operator"],
        ),
        measures_of(
            "above_average", reports.above_average(expenses, registry), [F.desc("rows_above"), F.asc("label"), F.asc("operator_id")],
            "label", ["rows_above", "rows_total"],
        ),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def full_run(lines: DataFrame, registry: DataFrame, folder: str, quarters: int = 3) -> DataFrame:
    """Run all stages on ledger lines and the raw registry, publish the run and return its reports.

    ``published_run`` names the folder with all outputs: ``ingest``, ``refine``,
    ``tables`` and ``reports``.
    """
    run = uuid.uuid4().hex
    out = f"{folder}/{run}"
    rows = ingest_stage(lines, f"{out}/ingest", quarters)
    summary = refine_stage(rows, registry, f"{out}/refine")
    tables = load_stage(rows, summary, registry, f"{out}/tables")
    found = stored_rows(report_stage(**tables), f"{out}/reports")
    _publish(lines.sparkSession, folder, run)
    return found


def full_run_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole run on ``ledger_lines`` and ``operator_registry``."""
    tables = read_table(spark, root, LEDGER_LINES), read_table(spark, root, OPERATOR_REGISTRY)
    return full_run(*tables, out or run_folder(spark, "full-run"))
