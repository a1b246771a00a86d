"""All-or-nothing loads: one offending row refuses its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.plans.warehouse import Load, load_expenses, load_registry, load_summary
from quarterbook.tables import EXPENSE_EXPORTS, OPERATOR_REGISTRY, SUMMARY_EXPORTS, read_table, run_folder

# Rows without an operator code are left out of a load but don't refuse it.
LEFT_OUT = ("missing_operator", "missing_code")


class LoadRefused(ValueError):
    """A table was not loaded; tells how many rows offend and the first of them."""

    def __init__(self, table: str, offending: int, first_line_id: int):
        super().__init__(f"{table}: {offending} offending rows, the first at line_id {first_line_id}; nothing was loaded")
        self.offending, self.first_line_id = offending, first_line_id


def store_strictly(load: Load, table: str, folder: str) -> DataFrame:
    """Write the accepted rows to ``folder`` and return the stored table.

    Raises ``LoadRefused``, before anything is written, when a row was rejected
    for another reason than a missing operator code.
    """
    offending = load.rejected
    if "reason" in offending.columns:
        offending = offending.filter(~F.col("reason").isin(*LEFT_OUT))
    found = offending.agg(F.count("*").alias("rows"), F.min("line_id").alias("first")).first()
    if found["rows"]:
        raise LoadRefused(table, found["rows"], found["first"])
    load.accepted.write.mode("overwrite").parquet(folder)
    return load.accepted.sparkSession.read.schema(load.accepted.schema).parquet(folder)


def strict_load(loads: dict[str, Load], folder: str) -> list[tuple]:
    """Load each table on its own; ``table_name, loaded, rows, offending, first_line_id`` for each."""
    report = []
    for table, load in loads.items():
        try:
            report.append((table, True, store_strictly(load, table, f"{folder}/{table}").count(), 0, None))
        except LoadRefused as refused:
            report.append((table, False, 0, refused.offending, refused.first_line_id))
    return report


def strict_load_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the three exports into a new folder, each all or nothing, and report what happened."""
    loads = {
        "expenses": load_expenses(read_table(spark, root, EXPENSE_EXPORTS)),
        "summary": load_summary(read_table(spark, root, SUMMARY_EXPORTS)),
        "registry": load_registry(read_table(spark, root, OPERATOR_REGISTRY)),
    }
    report = strict_load(loads, out or run_folder(spark, "strict_load"))
    return spark.createDataFrame(report, "table_name string, loaded boolean, rows long, offending long, first_line_id long")
