"""Access to the raw input tables and to the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Raw input tables, stored as one Parquet dataset each under a root folder.
LEDGER_LINES = "ledger_lines"
OPERATOR_REGISTRY = "operator_registry"
EXPENSE_EXPORTS = "expense_exports"
SUMMARY_EXPORTS = "summary_exports"
LISTING_PAGES = "listing_pages"
PUBLISHED_SUMMARIES = "published_summaries"
LANDING_FILES = "landing_files"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their intermediate tables and outputs below it, so that every
    executor sees them and a lost executor does not lose them.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/quarterbook/{job}-{uuid.uuid4().hex}"


def stored_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path``, replacing an earlier table there, and read them back with the same types."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
