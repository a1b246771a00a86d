"""Reports on what operators filed: totals without double counting, and missing quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.operators import ledger
from quarterbook.plans.ingest import consolidate
from quarterbook.plans.warehouse import load_registry
from quarterbook.tables import LEDGER_LINES, OPERATOR_REGISTRY, read_table, run_folder

PERIOD = ["year", "quarter"]

# Lines summed by one task, so that what it holds doesn't grow with the ledger.
LINES_PER_TASK = 250_000


def line_tasks(lines: DataFrame) -> int:
    """How many tasks should share the sums over all ``lines``: one a core, or more for a large ledger."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Bring rows of equal ``keys`` together in ``tasks`` tasks, by default as many as Spark takes.

    Sums over these and further keys then need no other shuffle.  Without it,
    each task would first sum up all that it reads of the files, in memory
    that follows the size of its part.
    """
    return rows.repartition(*([] if tasks is None else [tasks]), *keys)


def account_balances(lines: DataFrame) -> DataFrame:
    """``archive, member, operator_id, year, quarter, account, opening, closing, amount`` of every data line of accepted members."""
    accepted = ledger.member_catalog_from_headers(lines).filter("accepted")
    columns = [*PERIOD, "delimiter", "operator_pos", "opening_pos", "closing_pos", "account_pos"]
    joined = ledger.attach_layout(lines, accepted, columns)
    raw = {f"{c}_raw": F.col(f"{c}_pos") for c in ("operator", "opening", "closing", "account")}
    return ledger.balance_delta(ledger.pick_fields(joined, [*ledger.MEMBER_KEY, *PERIOD], raw)).select(
        *ledger.MEMBER_KEY,
        ledger.operator_code(F.col("operator_raw")).alias("operator_id"),
        *[F.col(c).cast("smallint").alias(c) for c in PERIOD],
        ledger.operator_code(F.col("account_raw")).alias("account"),
        "opening",
        "closing",
        "amount",
    )


def account_amounts(lines: DataFrame) -> DataFrame:
    """``operator_id, year, quarter, account, amount`` of every data line of accepted members."""
    return account_balances(lines).select("operator_id", *PERIOD, "account", "amount")


def leaf_account_totals(amounts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Totals per operator, quarter and account class, over leaf accounts and over all.

    A ledger repeats each value at every level of the chart of accounts; only
    codes that no longer code of the same operator and quarter extends count
    as leaves.  In text order the codes that extend a code follow right after
    it, so the next code alone decides.  Lines are summed per account first,
    which leaves each operator and quarter with one row per account.  ``tasks``
    is the number of tasks that share the work.
    """
    per_account = (
        dealt(amounts.filter("operator_id is not null and account is not null"), tasks, "operator_id", *PERIOD)
        .groupBy("operator_id", *PERIOD, "account")
        .agg(F.sum("amount").alias("total"), F.count("*").alias("rows"))
    )
    following = F.lead("account").over(Window.partitionBy("operator_id", *PERIOD).orderBy("account"))
    marked = per_account.withColumn("leaf", ~F.coalesce(following.startswith(F.col("account")), F.lit(False)))
    return marked.groupBy("operator_id", *PERIOD, F.substring("account", 1, 1).alias("account_class")).agg(
        F.coalesce(F.sum(F.when(F.col("leaf"), F.col("total"))), F.lit(0)).cast("decimal(38,2)").alias("leaf_total"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("all_levels_total"),
        F.sum(F.when(F.col("leaf"), F.col("rows")).otherwise(0)).alias("leaf_rows"),
    )


def missing_filings(filings: DataFrame, registry: DataFrame) -> DataFrame:
    """Quarters for which an operator of ``registry`` has no row in ``filings``.

    ``filings`` holds ``operator_id, year, quarter``; its quarters, whoever
    filed them, are those expected of everyone.  They are as few as the
    calendar allows, so each operator's own fit in one array.
    """
    periods = [(r["year"], r["quarter"]) for r in filings.select(*PERIOD).distinct().orderBy(*PERIOD).collect()]
    period = "struct<year: smallint, quarter: smallint>"
    expected = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(q).alias("quarter")) for y, q in periods]).cast(f"array<{period}>")
    filed = filings.filter("operator_id is not null").groupBy("operator_id").agg(F.collect_set(F.struct(*PERIOD)).alias("filed"))
    owed = F.filter(expected, lambda p: ~F.coalesce(F.array_contains("filed", p), F.lit(False)))
    joined = registry.select("operator_id", "legal_name").join(filed, "operator_id", "left")
    return joined.select("operator_id", "legal_name", F.explode(owed).alias("period")).select("operator_id", "legal_name", "period.*")


def leaf_account_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Expense totals of every ledger file without double counting."""
    lines = read_table(spark, root, LEDGER_LINES)
    return leaf_account_totals(account_amounts(lines), line_tasks(lines))


def missing_filings_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing quarters of every registered operator; the ledger is parsed once."""
    folder = run_folder(spark, "filings")
    rows = consolidate(read_table(spark, root, LEDGER_LINES)).rows
    rows.select("operator_id", *PERIOD).distinct().write.parquet(folder)
    registry = load_registry(read_table(spark, root, OPERATOR_REGISTRY), numbered=False).accepted
    return missing_filings(spark.read.parquet(folder), registry)
