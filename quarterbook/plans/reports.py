"""Analysis reports over the typed fact and registry tables.

* ``top_growth``: operators with the largest growth from their first to their
  last observation (row grain or quarter grain).
* ``state_distribution``: states with the largest guarded totals.
* ``above_average``: operators with the most observations above the global mean.

The facts need only an order for the row grain, so reports order by
``line_id`` (the order ``row_id`` follows) and skip numbering the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.numbers import MONEY
from quarterbook.functions.text import SEM_UF, pct_change
from quarterbook.operators import aggregates as agg
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.quality import DEFAULT_MAGNITUDE_LIMIT, magnitude_guard, within_magnitude
from quarterbook.operators.ranking import endpoints, first_last_per_key, pair_endpoints, position_rows, top_k
from quarterbook.plans import warehouse
from quarterbook.sinks.tables import read_partitioned, replace_partitions
from quarterbook.tables import EXPENSE_EXPORTS, OPERATOR_REGISTRY, SUMMARY_EXPORTS, read_table, run_folder


def _labels(registry: DataFrame) -> DataFrame:
    return registry.select("operator_id", F.col("legal_name").alias("registry_name"))


def _label() -> F.Column:
    return F.coalesce(F.col("registry_name"), F.col("operator_id"))


def growth(
    observations: DataFrame,
    registry: DataFrame,
    order: tuple[str, ...],
    k: int = 5,
    limit=DEFAULT_MAGNITUDE_LIMIT,
) -> DataFrame:
    """Top ``k`` operators by growth between their first and last observation.

    Ends are chosen first; then the first amount must be positive and both ends
    must pass the magnitude guard.
    """
    ends = endpoints(observations, "operator_id", order=order, carry=("amount",))
    first, last = F.col("first.amount"), F.col("last.amount")
    kept = ends.filter((first > 0) & magnitude_guard(first, limit) & magnitude_guard(last, limit)).select(
        "operator_id", first.alias("first_amount"), last.alias("last_amount")
    )
    scored = kept.withColumn("growth_pct", pct_change(F.col("first_amount"), F.col("last_amount")).cast(MONEY))
    labeled = join_dimension(scored, _labels(registry), ["operator_id"], "left")
    out = labeled.select(
        "operator_id", _label().alias("label"), "first_amount", "last_amount", "growth_pct"
    )
    return top_k(out, [F.desc("growth_pct"), F.asc("operator_id")], k, position=None)


def top_growth(facts: DataFrame, registry: DataFrame, k: int = 5, order_col: str = "row_id") -> DataFrame:
    """Row grain: lowest ``order_col`` of the earliest period against highest of the latest."""
    return growth(facts, registry, ("year", "quarter", order_col), k)


def top_growth_quarter(facts: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """Quarter grain: the earliest and latest quarterly sums of each operator."""
    return growth(agg.operator_period_sums(facts), registry, ("year", "quarter"), k)


def state_distribution(facts: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` known states by guarded total, with operator count and mean per operator."""
    summary = agg.state_summary(agg.operator_totals(facts, registry)).filter(F.col("state") != SEM_UF)
    return top_k(summary, [F.desc("total"), F.asc("state")], k, position=None)


def above_average_of(observations: DataFrame, registry: DataFrame, k: int = 20, min_above: int = 2) -> DataFrame:
    marked = agg.compare_to_mean(observations)
    counted = agg.count_above(marked, "operator_id", min_above)
    labeled = join_dimension(counted, _labels(registry), ["operator_id"], "left")
    out = labeled.select("operator_id", _label().alias("label"), "rows_above", "rows_total")
    return top_k(out, [F.desc("rows_above"), F.asc("label"), F.asc("operator_id")], k, position=None)


def above_average(facts: DataFrame, registry: DataFrame, k: int = 20, limit=DEFAULT_MAGNITUDE_LIMIT) -> DataFrame:
    """Top ``k`` operators with at least two guarded rows above the mean guarded row."""
    return above_average_of(within_magnitude(facts, limit), registry, k)


def above_average_quarter(facts: DataFrame, registry: DataFrame, k: int = 20, limit=DEFAULT_MAGNITUDE_LIMIT) -> DataFrame:
    """As ``above_average`` on guarded quarterly sums per operator."""
    return above_average_of(within_magnitude(agg.operator_period_sums(facts), limit), registry, k)


def unmatched_operators(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Operators of the facts with no registry row: rows, unguarded total, valid code."""
    per_operator = facts.groupBy("operator_id").agg(
        F.count("*").alias("rows"), F.sum("amount").cast("decimal(38,2)").alias("total")
    )
    missing = join_dimension(per_operator, registry.select("operator_id"), ["operator_id"], "left_anti")
    return missing.select(
        "operator_id",
        "rows",
        "total",
        F.coalesce(F.col("operator_id").rlike(r"\A[0-9]{6}\z"), F.lit(False)).alias("valid_code"),
    )


def lookup_join(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry row id, legal name and state for every fact; nulls when unmatched."""
    dim = registry.select(
        "operator_id", F.col("row_id").alias("registry_row_id"), "legal_name", "state"
    )
    joined = join_dimension(
        facts.select("line_id", "operator_id"), dim, ["operator_id"], "left", spread=F.col("line_id")
    )
    return joined.select("line_id", "operator_id", "registry_row_id", "legal_name", "state")


def fallback_label(facts: DataFrame, registry: DataFrame) -> DataFrame:
    operators = facts.select("operator_id").distinct()
    dim = registry.select("operator_id", F.col("legal_name").alias("registry_name"), "state")
    joined = join_dimension(operators, dim, ["operator_id"], "left")
    return joined.select(
        "operator_id",
        _label().alias("label"),
        F.coalesce(F.col("state"), F.lit(SEM_UF)).alias("state_label"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def _facts(spark: SparkSession, root: str, numbered: bool = False) -> DataFrame:
    """Accepted facts of the expense load; with row ids only when asked for."""
    exports = read_table(spark, root, EXPENSE_EXPORTS)
    if numbered:
        return warehouse.load_expenses(exports).accepted
    typed = warehouse.typed_expenses(exports).filter(F.col("reason").isNull())
    return typed.select("line_id", "operator_id", "legal_name", "quarter", "year", "amount", "suspicious")


def _registry(spark: SparkSession, root: str, numbered: bool = False) -> DataFrame:
    """Loaded registry rows; row ids only when asked for."""
    return warehouse.load_registry(read_table(spark, root, OPERATOR_REGISTRY), numbered=numbered).accepted


def top_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return top_growth(_facts(spark, root), _registry(spark, root), order_col="line_id")


def top_growth_quarter_job(spark: SparkSession, root: str) -> DataFrame:
    return top_growth_quarter(_facts(spark, root), _registry(spark, root))


def state_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return state_distribution(_facts(spark, root), _registry(spark, root))


def above_average_job(spark: SparkSession, root: str) -> DataFrame:
    return above_average(_facts(spark, root), _registry(spark, root))


def above_average_quarter_job(spark: SparkSession, root: str) -> DataFrame:
    return above_average_quarter(_facts(spark, root), _registry(spark, root))


def within_magnitude_job(spark: SparkSession, root: str) -> DataFrame:
    return within_magnitude(_facts(spark, root)).select("line_id", "amount")


def global_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.global_mean(_facts(spark, root))


def compare_to_global_mean_job(spark: SparkSession, root: str) -> DataFrame:
    marked = agg.compare_to_mean(within_magnitude(_facts(spark, root)))
    return marked.select("line_id", "operator_id", "amount", "above")


def count_above_job(spark: SparkSession, root: str) -> DataFrame:
    marked = agg.compare_to_mean(within_magnitude(_facts(spark, root)))
    return agg.count_above(marked)


def operator_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.operator_totals(_facts(spark, root), _registry(spark, root))


def state_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.state_summary(agg.operator_totals(_facts(spark, root), _registry(spark, root)))


def store_state_sketches(facts: DataFrame, registry: DataFrame, folder: str) -> DataFrame:
    """Store the state sketches of the quarters in ``facts``, replacing only those quarters, and return all stored ones."""
    sketches = agg.state_sketches(facts, registry)
    replace_partitions(sketches, folder)
    return read_partitioned(facts.sparkSession, folder, sketches.schema)


def state_distribution_approx_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-state totals with approximate operator counts, from stored sketches per quarter."""
    folder = f"{out or run_folder(spark, 'state-sketches')}/sketches"
    return agg.state_summary_approx(store_state_sketches(_facts(spark, root), _registry(spark, root), folder))


def top_k_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    totals = agg.operator_totals(_facts(spark, root), _registry(spark, root))
    order = [F.desc("total"), F.asc("state"), F.asc("operator_id")]
    return top_k(totals, order, k).select("position", "state", "operator_id", "total")


def pair_endpoints_job(spark: SparkSession, root: str) -> DataFrame:
    return pair_endpoints(_facts(spark, root, numbered=True))


def first_last_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    return first_last_per_key(_facts(spark, root, numbered=True))


def pct_change_job(spark: SparkSession, root: str) -> DataFrame:
    ends = endpoints(_facts(spark, root), "operator_id", order=("year", "quarter", "line_id"), carry=("amount",))
    first, last = F.col("first.amount"), F.col("last.amount")
    return ends.select(
        "operator_id",
        first.alias("first_amount"),
        last.alias("last_amount"),
        pct_change(first, last).alias("pct"),
    )


def fallback_label_job(spark: SparkSession, root: str) -> DataFrame:
    return fallback_label(_facts(spark, root), _registry(spark, root))


def operator_period_totals(facts: DataFrame) -> DataFrame:
    """Per operator and quarter: total loaded amount and row count (the quarter grain of the reports)."""
    return facts.groupBy("operator_id", "year", "quarter").agg(
        F.sum("amount").cast("decimal(38,2)").alias("total"), F.count("*").alias("rows")
    )


def operator_period_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return operator_period_totals(_facts(spark, root))


def lookup_join_job(spark: SparkSession, root: str) -> DataFrame:
    return lookup_join(_facts(spark, root), _registry(spark, root, numbered=True))


def unmatched_operators_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_operators(_facts(spark, root), _registry(spark, root))


def sort_by_total_job(spark: SparkSession, root: str) -> DataFrame:
    summary = warehouse.load_summary(read_table(spark, root, SUMMARY_EXPORTS)).accepted
    order = [
        F.col("total").desc_nulls_last(),
        F.col("legal_name").asc_nulls_first(),
        F.col("state").asc_nulls_first(),
        F.col("line_id").asc(),
    ]
    return position_rows(summary, order).select("line_id", "position", "total")


def database_suite_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the typed tables, count them, run the three reports and store each.

    Returns one row per table and report: ``section`` (table or report),
    ``name`` and ``rows``.
    """
    out = out or run_folder(spark, "database_suite")
    stored = warehouse.load_warehouse(spark, root, f"{out}/tables")
    reports = {
        "top_growth": top_growth(stored.expenses, stored.registry),
        "state_distribution": state_distribution(stored.expenses, stored.registry),
        "above_average": above_average(stored.expenses, stored.registry),
    }
    parts = [stored.counts.select(F.lit("table").alias("section"), F.col("table_name").alias("name"), "rows")]
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out}/reports/{name}")
        written = spark.read.parquet(f"{out}/reports/{name}")
        parts.append(written.agg(F.count("*").alias("rows")).select(F.lit("report").alias("section"), F.lit(name).alias("name"), "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
