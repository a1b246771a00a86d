"""Aggregations of expense facts: per period, per operator, per state and global.

All of them aggregate partially on the map side before the shuffle, so a hot
operator costs one partial row per task, not a skewed task.  Registry
attributes are joined after aggregating per operator, which is valid because
the loaded registry holds one row per operator code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.numbers import MONEY, round_ratio
from quarterbook.functions.text import SEM_UF
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.quality import DEFAULT_MAGNITUDE_LIMIT, magnitude_guard


def period_totals(rows: DataFrame, keys: tuple[str, ...] = ("legal_name", "state"), periods: tuple[str, ...] = ("year", "quarter")) -> DataFrame:
    """Sum of amount per key and period; null keys form their own group; all-null sums give 0."""
    total = F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY)
    return rows.groupBy(*keys, *periods).agg(total.alias("total"))


def period_stats(totals: DataFrame, keys: tuple[str, ...] = ("legal_name", "state")) -> DataFrame:
    """Per key: period count, total, mean (rounded) and sample deviation of the period totals."""
    agg = totals.groupBy(*keys).agg(
        F.count("*").alias("periods"),
        F.sum("total").alias("__sum"),
        F.stddev_samp(F.col("total").cast("double")).alias("quarter_stddev"),
    )
    return agg.select(
        *keys,
        "periods",
        F.col("__sum").cast(MONEY).alias("total"),
        round_ratio(F.col("__sum"), F.col("periods")).cast(MONEY).alias("quarter_mean"),
        "quarter_stddev",
    )


def guarded(facts: DataFrame, limit=DEFAULT_MAGNITUDE_LIMIT) -> DataFrame:
    return facts.filter(magnitude_guard(F.col("amount"), limit))


def registry_states(registry: DataFrame) -> DataFrame:
    return registry.select("operator_id", F.col("state").alias("registry_state"))


def operator_totals(facts: DataFrame, registry: DataFrame, limit=DEFAULT_MAGNITUDE_LIMIT) -> DataFrame:
    """Per (state, operator): guarded total and row count; unknown states become ``SEM_UF``."""
    per_operator = guarded(facts, limit).groupBy("operator_id").agg(
        F.sum("amount").alias("total"), F.count("*").alias("rows")
    )
    joined = join_dimension(per_operator, registry_states(registry), ["operator_id"], "left")
    return joined.select(
        F.coalesce(F.col("registry_state"), F.lit(SEM_UF)).alias("state"),
        "operator_id",
        F.col("total").cast(MONEY).alias("total"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def state_summary(op_totals: DataFrame) -> DataFrame:
    """Per state: total, distinct operators and mean total per operator (rounded)."""
    # Operator totals hold one row per (state, operator), so counting rows
    # counts distinct operators without a second aggregation level.
    agg = op_totals.groupBy("state").agg(F.sum("total").alias("__sum"), F.count("*").alias("operator_count"))
    return agg.select(
        "state",
        F.col("__sum").cast(MONEY).alias("total"),
        "operator_count",
        round_ratio(F.col("__sum"), F.col("operator_count")).cast(MONEY).alias("mean_per_operator"),
    )


def state_sketches(facts: DataFrame, registry: DataFrame, limit=DEFAULT_MAGNITUDE_LIMIT, lg_k: int = 12) -> DataFrame:
    """Per state, year and quarter: guarded total and a sketch of the distinct operators.

    The registry joins the fact rows themselves, so that no step groups by
    operator.  Sketches merge: those of new quarters join the stored ones
    without a look at earlier facts.  ``lg_k`` 12 keeps the relative standard
    error of a count near 1.6 percent in at most 4 kB a row.
    """
    named = join_dimension(
        guarded(facts, limit).select("operator_id", "year", "quarter", "amount"), registry.select("operator_id", "state"),
        ["operator_id"], "left", spread=F.col("amount"),
    )
    return named.groupBy(F.coalesce("state", F.lit(SEM_UF)).alias("state"), "year", "quarter").agg(
        F.sum("amount").cast("decimal(38,2)").alias("total"), F.hll_sketch_agg("operator_id", lg_k).alias("operators")
    )


def state_summary_approx(sketches: DataFrame) -> DataFrame:
    """As ``state_summary``, from merged ``state_sketches``: exact totals, estimated operator counts."""
    merged = sketches.groupBy("state").agg(
        F.sum("total").alias("__sum"), F.hll_sketch_estimate(F.hll_union_agg("operators")).cast("double").alias("__n")
    )
    return merged.select(
        "state",
        F.col("__sum").cast(MONEY).alias("total"),
        F.col("__n").alias("approx_operators"),
        (F.col("__sum").cast("double") / F.col("__n")).alias("approx_mean_per_operator"),
    )


def global_mean(facts: DataFrame, limit=DEFAULT_MAGNITUDE_LIMIT) -> DataFrame:
    """One row: guarded row count, exact total and mean as a double."""
    agg = guarded(facts, limit).agg(F.count("*").alias("rows"), F.sum("amount").alias("__sum"))
    return agg.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(F.col("__sum"), F.lit(0)).cast("decimal(38,2)").alias("total"),
        F.when(F.col("rows") > 0, F.col("__sum").cast("double") / F.col("rows")).alias("mean"),
    )


def compare_to_mean(values: DataFrame, value_col: str = "amount") -> DataFrame:
    """Add ``above``: value strictly above the mean of all values, compared exactly.

    The global (sum, count) is a scalar subquery, computed once and inlined
    as a value: no join and no single-partition window over the rows.
    ``value * count > sum`` avoids rounding the mean.
    """
    stats = values.agg(F.struct(F.sum(value_col).alias("s"), F.count("*").alias("n")).alias("stats"))
    totals = stats.scalar()
    above = F.col(value_col) * totals.getField("n").cast("decimal(20,0)") > totals.getField("s")
    return values.withColumn("above", above)


def count_above(marked: DataFrame, key: str = "operator_id", min_above: int = 2) -> DataFrame:
    """Per key: rows above the mean and all rows, keeping keys with at least ``min_above`` above."""
    return (
        marked.groupBy(key)
        .agg(F.count_if("above").alias("rows_above"), F.count("*").alias("rows_total"))
        .filter(F.col("rows_above") >= min_above)
    )


def operator_period_sums(facts: DataFrame) -> DataFrame:
    """Per (operator, year, quarter): summed amount; the quarter grain of the reports."""
    return facts.groupBy("operator_id", "year", "quarter").agg(F.sum("amount").cast(MONEY).alias("amount"))
