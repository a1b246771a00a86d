"""Published expense summaries compared with the totals of the loaded facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.operators.joins import join_dimension
from quarterbook.plans.warehouse import load_registry, typed_expenses, typed_summary
from quarterbook.tables import EXPENSE_EXPORTS, OPERATOR_REGISTRY, PUBLISHED_SUMMARIES, read_table, run_folder


def summary_reconciliation(summary: DataFrame, facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Summary total, fact total, their difference and a status per legal name and state.

    Facts are summed per operator before they meet the registry; operators it
    lacks form the pair of two nulls.  Both sides are then stacked and grouped,
    so that nulls match each other and pairs of one side only stay.
    """
    per_operator = facts.groupBy("operator_id").agg(F.sum("amount").alias("total"))
    named = join_dimension(per_operator, registry.select("operator_id", "legal_name", "state"), ["operator_id"], "left")
    sides = summary.select("legal_name", "state", "total", F.lit(True).alias("published")).unionByName(
        named.select("legal_name", "state", "total", F.lit(False).alias("published"))
    )
    published = F.col("published")
    pairs = sides.groupBy("legal_name", "state").agg(
        F.sum(F.when(published, F.col("total"))).cast("decimal(38,2)").alias("summary_total"),
        F.sum(F.when(~published, F.col("total"))).cast("decimal(38,2)").alias("fact_total"),
        F.bool_or(published).alias("in_summary"),
        F.bool_or(~published).alias("in_facts"),
    )
    difference = (F.col("summary_total") - F.col("fact_total")).cast("decimal(38,2)")
    status = (
        F.when(~F.col("in_summary"), "missing_in_summary")
        .when(~F.col("in_facts"), "missing_in_facts")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return pairs.select("legal_name", "state", "summary_total", "fact_total", difference.alias("difference"), status.alias("status"))


def summary_reconciliation_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reconcile ``published_summaries`` with the expense exports; rejected summary rows are written with their reason."""
    summary = typed_summary(read_table(spark, root, PUBLISHED_SUMMARIES))
    out = out or run_folder(spark, "summary_reconciliation")
    rejected = summary.filter("bad is not null").select("line_id", "bad.column_name", "bad.value")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    facts = typed_expenses(read_table(spark, root, EXPENSE_EXPORTS)).filter("reason is null")
    registry = load_registry(read_table(spark, root, OPERATOR_REGISTRY), numbered=False).accepted
    return summary_reconciliation(summary.filter("bad is null"), facts, registry)
