"""Refine stage: validate consolidated rows, enrich them from the registry, summarise.

Invalid and suspicious rows are enriched and summed like the others; the
validation flags are written out and dropped before the join.  The registry
join multiplies a fact row by the number of registry rows sharing its code
(``enrich``) or uses only the first registry row of each code
(``enrich_first_match``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.text import strip_white
from quarterbook.operators import aggregates as agg
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.ledger import EXPENSE_COLUMNS, LINE_KEY
from quarterbook.operators.quality import validate_rows
from quarterbook.operators.ranking import position_rows
from quarterbook.plans.ingest import consolidate
from quarterbook.sinks import delimited as delimited_sink
from quarterbook.sinks.archives import zip_single_file
from quarterbook.sources.text import read_lines
from quarterbook.tables import EXPENSE_EXPORTS, LEDGER_LINES, OPERATOR_REGISTRY, read_table, run_folder, stored_rows

ENRICHED_COLUMNS = [
    "archive",
    "member",
    "line_no",
    "registry_line_id",
    "operator_id",
    "registry_id",
    "tax_id",
    "legal_name",
    "category",
    "state",
    "year",
    "quarter",
    "amount",
    "suspicious",
]

TIDY_COLUMNS = [
    "operator_id",
    "registry_id",
    "tax_id",
    "legal_name",
    "category",
    "state",
    "year",
    "quarter",
    "amount",
    "suspicious",
]

SUMMARY_COLUMNS = ["legal_name", "state", "total", "quarter_mean", "quarter_stddev", "position"]


def registry_lookup(registry: DataFrame, first_match: bool = False) -> DataFrame:
    """Registry rows keyed by their trimmed code; null and empty codes never match."""
    code = strip_white(F.col("registro_operadora"))
    lookup = registry.select(
        code.alias("operator_id"),
        F.col("line_id").alias("registry_line_id"),
        code.alias("registry_id"),
        strip_white(F.col("cnpj")).alias("tax_id"),
        strip_white(F.col("razao_social")).alias("registry_name"),
        strip_white(F.col("modalidade")).alias("category"),
        strip_white(F.col("uf")).alias("state"),
    ).filter(F.col("operator_id") != "")
    if not first_match:
        return lookup
    payload = F.struct(*[F.col(c) for c in lookup.columns if c != "operator_id"])
    firsts = lookup.groupBy("operator_id").agg(F.min_by(payload, F.col("registry_line_id")).alias("r"))
    return firsts.select("operator_id", "r.*")


def enrich(rows: DataFrame, registry: DataFrame, first_match: bool = False) -> DataFrame:
    """Left-join consolidated rows to the raw registry on the operator code.

    The registry is broadcast when its row count allows; otherwise the join is
    salted by line number so the hot operator does not end in one task.
    """
    lookup = registry_lookup(registry, first_match)
    facts = rows.select(*EXPENSE_COLUMNS)
    joined = join_dimension(facts, lookup, ["operator_id"], "left", spread=F.col("line_no"))
    return joined.select(
        *LINE_KEY,
        "registry_line_id",
        "operator_id",
        "registry_id",
        "tax_id",
        F.coalesce(F.col("registry_name"), F.col("legal_name")).alias("legal_name"),
        "category",
        "state",
        "year",
        "quarter",
        "amount",
        "suspicious",
    )


def tidy_columns(joined: DataFrame) -> DataFrame:
    """Final names and order of enriched rows; flags, registry extras and helpers are dropped.

    ``joined`` holds validated rows (flags included) left-joined to the raw
    registry columns under their own names.
    """
    return joined.select(
        "operator_id",
        strip_white(F.col("registro_operadora")).alias("registry_id"),
        strip_white(F.col("cnpj")).alias("tax_id"),
        F.coalesce(strip_white(F.col("razao_social")), F.col("legal_name")).alias("legal_name"),
        strip_white(F.col("modalidade")).alias("category"),
        strip_white(F.col("uf")).alias("state"),
        "year",
        "quarter",
        "amount",
        "suspicious",
    )


def coalesce_columns(exports: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry legal name where present, else the export's own, per matched pair."""
    facts = exports.select(
        "line_id",
        strip_white(F.col("cnpj")).alias("operator_id"),
        F.col("razao_social").alias("fact_name"),
    )
    lookup = registry.select(
        strip_white(F.col("registro_operadora")).alias("operator_id"),
        F.col("line_id").alias("registry_line_id"),
        F.col("razao_social").alias("registry_name"),
    ).filter(F.col("operator_id") != "")
    joined = join_dimension(facts, lookup, ["operator_id"], "left", spread=F.col("line_id"))
    return joined.select(
        "line_id",
        "registry_line_id",
        F.coalesce(strip_white(F.col("registry_name")), strip_white(F.col("fact_name"))).alias("legal_name"),
    )


def summarize(enriched: DataFrame) -> DataFrame:
    """Per legal name and state: total, mean and sample deviation of period sums, ranked."""
    stats = agg.period_stats(agg.period_totals(enriched))
    order = [
        F.col("total").desc_nulls_last(),
        F.col("legal_name").asc_nulls_first(),
        F.col("state").asc_nulls_first(),
    ]
    ranked = position_rows(stats, order)
    return ranked.select(
        "legal_name", "state", "total", "quarter_mean", "quarter_stddev", F.col("position").cast("int")
    )


def _enriched(spark: SparkSession, root: str, first_match: bool = False) -> DataFrame:
    rows = consolidate(read_table(spark, root, LEDGER_LINES)).rows
    return enrich(rows, read_table(spark, root, OPERATOR_REGISTRY), first_match)


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def enrich_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enriched rows, stored once; the CSV is written from the stored rows."""
    out = out or run_folder(spark, "enrich")
    enriched = stored_rows(_enriched(spark, root), f"{out}/rows")
    delimited_sink.write_semicolon_csv(enriched, f"{out}/enriched")
    return enriched


def enrich_first_match_job(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root, first_match=True)


def tidy_columns_job(spark: SparkSession, root: str) -> DataFrame:
    validated = validate_rows(consolidate(read_table(spark, root, LEDGER_LINES)).rows)
    registry = read_table(spark, root, OPERATOR_REGISTRY)
    keyed = registry.withColumn("operator_id", strip_white(F.col("registro_operadora"))).filter(
        F.col("operator_id") != ""
    )
    joined = join_dimension(validated, keyed.drop("line_id"), ["operator_id"], "left", spread=F.col("line_no"))
    return tidy_columns(joined)


def coalesce_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return coalesce_columns(read_table(spark, root, EXPENSE_EXPORTS), read_table(spark, root, OPERATOR_REGISTRY))


def period_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.period_totals(_enriched(spark, root))


def period_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.period_stats(agg.period_totals(_enriched(spark, root)))


def summarize_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Summary rows; replaces the stored summary table, writes its CSV and zips it."""
    return store_summary(spark, _enriched(spark, root), out or run_folder(spark, "summarize"))


def refine_expenses_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refine stage end to end; every intermediate is written and a failing step fails the run."""
    out = out or run_folder(spark, "refine")
    rows = consolidate(read_table(spark, root, LEDGER_LINES)).rows
    validated = stored_rows(validate_rows(rows), f"{out}/validated_table")
    delimited_sink.write_semicolon_csv(validated, f"{out}/validated")
    registry = read_table(spark, root, OPERATOR_REGISTRY)
    enriched = stored_rows(enrich(validated.select(*EXPENSE_COLUMNS), registry), f"{out}/enriched_table")
    delimited_sink.write_semicolon_csv(enriched, f"{out}/enriched")
    return store_summary(spark, enriched, out)


def store_summary(spark: SparkSession, enriched: DataFrame, out: str) -> DataFrame:
    """Summarise enriched rows into ``out/summary``, deliver them as a zipped CSV and return the stored table."""
    summary = summarize(enriched)
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    stored = spark.read.parquet(f"{out}/summary")
    csv_file = delimited_sink.write_single_csv(
        spark, stored, f"{out}/despesas_agregadas.csv", order_by=["position"], hidden=["position"]
    )
    zip_single_file(spark, csv_file, f"{out}/despesas_agregadas.zip", "despesas_agregadas.csv")
    return stored


def write_delimited_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the summary as one ``;`` file with two-decimal money and read its lines back."""
    out = out or run_folder(spark, "write_delimited")
    summary = summarize(_enriched(spark, root))
    path = delimited_sink.write_single_csv(spark, summary, f"{out}/summary.csv", order_by=["position"], hidden=["position"])
    return read_lines(spark, path).select("line_no", "line")
