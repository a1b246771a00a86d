"""Load stage: text exports to typed tables, with rejects instead of aborts.

Each load returns the accepted rows and the rejected rows with the first rule
they break, so accepted plus rejected always equals the input.  Amount text
follows the fact load's Brazilian rule (every dot removed, comma to point),
which turns a dot-decimal ``1234.56`` into ``123456.00``; that is the load's
definition and it is kept, while the guard in the reports screens absurd
values.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.dates import parse_date
from quarterbook.functions.numbers import MONEY, br_number_ok, coerce_smallint, parse_decimal_br, parse_decimal_comma, parse_money_strict
from quarterbook.functions.text import blank_to_null, parse_bool, strip_space
from quarterbook.operators.keys import assign_row_ids
from quarterbook.sinks.tables import FACT_SCHEMA, read_partitioned
from quarterbook.tables import EXPENSE_EXPORTS, OPERATOR_REGISTRY, SUMMARY_EXPORTS, read_table, run_folder


class Load(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


FACT_COLUMNS = ["line_id", "row_id", "operator_id", "legal_name", "quarter", "year", "amount", "suspicious"]
SUMMARY_COLUMNS = ["line_id", "row_id", "legal_name", "state", "total", "quarter_mean", "quarter_stddev"]
REGISTRY_COLUMNS = [
    "line_id",
    "row_id",
    "operator_id",
    "tax_id",
    "legal_name",
    "trade_name",
    "category",
    "state",
    "registered_on",
]

# The 20 text columns of the registry, in file order.
REGISTRY_TEXT_COLUMNS = [
    "registro_operadora",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cidade",
    "uf",
    "cep",
    "ddd",
    "telefone",
    "fax",
    "endereco_eletronico",
    "representante",
    "cargo_representante",
    "regiao_comercializacao",
    "data_registro_ans",
]

SUMMARY_MONEY_COLUMNS = ["total_despesas", "media_despesas_trimestre", "desvio_padrao_despesas"]


def expense_reject_reason(exports: DataFrame):
    operator = strip_space(F.col("cnpj"))
    quarter = coerce_smallint(F.col("trimestre"))
    year = coerce_smallint(F.col("ano"))
    return (
        F.when(operator.isNull() | (operator == ""), F.lit("missing_operator"))
        .when(quarter.isNull() | ~quarter.between(1, 4), F.lit("bad_quarter"))
        .when(year.isNull(), F.lit("bad_year"))
    )


AMOUNT_READERS = {"br": parse_decimal_br, "plain": lambda text: F.coalesce(parse_decimal_comma(text), F.lit(0).cast(MONEY))}


def read_amount(text: Column, number_format: str | Column) -> Column:
    """Money text in one of ``AMOUNT_READERS``' formats, which a column may tell for each row."""
    if isinstance(number_format, str):
        return AMOUNT_READERS[number_format](text)
    known = [F.when(number_format == name, read(text)) for name, read in AMOUNT_READERS.items()]
    return F.coalesce(*known, F.raise_error(F.concat(F.lit("unknown number format: "), number_format)).cast(MONEY))


def typed_expenses(exports: DataFrame, number_format: str | Column = "br", extra: tuple[str, ...] = ()) -> DataFrame:
    """Every export row typed, with ``reason`` (null when the row is accepted); no row ids yet.

    ``number_format`` tells how amounts are written: ``br`` drops every dot as a
    thousands mark, ``plain`` takes a dot or comma as the decimal mark, as in
    the files that this package writes.  It may be a column of ``exports``.
    Columns named in ``extra`` are kept as they are.
    """
    return exports.select(
        "line_id",
        strip_space(F.col("cnpj")).alias("operator_id"),
        strip_space(F.col("razao_social")).alias("legal_name"),
        coerce_smallint(F.col("trimestre")).alias("quarter"),
        coerce_smallint(F.col("ano")).alias("year"),
        read_amount(F.col("valor_despesas"), number_format).alias("amount"),
        parse_bool(F.col("suspeito")).alias("suspicious"),
        expense_reject_reason(exports).alias("reason"),
        "cnpj",
        "trimestre",
        "ano",
        *extra,
    )


def load_expenses(exports: DataFrame, start_row_id: int = 0, number_format: str = "br") -> Load:
    """Typed fact rows numbered in ``line_id`` order, and the rejects with their reason."""
    typed = typed_expenses(exports, number_format)
    accepted = assign_row_ids(typed.filter(F.col("reason").isNull()), "line_id", start_row_id)
    rejected = typed.filter(F.col("reason").isNotNull()).select("line_id", "reason", "cnpj", "trimestre", "ano")
    return Load(accepted.select(*FACT_COLUMNS), rejected)


def typed_summary(exports: DataFrame) -> DataFrame:
    """Every summary row typed, with ``bad`` naming the first figure that is no number; no row ids yet."""
    first_bad = None
    for c in SUMMARY_MONEY_COLUMNS:
        bad = ~br_number_ok(F.col(c))
        first_bad = F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) if first_bad is None else first_bad.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
    return exports.select(
        "line_id",
        strip_space(F.col("razao_social")).alias("legal_name"),
        F.upper(strip_space(F.col("uf"))).alias("state"),
        parse_money_strict(F.col("total_despesas")).alias("total"),
        parse_money_strict(F.col("media_despesas_trimestre")).alias("quarter_mean"),
        parse_money_strict(F.col("desvio_padrao_despesas")).alias("quarter_stddev"),
        first_bad.alias("bad"),
    )


def load_summary(exports: DataFrame, start_row_id: int = 0) -> Load:
    """Typed summary rows; a row whose money text is not a number is rejected."""
    typed = typed_summary(exports)
    accepted = assign_row_ids(typed.filter(F.col("bad").isNull()), "line_id", start_row_id)
    rejected = typed.filter(F.col("bad").isNotNull()).select("line_id", "bad.column_name", "bad.value")
    return Load(accepted.select(*SUMMARY_COLUMNS), rejected)


def clean_registry(registry: DataFrame) -> DataFrame:
    """The seven loaded registry columns cleaned; no row dropped."""
    return registry.select(
        "line_id",
        strip_space(F.col("registro_operadora")).alias("operator_id"),
        strip_space(F.col("cnpj")).alias("tax_id"),
        strip_space(F.col("razao_social")).alias("legal_name"),
        blank_to_null(strip_space(F.col("nome_fantasia"))).alias("trade_name"),
        blank_to_null(strip_space(F.col("modalidade"))).alias("category"),
        F.upper(strip_space(F.col("uf"))).alias("state"),
        parse_date(F.col("data_registro_ans")).alias("registered_on"),
    )


def load_registry(registry: DataFrame, start_row_id: int = 0, numbered: bool = True) -> Load:
    """One typed row per operator code: the lowest ``line_id`` of each trimmed code wins.

    With ``numbered=False`` the ``row_id`` column is left null, for readers
    that only look operators up by code.
    """
    cleaned = clean_registry(registry)
    has_code = F.coalesce(F.col("operator_id") != "", F.lit(False))
    coded = cleaned.filter(has_code)
    first = coded.groupBy("operator_id").agg(F.min("line_id").alias("kept_line_id"))
    ranked = coded.join(first, "operator_id")
    kept = ranked.filter(F.col("line_id") == F.col("kept_line_id")).drop("kept_line_id")
    if numbered:
        accepted = assign_row_ids(kept, "line_id", start_row_id).select(*REGISTRY_COLUMNS)
    else:
        accepted = kept.withColumn("row_id", F.lit(None).cast("bigint")).select(*REGISTRY_COLUMNS)
    duplicates = ranked.filter(F.col("line_id") != F.col("kept_line_id")).select(
        "line_id", F.lit("duplicate_code").alias("reason"), "operator_id", "kept_line_id"
    )
    missing = cleaned.filter(~has_code).select(
        "line_id",
        F.lit("missing_code").alias("reason"),
        "operator_id",
        F.lit(None).cast("bigint").alias("kept_line_id"),
    )
    return Load(accepted, missing.unionByName(duplicates))


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Codes found in two or more registry rows, with copies and distinct versions."""
    code = strip_space(F.col("registro_operadora"))
    coded = registry.withColumn("operator_id", code).filter(F.coalesce(F.col("operator_id") != "", F.lit(False)))
    version = F.struct(*[F.col(c) for c in REGISTRY_TEXT_COLUMNS])
    return (
        coded.groupBy("operator_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(version).alias("distinct_versions"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("rows") >= 2)
    )


def check_constraints(expenses: DataFrame, registry: DataFrame, summary: DataFrame) -> DataFrame:
    """Violations per declared constraint of the three typed tables (zeros included)."""
    integer = r"\A[+-]?[0-9]+\z"
    operator = strip_space(F.col("cnpj"))
    quarter = strip_space(F.col("trimestre"))
    year = strip_space(F.col("ano"))
    expense_counts = expenses.agg(
        F.count_if(operator.isNull() | (operator == "")).alias("expenses_operator_required"),
        F.count_if(
            ~F.coalesce(quarter.rlike(integer) & quarter.try_cast("int").between(1, 4), F.lit(False))
        ).alias("expenses_quarter_range"),
        F.count_if(~F.coalesce(year.rlike(integer), F.lit(False))).alias("expenses_year_required"),
    )
    code = strip_space(F.col("registro_operadora"))
    per_code = registry.groupBy(code.alias("code")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.length(strip_space(F.col("uf"))) > 2).alias("states"),
        F.count_if(F.length(strip_space(F.col("razao_social"))) > 255).alias("names"),
    )
    missing = F.col("code").isNull() | (F.col("code") == "")
    sums = {
        "registry_code_required": F.when(missing, F.col("rows")),
        "registry_code_unique": F.when(~missing & (F.col("rows") > 1), F.col("rows")),
        "registry_state_length": F.col("states"),
        "registry_name_length": F.col("names"),
    }
    registry_counts = per_code.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in sums.items()])
    summary_counts = summary.agg(
        F.count_if(F.length(strip_space(F.col("razao_social"))) > 255).alias("summary_name_length")
    )
    out = None
    for counts in (expense_counts, registry_counts, summary_counts):
        stacked = F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("constraint_name"), F.col(n).cast("bigint").alias("violations"))
                    for n in counts.columns
                ]
            )
        )
        part = counts.select(stacked.alias("c")).select("c.constraint_name", "c.violations")
        out = part if out is None else out.unionByName(part)
    return out


def table_counts(expenses: DataFrame, summary: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per loaded table with its row count."""
    parts = [
        df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in (("expenses", expenses), ("summary", summary), ("registry", registry))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Warehouse(NamedTuple):
    expenses: DataFrame
    summary: DataFrame
    registry: DataFrame
    counts: DataFrame


def load_warehouse(spark: SparkSession, root: str, folder: str) -> Warehouse:
    """Build the three typed tables under ``folder`` (replacing earlier contents) and count them.

    The fact table is partitioned by year and quarter; rejects are written
    per table.  The counts are taken from the stored tables.
    """
    facts = load_expenses(read_table(spark, root, EXPENSE_EXPORTS))
    summary = load_summary(read_table(spark, root, SUMMARY_EXPORTS))
    registry = load_registry(read_table(spark, root, OPERATOR_REGISTRY))
    facts.accepted.write.mode("overwrite").partitionBy("year", "quarter").parquet(f"{folder}/expenses")
    facts.rejected.write.mode("overwrite").parquet(f"{folder}/expenses_rejected")
    summary.accepted.write.mode("overwrite").parquet(f"{folder}/summary")
    summary.rejected.write.mode("overwrite").parquet(f"{folder}/summary_rejected")
    registry.accepted.write.mode("overwrite").parquet(f"{folder}/registry")
    registry.rejected.write.mode("overwrite").parquet(f"{folder}/registry_rejected")
    stored_facts = read_partitioned(spark, f"{folder}/expenses", FACT_SCHEMA)
    stored_summary = spark.read.parquet(f"{folder}/summary")
    stored_registry = spark.read.parquet(f"{folder}/registry")
    counts = table_counts(stored_facts, stored_summary, stored_registry)
    return Warehouse(stored_facts, stored_summary, stored_registry, counts)


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def load_expenses_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed fact table partitioned by period, plus rejects; returns the stored facts."""
    result = load_expenses(read_table(spark, root, EXPENSE_EXPORTS))
    out = out or run_folder(spark, "load_expenses")
    result.accepted.write.mode("overwrite").partitionBy("year", "quarter").parquet(f"{out}/expenses")
    result.rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return read_partitioned(spark, f"{out}/expenses", FACT_SCHEMA)


def load_summary_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    result = load_summary(read_table(spark, root, SUMMARY_EXPORTS))
    out = out or run_folder(spark, "load_summary")
    result.accepted.write.mode("overwrite").parquet(f"{out}/summary")
    result.rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/summary")


def load_registry_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    result = load_registry(read_table(spark, root, OPERATOR_REGISTRY))
    out = out or run_folder(spark, "load_registry")
    result.accepted.write.mode("overwrite").parquet(f"{out}/registry")
    result.rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/registry")


def load_warehouse_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return load_warehouse(spark, root, out or run_folder(spark, "warehouse")).counts


def expense_load_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return load_expenses(read_table(spark, root, EXPENSE_EXPORTS)).rejected


def summary_load_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return load_summary(read_table(spark, root, SUMMARY_EXPORTS)).rejected


def registry_load_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return load_registry(read_table(spark, root, OPERATOR_REGISTRY)).rejected


def registry_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return registry_duplicates(read_table(spark, root, OPERATOR_REGISTRY))


def clean_text_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_registry(read_table(spark, root, OPERATOR_REGISTRY)).drop("registered_on")


def check_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    return check_constraints(
        read_table(spark, root, EXPENSE_EXPORTS),
        read_table(spark, root, OPERATOR_REGISTRY),
        read_table(spark, root, SUMMARY_EXPORTS),
    )


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return table_counts(
        load_expenses(read_table(spark, root, EXPENSE_EXPORTS)).accepted,
        load_summary(read_table(spark, root, SUMMARY_EXPORTS)).accepted,
        load_registry(read_table(spark, root, OPERATOR_REGISTRY)).accepted,
    )


def require_key_job(spark: SparkSession, root: str) -> DataFrame:
    from quarterbook.operators.quality import require_key

    return require_key(read_table(spark, root, EXPENSE_EXPORTS), "cnpj").kept.select("line_id", "operator_id")


def parse_decimal_br_job(spark: SparkSession, root: str) -> DataFrame:
    exports = read_table(spark, root, EXPENSE_EXPORTS)
    return exports.select("line_id", parse_decimal_br(F.col("valor_despesas")).alias("value"))


def parse_decimal_comma_job(spark: SparkSession, root: str) -> DataFrame:
    from quarterbook.functions.numbers import parse_decimal_comma

    exports = read_table(spark, root, EXPENSE_EXPORTS)
    return exports.select("line_id", parse_decimal_comma(F.col("valor_despesas")).alias("value"))


def coerce_number_job(spark: SparkSession, root: str) -> DataFrame:
    exports = read_table(spark, root, EXPENSE_EXPORTS)
    return exports.select(
        "line_id",
        coerce_smallint(F.col("trimestre")).alias("quarter"),
        coerce_smallint(F.col("ano")).alias("year"),
    )


def parse_bool_job(spark: SparkSession, root: str) -> DataFrame:
    exports = read_table(spark, root, EXPENSE_EXPORTS)
    return exports.select("line_id", parse_bool(F.col("suspeito")).alias("suspicious"))


def parse_date_job(spark: SparkSession, root: str) -> DataFrame:
    registry = read_table(spark, root, OPERATOR_REGISTRY)
    return registry.select("line_id", parse_date(F.col("data_registro_ans")).alias("registered_on"))


def assign_row_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys for two batches of accepted facts: years up to 2023 first, then the rest."""
    typed = typed_expenses(read_table(spark, root, EXPENSE_EXPORTS)).filter(F.col("reason").isNull())
    first = assign_row_ids(typed.filter(F.col("year") <= 2023), "line_id", 0)
    first_max = first.agg(F.coalesce(F.max("row_id"), F.lit(0))).first()[0]
    second = assign_row_ids(typed.filter(F.col("year") > 2023), "line_id", int(first_max))
    return first.select("line_id", "row_id").unionByName(second.select("line_id", "row_id"))


__all__ = ["MONEY", "Load", "load_expenses", "load_registry", "load_summary"]
