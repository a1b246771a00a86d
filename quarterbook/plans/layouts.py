"""Queries about the layout of ledger files and of the registry.

Header parsing, header normalisation, period names, registry column roles
and the keyword test that tells expense statements from other files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.periods import base_name, parse_period
from quarterbook.operators import ledger
from quarterbook.tables import LEDGER_LINES, OPERATOR_REGISTRY, read_table

# Keywords that together mark an expense statement (compared lower-cased).
EXPENSE_KEYWORDS = ("despesa", "evento", "sinistro")


def period_names(lines: DataFrame) -> DataFrame:
    """year and quarter of every distinct base name among members and archives (no default year)."""
    names = (
        lines.select(base_name(F.col("member")).alias("name"))
        .unionByName(lines.select(base_name(F.col("archive")).alias("name")))
        .distinct()
    )
    period = parse_period(F.col("name"))
    return names.select("name", period["year"].alias("year"), period["quarter"].alias("quarter"))


def normalize_columns(lines: DataFrame) -> DataFrame:
    """One row per header field of readable members, with its canonical name and duplicate flag."""
    return ledger.header_fields(ledger.member_catalog_from_headers(lines))


def select_by_role(registry: DataFrame) -> DataFrame:
    """Project the registry onto the operator code, tax id, name, category and state roles.

    Roles are found from the upper-cased column names in column order: the code
    is the first name holding ``REGISTRO`` (an error when none does); for the
    other roles the last matching name wins.  Values are not touched.
    """
    names = [c for c in registry.columns]
    upper = {c: c.upper() for c in names}
    code = next((c for c in names if "REGISTRO" in upper[c]), None)
    if code is None:
        raise ValueError("no registry column name contains REGISTRO")
    roles: dict[str, str | None] = {"tax_id": None, "legal_name": None, "category": None, "state": None}
    for c in names:
        u = upper[c]
        if "CNPJ" in u and c != code:
            roles["tax_id"] = c
        if "RAZAO" in u or "SOCIAL" in u:
            roles["legal_name"] = c
        if "MODALIDADE" in u:
            roles["category"] = c
        if u == "UF":
            roles["state"] = c
    cols = [F.col("line_id"), F.col(code).alias("operator_id")]
    for role, c in roles.items():
        cols.append((F.col(c) if c else F.lit(None).cast("string")).alias(role))
    return registry.select(*cols)


def filter_files_by_keywords(lines: DataFrame, keywords: tuple[str, ...] = EXPENSE_KEYWORDS) -> DataFrame:
    """Per CSV member: kept when one column holds every keyword somewhere in its data values.

    Field values are tested per (member, column) with partial aggregation, so
    no member's rows are gathered in one place.
    """
    catalog = ledger.member_catalog_from_headers(lines)
    fields = ledger.long_fields(lines, catalog)
    low = F.lower(F.col("value"))
    per_column = fields.groupBy(*ledger.MEMBER_KEY, "field_no").agg(
        *[F.bool_or(low.contains(k)).alias(f"__{i}") for i, k in enumerate(keywords)]
    )
    all_found = None
    for i in range(len(keywords)):
        all_found = F.col(f"__{i}") if all_found is None else all_found & F.col(f"__{i}")
    per_member = per_column.groupBy(*ledger.MEMBER_KEY).agg(F.bool_or(all_found).alias("kept"))
    members = lines.filter(F.lower(F.col("member")).endswith(".csv")).select(*ledger.MEMBER_KEY).distinct()
    return members.join(per_member, ledger.MEMBER_KEY, "left").select(
        *ledger.MEMBER_KEY, F.coalesce(F.col("kept"), F.lit(False)).alias("kept")
    )


def parse_period_job(spark: SparkSession, root: str) -> DataFrame:
    return period_names(read_table(spark, root, LEDGER_LINES))


def normalize_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_columns(read_table(spark, root, LEDGER_LINES))


def select_by_role_job(spark: SparkSession, root: str) -> DataFrame:
    return select_by_role(read_table(spark, root, OPERATOR_REGISTRY))


def filter_files_by_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_files_by_keywords(read_table(spark, root, LEDGER_LINES))
