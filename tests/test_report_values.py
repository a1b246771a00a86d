"""Values of joins, labels, orders and counts on small rows with repeated codes, ties and nulls."""

from decimal import Decimal

from pyspark.sql import functions as F

from quarterbook.operators import aggregates, ranking
from quarterbook.operators.ledger import EXPENSE_COLUMNS
from quarterbook.plans import ingest, refine, reports, warehouse
from quarterbook.sinks.tables import EXPENSE_ROW_SCHEMA, FACT_SCHEMA

TEXTS = warehouse.REGISTRY_TEXT_COLUMNS


def registry(spark, *rows):
    """Raw registry rows from (line_id, code, name, category, state); other columns are null."""
    named = {"registro_operadora": 1, "razao_social": 2, "modalidade": 3, "uf": 4}
    full = [(r[0], *[r[named[c]] if c in named else None for c in TEXTS]) for r in rows]
    return spark.createDataFrame(full, ", ".join(["line_id long", *[f"{c} string" for c in TEXTS]]))


def raw_registry(spark):
    return registry(
        spark, (1, " 000123 ", " Alfa ", "Cooperativa", "sp"), (2, "000123", "Alfa Nova", None, "RJ"), (3, "7", None, " ", " mg"),
        (4, "", "Nameless", None, "SP"), (5, None, "Nobody", None, None), (6, "000123", "Alfa Nova", None, "RJ"),
    )


def facts(spark, *rows):
    """Facts from (line_id, operator, year, quarter, amount)."""
    full = [(i, i + 1, o, None, q, y, Decimal(a), False) for i, o, y, q, a in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def expense_rows(spark):
    rows = [
        ("a", "m", 2, "000123", None, 2024, 1, Decimal("5.00"), False), ("a", "m", 3, "7", None, 2024, 1, None, True),
        ("a", "m", 4, None, None, 2024, 1, Decimal("-1.00"), True), ("a", "m", 5, "9", None, 2024, 2, Decimal("0.00"), True),
    ]
    return spark.createDataFrame(rows, EXPENSE_ROW_SCHEMA)


def rows_of(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_enrichment_multiplies_by_registry_rows_or_takes_the_first(spark):
    rows, raw = expense_rows(spark), raw_registry(spark)
    every = refine.enrich(rows, raw).select("line_no", "registry_line_id", "legal_name", "category", "state")
    assert rows_of(every, "line_no", "registry_line_id") == [
        (2, 1, "Alfa", "Cooperativa", "sp"), (2, 2, "Alfa Nova", None, "RJ"), (2, 6, "Alfa Nova", None, "RJ"),
        (3, 3, None, "", "mg"), (4, None, None, None, None), (5, None, None, None, None),
    ]
    first = refine.enrich(rows, raw, first_match=True).select("line_no", "registry_line_id")
    assert rows_of(first, "line_no") == [(2, 1), (3, 3), (4, None), (5, None)]


def test_tidy_columns_drop_flags_and_trim(spark):
    keyed = raw_registry(spark).withColumn("operator_id", F.trim("registro_operadora")).drop("line_id").filter("operator_id = '7'")
    joined = refine.validate_rows(expense_rows(spark).select(*EXPENSE_COLUMNS)).join(keyed, "operator_id", "left").filter("line_no = 3")
    tidy = refine.tidy_columns(joined)
    assert tidy.columns == refine.TIDY_COLUMNS
    assert rows_of(tidy) == [("7", "7", None, None, "", "mg", 2024, 1, None, True)]


def test_shared_names_come_from_the_registry_first(spark):
    exports = spark.createDataFrame([(1, "000123", "Own"), (2, "7", " Own "), (3, None, "Own"), (4, "8", None)], "line_id long, cnpj string, razao_social string")
    found = refine.coalesce_columns(exports, raw_registry(spark))
    assert rows_of(found, "line_id", "registry_line_id") == [
        (1, 1, "Alfa"), (1, 2, "Alfa Nova"), (1, 6, "Alfa Nova"), (2, 3, "Own"), (3, None, "Own"), (4, None, None),
    ]


def test_lookups_labels_and_repeated_codes(spark):
    operators = warehouse.load_registry(raw_registry(spark)).accepted
    some = facts(spark, (1, "000123", 2024, 1, "1"), (2, "7", 2024, 1, "1"), (3, "7", 2024, 2, "1"), (4, "X", 2024, 2, "1"))
    assert rows_of(reports.lookup_join(some, operators), "line_id") == [
        (1, "000123", 1, "Alfa", "SP"), (2, "7", 2, None, "MG"), (3, "7", 2, None, "MG"), (4, "X", None, None, None),
    ]
    assert rows_of(reports.fallback_label(some, operators), "operator_id") == [("000123", "Alfa", "SP"), ("7", "7", "MG"), ("X", "X", "SEM_UF")]
    assert rows_of(warehouse.registry_duplicates(raw_registry(spark))) == [("000123", 3, 2, 1)]
    counts = warehouse.table_counts(some, some.limit(0), operators)
    assert dict(rows_of(counts)) == {"expenses": 4, "summary": 0, "registry": 2}


def test_orders_break_ties_by_key(spark):
    totals = spark.createDataFrame([("SP", "b", 5), ("SP", "a", 5), ("RJ", "c", 5), ("AC", "d", None), ("AC", "e", 9)], "state string, operator_id string, total int")
    order = [F.desc("total"), F.asc("state"), F.asc("operator_id")]
    top = ranking.top_k(totals, order, 3).select("position", "operator_id")
    assert rows_of(top, "position") == [(1, "e"), (2, "c"), (3, "a")]
    every = ranking.position_rows(totals, order).select("position", "operator_id")
    assert rows_of(every, "position") == [(1, "e"), (2, "c"), (3, "a"), (4, "b"), (5, "d")]


def test_quality_flags_are_counted_per_quarter(spark):
    counts = ingest.quality_flag_counts(expense_rows(spark)).select("quarter", "rows", "suspicious", "invalid_amount", "null_amount")
    assert rows_of(counts, "quarter") == [(1, 3, 2, 2, 1), (2, 1, 1, 1, 0)]


def test_operator_sketches_merge_over_quarters(spark, data_dir, scratch):
    operators = warehouse.load_registry(raw_registry(spark), numbered=False).accepted
    many = [(i, f"{i % 3000:06d}", 2024, 1 + i % 2, "2.50") for i in range(9000)]
    early, late = (facts(spark, *[m for m in many if m[3] == q]) for q in (1, 2))
    reports.store_state_sketches(early, operators, scratch)
    reports.store_state_sketches(early, operators, scratch)  # a repeated quarter counts once
    stored = reports.store_state_sketches(late, operators, scratch)
    found = {r.state: r for r in aggregates.state_summary_approx(stored).collect()}
    exact = {r.state: r for r in aggregates.state_summary(aggregates.operator_totals(early.union(late), operators)).collect()}
    assert found.keys() == exact.keys() == {"SP", "SEM_UF"}
    for state, row in found.items():
        assert row.total == exact[state].total
        assert abs(row.approx_operators / exact[state].operator_count - 1) <= 0.05
    plain = spark.createDataFrame([("000123", "SP")], "operator_id string, state string")
    plan = aggregates.state_sketches(early, plain)._jdf.queryExecution().executedPlan().toString()
    assert "keys=[operator_id" not in plan
    root = str(data_dir / "sf0.001")
    assert reports.state_distribution_approx_job(spark, root).select("state", "total").exceptAll(
        reports.state_summary_job(spark, root).select("state", "total")
    ).isEmpty()
