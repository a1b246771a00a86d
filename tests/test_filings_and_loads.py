"""Filing reports, reconciliation and strict loads on small made-up rows."""

from decimal import Decimal as D

import pytest

from quarterbook.plans import filings, reconcile, strict, warehouse

HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_INICIAL;VL_SALDO_FINAL"


def ledger(spark, *members):
    rows = [("a.zip", name, i + 1, line) for name, lines in members for i, line in enumerate([HEADER, *lines])]
    return spark.createDataFrame(rows, "archive string, member string, line_no int, line string")


def test_leaf_totals_count_each_value_once(spark):
    lines = ledger(
        spark,
        ("1T2024.csv", ["d;7;46;0;10,00", "d;7;461;0;10,00", "d;7; 4611 ;0;6,00", "d;7;4612;0;4,00", "d;7;4612;0;4,00", "d;7;47;0;", "d;7;31;1;0"]),
        ("1T2024_b.csv", ["d;7;471;0;2,00", "d;8;46;0;5,00", "d;;46;0;5,00", "d;8;;0;5,00"]),
    )
    found = {(r.operator_id, r.account_class): r[4:] for r in filings.leaf_account_totals(filings.account_amounts(lines)).collect()}
    assert found == {
        ("7", "4"): (D("16.00"), D("36.00"), 4),
        ("7", "3"): (D("-1.00"), D("-1.00"), 1),
        ("8", "4"): (D("5.00"), D("5.00"), 1),
    }


def test_missing_filings(spark):
    filed = spark.createDataFrame(
        [("1", 2024, 1), ("1", 2024, 2), ("2", 2024, 1), ("01", 2024, 2), (None, 2023, 4)], "operator_id string, year smallint, quarter smallint"
    )
    registry = spark.createDataFrame([("1", "one"), ("2", None), ("3", "three")], "operator_id string, legal_name string")
    found = sorted(tuple(r) for r in filings.missing_filings(filed, registry).select("operator_id", "year", "quarter").collect())
    assert found == [("1", 2023, 4), ("2", 2023, 4), ("2", 2024, 2), ("3", 2023, 4), ("3", 2024, 1), ("3", 2024, 2)]
    assert filings.missing_filings(filed.limit(0), registry).count() == 0


def test_reconciliation_statuses(spark):
    money = "decimal(20,2)"
    summary = spark.createDataFrame(
        [("a", "SP", D(3)), ("a", "SP", D(2)), ("b", "RJ", None), ("gone", "RJ", D(1)), (None, None, D(9))], f"legal_name string, state string, total {money}"
    )
    facts = spark.createDataFrame([("1", D(5)), ("2", D(1)), ("4", D(7)), ("9", D(4)), ("8", D(4))], f"operator_id string, amount {money}")
    registry = spark.createDataFrame([("1", "a", "SP"), ("2", "b", "RJ"), ("4", "c", None)], "operator_id string, legal_name string, state string")
    found = {r.legal_name: (r.summary_total, r.fact_total, r.difference, r.status) for r in reconcile.summary_reconciliation(summary, facts, registry).collect()}
    assert found == {
        "a": (5, 5, 0, "equal"),
        "b": (None, 1, None, "different"),
        "c": (None, 7, None, "missing_in_summary"),
        "gone": (1, None, None, "missing_in_facts"),
        None: (9, 8, 1, "different"),
    }


def test_strict_load_refuses_a_table_with_an_offending_row(spark, tmp_path):
    columns = "line_id long, cnpj string, razao_social string, trimestre string, ano string, valor_despesas string, suspeito string"
    good = [(1, "7", None, "1", "2024", "1,00", "1"), (2, " ", None, "9", "2024", "1,00", "1")]
    sound = warehouse.load_expenses(spark.createDataFrame(good, columns))
    folder = str(tmp_path / "expenses")
    assert strict.store_strictly(sound, "expenses", folder).count() == 1
    bad = warehouse.load_expenses(spark.createDataFrame([*good, (5, "7", None, "9", "2024", "1", "1"), (4, "8", None, "1", "x", "1", "1")], columns))
    with pytest.raises(strict.LoadRefused, match="2 offending rows, the first at line_id 4"):
        strict.store_strictly(bad, "expenses", folder)
    assert spark.read.parquet(folder).count() == 1
    assert strict.strict_load({"expenses": bad}, str(tmp_path)) == [("expenses", False, 0, 2, 4)]


def test_filters_do_not_repeat_the_split_of_a_line(spark, capsys):
    lines = ledger(spark, ("1T2024.csv", ["d;7;46;0;10,00"]))
    filings.leaf_account_totals(filings.account_amounts(lines)).explain()
    assert capsys.readouterr().out.count(" split(text") == 1
