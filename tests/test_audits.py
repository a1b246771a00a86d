"""Ledger audits on small made-up files."""

from decimal import Decimal as D

from quarterbook.plans import audits, filings
from tests.test_filings_and_loads import ledger


def balances(spark, *members):
    return filings.account_balances(ledger(spark, *members))


def test_balances_carried_over(spark):
    rows = balances(
        spark,
        ("4T2023.csv", ["d;7;41;0;5,00", "d;7;41;0;1,00", "d;7;42;0;3,00", "d;7;43;0;2,00", "d;7;44;0;", "d;8;41;0;1,00"]),
        ("1T2024.csv", ["d;7;41;6,00;9,00", "d;7;42;0;1,00", "d;7;44;1,00;1,00", "d;7;45;2,00;2,00", "d;;41;0;1,00", "d;7;;0;1,00"]),
        ("3T2024.csv", ["d;7;41;9,00;9,00", "d;8;41;9,00;9,00"]),  # the quarter before is missing
    )
    found = {r.account_code: tuple(r) for r in audits.balance_continuity(rows).collect()}
    assert found == {
        "41": ("7", "41", 2024, 1, D(6), D(6), D(0), "carried"),
        "42": ("7", "42", 2024, 1, D(3), D(0), D(-3), "restarted"),
        "43": ("7", "43", 2024, 1, D(2), D(0), D(-2), "restarted"),
        "44": ("7", "44", 2024, 1, None, D(1), None, "unknown"),
        "45": ("7", "45", 2024, 1, D(0), D(2), D(2), "broken"),
    }
    assert audits.balance_continuity(rows.limit(0)).count() == 0


def test_files_that_repeat_each_other(spark):
    same, other = "d;7;41;1,00;3,00", "d;7;42;0;5,00"
    rows = balances(
        spark,
        ("1T2024.csv", [same, same, same, other, "d;7;43;;1,00"]),
        ("1T2024_b.csv", ["x;7; 41 ;1;3", same, "d;7;43;;1,00"]),
        ("1T2024_c.csv", [other, same]),
        ("2T2024.csv", [same, other]),  # another quarter
    )
    found = {(r.first_member, r.second_member): tuple(r)[6:] for r in audits.overlapping_files(rows).collect()}
    assert found == {
        ("1T2024.csv", "1T2024_b.csv"): (5, 3, 2, D(4)),
        ("1T2024.csv", "1T2024_c.csv"): (5, 2, 2, D(7)),
        ("1T2024_b.csv", "1T2024_c.csv"): (3, 2, 1, D(2)),
    }


def test_expenses_against_revenue(spark):
    totals = spark.createDataFrame(
        [("1", 2023, 1, "4", D(100)), ("1", 2023, 4, "4", D(6)), ("1", 2023, 4, "3", D(8)), ("1", 2024, 1, "4", D(2)), ("1", 2024, 1, "1", D(9)),
         ("2", 2024, 1, "3", D(8)), ("3", 2024, 1, "4", D(1)), ("4", 2024, 1, "3", D(-1))],
        "operator_id string, year smallint, quarter smallint, account_class string, leaf_total decimal(38,2)",
    )
    registry = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", None)], "operator_id string, category string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audits.cost_ratios(audits.operator_costs(totals, registry)).collect()}
    assert found == {
        ("1", 2023, 1): ("A", 1, D(100), D(0), None, None),
        ("1", 2023, 4): ("A", 2, D(106), D(8), 13.25, 13.25),
        ("1", 2024, 1): ("A", 2, D(8), D(8), 1.0, 0.5),
        ("2", 2024, 1): ("A", 1, D(0), D(8), 0.0, 0.5),
        ("3", 2024, 1): (None, 1, D(1), D(0), None, None),
        ("4", 2024, 1): (None, 1, D(0), D(-1), None, None),
    }


def test_accounts_are_shared_out_by_the_size_of_the_ledger(spark, monkeypatch):
    monkeypatch.setattr(filings, "LINES_PER_TASK", 2)
    cores = spark.sparkContext.defaultParallelism
    assert filings.line_tasks(spark.range(2 * cores + 5)) == cores + 3
    assert filings.line_tasks(spark.range(0)) == cores
    rows = balances(spark, ("1T2024.csv", ["d;7;41;0;5,00", "d;7;41;0;1,00", "d;8;42;0;3,00"]), ("2T2024.csv", ["d;7;41;6,00;9,00", "d;8;42;1,00;3,00"]))
    for sums in (audits.balance_continuity, filings.leaf_account_totals):
        shared = sums(rows, 13)
        assert shared.rdd.getNumPartitions() == 13
        assert sorted(shared.collect()) == sorted(sums(rows).collect()) != []
