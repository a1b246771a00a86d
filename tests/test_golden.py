"""A small hand-worked case through the whole chain, from ledger text to the reports.

Operators, names and amounts are made up for the test.
"""

from decimal import Decimal

import pytest

from quarterbook.plans import reports, warehouse
from quarterbook.plans.ingest import consolidate
from quarterbook.plans.refine import enrich, summarize

HEADER = "REG_ANS;DATA;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"

# (file, operator, date, opening, closing)
LEDGER = [
    ("3T2023.csv", "111111", "2023-07-01", "0,00", "100,00"),
    ("3T2023.csv", "111111", "2023-07-01", "10,00", "60,00"),
    ("3T2023.csv", "222222", "2023-07-01", "0,00", "400,00"),
    ("4T2023.csv", "111111", "2023-10-01", "100,00", "360,00"),
    ("4T2023.csv", "222222", "2023-10-01", "400,00", "380,00"),
    ("4T2023.csv", "444444", "n/d", "0,00", "70,00"),
    ("1T2024.csv", "111111", "2023-12-31", "0,00", "300,00"),
    ("1T2024.csv", "222222", "2024-01-01", "0,00", "200,00"),
    ("1T2024.csv", "333333", "2024-01-01", "0,00", "250,00"),
    ("1T2024.csv", "333333", "2024-01-01", "0,00", "250,00"),
    ("1T2024.csv", "444444", "2024-01-01", "0,00", "2000000000,00"),
]

REGISTRY = [("111111", "ALFA", "SP"), ("222222", "BETA", "SP"), ("333333", "GAMA", "RJ")]
PERIODS = {"3T2023.csv": ("3", "2023"), "4T2023.csv": ("4", "2023"), "1T2024.csv": ("1", "2024")}


def ledger_lines(spark):
    rows, counters = [], {}
    for f in dict.fromkeys(x[0] for x in LEDGER):
        rows.append(("golden.zip", f, 1, HEADER))
        counters[f] = 1
    for f, op, d, opening, closing in LEDGER:
        counters[f] += 1
        rows.append(("golden.zip", f, counters[f], f"{op};{d};46;DESPESAS;{opening};{closing}"))
    return spark.createDataFrame(rows, "archive string, member string, line_no int, line string")


def registry_table(spark):
    cols = ", ".join(f"{c} string" for c in warehouse.REGISTRY_TEXT_COLUMNS)
    rows = []
    for i, (code, name, uf) in enumerate(REGISTRY):
        values = {c: None for c in warehouse.REGISTRY_TEXT_COLUMNS}
        values.update(registro_operadora=code, razao_social=name, uf=uf, cnpj=f"{i:014d}")
        rows.append((i, *values.values()))
    return spark.createDataFrame(rows, f"line_id bigint, {cols}")


def export_table(spark):
    rows = []
    for i, (f, op, _, opening, closing) in enumerate(LEDGER):
        amount = Decimal(closing.replace(",", ".")) - Decimal(opening.replace(",", "."))
        quarter, year = PERIODS[f]
        rows.append((i, "exp.csv", op, None, quarter, year, f"{amount:.2f}".replace(".", ","), "False"))
    schema = (
        "line_id bigint, file_name string, cnpj string, razao_social string, trimestre string, ano string, "
        "valor_despesas string, suspeito string"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def facts(spark):
    return warehouse.load_expenses(export_table(spark)).accepted


@pytest.fixture(scope="module")
def registry(spark):
    return warehouse.load_registry(registry_table(spark)).accepted


def test_amounts_and_flags(spark):
    rows = sorted(consolidate(ledger_lines(spark)).rows.collect(), key=lambda r: (r.member, r.line_no))
    by_key = {(r.member, r.line_no): (r.amount, r.suspicious) for r in rows}
    assert by_key[("4T2023.csv", 3)] == (Decimal("-20.00"), True)
    assert by_key[("4T2023.csv", 4)] == (Decimal("70.00"), True)
    assert by_key[("1T2024.csv", 2)] == (Decimal("300.00"), True)
    assert by_key[("1T2024.csv", 6)] == (Decimal("2000000000.00"), False)
    assert sum(1 for r in rows if r.suspicious) == 3


def test_summary(spark):
    enriched = enrich(consolidate(ledger_lines(spark)).rows, registry_table(spark))
    got = [tuple(r) for r in summarize(enriched).orderBy("position").collect()]
    assert [g[:4] + (g[5],) for g in got] == [
        (None, None, Decimal("2000000070.00"), Decimal("1000000035.00"), 1),
        ("ALFA", "SP", Decimal("710.00"), Decimal("236.67"), 2),
        ("BETA", "SP", Decimal("580.00"), Decimal("193.33"), 3),
        ("GAMA", "RJ", Decimal("500.00"), Decimal("500.00"), 4),
    ]
    deviations = [g[4] for g in got]
    assert round(deviations[0], 2) == 1414213512.88
    assert round(deviations[1], 2) == 77.67
    assert round(deviations[2], 2) == 210.08
    assert deviations[3] is None


def test_top_growth_row_grain(facts, registry):
    got = [tuple(r) for r in reports.top_growth(facts, registry).collect()]
    assert [(g[1], g[2], g[3], g[4]) for g in got] == [
        ("ALFA", Decimal("100.00"), Decimal("300.00"), Decimal("200.00")),
        ("GAMA", Decimal("250.00"), Decimal("250.00"), Decimal("0.00")),
        ("BETA", Decimal("400.00"), Decimal("200.00"), Decimal("-50.00")),
    ]


def test_top_growth_quarter_grain(facts, registry):
    got = [tuple(r) for r in reports.top_growth_quarter(facts, registry).collect()]
    assert [(g[1], g[2], g[3], g[4]) for g in got] == [
        ("ALFA", Decimal("150.00"), Decimal("300.00"), Decimal("100.00")),
        ("GAMA", Decimal("500.00"), Decimal("500.00"), Decimal("0.00")),
        ("BETA", Decimal("400.00"), Decimal("200.00"), Decimal("-50.00")),
    ]


def test_state_distribution(facts, registry):
    got = [tuple(r) for r in reports.state_distribution(facts, registry).collect()]
    assert got == [("SP", Decimal("1290.00"), 2, Decimal("645.00")), ("RJ", Decimal("500.00"), 1, Decimal("500.00"))]


def test_above_average_both_grains(facts, registry):
    rows = [tuple(r)[1:] for r in reports.above_average(facts, registry).collect()]
    assert rows == [("ALFA", 2, 4), ("BETA", 2, 3), ("GAMA", 2, 2)]
    quarters = [tuple(r)[1:] for r in reports.above_average_quarter(facts, registry).collect()]
    assert quarters == [("ALFA", 2, 3)]
