"""Index-page links, period discovery, quality flags, loads and constraint reports."""

from decimal import Decimal

from quarterbook.operators.quality import require_key, validate_rows
from quarterbook.plans.layouts import select_by_role
from quarterbook.plans.portal import files_by_period, latest_periods
from quarterbook.plans.warehouse import check_constraints, load_expenses, load_registry, load_summary
from quarterbook.sources.listing import listing_links

# Made-up index pages of a portal mirror.
ROOT = "https://mirror.example/pda/dados/"
PAGES = [
    (
        1,
        ROOT,
        '<a href="2023/">2023/</a><!-- <a href="ghost.zip"> --><a href="2024/">x</a><a href="../">up</a>'
        '<a href="/root/">r</a><a href="sub/">s</a><a href="X.ZIP">X</a><a href="a.CSV">a</a><a href="b.csv">b</a>'
        '<a href="b.csv">again</a>',
    ),
    (2, ROOT + "2023/", '<a href="1T2023.zip">1</a><a href="2023-3t.zip">3</a><a href="4T2022.zip">late</a><a href="2023_4_trimestre.zip">4</a>'),
    (3, ROOT + "2023/retificacoes/", '<a href="1T2023.zip">1</a>'),
    (4, ROOT + "2024/", "<a href='1T2024.zip'>1</a><a href=\"LEIAME.ZIP\">l</a>"),
]


def pages(spark):
    return spark.createDataFrame(PAGES, "page_id bigint, url string, html string")


def test_links_are_classed_in_page_order(spark):
    got = [(r.position, r.href, r.kind, r.first_csv) for r in listing_links(pages(spark)).filter("page_id = 1").orderBy("position").collect()]
    assert got == [
        (1, "2023/", "year", False),
        (2, "2024/", "year", False),
        (3, "../", "other", False),
        (4, "/root/", "other", False),
        (5, "sub/", "subfolder", False),
        (6, "X.ZIP", "other", False),
        (7, "a.CSV", "csv", True),
        (8, "b.csv", "csv", False),
        (9, "b.csv", "csv", False),
    ]


def test_files_by_period_and_latest(spark):
    periods = files_by_period(listing_links(pages(spark)))
    got = {(r.year, r.quarter): r.files for r in periods.collect()}
    assert got == {
        (2023, 1): [ROOT + "2023/1T2023.zip", ROOT + "2023/retificacoes/1T2023.zip"],
        (2023, 3): [ROOT + "2023/2023-3t.zip"],
        (2023, 4): [ROOT + "2023/2023_4_trimestre.zip"],
        (2024, 1): [ROOT + "2024/1T2024.zip"],
    }
    latest = [(r.year, r.quarter) for r in latest_periods(periods, 3).collect()]
    assert latest == [(2024, 1), (2023, 4), (2023, 3)]


def test_validate_rows_keeps_every_row(spark):
    rows = spark.createDataFrame(
        [("123456", Decimal("1"), None), (" 005711 ", Decimal("0"), " "), ("12345", None, "N"), ("123456.0", Decimal("-1"), "N"), (None, Decimal("2"), "")],
        "operator_id string, amount decimal(20,2), legal_name string",
    )
    got = [(r.id_valid, r.amount_valid, r.name_valid, r.row_valid) for r in validate_rows(rows).collect()]
    assert got == [
        (True, True, False, True),
        (True, False, False, False),
        (False, False, True, False),
        (False, False, True, False),
        (False, True, False, False),
    ]


EXPORT_SCHEMA = (
    "line_id bigint, file_name string, cnpj string, razao_social string, trimestre string, ano string, "
    "valor_despesas string, suspeito string"
)


def test_expense_load_splits_input(spark):
    # Made-up export rows: blank keys, bad periods, Brazilian and dot amounts.
    rows = [
        (0, "f", " 000001 ", " N ", " 2", "2024", "1.234,50", "SIM"),
        (1, "f", "   ", None, "1", "2024", "1", "1"),
        (2, "f", "000002", None, "5", "2024", "1", "1"),
        (3, "f", "000002", None, "T3", "2024", "1", "1"),
        (4, "f", "000002", None, "3", None, "1", "1"),
        (5, "f", "000002", None, "3", "2023", "1234.56", " true"),
        (6, "f", None, None, "3", "2023", "abc", None),
    ]
    result = load_expenses(spark.createDataFrame(rows, EXPORT_SCHEMA))
    accepted = [tuple(r) for r in result.accepted.orderBy("line_id").collect()]
    assert accepted == [
        (0, 1, "000001", "N", 2, 2024, Decimal("1234.50"), True),
        (5, 2, "000002", None, 3, 2023, Decimal("123456.00"), False),
    ]
    reasons = {r.line_id: r.reason for r in result.rejected.collect()}
    assert reasons == {1: "missing_operator", 2: "bad_quarter", 3: "bad_quarter", 4: "bad_year", 6: "missing_operator"}
    kept = require_key(spark.createDataFrame(rows, EXPORT_SCHEMA), "cnpj")
    assert kept.kept.count() + kept.rejected.count() == len(rows)


def registry(spark, rows):
    from quarterbook.plans.warehouse import REGISTRY_TEXT_COLUMNS

    cols = ", ".join(f"{c} string" for c in REGISTRY_TEXT_COLUMNS)
    full = []
    for line_id, code, uf, name, date in rows:
        values = dict.fromkeys(REGISTRY_TEXT_COLUMNS)
        values.update(registro_operadora=code, uf=uf, razao_social=name, data_registro_ans=date, nome_fantasia=" ")
        full.append((line_id, *values.values()))
    return spark.createDataFrame(full, f"line_id bigint, {cols}")


def test_registry_load_first_code_wins(spark):
    # Made-up registry rows, including a re-registration and blank codes.
    reg = registry(
        spark,
        [(0, " 000001", " sp ", "A", "05/03/2023"), (1, "000001", "RJ", "A2", "2023-03-05"), (2, "", "SP", "B", "n/d"), (3, None, "", "C", None), (4, "000002", "", "D", "31/02/2004")],
    )
    result = load_registry(reg)
    got = [tuple(r) for r in result.accepted.orderBy("line_id").collect()]
    import datetime

    assert got == [
        (0, 1, "000001", None, "A", None, None, "SP", datetime.date(2023, 3, 5)),
        (4, 2, "000002", None, "D", None, None, "", None),
    ]
    rejects = sorted(tuple(r) for r in result.rejected.collect())
    assert rejects == [(1, "duplicate_code", "000001", 0), (2, "missing_code", "", None), (3, "missing_code", None, None)]
    constraints = {r.constraint_name: r.violations for r in check_constraints(spark.createDataFrame([], EXPORT_SCHEMA), reg, spark.createDataFrame([], "razao_social string")).collect()}
    assert constraints["registry_code_required"] == 2
    assert constraints["registry_code_unique"] == 2
    assert constraints["expenses_operator_required"] == 0


def test_summary_load_rules(spark):
    rows = [(0, " A ", " sp ", "1.234,567", "10", None), (1, "B", None, "NaN", "1", "1"), (2, "C", "rj", "5", "", "1"), (3, "D", "mg", "-", "1", "1")]
    result = load_summary(spark.createDataFrame(rows, "line_id bigint, razao_social string, uf string, total_despesas string, media_despesas_trimestre string, desvio_padrao_despesas string"))
    assert [tuple(r) for r in result.accepted.collect()] == [(0, 1, "A", "SP", Decimal("1234.57"), Decimal("10.00"), None)]
    assert sorted(tuple(r) for r in result.rejected.collect()) == [
        (1, "total_despesas", "NaN"),
        (2, "media_despesas_trimestre", ""),
        (3, "total_despesas", "-"),
    ]


def test_select_by_role(spark):
    df = spark.createDataFrame(
        [(1, "r", "d", "c", "n", "m", "u")],
        "line_id bigint, REGISTRO_OPERADORA string, Data_Registro_ANS string, CNPJ string, Razao_Social string, Modalidade string, UF string",
    )
    assert tuple(select_by_role(df).first()) == (1, "r", "c", "n", "m", "u")
