import duckdb
import pytest
from pyspark.sql import functions as F

from quarterbook.operators import ledger
from quarterbook.plans.ingest import consolidate, member_catalog
from quarterbook.plans.layouts import filter_files_by_keywords, normalize_columns
from tests import brute

LINE_SCHEMA = "archive string, member string, line_no int, line string"

# Made-up ledger files covering the awkward layouts: quoting, BOM, carriage
# returns, reordered headers, each delimiter, broken and rejected files.
ODD_FILES = {
    ("a/1T2024_lote.zip", "1T2024.csv"): [
        "\ufeffDATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\r",
        '2024-01-01;"000123";411;"EVENTOS; SINISTROS ""AVISADOS""";10,00;25,50\r',
        "2024-01-01;000123;411;EVENTOS;10,00;25,50\r",
        "2024-01-01;000123;411;EVENTOS;10,00;25,50\r",
        "n/d; 000456 ;46;DESPESAS;1.234,56;10,00",
        "2023-12-31;000789;46;DESPESAS;5.5;4",
        "",
        "31/02/2024;;46;DESPESAS;;7,00",
        "2024-03-31;000123;4;x;0,00;0,00;extra",
        "2024-02-10;000999",
    ],
    ("a/1T2024_lote.zip", "dados/2024-1t.csv"): [
        "Saldo Final,Registro ANS,Saldo Inicial,CD_CONTA",
        '"1,5",000123,"0,5",41',
        "3.25,000321,1.00,41",
    ],
    ("a/1T2024_lote.zip", "2024_1_trimestre.CSV"): [
        "REG_ANS\tVL_SALDO_INICIAL\tVL_SALDO_FINAL",
        "000123\t1\t2",
    ],
    ("a/2T2024_lote.zip", "20240515_2T2024.csv"): [
        "DT_BASE|reg_ans|VL_SALDO_INICIAL|VL_SALDO_FINAL",
        "01/04/2024|000123|100|90",
        "01/07/2024|000123|100|150",
    ],
    ("a/2T2024_lote.zip", "LEIAME.txt"): ["texto; solto", "mais texto"],
    ("a/2T2024_lote.zip", "5T2024.csv"): ["REG_ANS;VL_SALDO_INICIAL;VL_SALDO_FINAL", "1;2;3"],
    ("a/2T2024_lote.zip", "T4_2024.csv"): ["REG_ANS;VL_SALDO_INICIAL;VL_SALDO_FINAL", "1;2;3"],
    ("a/2T2024_lote.zip", "2T2024_sem_dados.csv"): ["Nenhum registro"],
    ("a/2T2024_lote.zip", "2T2024_contas.csv"): ["CD_CONTA;DESC_CONTA;REG_ANS;VL_SALDO_INICIAL;VL_SALDO_FINAL", "4;x;1;2;3"],
    ("a/2T2024_lote.zip", "2T2024_parcial.csv"): ["REG_ANS;VL_SALDO_INICIAL", "1;2"],
}


def odd_lines():
    return [(a, m, i + 1, text) for (a, m), texts in ODD_FILES.items() for i, text in enumerate(texts)]


def spark_rows(result):
    return sorted(tuple(r) for r in result.rows.collect())


def test_odd_files_match_reference(spark):
    lines = odd_lines()
    result = consolidate(spark.createDataFrame(lines, LINE_SCHEMA))
    expected_rows, expected_rejects = brute.consolidate(lines)
    assert spark_rows(result) == sorted(expected_rows)
    assert {(r.archive, r.member): r.reason for r in result.rejected.collect()} == expected_rejects


def test_odd_files_details(spark):
    result = consolidate(spark.createDataFrame(odd_lines(), LINE_SCHEMA))
    rows = {(r.member, r.line_no): r for r in result.rows.collect()}
    quoted = rows[("1T2024.csv", 2)]
    assert quoted.operator_id == "000123" and str(quoted.amount) == "15.50" and not quoted.suspicious
    padded = rows[("1T2024.csv", 5)]
    assert padded.operator_id == "000456" and padded.amount is None and padded.suspicious
    late = rows[("1T2024.csv", 6)]
    assert str(late.amount) == "-1.50" and late.suspicious
    assert rows[("1T2024.csv", 8)].operator_id is None
    assert ("1T2024.csv", 7) not in rows
    assert rows[("2024_1_trimestre.CSV", 2)].suspicious is False
    assert rows[("20240515_2T2024.csv", 3)].suspicious is True
    assert rows[("dados/2024-1t.csv", 2)].year == 2024


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_match_reference(spark, data_dir, scale):
    path = data_dir / scale / "ledger_lines.parquet"
    lines = duckdb.connect().sql(f"select archive, member, line_no, line from '{path}'").fetchall()
    result = consolidate(spark.read.parquet(str(path)))
    expected_rows, expected_rejects = brute.consolidate(lines)
    assert spark_rows(result) == sorted(expected_rows)
    assert {(r.archive, r.member): r.reason for r in result.rejected.collect()} == expected_rejects


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(odd_lines(), LINE_SCHEMA)
    one = spark_rows(consolidate(df.coalesce(1)))
    many = spark_rows(consolidate(df.repartition(7)))
    assert one == many


def test_member_catalog_reasons_and_counts(spark):
    catalog = {(r.archive, r.member): r for r in member_catalog(spark.createDataFrame(odd_lines(), LINE_SCHEMA)).collect()}
    assert catalog[("a/1T2024_lote.zip", "1T2024.csv")].data_lines == 8
    assert catalog[("a/1T2024_lote.zip", "1T2024.csv")].delimiter == ";"
    assert catalog[("a/1T2024_lote.zip", "dados/2024-1t.csv")].delimiter == ","
    assert catalog[("a/2T2024_lote.zip", "LEIAME.txt")].reason == "not_csv"
    assert catalog[("a/2T2024_lote.zip", "LEIAME.txt")].delimiter is None
    assert catalog[("a/2T2024_lote.zip", "5T2024.csv")].reason == "quarter_out_of_range"
    assert catalog[("a/2T2024_lote.zip", "2T2024_contas.csv")].reason == "duplicate_role"
    assert catalog[("a/2T2024_lote.zip", "2T2024_parcial.csv")].reason == "missing_column"
    assert catalog[("a/2T2024_lote.zip", "2T2024_sem_dados.csv")].reason == "no_delimiter"
    assert catalog[("a/2T2024_lote.zip", "20240515_2T2024.csv")].accepted


def test_normalize_columns_rules(spark):
    lines = [
        ("z.zip", "1T2024.csv", 1, "DT_BASE;DESC_CONTA;Registro ANS;DATA_REGISTRO_ANS;VL_DESCONTO;X;X"),
    ]
    got = {r.field_no: (r.header, r.name, r.duplicate) for r in normalize_columns(spark.createDataFrame(lines, LINE_SCHEMA)).collect()}
    assert got == {
        1: ("DT_BASE", "entry_date", True),
        2: ("DESC_CONTA", "account_code", False),
        3: ("Registro ANS", "operator_id", False),
        4: ("DATA_REGISTRO_ANS", "entry_date", True),
        5: ("VL_DESCONTO", "description", False),
        6: ("X", "X", True),
        7: ("X", "X", True),
    }


def test_keyword_filter_needs_one_column(spark):
    lines = [
        ("k.zip", "1T2024.csv", 1, "DESCRICAO;OUTRA"),
        ("k.zip", "1T2024.csv", 2, "Despesa;a"),
        ("k.zip", "1T2024.csv", 3, "EVENTO;b"),
        ("k.zip", "1T2024.csv", 4, "sinistro;c"),
        ("k.zip", "2T2024.csv", 1, "A;B;C"),
        ("k.zip", "2T2024.csv", 2, "despesa;evento;sinistro"),
        ("k.zip", "3T2024.csv", 1, "despesa evento sinistro;B"),
        ("k.zip", "3T2024.csv", 2, "x;y"),
    ]
    got = {r.member: r.kept for r in filter_files_by_keywords(spark.createDataFrame(lines, LINE_SCHEMA)).collect()}
    assert got == {"1T2024.csv": True, "2T2024.csv": False, "3T2024.csv": False}


def test_field_split_regex(spark):
    rows = [(";b",), ("a;",), (";",), ('"x;y";z',), ('a;"bc;d',), ('"a""b";c',)]
    df = spark.createDataFrame(rows, "t string")
    got = [
        r[0]
        for r in df.select(F.transform(ledger.split_fields_with(F.col("t"), ";"), ledger.unquote)).collect()
    ]
    assert got == [["", "b"], ["a", ""], ["", ""], ["x;y", "z"], ["a", '"bc;d'], ['a"b', "c"]]


def test_union_periods_counts(spark):
    from quarterbook.plans.ingest import union_periods

    lines = odd_lines()
    expected_rows, _ = brute.consolidate(lines)
    expected = {}
    for a, m, _n, op, _name, y, q, _amt, _sus in expected_rows:
        e = expected.setdefault((y, q), [set(), 0, set()])
        e[0].add((a, m))
        e[1] += 1
        if op is not None:
            e[2].add(op)
    table = spark.createDataFrame(lines, LINE_SCHEMA)
    catalog = ledger.member_catalog_from_headers(table)
    for row in catalog.filter("accepted").collect():  # members with a header alone count too
        expected.setdefault((row.year, row.quarter), [set(), 0, set()])[0].add((row.archive, row.member))
    rows = consolidate(table).rows
    found = union_periods(rows, catalog).collect()
    got = {(r.year, r.quarter): (r.members, r.rows, r.distinct_operators) for r in found}
    assert got == {k: (len(v[0]), v[1], len(v[2])) for k, v in expected.items()}


def test_row_delimiter_split_matches_each_fixed_delimiter(spark):
    # Lines with and without quotes, empty fields, a trailing delimiter and a
    # quoted delimiter, written once per delimiter.
    shapes = ["a{d}b{d}c", "{d}b", "a{d}", "{d}", "x", '"x{d}y"{d}z', '"a""b"{d}c', "1,5{d}2.5{d} 3 "]
    rows = [(d, s.format(d=d)) for d in ledger.DELIMITERS for s in shapes]
    df = spark.createDataFrame(rows, "d string, t string")
    per_row = ledger.split_fields(F.col("t"), F.col("d"))
    fixed = None
    for d in ledger.DELIMITERS:
        branch = ledger.split_fields_with(F.col("t"), d)
        fixed = F.when(F.col("d") == d, branch) if fixed is None else fixed.when(F.col("d") == d, branch)
    got = df.select(
        "d",
        "t",
        F.transform(per_row, ledger.unquote).alias("row"),
        F.transform(fixed, ledger.unquote).alias("fixed"),
    ).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.row == r.fixed, (r.d, r.t)
        assert r.row == brute.split(r.t, r.d), (r.d, r.t)
