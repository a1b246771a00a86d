"""Landed files, expense files and whole runs: damage is reported, and no value changes on its way."""

import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterbook.plans import full_run
from quarterbook.plans.expense_files import load_expense_files
from quarterbook.plans.ingest import latest_quarter_rows
from quarterbook.plans.landing import ingest_files
from quarterbook.tables import read_table

HEADER = "DATA;REG_ANS;CD_CONTA;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"
STATEMENT = f"{HEADER}\n2024-01-31;012345;4111;Eventos;10,00;1.5\n2024-01-31;12;4;\"a;b\";1,00;x\n"


def archive(**members: str | bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as file:
        for name, text in members.items():
            file.writestr(name, text)
    return buffer.getvalue()


def workbook(rows: str, strings: tuple[str, ...] = ()) -> bytes:
    """A workbook made up for the test whose first sheet is not stored as sheet1.xml."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    links = "".join(f'<Relationship Id="r{i}" Type="{rel}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in (1, 2))
    return archive(**{
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="a" sheetId="1" r:id="r2"/><sheet name="b" sheetId="2" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main}>{''.join(f'<si><t>{s}</t></si>' for s in strings)}</sst>",
    })


HEADS = ("REG_ANS", "Saldo Inicial", "Saldo Final", "00;7")
SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row><row r="2"/>'
    '<row r="4"><c r="A4" t="s"><v>3</v></c><c r="C4"><v>1.1000000000000001</v></c><c r="D4"><v>2E+3</v></c></row>'
    '<row r="5"><c r="A5"><v>12</v></c><c r="D5"><v>3</v></c></row>'
)


def landed() -> dict[str, bytes]:
    """Sound and damaged files, all made up for the test."""
    good = archive(**{"x/1T2024.CSV": STATEMENT, "y/1T2024.csv": STATEMENT, "2T2024.csv": STATEMENT.encode() + b"\xe7\n", "LEIAME.txt": "-"})
    flipped = bytearray(archive(**{"1T2024.csv": STATEMENT * 50, "2T2024.csv": STATEMENT}))
    flipped[60:70] = bytes(10)
    return {
        "a/good.zip": good, "a/cut.zip": good[:-30], "a/flipped.ZIP": bytes(flipped), "a/page.zip": b"<html>", "a/empty.csv": b"",
        "a b/3T2024_copia 1.csv": STATEMENT.encode(), "a/no_period.csv": STATEMENT.encode(), "a/notes.txt": b"\xff",
        "a/4T2023.xlsx": workbook(SHEET, HEADS), "a/1T2023.xlsx": workbook(SHEET, HEADS[:2]), "a/2T2023.xlsx": b"PK",
        "a/3T2023.xlsx": workbook('<row r="2"><c r="A2"><v>1</v></c></row>'),
    }


def test_landed_files_give_rows_and_damage_gives_reasons(spark, scratch):
    files = spark.createDataFrame([(p, c, 1) for p, c in landed().items()], "path string, content binary, member int")
    found = ingest_files(files, scratch).orderBy("path", "member", "line_no").collect()
    # The second line's closing balance is no number; a date outside the file's quarter makes a row suspicious.
    in_time = [(2, "012345", Decimal("-8.50"), True), (3, "12", None, False)]
    late = [in_time[0], (3, "12", None, True)]
    want = {
        ("a b/3T2024_copia 1.csv", ""): late, ("a/flipped.ZIP", "2T2024.csv"): late,
        ("a/good.zip", "x/1T2024.CSV"): in_time, ("a/good.zip", "y/1T2024.csv"): in_time,
        ("a/4T2023.xlsx", ""): [(4, "00;7", Decimal("1998.90"), False), (5, "12", None, False)],
    }
    got = {}
    for r in found:
        got.setdefault((r.path, r.member), []).append((r.line_no, r.operator_id, r.amount, r.suspicious))
    assert got == want
    unreadable = {(r.path, r.member) for r in spark.read.parquet(f"{scratch}/unreadable").collect() if r.reason}
    assert unreadable == {
        ("a/good.zip", "2T2024.csv"), ("a/cut.zip", ""), ("a/flipped.ZIP", "1T2024.csv"), ("a/page.zip", ""), ("a/1T2023.xlsx", ""), ("a/2T2023.xlsx", ""),
    }
    rejected = {r.path: r.reason for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    assert rejected == {"a/empty.csv": "no_delimiter", "a/no_period.csv": "no_period", "a/3T2023.xlsx": "no_header"}


def test_expense_files_load_in_their_own_number_format(spark, tmp_path, scratch):
    head = "CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas;Suspeito\n"
    (tmp_path / "despesas 2024 1T.csv").write_text(head + "000123;;1;2024;1234.56;True\n000123;;1;2024;1234.56;True\n7;A;1;2024;;False\n")
    (tmp_path / "despesas 2024 3T.csv").write_text(head + "000123;;3;2024;1.234,56;False\n;;3;2024;1,00;False\n8;;9;2024;1,00;False\n9;;3\n")
    table = load_expense_files(spark, str(tmp_path), scratch, {"despesas 2024 1T.csv": "plain"})
    rows = sorted((r.file_name, r.operator_id, r.legal_name or "", r.quarter, r.amount, r.suspicious) for r in table.collect())
    one, three = "despesas 2024 1T.csv", "despesas 2024 3T.csv"
    assert rows == [
        (one, "000123", "", 1, Decimal("1234.56"), True), (one, "000123", "", 1, Decimal("1234.56"), True),
        (one, "7", "A", 1, Decimal("0.00"), False), (three, "000123", "", 3, Decimal("1234.56"), False),
    ]
    assert table.select("row_id").distinct().count() == 4
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert sorted((r.file_name, r.reason) for r in rejected) == [(three, "bad_quarter"), (three, "field_count"), (three, "missing_operator")]
    with pytest.raises(ValueError):
        load_expense_files(spark, str(tmp_path), scratch, default_format="other")


def test_full_run_keeps_values_and_publishes_whole_runs(spark, data_dir, scratch, monkeypatch):
    lines, registry = (read_table(spark, str(data_dir / "sf0.001"), t) for t in ("ledger_lines", "operator_registry"))
    found = full_run.full_run(lines, registry, scratch)
    first = full_run.published_run(spark, scratch)
    ingested = latest_quarter_rows(lines).rows
    facts = spark.read.parquet(f"{first}/tables/expenses")
    same = ["archive", "member", "line_no", "operator_id", "suspicious"]
    want = ingested.filter("operator_id is not null").select(*same, F.coalesce("amount", F.lit(0)).cast("decimal(20,2)").alias("amount"))
    have = facts.select(*same, "amount")
    assert want.exceptAll(have).isEmpty() and have.exceptAll(want).isEmpty()
    in_order = [r.row_id for r in facts.orderBy("archive", "member", "line_no").select("row_id").collect()]
    assert in_order == list(range(1, len(in_order) + 1))
    counts = {r.label: int(r.value) for r in found.filter("section = 'tables'").collect()}
    assert counts["expenses"] == len(in_order)
    assert counts["summary"] == spark.read.parquet(f"{first}/refine/summary").count()
    keys = found.select("section", "position", "measure")
    assert keys.distinct().count() == found.count() > 3
    with zipfile.ZipFile(f"{first}/ingest/consolidado_despesas.zip") as delivered:
        assert delivered.read("consolidado_despesas.csv").count(b"\n") == ingested.count() + 1

    def broken(**tables):
        raise RuntimeError("a stage failed")

    monkeypatch.setattr(full_run, "report_stage", broken)
    with pytest.raises(RuntimeError):
        full_run.full_run(lines, registry, scratch)
    assert full_run.published_run(spark, scratch) == first
    monkeypatch.undo()
    full_run.full_run(lines, registry, scratch)
    assert full_run.published_run(spark, scratch) != first
