"""Stored outputs: complete on a second run into the same folder, and read back whole."""

import json
import zipfile
from decimal import Decimal

from quarterbook.operators import ledger
from quarterbook.plans import storage_jobs, warehouse
from quarterbook.plans.ingest import consolidate, union_periods
from quarterbook.sinks.archives import write_period_archives
from quarterbook.sinks.delimited import write_single_csv
from quarterbook.sinks.tables import FACT_SCHEMA
from quarterbook.streaming import ingest as streaming

LINES = "line_id long, archive string, member string, line_no int, line string"


def ledger_lines(spark, members):
    rows = [("a.zip", m, n, line) for m, lines in members.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], LINES)


def test_streams_read_tables_stored_in_parts(spark, data_dir, scratch):
    for table in ("ledger_lines", "expense_exports"):
        stored = spark.read.parquet(str(data_dir / "sf0.001" / f"{table}.parquet"))
        stored.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    whole = str(data_dir / "sf0.001")
    columns = ["operator_id", "year", "quarter", "amount"]
    got = streaming.stream_expense_load_job(spark, scratch).select(columns)
    want = warehouse.load_expenses_job(spark, whole).select(columns)
    assert got.count() > 0 and got.exceptAll(want).count() == 0 == want.exceptAll(got).count()
    got = streaming.stream_ledger_ingest_job(spark, scratch)
    want = streaming.stream_ledger_ingest_job(spark, whole)
    assert got.count() > 0 and got.exceptAll(want).count() == 0 == want.exceptAll(got).count()


def test_outputs_are_replaced_on_a_second_run(spark, scratch):
    schema = "year smallint, quarter smallint, name string"
    for rows in ([(2024, 1, "a"), (2024, 1, "b")], [(2024, 1, f"n{i}") for i in range(5)]):
        df = spark.createDataFrame(rows, schema)
        manifest = write_period_archives(spark, df, f"{scratch}/zips").collect()
        with zipfile.ZipFile(f"{scratch}/zips/{manifest[0].archive_name}") as archive:
            text = archive.read(manifest[0].member_name).decode()
        assert manifest[0].data_rows == len(rows) == len(text.splitlines()) - 1
        write_single_csv(spark, df.repartition(3), f"{scratch}/one.csv", order_by=["name"])
        with open(f"{scratch}/one.csv", encoding="utf-8") as file:
            header, *body = file.read().splitlines()
        assert header == "year;quarter;name" and [x.split(";")[2].strip('"') for x in body] == [r[2] for r in rows]


def test_stored_facts_have_declared_types_even_when_empty(spark, data_dir, scratch):
    exports = spark.read.parquet(str(data_dir / "sf0.001" / "expense_exports.parquet"))
    exports.limit(0).write.parquet(f"{scratch}/expense_exports.parquet")
    empty = warehouse.load_expenses_job(spark, scratch)
    assert empty.count() == 0
    assert {f.name: f.dataType for f in empty.schema} == {f.name: f.dataType for f in FACT_SCHEMA}


def test_stored_periods_keep_every_field_and_empty_members_count(spark, scratch):
    header = "DATA;REG_ANS;CD_CONTA;DESC_CONTA;EXTRA;VL_SALDO_INICIAL;VL_SALDO_FINAL"
    line = "2024-01-31;000001;41;Despesas com eventos e sinistros;mais;1,00;3,00"
    lines = ledger_lines(spark, {"1T2024.csv": [header, line], "2T2024.csv": ["REG_ANS;CD_CONTA;VL_SALDO_INICIAL;VL_SALDO_FINAL"]})
    storage_jobs.write_by_period(lines, f"{scratch}/periods")
    stored = spark.read.option("header", True).option("escape", '"').csv(f"{scratch}/periods").first().asDict()
    others = {f["header"]: f["value"] for f in json.loads(stored["other_fields"] or "[]")}
    kept = {*map(str, stored.values()), *others.values()}
    assert {"Despesas com eventos e sinistros", "mais", "41", "3,00"} <= kept
    catalog = ledger.member_catalog_from_headers(lines)
    found = {(r.year, r.quarter): (r.members, r.rows) for r in union_periods(consolidate(lines).rows, catalog).collect()}
    assert found == {(2024, 2): (1, 0)}  # two account columns keep the first member out of the expense rows
