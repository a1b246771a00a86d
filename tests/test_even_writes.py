"""Partitioned writes share out the rows of one large file among several tasks."""

import glob

import pytest

from quarterbook.plans.expense_files import load_expense_files
from quarterbook.plans.storage_jobs import resumable_consolidate
from quarterbook.streaming.ingest import LEDGER_SCHEMA, stream_ledger_ingest


@pytest.fixture
def small_tasks(spark):
    """One input file of 20,000 lines is then as large for Spark as one of many gigabytes."""
    names = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for name in names:
        spark.conf.set(name, "16k")
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.fixture
def lines(spark, scratch):
    text = "if(id = 0, 'REG_ANS;VL_SALDO_INICIAL;VL_SALDO_FINAL', concat(id, ';1,00;', id, ',50'))"
    rows = spark.range(0, 20_000, 1, 1).selectExpr("id line_id", "'a.zip' archive", "'1T2024.csv' member", "cast(id + 1 as int) line_no", f"{text} line")
    rows.write.parquet(f"{scratch}/lines")
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{scratch}/lines")


def test_landed_lines_of_a_stream(spark, scratch, lines, small_tasks):
    assert stream_ledger_ingest(spark, f"{scratch}/lines", f"{scratch}/out").count() == 19_999
    assert len(glob.glob(f"{scratch}/out/landing/batch_id=0/bucket=*/part-*")) > 1


def test_staged_lines_of_a_resumable_ingest(spark, scratch, lines, small_tasks):
    assert resumable_consolidate(spark, lines, f"{scratch}/out").count() == 19_999
    assert len(glob.glob(f"{scratch}/out/staged/*/lines/batch=0/part-*")) > 1


def test_rows_of_expense_files(spark, scratch, small_tasks):
    rows = spark.range(0, 20_000, 1, 1).selectExpr("id cnpj", "'Nome' razao", "1 trimestre", "2024 ano", "'1,50' valor", "'False' suspeito")
    rows.write.option("sep", ";").option("header", True).csv(f"{scratch}/files")
    assert load_expense_files(spark, f"{scratch}/files", f"{scratch}/out").count() == 20_000
    assert len(glob.glob(f"{scratch}/out/expenses/year=2024/quarter=1/part-*")) > 1
