"""Stored tables: appends, partition replacement, constraints and resumable ingest."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterbook.operators.ledger import member_catalog_from_headers
from quarterbook.plans.ingest import consolidate
from quarterbook.plans.storage_jobs import StopRequested, append_quarter, normalized_lines, resumable_consolidate
from quarterbook.sinks.files import list_dirs
from quarterbook.sinks import tables
from tests.test_ledger import LINE_SCHEMA, odd_lines


def fact_rows(spark, rows):
    return spark.createDataFrame(rows, tables.FACT_SCHEMA)


def test_constraints_block_bad_batches(spark, scratch):
    bad = fact_rows(spark, [(1, 1, None, None, 1, 2024, Decimal("1.00"), False), (2, 2, "x", None, 5, 2024, Decimal("1.00"), False)])
    assert tables.fact_violations(bad)["operator_required"] == 1
    assert tables.fact_violations(bad)["quarter_range"] == 1
    with pytest.raises(tables.ConstraintViolation):
        tables.write_fact_batch(bad, f"{scratch}/t")


def test_appends_read_back_with_declared_types(spark, scratch):
    path = f"{scratch}/t"
    tables.write_fact_batch(fact_rows(spark, [(1, 1, "a", None, 1, 2023, Decimal("1.00"), False)]), path)
    tables.write_fact_batch(fact_rows(spark, [(2, 2, "b", "N", 2, 2024, Decimal("-2.50"), True)]), path)
    back = tables.read_partitioned(spark, path, tables.FACT_SCHEMA)
    assert back.schema.simpleString() == tables.FACT_SCHEMA.simpleString()
    assert sorted(tuple(r) for r in back.collect()) == [
        (1, 1, "a", None, 1, 2023, Decimal("1.00"), False),
        (2, 2, "b", "N", 2, 2024, Decimal("-2.50"), True),
    ]
    assert all(f.nullable for f in spark.read.parquet(path).schema.fields)


def test_rerunning_a_quarter_replaces_only_it(spark, scratch):
    rows = consolidate(spark.createDataFrame(odd_lines(), LINE_SCHEMA)).rows.cache()
    periods = [(r.year, r.quarter) for r in rows.select("year", "quarter").distinct().collect()]
    table = f"{scratch}/expenses"
    for year, quarter in periods:
        append_quarter(rows, table, year, quarter)
    append_quarter(rows, table, *periods[-1])
    back = tables.read_partitioned(spark, table, tables.EXPENSE_ROW_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())


def test_resumable_ingest_survives_stops(spark, scratch):
    lines = spark.createDataFrame(odd_lines(), LINE_SCHEMA)
    for stop in (1, 1, 2):
        with pytest.raises(StopRequested):
            resumable_consolidate(spark, lines, scratch, members_per_batch=2, stop_after=stop)
    recorded = spark.read.parquet(*[f"{d}/record" for d in list_dirs(spark, f"{scratch}/batches")]).count()
    assert recorded == 8
    # A restart reads header lines only: these lines fail the run if any other is read.
    unread = F.when(F.col("line_no") > 1, F.raise_error(F.lit("read again")).cast("string")).otherwise(F.col("line"))
    final = resumable_consolidate(spark, lines.withColumn("line", unread), scratch, members_per_batch=2)
    expected = sorted(tuple(r) for r in consolidate(lines).rows.collect())
    assert sorted(tuple(r) for r in final.collect()) == expected
    again = resumable_consolidate(spark, lines, scratch, members_per_batch=2)
    assert again.count() == len(expected)
    assert again.groupBy("archive", "member", "line_no").count().filter(F.col("count") > 1).count() == 0
    late = lines.filter("line_no < 3").withColumn("archive", F.concat(F.lit("late/"), "archive"))
    grown = resumable_consolidate(spark, lines.unionByName(late), scratch, members_per_batch=2)
    assert grown.count() == len(expected) + consolidate(late).rows.count() > len(expected)


def test_period_folders_split_each_line_once(spark, capsys):
    lines = spark.createDataFrame(odd_lines(), LINE_SCHEMA)
    rows = normalized_lines(lines, member_catalog_from_headers(lines))
    rows.explain()
    assert capsys.readouterr().out.count(" split(text") == 1
