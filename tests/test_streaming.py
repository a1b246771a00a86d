"""Streaming consolidation and loading: arrival order, split members, restarts."""

import random

from quarterbook.plans import warehouse
from quarterbook.plans.ingest import consolidate
from quarterbook.streaming.ingest import LEDGER_SCHEMA, stream_expense_load, stream_ledger_ingest
from tests.test_ledger import odd_lines


def write_parts(spark, rows, schema, folder, parts):
    """Each part as one Parquet file directly inside ``folder``, as files arrive in a landing folder."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    names = schema.fieldNames()
    arrow = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[f.dataType.simpleString()]) for f in schema.fields])
    for i, chunk in enumerate(parts):
        columns = {n: [rows[j][k] for j in chunk] for k, n in enumerate(names)}
        pq.write_table(pa.table(columns, schema=arrow), f"{folder}/part{i:03d}-{len(os.listdir(folder))}.parquet")


def test_ledger_stream_with_late_headers_and_restart(spark, scratch):
    rows = [(i, *r) for i, r in enumerate(odd_lines())]
    order = list(range(len(rows)))
    random.Random(7).shuffle(order)
    headers = [j for j in order if rows[j][3] == 1]
    body = [j for j in order if rows[j][3] != 1]
    first, second = body[: len(body) // 2] + headers[:2], body[len(body) // 2 :]
    source = f"{scratch}/source"
    write_parts(spark, rows, LEDGER_SCHEMA, source, [first[: len(first) // 2], first[len(first) // 2 :]])
    out = f"{scratch}/out"
    early = stream_ledger_ingest(spark, source, out, max_files_per_trigger=1).count()
    write_parts(spark, rows, LEDGER_SCHEMA, source, [second, headers[2:]])
    got = sorted(tuple(r) for r in stream_ledger_ingest(spark, source, out, max_files_per_trigger=1).collect())
    lines = spark.createDataFrame([r[1:] for r in rows], "archive string, member string, line_no int, line string")
    expected = sorted(tuple(r) for r in consolidate(lines).rows.collect())
    assert 0 < early < len(expected)
    assert got == expected
    again = stream_ledger_ingest(spark, source, out, max_files_per_trigger=1)
    assert again.count() == len(expected)


def test_expense_stream_matches_batch_load(spark, data_dir, scratch):
    exports = spark.read.parquet(str(data_dir / "sf0.001" / "expense_exports.parquet"))
    rows = [tuple(r) for r in exports.collect()]
    random.Random(3).shuffle(rows)
    source = f"{scratch}/exports"
    thirds = [range(0, len(rows) // 3), range(len(rows) // 3, 2 * len(rows) // 3), range(2 * len(rows) // 3, len(rows))]
    write_parts(spark, rows, exports.schema, source, thirds)
    out = f"{scratch}/facts"
    streamed = stream_expense_load(spark, source, out, max_files_per_trigger=1)
    batch = warehouse.load_expenses(exports).accepted
    cols = ["line_id", "operator_id", "legal_name", "quarter", "year", "amount", "suspicious"]
    assert sorted(tuple(r) for r in streamed.select(*cols).collect()) == sorted(tuple(r) for r in batch.select(*cols).collect())
    ids = [r.row_id for r in streamed.collect()]
    assert len(set(ids)) == len(ids) and min(ids) >= 1
    assert stream_expense_load(spark, source, out, max_files_per_trigger=1).count() == len(ids)
