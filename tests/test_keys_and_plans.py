"""Row numbering, join strategy and the shape of the physical plans."""

from decimal import Decimal

from pyspark.sql import functions as F

from quarterbook.operators import ranking
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.keys import assign_row_ids, number_rows
from quarterbook.operators.quality import within_magnitude
from quarterbook.plans.ingest import consolidate
from quarterbook.plans.reports import state_distribution
from quarterbook.plans.warehouse import check_constraints, load_expenses, load_registry


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_ids_do_not_depend_on_partitioning(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("line_id"))
    for layout in (ids.coalesce(1), ids.repartition(13), ids.repartition(5, "line_id")):
        got = {r.line_id: r.row_id for r in assign_row_ids(layout, "line_id", start=10).collect()}
        assert got == {7 * i + 3: 11 + i for i in range(5000)}


def test_positions_follow_a_total_order(spark):
    df = spark.createDataFrame([(i, i % 3, f"k{i:03d}") for i in range(300)], "i int, g int, k string")
    got = {r.k: r.position for r in number_rows(df, [F.desc("g"), F.asc("k")]).collect()}
    expected = sorted(range(300), key=lambda i: (-(i % 3), f"k{i:03d}"))
    assert got == {f"k{i:03d}": p + 1 for p, i in enumerate(expected)}


def test_dimension_join_broadcasts_small_and_salts_large(spark):
    facts = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(300)], "n int, key string")
    dim = spark.createDataFrame([("hot", 1), ("k0", 2)], "key string, v int")
    small = join_dimension(facts, dim, ["key"], "left", spread=F.col("n"))
    assert "BroadcastHashJoin" in plan(small)
    large = join_dimension(facts, dim, ["key"], "left", spread=F.col("n"), max_broadcast_rows=1, salt_buckets=4)
    assert "__salt" in plan(large)
    assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in large.select(*small.columns).collect())


def test_ledger_parsing_stays_in_the_jvm(spark, data_dir):
    rows = consolidate(spark.read.parquet(str(data_dir / "sf0.001" / "ledger_lines.parquet"))).rows
    text = plan(rows)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SortMergeJoin" not in text


def test_guard_reaches_the_parquet_scan(spark, scratch):
    df = spark.createDataFrame([(1, Decimal("5.00")), (2, Decimal("2000000000.00"))], "line_id bigint, amount decimal(20,2)")
    df.write.parquet(f"{scratch}/facts")
    guarded = within_magnitude(spark.read.parquet(f"{scratch}/facts"))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,-1000000000.00), LessThan(amount,1000000000.00)]" in plan(guarded)
    assert [r.line_id for r in guarded.collect()] == [1]


def test_report_aggregates_before_joining(spark, data_dir):
    root = str(data_dir / "sf0.001")
    facts = load_expenses(spark.read.parquet(f"{root}/expense_exports.parquet")).accepted
    registry = load_registry(spark.read.parquet(f"{root}/operator_registry.parquet")).accepted
    text = plan(state_distribution(facts, registry))
    assert "partial_sum" in text and "TakeOrderedAndProject" in text


def test_global_mean_needs_no_join(spark, data_dir):
    from quarterbook.operators.aggregates import compare_to_mean

    root = str(data_dir / "sf0.001")
    facts = load_expenses(spark.read.parquet(f"{root}/expense_exports.parquet")).accepted
    text = plan(compare_to_mean(within_magnitude(facts)))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text and "Subquery" in text


def test_data_lines_are_split_by_one_expression_of_each_kind(spark, data_dir):
    # The delimiter comes from each member's layout, so the data-line projection
    # holds one quote-aware split and one plain split, not a copy per delimiter
    # (which bloats the generated code past the JIT's method size limit).
    lines = spark.read.parquet(str(data_dir / "sf0.001" / "ledger_lines.parquet"))
    projections = [
        node for node in plan(consolidate(lines).rows).splitlines() if "Project" in node and "regexp_extract_all" in node
    ]
    data_line_projections = [node for node in projections if "delimiter" in node and "line_no" in node]
    assert data_line_projections
    for node in data_line_projections:
        assert node.count("regexp_extract_all(") == 1
        assert node.count(" split(") + node.count("(split(") == 1


def test_constraint_counts_gather_no_code_in_one_task(spark):
    codes = [None, None, "", " ", "1", "1", " 1", "2"]
    registry = spark.createDataFrame([(c, "SPX" if c == "2" else "SP", "x" * 256) for c in codes], "registro_operadora string, uf string, razao_social string")
    expenses = spark.createDataFrame([], "cnpj string, trimestre string, ano string")
    for rows, wanted in ((registry, [4, 3, 1, 8]), (registry.limit(0), [0] * 4)):
        found = check_constraints(expenses, rows, registry.select("razao_social"))
        counts = {r.constraint_name: r.violations for r in found.collect()}
        assert [counts[f"registry_{n}"] for n in ("code_required", "code_unique", "state_length", "name_length")] == wanted
        assert "Window" not in plan(found)


def test_first_and_last_rows_are_found_without_sorting(spark):
    rows = spark.createDataFrame(
        [("a", 2024, 1, 7, 1.0), ("a", 2024, 1, 3, 2.0), ("a", 2023, 4, 9, 3.0), ("a", 2024, 1, 5, None), ("b", 2022, 2, 1, None), (None, 2022, 2, 2, 5.0)],
        "operator_id string, year smallint, quarter smallint, row_id long, amount double",
    )
    ends = ranking.endpoints(rows)
    plan = ends._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
    found = {r.operator_id: (tuple(r.first), tuple(r.last)) for r in ends.collect()}
    assert found == {
        "a": ((9, 2023, 4, 3.0), (7, 2024, 1, 1.0)), "b": ((1, 2022, 2, None),) * 2, None: ((2, 2022, 2, 5.0),) * 2,
    }
