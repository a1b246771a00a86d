"""Properties over generated inputs: loads keep every row, summaries keep every amount."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbook.plans.ingest import consolidate
from quarterbook.plans.refine import enrich, summarize
from quarterbook.plans.warehouse import load_expenses, load_registry, load_summary
from tests.test_golden import registry_table

EXPORT_SCHEMA = (
    "line_id bigint, file_name string, cnpj string, razao_social string, trimestre string, ano string, "
    "valor_despesas string, suspeito string"
)

text = st.one_of(st.none(), st.sampled_from(["", " ", "1", " 2", "5", "T3", "2024", "abc", "1.234,56", "-5,5", "7."]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text, text, text, text, text), min_size=1, max_size=40))
def test_expense_load_keeps_every_row(spark, cells):
    rows = [(i, "f.csv", c, None, q, y, v, s) for i, (c, q, y, v, s) in enumerate(cells)]
    result = load_expenses(spark.createDataFrame(rows, EXPORT_SCHEMA))
    accepted = [r.line_id for r in result.accepted.collect()]
    rejected = [r.line_id for r in result.rejected.collect()]
    assert sorted(accepted + rejected) == list(range(len(rows)))
    ids = sorted(r.row_id for r in result.accepted.collect())
    assert ids == list(range(1, len(accepted) + 1))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text, text, text), min_size=1, max_size=30))
def test_summary_and_registry_loads_keep_every_row(spark, cells):
    rows = [(i, "N", "sp", t, m, d) for i, (t, m, d) in enumerate(cells)]
    schema = (
        "line_id bigint, razao_social string, uf string, total_despesas string, "
        "media_despesas_trimestre string, desvio_padrao_despesas string"
    )
    result = load_summary(spark.createDataFrame(rows, schema))
    assert result.accepted.count() + result.rejected.count() == len(rows)
    registry = load_registry(registry_table(spark))
    assert registry.accepted.count() + registry.rejected.count() == registry_table(spark).count()


amounts = st.integers(min_value=-10**9, max_value=10**9)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["111111", "222222", "999999"]), st.sampled_from(["1T2024.csv", "2T2024.csv"]), amounts), min_size=1, max_size=30))
def test_summary_totals_equal_row_totals(spark, entries):
    lines = []
    for member in ("1T2024.csv", "2T2024.csv"):
        lines.append(("p.zip", member, 1, "REG_ANS;VL_SALDO_INICIAL;VL_SALDO_FINAL"))
    for i, (op, member, cents) in enumerate(entries):
        lines.append(("p.zip", member, i + 2, f"{op};0,00;{Decimal(cents) / 100}".replace(".", ",")))
    df = spark.createDataFrame(lines, "archive string, member string, line_no int, line string")
    rows = consolidate(df).rows
    enriched = enrich(rows, registry_table(spark))
    summary_total = summarize(enriched).agg(F.sum("total")).first()[0]
    assert summary_total == sum(Decimal(c) / 100 for _, _, c in entries)
    assert enriched.count() == rows.count() == len(entries)
