from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbook.functions import (
    coerce_smallint,
    is_six_digits,
    parse_bool,
    parse_date,
    parse_decimal_br,
    parse_decimal_comma,
    parse_period,
    pct_change,
    round_ratio,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_period_spellings(spark):
    names = [
        "1T2023.zip",
        "2013-2t.zip",
        "2023_3_trimestre.csv",
        "20130416_4T2012.zip",
        "1T2022_2T2023.csv",
        "1T23.zip",
        "T1_2023.csv",
        "5T2023.zip",
        "2023_trimestre_1.csv",
        "demonstracoes_consolidadas.csv",
        "1T2024.CSV",
    ]
    got = one_column(spark, names, lambda c: parse_period(c))
    assert [(r["year"], r["quarter"]) for r in got] == [
        (2023, 1),
        (2013, 2),
        (2023, 3),
        (2012, 4),
        (2023, 2),
        (None, 1),
        (2023, None),
        (2023, 5),
        (2023, 2023),
        (None, None),
        (2024, 1),
    ]


def test_parse_period_default_year(spark):
    got = one_column(spark, ["1T23.zip", "2T2019.zip"], lambda c: parse_period(c, 2020))
    assert [(r["year"], r["quarter"]) for r in got] == [(2020, 1), (2019, 2)]


def test_parse_decimal_comma(spark):
    values = ["1234,56", "1234.56", None, "1.234,56", " -5,5 ", "abc", "1e-05", "", "0,005", "1" * 19]
    got = one_column(spark, values, parse_decimal_comma)
    assert got == [
        Decimal("1234.56"),
        Decimal("1234.56"),
        None,
        None,
        Decimal("-5.50"),
        None,
        None,
        None,
        Decimal("0.01"),
        None,
    ]


def test_parse_decimal_br(spark):
    values = ["1.234.567,89", "-5,5", "1234.56", "abc", None, "1e-05", "", "2.000.000.000,00", "7,"]
    got = one_column(spark, values, parse_decimal_br)
    assert got == [
        Decimal("1234567.89"),
        Decimal("-5.50"),
        Decimal("123456.00"),
        Decimal("0.00"),
        Decimal("0.00"),
        Decimal("0.00"),
        Decimal("0.00"),
        Decimal("2000000000.00"),
        Decimal("7.00"),
    ]


def test_parse_decimal_br_keeps_null_when_asked(spark):
    assert one_column(spark, ["abc", None], lambda c: parse_decimal_br(c, default=None)) == [None, None]


def test_parse_date(spark):
    values = ["2023-03-05", "05/03/2023", "5/3/2023", "31/02/2023", "n/d", "", None, " 2023-03-05"]
    got = one_column(spark, values, parse_date)
    d = __import__("datetime").date(2023, 3, 5)
    assert got == [d, d, None, None, None, None, None, None]


def test_parse_bool(spark):
    values = ["True", "1", "SIM", "sim", "yes", "não", " true", None, "0", ""]
    assert one_column(spark, values, parse_bool) == [True, True, True, True, False, False, False, False, False, False]


def test_coerce_smallint(spark):
    values = ["5", " 2", "T3", None, "+4", "-7", "40000", "1.0"]
    assert one_column(spark, values, coerce_smallint) == [5, 2, None, None, 4, -7, None, None]


def test_is_six_digits(spark):
    values = ["123456", " 123456 ", "005711", "12345", "1234567", "123456.0", None, "12a456"]
    assert one_column(spark, values, is_six_digits) == [True, True, True, False, False, False, False, False]


def exact_round(num: Decimal, den: Decimal) -> Decimal:
    q = (abs(num) / abs(den)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return -q if (num < 0) != (den < 0) else q


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-(10**14), max_value=10**14),
            st.integers(min_value=-(10**6), max_value=10**6).filter(lambda x: x != 0),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_round_ratio_is_exact(spark, pairs):
    rows = [(i, Decimal(n) / 100, Decimal(d)) for i, (n, d) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, n decimal(20,2), d decimal(20,0)")
    got = [r[0] for r in df.orderBy("i").select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [exact_round(n, d) for _, n, d in rows]


def test_round_ratio_ties_and_zero(spark):
    df = spark.createDataFrame(
        [(1, Decimal("0.05"), Decimal("2")), (2, Decimal("-0.05"), Decimal("2")), (3, Decimal("1.00"), Decimal("0"))],
        "i int, n decimal(20,2), d decimal(20,0)",
    )
    got = [r[0] for r in df.orderBy("i").select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), None]


@pytest.mark.parametrize(
    ("first", "last", "pct"),
    [("100.00", "150.00", "50.00"), ("3.00", "4.00", "33.33"), ("-10.00", "5.00", "-150.00"), ("0.00", "5.00", None)],
)
def test_pct_change(spark, first, last, pct):
    df = spark.createDataFrame([(Decimal(first), Decimal(last))], "f decimal(20,2), l decimal(20,2)")
    got = df.select(pct_change(F.col("f"), F.col("l"))).first()[0]
    assert got == (Decimal(pct) if pct else None)
