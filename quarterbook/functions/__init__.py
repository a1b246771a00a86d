"""Scalar Column expressions: periods, money, dates, flags and labels."""

from quarterbook.functions.dates import parse_date
from quarterbook.functions.numbers import (
    MONEY,
    coerce_smallint,
    parse_decimal_br,
    parse_decimal_comma,
    round_ratio,
)
from quarterbook.functions.periods import base_name, parse_period
from quarterbook.functions.text import (
    SEM_UF,
    blank_to_null,
    fallback_label,
    is_six_digits,
    parse_bool,
    pct_change,
    strip_space,
    strip_white,
)

__all__ = [
    "MONEY",
    "SEM_UF",
    "base_name",
    "blank_to_null",
    "coerce_smallint",
    "fallback_label",
    "is_six_digits",
    "parse_bool",
    "parse_date",
    "parse_decimal_br",
    "parse_decimal_comma",
    "parse_period",
    "pct_change",
    "round_ratio",
    "strip_space",
    "strip_white",
]
