"""Text cleaning, flags and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions.numbers import round_ratio

# Label of facts whose operator has no known state.
SEM_UF = "SEM_UF"

# Suspicious-flag spellings read as true (compared lower-cased, untrimmed).
TRUE_WORDS = ("true", "1", "sim")


def strip_space(text: Column) -> Column:
    """Remove surrounding spaces only, like SQL ``TRIM``."""
    return F.trim(text)


# Characters Python's str.strip() removes: ASCII and Unicode white space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_white(text: Column) -> Column:
    """Remove surrounding white space of any kind (tabs, newlines, no-break spaces)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def parse_bool(text: Column) -> Column:
    """True only for ``true``, ``1`` and ``sim`` in any case; never null."""
    return F.coalesce(F.lower(text).isin(*TRUE_WORDS), F.lit(False))


def is_six_digits(text: Column) -> Column:
    """Exactly six ASCII digits after removing surrounding white space; never null."""
    return F.coalesce(strip_white(text).rlike(r"\A[0-9]{6}\z"), F.lit(False))


def fallback_label(name: Column, code: Column) -> Column:
    return F.coalesce(name, code)


def pct_change(first: Column, last: Column) -> Column:
    """``100 * (last - first) / first`` rounded half away from zero; null when first is 0."""
    delta = (last - first).cast("decimal(38,2)") * F.lit(100)
    return round_ratio(delta, first, 2)
