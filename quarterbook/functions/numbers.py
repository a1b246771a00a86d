"""Money and small-integer parsing with exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money type of every typed table: 18 integer digits and 2 decimals.
MONEY = "decimal(20,2)"

_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_BR_NUMBER = r"\A-?[0-9]+\.?[0-9]*\z"
_SMALL_INT = r"\A[+-]?[0-9]+\z"


def parse_decimal_comma(text: Column) -> Column:
    """``1234,56`` or ``1234.56`` as ``decimal(20,2)``; anything else is null.

    The text is trimmed of surrounding white space and a comma becomes a point.
    Only an optional minus, digits and an optional point with digits are read,
    so thousands separators (``1.234,56``), exponents and junk give null, as do
    values with more than 18 integer digits.  Rounding is half away from zero.
    """
    return decimal_from_dotted(dotted_text(text))


def dotted_text(text: Column) -> Column:
    """Text trimmed of surrounding white space with a comma turned into a point."""
    from quarterbook.functions.text import strip_white

    return F.translate(strip_white(text), ",", ".")


def decimal_from_dotted(dotted: Column) -> Column:
    """``decimal(20,2)`` of text already passed through ``dotted_text``; else null."""
    return F.when(dotted.rlike(_PLAIN_NUMBER), dotted.try_cast(MONEY))


def parse_decimal_br(text: Column, default: Column | float | None = 0) -> Column:
    """Brazilian money as the fact load reads it.

    Every dot is removed and commas become points, on the untrimmed text.  An
    optional minus, digits, an optional point and optional digits make a number,
    rounded to 2 places half away from zero.  Anything else, null included,
    gives ``default`` (0.00 unless told otherwise; ``None`` keeps null).  Note
    that a dot decimal such as ``1234.56`` is read as ``123456.00``.
    """
    cleaned = F.translate(F.replace(text, F.lit("."), F.lit("")), ",", ".")
    value = F.when(cleaned.rlike(_BR_NUMBER), cleaned.try_cast(MONEY))
    if default is None:
        return value
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(value, fallback.cast(MONEY))


def br_number_ok(text: Column) -> Column:
    """True when text is null or parses under the summary load's money rule."""
    cleaned = F.translate(F.replace(text, F.lit("."), F.lit("")), ",", ".")
    return text.isNull() | (cleaned.rlike(_PLAIN_NUMBER) & cleaned.try_cast(MONEY).isNotNull())


def parse_money_strict(text: Column) -> Column:
    """Summary-load money: null stays null; dots removed, comma to point; else null."""
    cleaned = F.translate(F.replace(text, F.lit("."), F.lit("")), ",", ".")
    return F.when(cleaned.rlike(_PLAIN_NUMBER), cleaned.try_cast(MONEY))


def coerce_smallint(text: Column) -> Column:
    """Quarter or year text as ``smallint``: trimmed of spaces, sign and digits only."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_SMALL_INT), trimmed.try_cast("smallint"))


def round_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``scale`` places.

    Spark's decimal division keeps a limited number of digits, so rounding its
    result can be off on near-ties.  Here the quotient is taken as an integer
    of units of ``10**-scale``, the remainder is corrected exactly and the
    final half-unit test compares integers.  Null when ``den`` is 0 or null.
    """
    unit = F.lit(10**scale).cast("decimal(20,0)")
    a = F.abs(num.cast("decimal(38,4)")) * unit
    b = F.abs(den.cast("decimal(38,4)"))
    q0 = F.floor(F.try_divide(a, b)).cast("decimal(38,0)")
    r0 = a - q0 * b
    q1 = F.when(r0 < 0, q0 - 1).when(r0 >= b, q0 + 1).otherwise(q0)
    r1 = a - q1 * b
    q = F.when(r1 * 2 >= b, q1 + 1).otherwise(q1)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -q).otherwise(q)
    result = (signed.cast("decimal(38,0)") / unit).cast(f"decimal(38,{scale})")
    return F.when(den != 0, result)
