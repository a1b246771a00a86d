"""Row-level quality flags, key requirements, the magnitude guard and constraint reports.

No operator here drops a row silently: flags are added as columns, and
filters return their complement as rejects.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.text import is_six_digits, strip_space, strip_white

# Amounts at or beyond this magnitude are treated as absurd by the reports.
DEFAULT_MAGNITUDE_LIMIT = 1_000_000_000


class Split(NamedTuple):
    kept: DataFrame
    rejected: DataFrame


def validate_rows(rows: DataFrame) -> DataFrame:
    """Add ``id_valid``, ``amount_valid``, ``name_valid`` and ``row_valid``; no row dropped.

    ``row_valid`` is ``id_valid and amount_valid``: the name is reported but not
    required.  No flag is ever null and no check digit is tested.
    """
    name = strip_white(F.col("legal_name"))
    return rows.withColumns(
        {
            "id_valid": is_six_digits(F.col("operator_id")),
            "amount_valid": F.coalesce(F.col("amount") > 0, F.lit(False)),
            "name_valid": F.coalesce(name != "", F.lit(False)),
        }
    ).withColumn("row_valid", F.col("id_valid") & F.col("amount_valid"))


def require_key(rows: DataFrame, key: str, out: str = "operator_id") -> Split:
    """Keep rows whose ``key``, trimmed of spaces, is neither null nor empty.

    The trimmed key is written to ``out``; dropped rows come back as rejects.
    """
    trimmed = strip_space(F.col(key))
    with_key = rows.withColumn(out, trimmed)
    present = F.coalesce(F.col(out) != "", F.lit(False))
    return Split(with_key.filter(present), with_key.filter(~present))


def magnitude_guard(amount: Column, limit: float | int | None = DEFAULT_MAGNITUDE_LIMIT) -> Column:
    """``-limit < amount < limit`` written as a two-sided range so it reaches the scan."""
    if limit is None:
        return F.lit(True)
    bound = F.lit(limit).cast("decimal(20,2)")
    return (amount > -bound) & (amount < bound)


def within_magnitude(rows: DataFrame, limit: float | int | None = DEFAULT_MAGNITUDE_LIMIT) -> DataFrame:
    """Rows whose amount lies strictly within plus or minus ``limit``."""
    return rows.filter(magnitude_guard(F.col("amount"), limit))
