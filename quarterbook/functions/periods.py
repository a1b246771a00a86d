"""Year and quarter from file names such as ``1T2024.csv`` or ``2024_1_trimestre.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Text after the last slash of a path."""
    return F.substring_index(path, "/", -1)


def _tokens(name: Column) -> Column:
    lowered = F.replace(F.lower(name), F.lit(".zip"), F.lit(""))
    return F.split(F.translate(lowered, "-.", "__"), "_")


def _last(values: Column) -> Column:
    return F.try_element_at(F.array_compact(values), F.lit(-1))


def parse_period(name: Column, default_year: Column | int | None = None) -> Column:
    """Return ``struct<year:int, quarter:int>`` parsed from a file name.

    The name is lower-cased, ``.zip`` is deleted, ``-`` and ``.`` become ``_``
    and the result is split on ``_``.  Tokens are scanned left to right and a
    later match overwrites an earlier one, separately for year and quarter:

    * a token of exactly four digits is the year;
    * a token starting with one digit and ``t`` gives that digit as quarter,
      and four digits right after the ``t`` are the year (``1t2024``);
    * an all-digit token followed by a token starting with ``trimestre`` is
      the quarter, as a whole number.

    Nothing is range-checked, so ``5T2024`` gives quarter 5.  When no year is
    found, ``default_year`` is used (null when not given).
    """
    tokens = _tokens(name)
    n = F.size(tokens)

    def year_of(t: Column) -> Column:
        return (
            F.when(t.rlike(r"\A[0-9]{4}\z"), t.try_cast("int"))
            .when(t.rlike(r"\A[0-9]t[0-9]{4}\z"), F.substring(t, 3, 4).try_cast("int"))
        )

    def quarter_of(t: Column, i: Column) -> Column:
        following = F.try_element_at(tokens, i + 2)
        return (
            F.when(t.rlike(r"\A[0-9]t"), F.substring(t, 1, 1).try_cast("int"))
            .when(
                t.rlike(r"\A[0-9]+\z") & (i + 1 < n) & F.startswith(following, F.lit("trimestre")),
                t.try_cast("int"),
            )
        )

    year = _last(F.transform(tokens, year_of))
    quarter = _last(F.transform(tokens, quarter_of))
    if default_year is not None:
        fallback = default_year if isinstance(default_year, Column) else F.lit(default_year)
        year = F.coalesce(year, fallback.cast("int"))
    return F.struct(year.cast("int").alias("year"), quarter.cast("int").alias("quarter"))
