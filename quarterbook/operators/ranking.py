"""First and last rows per key, top-k and full deterministic orderings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.operators.keys import number_rows


def _ends(carried: list[str], first: dict[str, str], last: dict[str, str], order: Column) -> list[Column]:
    """The carried columns of the rows with the least and the greatest ``order``."""
    return [F.min_by(first[c], order).alias(f"first_{c}") for c in carried] + [
        F.max_by(last[c], order).alias(f"last_{c}") for c in carried
    ]


def endpoints(rows: DataFrame, key: str = "operator_id", order: tuple[str, ...] = ("year", "quarter", "row_id"), carry: tuple[str, ...] = ("row_id", "year", "quarter", "amount")) -> DataFrame:
    """Per key, the first and last row by ``order`` as structs ``first`` and ``last``.

    ``order`` is the period (``year, quarter``), followed by a column that tells
    rows of one period apart if there may be several.  Two aggregations find the
    ends, first of every period and then of every key.  Each compares one number
    and keeps numbers only, so Spark updates its buffers in place in a hash
    table: rows are neither sorted nor, beyond one per period and task, shuffled.
    """
    own = [c for c in carry if c not in ("year", "quarter")]
    if len(order) > 2:
        plain = {c: c for c in own}
        rows = rows.groupBy(key, "year", "quarter").agg(*_ends(own, plain, plain, F.col(order[2])))
        first, last = {c: f"first_{c}" for c in own}, {c: f"last_{c}" for c in own}
    else:
        first = last = {c: c for c in own}
    periods = {"year": "year", "quarter": "quarter"}
    period = F.col("year").cast("int") * 10 + F.col("quarter")
    found = rows.groupBy(key).agg(*_ends(list(carry), periods | first, periods | last, period))
    return found.select(key, *[F.struct(*[F.col(f"{end}_{c}").alias(c) for c in carry]).alias(end) for end in ("first", "last")])


def pair_endpoints(rows: DataFrame, key: str = "operator_id") -> DataFrame:
    """One row per key with the first and last row's row_id, year, quarter and amount."""
    ends = endpoints(rows, key)
    cols = [key]
    for end in ("first", "last"):
        for c in ("row_id", "year", "quarter", "amount"):
            cols.append(F.col(f"{end}.{c}").alias(f"{end}_{c}"))
    return ends.select(*cols)


def first_last_per_key(rows: DataFrame, key: str = "operator_id") -> DataFrame:
    """Two rows per key, ``end_name`` first and last."""
    ends = endpoints(rows, key)
    both = F.explode(
        F.array(
            F.struct(F.lit("first").alias("end_name"), F.col("first").alias("r")),
            F.struct(F.lit("last").alias("end_name"), F.col("last").alias("r")),
        )
    )
    return ends.select(key, both.alias("e")).select(
        key, "e.end_name", "e.r.row_id", "e.r.year", "e.r.quarter", "e.r.amount"
    )


def top_k(df: DataFrame, order: list[Column], k: int, position: str | None = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order); optionally numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    if position is None:
        return top
    # At most k rows: a window over them is bounded by the parameter, not the data.
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def position_rows(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Number every row 1..n in ``order`` (a total order) without a single-partition window."""
    return number_rows(df, order, out=out)
