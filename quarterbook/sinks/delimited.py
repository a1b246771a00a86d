"""Delimited text output.

``write_semicolon_csv`` writes a partitioned CSV dataset in parallel.
``format_lines`` renders rows as exact text lines (quoting only where
needed, two-decimal money), and ``write_single_csv`` writes one file when a
consumer needs exactly one; that last step runs in a single task by nature,
so it is used only for report-sized outputs or where one file is required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from quarterbook.sinks.textfiles import join_text_parts
from quarterbook.sources.archives import qualified


def write_semicolon_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as ``;``-separated CSV with header; strings are written untrimmed."""
    writer = (
        df.write.mode(mode)
        .option("sep", ";")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def quote_field(value: Column, sep: str = ";") -> Column:
    """Text as is, quoted with doubled quotes only when it holds the separator, a quote or a line break."""
    needs = value.contains(sep) | value.contains('"') | value.contains("\n") | value.contains("\r")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(value), F.lit(""))


def money_text(value: Column) -> Column:
    """Optional minus, digits, a point and exactly two digits; null as empty."""
    return F.coalesce(value.cast("decimal(38,2)").cast("string"), F.lit(""))


def format_lines(df: DataFrame, sep: str = ";") -> tuple[str, Column]:
    """Header text and a Column rendering each row as one delimited line.

    Decimal and floating columns are written with two decimals, rounded half
    away from zero; other columns as text.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (DecimalType, DoubleType, FloatType)):
            rounded = F.round(c, 2) if not isinstance(field.dataType, DecimalType) else c
            parts.append(money_text(rounded))
        else:
            parts.append(quote_field(c.cast("string"), sep))
    header = sep.join(df.columns)
    return header, F.concat_ws(sep, *parts)


def write_single_csv(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    sep: str = ";",
    order_by: list[str] | None = None,
    hidden: list[str] | None = None,
) -> str:
    """Write ``df`` as exactly one delimited file at ``path`` and return that path.

    Rows are rendered, and sorted by ``order_by`` (column names, ascending),
    in parallel into text parts; one task then only joins the bytes of the
    parts behind the header line.  An earlier file at ``path`` is replaced.
    Columns in ``hidden`` may order the rows but are not written.
    """
    header, line = format_lines(df.drop(*(hidden or [])), sep)
    keys = order_by or []
    body = df.select(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(keys)], line.alias("value"))
    if keys:
        body = body.orderBy(*[f"__o{i}" for i in range(len(keys))])
    target = qualified(spark, path)
    staged = f"{target}.parts"
    body.select("value").write.mode("overwrite").option("lineSep", "\n").text(staged)
    join_text_parts(spark, header, {target: staged})
    return path
