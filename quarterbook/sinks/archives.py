"""ZIP output written by executors, each archive under a temporary name then renamed.

A task that fails or is retried leaves at most a temporary file behind, never
a partial archive under the final name.
"""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook import storage
from quarterbook.executors import ship_package
from quarterbook.sources.archives import qualified
from quarterbook.sinks.delimited import format_lines

COPY_CHUNK = 1 << 20


def _write_zip(target: str, member: str, header: str | None, parts: list[str]) -> int:
    """Stream ``parts`` (text files) into one deflated member; return its data line count."""
    temporary = f"{target}.tmp-{uuid.uuid4().hex}"
    lines = 0
    with storage.open_output(temporary) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        with archive.open(member, "w", force_zip64=True) as dst:
            if header is not None:
                dst.write(header.encode("utf-8") + b"\n")
            for part in parts:
                with storage.open_input(part) as src:
                    while True:
                        chunk = src.read(COPY_CHUNK)
                        if not chunk:
                            break
                        lines += chunk.count(b"\n")
                        dst.write(chunk)
    storage.move(temporary, target)
    return lines


def zip_single_file(spark: SparkSession, source: str, target: str, member: str) -> DataFrame:
    """Package one file as a deflated ZIP with one member, in an executor task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for src, dst, name in zip(batch["source"], batch["target"], batch["member"], strict=True):
                n = _write_zip(dst, name, None, [src])
                yield pd.DataFrame({"target": [dst], "lines": [n]})

    ship_package(spark)
    job = spark.createDataFrame([(qualified(spark, source), qualified(spark, target), member)], "source string, target string, member string")
    result = job.mapInPandas(run, "target string, lines bigint")
    result.collect()
    return result


def write_period_archives(
    spark: SparkSession,
    rows: DataFrame,
    folder: str,
    period_cols: tuple[str, str] = ("year", "quarter"),
    name_pattern: str = "consolidado_{year}_{quarter}",
) -> DataFrame:
    """Write one deflated ZIP of ``;`` CSV per period and return a manifest.

    Rows are rendered to text and written in parallel, partitioned by period;
    then one task per period streams that period's part files into its
    archive behind a single header line.  Manifest columns: year, quarter,
    archive_name, member_name, data_rows.
    """
    ship_package(spark)
    year_col, quarter_col = period_cols
    header, line = format_lines(rows)
    folder = qualified(spark, folder)
    staged = f"{folder}/_staged_text"
    (
        rows.select(F.col(year_col), F.col(quarter_col), line.alias("value"))
        .write.mode("overwrite")
        .partitionBy(year_col, quarter_col)
        .option("lineSep", "\n")
        .text(staged)
    )
    periods = (
        spark.read.text(staged)
        .select(F.col(year_col).cast("smallint").alias(year_col), F.col(quarter_col).cast("smallint").alias(quarter_col))
        .distinct()
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for year, quarter in zip(batch[year_col], batch[quarter_col], strict=True):
                stem = name_pattern.format(year=year, quarter=quarter)
                y = "__HIVE_DEFAULT_PARTITION__" if pd.isna(year) else int(year)
                q = "__HIVE_DEFAULT_PARTITION__" if pd.isna(quarter) else int(quarter)
                parts = storage.list_files(f"{staged}/{year_col}={y}/{quarter_col}={q}", ".txt", missing_ok=False)
                n = _write_zip(f"{folder}/{stem}.zip", f"{stem}.csv", header, parts)
                out.append((year, quarter, f"{stem}.zip", f"{stem}.csv", n))
            yield pd.DataFrame(out, columns=[year_col, quarter_col, "archive_name", "member_name", "data_rows"])

    schema = f"{year_col} smallint, {quarter_col} smallint, archive_name string, member_name string, data_rows bigint"
    spread = periods.repartition(max(1, spark.sparkContext.defaultParallelism), year_col, quarter_col)
    manifest = spread.mapInPandas(run, schema)
    return manifest.write.mode("overwrite").parquet(f"{folder}/_manifest") or spark.read.parquet(f"{folder}/_manifest")


def read_zip_member(path: str, member: str) -> bytes:
    """Bytes of one member of a ZIP archive (for small checks and tests)."""
    with storage.open_input(path) as raw, zipfile.ZipFile(raw) as archive:
        return archive.read(member)


__all__ = ["read_zip_member", "write_period_archives", "zip_single_file"]
