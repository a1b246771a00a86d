"""Helpers that the operators of this subpackage have in common."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.executors import ship_package
from quarterbook.tables import run_folder

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
LABELS = "labels"
CONVERSATIONS = "conversations"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that survive a lost executor, and
    costly work above this point never runs twice.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def id_remainder(column: str | Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``; a null id counts as the empty text."""
    col = F.col(column) if isinstance(column, str) else column
    text = F.coalesce(col.cast("string"), F.lit(""))
    return F.crc32(F.encode(text, "UTF-8")) % modulus


def map_batches(
    df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str
) -> DataFrame:
    """Run ``work`` over the Arrow batches of each partition; it yields columns by name."""
    ship_package(df.sparkSession)
    fields = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow
            )

    return df.mapInArrow(run, fields)


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, with as many underscores appended as it takes to clash with no column."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the running job wrote itself and has replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
