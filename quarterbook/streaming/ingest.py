"""Streaming consolidation and fact loading with exactly-once batch output.

Both jobs use ``foreachBatch``: every micro-batch writes its results into
folders named after the batch id, replacing them if the batch is replayed
after a failure, and the checkpoint records which input was consumed.  A
restart from the checkpoint therefore neither loses nor duplicates rows.

Ledger lines may arrive in any order, a member split over several batches
and its header after its data.  Arrived lines are kept in a landing table;
a data line is emitted in the batch in which both it and its member's
header are present for the first time, so each line is emitted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.schemas import schema

from quarterbook.operators import ledger
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.keys import assign_row_ids
from quarterbook.plans import warehouse
from quarterbook.sinks.files import is_file, list_dirs
from quarterbook.sinks.tables import EXPENSE_ROW_SCHEMA, FACT_SCHEMA, in_even_tasks
from quarterbook.tables import EXPENSE_EXPORTS, LEDGER_LINES, run_folder

LEDGER_SCHEMA = schema("line_id bigint, archive string, member string, line_no int, line string")
EXPORT_SCHEMA = schema(
    "line_id bigint, file_name string, cnpj string, razao_social string, trimestre string, ano string, "
    "valor_despesas string, suspeito string"
)


def _batches(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    found = []
    for d in list_dirs(spark, folder):
        name = d.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("batch_id="):
            n = int(name.split("=", 1)[1])
            if before is None or n < before:
                found.append(d)
    return found


def _read_batches(spark: SparkSession, folder: str, schema: StructType, before: int | None = None) -> DataFrame:
    dirs = _batches(spark, folder, before)
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)


class LedgerStream:
    """Consolidate a stream of ledger lines into ``folder/rows`` (one folder per batch).

    Every batch lands its lines bucketed by a hash of the member, and its
    header lines in a small side table.  The member catalog is built from the
    side table only; earlier lines are read back only from the buckets of
    members whose header arrived in this batch.
    """

    BUCKETS = 64
    LANDING_SCHEMA = schema("archive string, member string, line_no int, line string, arrival bigint")

    def __init__(self, folder: str):
        self.folder = folder
        self.landing = f"{folder}/landing"
        self.headers = f"{folder}/headers"
        self.rows = f"{folder}/rows"
        self.rejected = f"{folder}/rejected"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("archive", "member"), F.lit(self.BUCKETS)).cast("int")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.select(*ledger.LINE_KEY, "line").withColumn("arrival", F.lit(batch_id).cast("bigint"))
        bucketed = in_even_tasks(arrived.withColumn("bucket", self._bucket()), *ledger.LINE_KEY)
        bucketed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.landing}/batch_id={batch_id}")
        fresh = self._landed(spark, [f"{self.landing}/batch_id={batch_id}"])
        fresh.filter(F.col("line_no") == 1).write.mode("overwrite").parquet(f"{self.headers}/batch_id={batch_id}")
        headers = _read_batches(spark, self.headers, self.LANDING_SCHEMA, before=batch_id + 1)
        catalog = ledger.member_catalog_from_headers(headers).join(
            headers.select(*ledger.MEMBER_KEY, F.col("arrival").alias("header_arrival")), ledger.MEMBER_KEY
        )
        ready = catalog.filter(F.col("accepted"))
        new_headers = ready.filter(F.col("header_arrival") == batch_id).select(*ledger.MEMBER_KEY).cache()
        buckets = {r[0] for r in new_headers.select(self._bucket()).distinct().collect()}
        due = fresh
        present = []
        for landed in _batches(spark, self.landing, before=batch_id) if buckets else []:
            present += [d for d in list_dirs(spark, landed) if int(d.rsplit("bucket=", 1)[-1]) in buckets]
        if present:
            waiting = join_dimension(
                self._landed(spark, present), new_headers, ledger.MEMBER_KEY, "left_semi", spread=F.col("line_no")
            )
            due = fresh.unionByName(waiting)
        rows = ledger.expense_rows(ledger.expense_fields(due.drop("arrival"), ready))
        rows.write.mode("overwrite").parquet(f"{self.rows}/batch_id={batch_id}")
        rejected = catalog.filter(~F.col("accepted") & (F.col("header_arrival") == batch_id)).select(
            *ledger.MEMBER_KEY, "year", "quarter", "delimiter", "reason"
        )
        rejected.write.mode("overwrite").parquet(f"{self.rejected}/batch_id={batch_id}")
        new_headers.unpersist()

    def _landed(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.schema(self.LANDING_SCHEMA).parquet(*paths).select(*self.LANDING_SCHEMA.fieldNames())

    def result(self, spark: SparkSession) -> DataFrame:
        return _read_batches(spark, self.rows, EXPENSE_ROW_SCHEMA).select(*EXPENSE_ROW_SCHEMA.fieldNames())


class ExpenseStream:
    """Load a stream of expense export rows into ``folder/facts`` (one folder per batch).

    Row ids continue after the highest id of earlier batches, in ``line_id``
    order within a batch, so they are unique and positive but follow arrival.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.facts = f"{folder}/facts"
        self.rejected = f"{folder}/rejected"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = _read_batches(spark, self.facts, FACT_SCHEMA, before=batch_id)
        start = earlier.agg(F.coalesce(F.max("row_id"), F.lit(0))).first()[0]
        typed = warehouse.typed_expenses(batch)
        accepted = assign_row_ids(typed.filter(F.col("reason").isNull()), "line_id", int(start))
        accepted.select(*FACT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            f"{self.facts}/batch_id={batch_id}"
        )
        typed.filter(F.col("reason").isNotNull()).select("line_id", "reason", "cnpj", "trimestre", "ano").write.mode(
            "overwrite"
        ).parquet(f"{self.rejected}/batch_id={batch_id}")

    def result(self, spark: SparkSession) -> DataFrame:
        return _read_batches(spark, self.facts, FACT_SCHEMA).select(*FACT_SCHEMA.fieldNames())


def run_stream(
    source: DataFrame,
    sink,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Drain ``source`` into ``sink.process`` with a checkpoint, until no input is left."""
    query = (
        source.writeStream.foreachBatch(sink.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet table, stored as one file or as a folder of part files."""
    if is_file(spark, folder):  # a stream's path must be a folder
        folder, glob = folder.rsplit("/", 1)
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stream_ledger_ingest(
    spark: SparkSession, source_folder: str, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    sink = LedgerStream(folder)
    run_stream(file_stream(spark, source_folder, LEDGER_SCHEMA, glob, max_files_per_trigger), sink, f"{folder}/_checkpoint")
    return sink.result(spark)


def stream_expense_load(
    spark: SparkSession, source_folder: str, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    sink = ExpenseStream(folder)
    run_stream(file_stream(spark, source_folder, EXPORT_SCHEMA, glob, max_files_per_trigger), sink, f"{folder}/_checkpoint")
    return sink.result(spark)


def stream_ledger_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the ledger lines stored under ``root`` into the expense table."""
    return stream_ledger_ingest(spark, f"{root}/{LEDGER_LINES}.parquet", out or run_folder(spark, "stream_ledger"))


def stream_expense_load_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the expense export rows stored under ``root`` into the fact table."""
    return stream_expense_load(spark, f"{root}/{EXPENSE_EXPORTS}.parquet", out or run_folder(spark, "stream_expenses"))
