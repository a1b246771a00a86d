"""Jobs that store their results: period tables, period folders, archives and resumable ingest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.operators import ledger
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.keys import number_rows
from quarterbook.plans import warehouse
from quarterbook.plans.ingest import consolidate
from quarterbook.plans.layouts import filter_files_by_keywords
from quarterbook.sinks import tables
from quarterbook.sinks.archives import write_period_archives
from quarterbook.sinks.files import exists, list_dirs, rename
from quarterbook.tables import EXPENSE_EXPORTS, LEDGER_LINES, read_table, run_folder

CANONICAL_COLUMNS = [
    ledger.ENTRY_DATE,
    ledger.OPERATOR_ID,
    ledger.ACCOUNT_CODE,
    ledger.DESCRIPTION,
    ledger.OPENING,
    ledger.CLOSING,
]


def normalized_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Data lines of readable members with their fields under canonical column names.

    ``other_fields`` holds every further field of the line as JSON, each with
    its header and value: columns without a canonical name, and all but the
    first of those that share one.
    """
    pos = {c: F.coalesce(F.array_position("names", c), F.lit(0)).cast("int") for c in CANONICAL_COLUMNS}
    layout = catalog.filter(F.col("delimiter").isNotNull()).select(
        *ledger.MEMBER_KEY, "year", "quarter", "delimiter", "headers", F.array(*pos.values()).alias("named")
    )
    joined = ledger.attach_layout(lines, layout, ["year", "quarter", "delimiter", "headers", "named"])
    split = joined.withColumn("fields", ledger.split_fields(F.col("text"), F.col("delimiter")))
    others = F.transform(
        F.array_except(F.sequence(F.lit(1), F.size("fields")), F.col("named")),
        lambda i: F.struct(
            i.alias("field_no"),
            F.try_element_at("headers", i).alias("header"),
            ledger.unquote(F.try_element_at("fields", i)).alias("value"),
        ),
    )
    named = {c: ledger.field_at(F.col("fields"), F.col("named")[i]) for i, c in enumerate(CANONICAL_COLUMNS)}
    picked = ledger.compute_once(split, [*ledger.LINE_KEY, "year", "quarter"], {"others": others, **named})
    return picked.select(
        *ledger.LINE_KEY,
        "year",
        "quarter",
        F.when(F.size("others") > 0, F.to_json("others")).alias("other_fields"),
        *CANONICAL_COLUMNS,
    )


def write_by_period(lines: DataFrame, folder: str) -> None:
    """Store the data lines of expense-statement members in one CSV folder per period.

    A rerun replaces only the periods present in it.
    """
    catalog = ledger.member_catalog_from_headers(lines)
    kept = filter_files_by_keywords(lines).filter("kept").select(*ledger.MEMBER_KEY)
    rows = normalized_lines(lines, catalog.join(kept, ledger.MEMBER_KEY, "left_semi"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("escape", '"')
        .partitionBy("year", "quarter")
        .csv(folder)
    )


def period_folder_counts(spark: SparkSession, folder: str) -> DataFrame:
    stored = spark.read.option("header", True).option("escape", '"').csv(folder)
    return stored.groupBy(
        F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter")
    ).agg(F.count("*").alias("rows"))


def write_by_period_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = f"{out or run_folder(spark, 'write_by_period')}/periods"
    write_by_period(read_table(spark, root, LEDGER_LINES), folder)
    return period_folder_counts(spark, folder)


def write_archives_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    rows = consolidate(read_table(spark, root, LEDGER_LINES)).rows
    return write_period_archives(spark, rows, out or run_folder(spark, "write_archives"))


def write_table_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the loaded facts in two appends (years up to 2023, then the rest) and read them back."""
    path = f"{out or run_folder(spark, 'write_table')}/expenses"
    facts = warehouse.load_expenses(read_table(spark, root, EXPENSE_EXPORTS)).accepted
    staged = f"{path}__staged"
    facts.write.mode("overwrite").parquet(staged)
    stored = spark.read.parquet(staged)
    tables.write_fact_batch(stored.filter(F.col("year") <= 2023), path, "append")
    tables.write_fact_batch(stored.filter(F.col("year") > 2023), path, "append")
    return tables.read_partitioned(spark, path, tables.FACT_SCHEMA)


def append_quarter(rows: DataFrame, path: str, year: int, quarter: int) -> None:
    """Replace the (year, quarter) partition of the expense table with that quarter's rows."""
    part = rows.filter((F.col("year") == year) & (F.col("quarter") == quarter))
    tables.replace_partitions(part.select(*tables.EXPENSE_ROW_SCHEMA.fieldNames()), path)


def append_quarter_facts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append every quarter once, rerun one quarter, and read the table back.

    The consolidated rows are staged once, partitioned by period, so each
    quarter's run reads only its own partition.
    """
    folder = out or run_folder(spark, "append_quarter_facts")
    staged = f"{folder}/staged"
    consolidate(read_table(spark, root, LEDGER_LINES)).rows.write.mode("overwrite").partitionBy(
        "year", "quarter"
    ).parquet(staged)
    rows = tables.read_partitioned(spark, staged, tables.EXPENSE_ROW_SCHEMA)
    periods = [(r.year, r.quarter) for r in rows.select("year", "quarter").distinct().collect()]
    table = f"{folder}/expenses"
    for year, quarter in periods:
        append_quarter(rows, table, year, quarter)
    if periods:
        append_quarter(rows, table, *periods[0])
    return tables.read_partitioned(spark, table, tables.EXPENSE_ROW_SCHEMA)


# ---------------------------------------------------------------------------
# Resumable ingest
# ---------------------------------------------------------------------------


class StopRequested(RuntimeError):
    """Raised when a resumable run is told to stop after a number of batches."""


def stage_new_members(spark: SparkSession, lines: DataFrame, folder: str, members_per_batch: int) -> None:
    """Copy the lines of members not staged yet to ``folder/staged``, dealt into batches.

    Header lines tell which members are new; only if some are, their lines are
    read, once.  The copy appears in one step by renaming its folder.
    """
    members = ledger.member_catalog_from_headers(lines).select(*ledger.MEMBER_KEY)
    earlier = list_dirs(spark, f"{folder}/staged")
    if earlier:
        known = spark.read.parquet(*[f"{d}/members" for d in earlier]).select(*ledger.MEMBER_KEY)
        members = members.join(known, ledger.MEMBER_KEY, "left_anti")
        if members.isEmpty():
            return
    temporary = f"{folder}/_tmp-{uuid.uuid4().hex}"
    # Members are numbered in (archive, member) order on the executors.
    numbered = number_rows(members, ["archive", "member"], out="position").select(
        *ledger.MEMBER_KEY, F.floor((F.col("position") - 1) / members_per_batch).cast("int").alias("batch")
    )
    numbered.write.parquet(f"{temporary}/members")
    dealt = join_dimension(
        lines.select(*ledger.LINE_KEY, "line"), spark.read.parquet(f"{temporary}/members"), ledger.MEMBER_KEY, "inner", spread=F.col("line_no")
    )
    tables.in_even_tasks(dealt, *ledger.LINE_KEY).write.partitionBy("batch").parquet(f"{temporary}/lines")
    rename(spark, temporary, f"{folder}/staged/{uuid.uuid4().hex}")


def resumable_consolidate(
    spark: SparkSession,
    lines: DataFrame,
    folder: str,
    members_per_batch: int = 8,
    stop_after: int | None = None,
) -> DataFrame:
    """Consolidate member by member batch, recording finished members; safe to restart.

    The lines are staged once, by batch, so every batch reads its own lines
    alone and a restart reads header lines only.  Each batch writes its rows and
    a record of its members (with row counts) into one folder under a temporary
    name and then renames it into ``folder/batches``, so a member's rows and its
    record appear together.  Batches found there are not done again.
    ``stop_after`` stops the run after that many new batches (to exercise restarts).
    """
    stage_new_members(spark, lines, folder, members_per_batch)
    made = 0
    for staged in list_dirs(spark, f"{folder}/staged"):
        members = spark.read.parquet(f"{staged}/members")
        for batch in range(members.agg(F.max("batch")).first()[0] + 1 if not members.isEmpty() else 0):
            target = f"{folder}/batches/{staged.rsplit('/', 1)[-1]}-{batch}"
            if exists(spark, target):
                continue
            if stop_after is not None and made >= stop_after:
                raise StopRequested(f"stopped after {made} batches")
            temporary = f"{folder}/_tmp-{uuid.uuid4().hex}"
            consolidate(spark.read.parquet(f"{staged}/lines/batch={batch}")).rows.write.parquet(f"{temporary}/rows")
            stored = spark.read.schema(tables.EXPENSE_ROW_SCHEMA).parquet(f"{temporary}/rows")
            counts = stored.groupBy(*ledger.MEMBER_KEY).agg(F.count("*").alias("rows"))
            record = members.filter(F.col("batch") == batch).join(counts, ledger.MEMBER_KEY, "left").select(
                *ledger.MEMBER_KEY, F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
            )
            record.write.parquet(f"{temporary}/record")
            rename(spark, temporary, target)
            made += 1
    return resumed_rows(spark, folder)


def resumed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of every committed batch."""
    committed = list_dirs(spark, f"{folder}/batches")
    if not committed:
        return spark.createDataFrame([], tables.EXPENSE_ROW_SCHEMA)
    stored = spark.read.schema(tables.EXPENSE_ROW_SCHEMA).parquet(*[f"{d}/rows" for d in committed])
    return stored.select(*tables.EXPENSE_ROW_SCHEMA.fieldNames())


def resume_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the resumable ingest, stop it twice midway, restart, and return the final rows."""
    folder = out or run_folder(spark, "resume_ingest")
    lines = read_table(spark, root, LEDGER_LINES)
    for stop in (1, 2):
        try:
            resumable_consolidate(spark, lines, folder, stop_after=stop)
        except StopRequested:
            pass
    return resumable_consolidate(spark, lines, folder)
