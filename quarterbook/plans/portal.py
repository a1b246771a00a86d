"""Discovery on the open-data portal: periods available and the files of each.

Periods are chosen from the index pages alone, before any archive is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.periods import parse_period
from quarterbook.sources.listing import listing_links
from quarterbook.tables import LISTING_PAGES, read_table


def folder_year(url: F.Column) -> F.Column:
    """The last path segment of exactly four digits (a subfolder inherits its year folder's)."""
    segments = F.split(F.regexp_replace(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", ""), "/")
    years = F.filter(segments, lambda s: s.rlike(r"\A[0-9]{4}\z"))
    return F.try_element_at(years, F.lit(-1)).cast("int")


def files_by_period(links: DataFrame) -> DataFrame:
    """Archive links grouped by the period in their names, kept when the year matches the folder."""
    archives = links.filter(F.col("kind") == "archive").withColumn("folder_year", folder_year(F.col("url")))
    archives = archives.filter(F.col("folder_year").isNotNull())
    period = parse_period(F.col("href"), F.col("folder_year"))
    dated = archives.select(
        period["year"].alias("year"),
        period["quarter"].alias("quarter"),
        "folder_year",
        F.concat(F.col("url"), F.col("href")).alias("link"),
    )
    kept = dated.filter(F.col("quarter").isNotNull() & (F.col("year") == F.col("folder_year")))
    return kept.groupBy("year", "quarter").agg(F.array_sort(F.collect_list("link")).alias("files"))


def latest_periods(periods: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` rows with the greatest (year, quarter); gaps are skipped, not filled."""
    return periods.orderBy(F.desc("year"), F.desc("quarter")).limit(n)


def listing_links_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_links(read_table(spark, root, LISTING_PAGES))


def files_by_period_job(spark: SparkSession, root: str) -> DataFrame:
    return files_by_period(listing_links(read_table(spark, root, LISTING_PAGES)))


def latest_periods_job(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return latest_periods(files_by_period(listing_links(read_table(spark, root, LISTING_PAGES))), n)
