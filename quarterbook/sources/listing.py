"""Links of already-fetched directory index pages.

Anchors are extracted with a native regular expression after HTML comments
are removed, then classed by the shape of their ``href``.  Everything runs as
column expressions on the page rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Opening <a> tags with an href attribute; group 1 is the quoted value.
ANCHOR_HREF = r"""(?i)<a\s[^>]*?\bhref\s*=\s*("[^"]*"|'[^']*')"""
COMMENT = r"<!--[\s\S]*?-->"


def link_kind(href: F.Column) -> F.Column:
    """year, archive, subfolder, csv or other; the first rule that holds wins."""
    return (
        F.when(href.rlike(r"\A[0-9]+/\z"), F.lit("year"))
        .when(href.endswith(".zip"), F.lit("archive"))
        .when(href.endswith("/") & (href != "../") & ~href.startswith("/"), F.lit("subfolder"))
        .when(F.lower(href).endswith(".csv"), F.lit("csv"))
        .otherwise(F.lit("other"))
    )


def listing_links(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href, in page order: page_id, url, position, href, kind, first_csv."""
    text = F.regexp_replace(F.col("html"), COMMENT, "")
    quoted = F.regexp_extract_all(text, F.lit(ANCHOR_HREF), 1)
    exploded = pages.select("page_id", "url", F.posexplode(quoted).alias("pos", "quoted"))
    href = F.col("quoted").substr(F.lit(2), F.length("quoted") - 2)
    links = exploded.select(
        "page_id", "url", (F.col("pos") + 1).cast("int").alias("position"), href.alias("href")
    ).withColumn("kind", link_kind(F.col("href")))
    first = F.min(F.when(F.col("kind") == "csv", F.col("position"))).over(Window.partitionBy("page_id"))
    return links.withColumn("first_csv", F.coalesce(F.col("position") == first, F.lit(False)))
