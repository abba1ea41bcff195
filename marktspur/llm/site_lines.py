"""Drop lines that much of a site repeats: menus, banners, licence notes, footers.

A line is boilerplate on a site when the share of the site's pages that contain it exceeds
a ratio.  Only hashes of lines are shuffled, counted per (site, line) after a map-side
combine, so a site with a third of all pages spreads over all tasks.  The boilerplate lines
of one site are at most (mean distinct lines a page) / ratio, however large the site is;
they come back to the pages as one short list per site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktspur.llm.tables import stored

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 5
FEWEST_PAGES = 3


def _line_key(line: Column) -> Column:
    """Hash of a line without the white space around it; null for a blank line."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(docs: DataFrame, text: str = "text", site: str = "source",
                      ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site that has boilerplate: ``site_key`` and its ``line_keys``.

    Pages of a site with the same text count as one page, so a page stored many times does
    not turn its own content into boilerplate.  ``min_pages`` keeps small sites, where one
    page is already a large share, from losing lines that only a few pages have; a site with
    fewer pages loses the lines that all of them have.  Two pages are too few to tell a menu
    from the text of a page that was revised.
    """
    pages = (docs.filter(F.col(text).isNotNull())
             .select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site_key"),
                     F.xxhash64(text).alias("page_key"),
                     F.array_distinct(F.array_compact(F.transform(F.split(text, "\n"), _line_key))).alias("keys"))
             .groupBy("site_key", "page_key").agg(F.first("keys").alias("keys")))
    pages = stored(pages, "site-lines")
    totals = pages.groupBy("site_key").agg(F.count("*").alias("site_pages"))
    return (pages.select("site_key", F.explode("keys").alias("line_key"))
            .groupBy("site_key", "line_key").agg(F.count("*").alias("line_pages"))
            .filter(F.col("line_pages") >= min(min_pages, FEWEST_PAGES))
            .join(totals, "site_key")
            .filter(F.col("line_pages") >= F.least(F.lit(min_pages), "site_pages"))
            .filter(F.col("line_pages") > ratio * F.col("site_pages"))
            .groupBy("site_key").agg(F.collect_set("line_key").alias("line_keys")))


def drop_boilerplate_lines(docs: DataFrame, text: str = "text", site: str = "source",
                           ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES,
                           dropped: str | None = None) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``; every row and column stays.

    ``dropped`` names an added column with the number of lines cut (null for a null text).
    A null text stays null; a null site is a site of its own; a text of nothing but
    boilerplate becomes empty; blank lines never count.  Repeated rows are treated alike.
    """
    found = stored(boilerplate_lines(docs, text, site, ratio, min_pages), "boilerplate")
    # Both sides get a struct, so no column of docs can clash with the names used here.
    rows = docs.select(F.struct("*").alias("row"),
                       F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site_key"))
    lines = F.split(F.col(f"row.`{text}`"), "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("line_keys", _line_key(line)), F.lit(False)))
    rows = rows.join(found, "site_key", "left").withColumn(
        "kept", F.when(F.col("line_keys").isNotNull(), kept))
    columns = [F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n"))
                .otherwise(F.col(f"row.`{c}`")).alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
               for c in docs.columns]
    if dropped:
        columns.append(F.when(F.col(f"row.`{text}`").isNotNull(),
                              F.coalesce(F.size(lines) - F.size("kept"), F.lit(0))).alias(dropped))
    return rows.select(*columns)
