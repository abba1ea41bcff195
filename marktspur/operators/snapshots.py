"""Per-run snapshot rows: price statistics per category and per keyword search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marktspur.functions.text import exact_avg, parse_price
from marktspur.operators.sightings import ok_targets, typed_items, distinct_items

SNAPSHOT_COLUMNS = ["run_id", "category_id", "scraped_at", "avg_price_sample", "min_price_sample",
                    "max_price_sample", "sample_size"]


def category_snapshot_from_sightings(sightings: DataFrame, outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per successfully captured (run, category): mean (exact, half up), min,
    max and count of the non-null prices of all its sightings -- zero prices, top ads
    and repeat sightings included.  An empty capture gives NULLs and size 0.

    ``sightings`` needs run_id, category_id, price (copies already removed).
    """
    stats = (sightings.groupBy("run_id", "category_id")
             .agg(exact_avg(F.col("price")).alias("avg_price_sample"),
                  F.min("price").alias("min_price_sample"),
                  F.max("price").alias("max_price_sample"),
                  F.count("price").cast("int").alias("sample_size")))
    ok = ok_targets(outcomes).select("run_id", F.col("target_id").alias("category_id"))
    started = runs.select(F.col("id").alias("run_id"), F.col("started_at").alias("scraped_at"))
    return (ok.join(stats, ["run_id", "category_id"], "left")
            .join(started, "run_id", "left")
            .select("run_id", "category_id", "scraped_at", "avg_price_sample", "min_price_sample",
                    "max_price_sample", F.coalesce(F.col("sample_size"), F.lit(0)).alias("sample_size")))


def category_snapshot(page_items: DataFrame, outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Snapshot rows from raw page items (copies removed, untrackable rows dropped)."""
    priced = typed_items(distinct_items(page_items)).select("run_id", "category_id", "price")
    return category_snapshot_from_sightings(priced, outcomes, runs)


def _median(prices: Column) -> Column:
    """Median of an array of prices; the mean of the middle two, rounded half up, if their number is even."""
    ordered, n = F.sort_array(prices), F.size(prices)
    low = F.try_element_at(ordered, F.floor((n + 1) / 2).cast("int"))
    high = F.try_element_at(ordered, (F.floor(n / 2) + 1).cast("int"))
    return F.round((low + high) / 2, 2).cast("decimal(10,2)")


def keyword_price_trends(keyword_items: DataFrame, keyword_pages: DataFrame, keywords: DataFrame,
                         window_runs: int = 7) -> DataFrame:
    """Median page-1 price per keyword and run, alone and pooled over the last runs with prices.

    ``keyword_items`` holds the containers of older runs; ``keyword_pages`` (parsed first
    pages) serves the runs that have none there.  A page has a few dozen containers, so the
    pooled prices of a window are a short list.
    """
    pair = ["run_id", "keyword_id"]
    stored = (keyword_items.select(*pair, "item_idx", "observed_at", "price_text").distinct()
              .groupBy(*pair).agg(F.collect_list(parse_price(F.col("price_text"))).alias("prices")))
    parsed = (keyword_pages.where((F.col("target_type") == "keyword") & (F.col("page_num") == 1) & F.col("has_html"))
              .select("run_id", F.col("target_id").alias("keyword_id"), F.array_compact(
                  F.transform("items", lambda item: parse_price(item["price_text"]))).alias("prices"))
              .join(stored.select(*pair), pair, "left_anti"))
    recent = Window.partitionBy("keyword_id").orderBy("run_id").rowsBetween(1 - window_runs, 0)
    names = keywords.select(F.col("id").alias("keyword_id"), "keyword")
    return (stored.unionByName(parsed).where(F.size("prices") > 0)
            .withColumn("pooled", F.flatten(F.collect_list("prices").over(recent)))
            .join(names, "keyword_id", "left")
            .select(*pair, "keyword", F.size("prices").cast("bigint").alias("prices"),
                    _median(F.col("prices")).alias("median_price"), _median(F.col("pooled")).alias("rolling_median")))
