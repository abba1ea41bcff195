"""Sketch-based dashboard figures: distinct listings, price quantiles, heavy hitters.

Each is a single aggregation whose per-group state is a fixed-size sketch (HyperLogLog,
a quantile summary, a frequent-items sketch), so partial aggregation before the shuffle
keeps the exchanged data small however hot a category is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktspur.operators.reports import clean_title
from marktspur.operators.sightings import clean_listings

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_K = 20
ITEMS_TRACKED = 8_192


def approx_distinct_listings_per_category(page_items: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct listings ever sighted per category (HyperLogLog++)."""
    kept = clean_listings(page_items)
    return kept.groupBy("category_id").agg(
        F.approx_count_distinct("listing_id", rsd).cast("bigint").alias("distinct_listings"))


def approx_price_quantiles(listings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of listing prices per category; each
    returned value is a price that occurs in the category."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (listings.where(F.col("price").isNotNull()).groupBy("category_id")
            .agg(F.count("price").alias("priced"), q.alias("q"))
            .select("category_id", "priced", F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90")))


def approx_title_heavy_hitters(listings: DataFrame, categories: DataFrame, k: int = HEAVY_HITTER_K,
                               tracked: int = ITEMS_TRACKED) -> DataFrame:
    """The k most repeated normalised titles per category name, from a frequent-items
    sketch per group; estimates never fall below the true count.  All tracked titles are
    ranked by estimate, then title, so that ties at the cut are settled by title."""
    cats = categories.select(F.col("id").alias("category_id"), "category_name")
    titled = listings.join(cats, "category_id").select("category_name", clean_title(F.col("title")).alias("t"))
    top = titled.groupBy("category_name").agg(
        F.expr(f"approx_top_k(t, {tracked}, {tracked})").alias("top"))
    ranked = F.slice(F.sort_array(F.transform("top", lambda h: F.struct((-h["count"]).alias("less"), h["item"].alias("item"),
                                                                        h["count"].alias("count")))), 1, k)
    return (top.select("category_name", F.explode(ranked).alias("h"))
            .select("category_name", F.col("h.item").alias("clean_title"),
                    F.col("h.count").cast("bigint").alias("est_count")))

