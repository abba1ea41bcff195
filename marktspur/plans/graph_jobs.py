"""Repost graph and sketch jobs: each takes a session and a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marktspur.operators import approx as A
from marktspur.operators import graph as G
from marktspur.plans.replay_jobs import checkpointed
from marktspur.sources.tables import Tables


def repost_chains(spark: SparkSession, location: str) -> DataFrame:
    """Where each reposted listing's offer lives now."""
    return G.repost_chains(Tables(spark, location).listings, checkpointed(spark))


def repost_families(spark: SparkSession, location: str) -> DataFrame:
    """Listings grouped into families joined by repost links."""
    return G.repost_families(Tables(spark, location).listings, checkpointed(spark))


def approx_distinct_listings_per_category(spark: SparkSession, location: str) -> DataFrame:
    """Estimated number of distinct listings sighted per category."""
    return A.approx_distinct_listings_per_category(Tables(spark, location).page_items)


def approx_price_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of listing prices per category."""
    return A.approx_price_quantiles(Tables(spark, location).listings)


def approx_title_heavy_hitters(spark: SparkSession, location: str) -> DataFrame:
    """The most repeated titles per category name, from one sketch pass."""
    t = Tables(spark, location)
    return A.approx_title_heavy_hitters(t.listings, t.categories)
