"""Deal jobs: each takes a session and a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktspur.operators import deals as D
from marktspur.operators import lifecycle as L
from marktspur.operators.sightings import first_sightings_run
from marktspur.plans.replay_jobs import checkpointed
from marktspur.session import scratch_path
from marktspur.sources.tables import Tables, write_and_read


def keyword_baselines(spark: SparkSession, location: str) -> DataFrame:
    """Latest average price per active keyword."""
    t = Tables(spark, location)
    return D.keyword_baselines(t.search_keywords, t.search_snapshots)


def keyword_title_matches(spark: SparkSession, location: str) -> DataFrame:
    """Listing and active keyword pairs where the title holds the keyword."""
    t = Tables(spark, location)
    return D.keyword_title_matches(t.listings, t.search_keywords)


def keyword_case_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Keywords that differ only in case."""
    return D.keyword_case_collisions(Tables(spark, location).search_keywords)


def run_deals(spark: SparkSession, location: str, run_id: int | None = None,
              threshold: str = D.DEAL_THRESHOLD) -> DataFrame:
    """Deals of one run joined with the merged listing rows they alert about."""
    t = Tables(spark, location)
    if run_id is None:
        run_id = first_sightings_run(t.page_items)
    run = L.prepare_run_from_tables(t.listings, t.page_items, t.target_outcomes, t.categories, run_id,
                                    checkpointed(spark))
    new = run.merged.where(F.col("is_new") & (F.col("status") == "active"))
    baselines = D.keyword_baselines(t.search_keywords, t.search_snapshots)
    deals = D.detect_deals(new.select("listing_id", "title", "price"), baselines, threshold)
    return deals.join(new.select("listing_id", "title", "location", "listing_url", "thumbnail_url",
                                 "seller_rating"), "listing_id")


def detect_deals(spark: SparkSession, location: str, run_id: int | None = None) -> DataFrame:
    """New listings of the run at or below 70% of a matching keyword's average."""
    return run_deals(spark, location, run_id).select("listing_id", "keyword_id", "keyword_lc",
                                                     "avg_price", "price")


def build_deal_alerts(spark: SparkSession, location: str, run_id: int | None = None,
                      outbox: str | None = None) -> DataFrame:
    """Alert outbox rows (one per deal and channel) for the run's deals, written as the
    outbox table that a delivery service reads."""
    return write_and_read(spark, D.build_deal_alerts(run_deals(spark, location, run_id)),
                          outbox or scratch_path(spark, "alert-outbox"))
