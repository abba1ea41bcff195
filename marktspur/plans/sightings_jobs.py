"""Jobs over captured page items: each takes a session and a table location.

A location is a folder holding the tracker's tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktspur.operators import lifecycle as L
from marktspur.operators import sightings as S
from marktspur.plans.replay_jobs import checkpointed
from marktspur.session import scratch_path
from marktspur.sources.tables import Tables, write_version


def dedupe_page_items(spark: SparkSession, location: str) -> DataFrame:
    """Page items stored more than once collapse to one row with their copy count."""
    return S.dedupe_page_items(Tables(spark, location).page_items)


def normalize_prices(spark: SparkSession, location: str) -> DataFrame:
    """Every distinct price text with the decimal price it denotes."""
    return S.normalize_prices(Tables(spark, location).page_items)


def clean_listings(spark: SparkSession, location: str) -> DataFrame:
    """Containers that can be tracked, with ids recovered and links made absolute."""
    return S.clean_listings(Tables(spark, location).page_items)


def tag_listings(spark: SparkSession, location: str) -> DataFrame:
    """Top-ad flag, seller rating and thumbnail of every container."""
    return S.tag_listings(Tables(spark, location).page_items)


def organic_rank(spark: SparkSession, location: str) -> DataFrame:
    """Rank of each sighting among the organic listings of its category and run."""
    return S.organic_rank(Tables(spark, location).page_items)


def sightings_from_items(spark: SparkSession, location: str) -> DataFrame:
    """Typed, cleaned and ranked sightings of every run."""
    return S.sightings_from_items(Tables(spark, location).page_items)


def repeat_sightings(spark: SparkSession, location: str) -> DataFrame:
    """Listings seen at two or more positions of one run (the list shifted)."""
    sightings = S.sightings_from_items(Tables(spark, location).page_items)
    key = F.struct("category_id", "page_num", "item_idx")
    return (sightings.groupBy("run_id", "listing_id")
            .agg(F.count("*").alias("positions"), F.min(key).alias("f"), F.max(key).alias("l"))
            .where(F.col("positions") >= 2)
            .select("run_id", "listing_id", "positions",
                    F.col("f.category_id").alias("first_category_id"),
                    F.col("f.page_num").alias("first_page"), F.col("f.item_idx").alias("first_idx"),
                    F.col("l.category_id").alias("last_category_id"),
                    F.col("l.page_num").alias("last_page"), F.col("l.item_idx").alias("last_idx")))


def listing_sighting_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per listing: runs and sightings, first and last time seen, best and worst rank."""
    sightings = S.sightings_from_items(Tables(spark, location).page_items)
    return (sightings.groupBy("listing_id")
            .agg(F.countDistinct("run_id").alias("runs_seen"),
                 F.count("*").alias("sightings"),
                 F.min("observed_at").alias("first_observed"),
                 F.max("observed_at").alias("last_observed"),
                 F.countDistinct("category_id").alias("categories"),
                 F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"),
                 F.count_if(F.col("is_topad")).alias("topad_sightings")))


def _first_run(spark: SparkSession, location: str, run_id: int | None) -> tuple[Tables, L.RunInputs]:
    t = Tables(spark, location)
    if run_id is None:
        run_id = S.first_sightings_run(t.page_items)
    run = L.prepare_run_from_tables(t.listings, t.page_items, t.target_outcomes, t.categories, run_id,
                                    checkpointed(spark))
    return t, run


def upsert_listings(spark: SparkSession, location: str, run_id: int | None = None,
                    store: str | None = None) -> DataFrame:
    """Listing state after merging one run's sightings (default: the earliest run),
    written as a new state version (the state being read is never overwritten)."""
    state = L.upsert_listings(_first_run(spark, location, run_id)[1])
    folder = store or scratch_path(spark, "listings")
    return spark.read.parquet(write_version(state, folder, "upsert")).select(*state.columns)


def missing_listings(spark: SparkSession, location: str, run_id: int | None = None) -> DataFrame:
    """Active listings of captured categories that the run did not see."""
    return L.missing_listings(_first_run(spark, location, run_id)[1])


def new_listing_counts(spark: SparkSession, location: str, run_id: int | None = None) -> DataFrame:
    """K: organic listings first seen in the run, per captured category."""
    return L.new_listing_counts(_first_run(spark, location, run_id)[1])


def match_reposts_by_thumbnail(spark: SparkSession, location: str, run_id: int | None = None) -> DataFrame:
    """Missing listings whose thumbnail reappears on a listing new in the run."""
    return L.match_reposts_by_thumbnail(_first_run(spark, location, run_id)[1])


def match_reposts_by_attributes(spark: SparkSession, location: str, run_id: int | None = None) -> DataFrame:
    """Missing listings re-offered under a new id with equal title, price and location."""
    return L.match_reposts_by_attributes(_first_run(spark, location, run_id)[1])


def infer_lifecycle(spark: SparkSession, location: str, run_id: int | None = None) -> DataFrame:
    """Sold, reposted or pushed-out verdict for every listing that vanished in the run."""
    return L.infer_lifecycle(_first_run(spark, location, run_id)[1])


def capture_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Per run and category: pages captured against pages configured."""
    t = Tables(spark, location)
    return L.capture_completeness(t.page_items, t.target_outcomes, t.categories)


def infer_lifecycle_guarded(spark: SparkSession, location: str, run_id: int | None = None) -> DataFrame:
    """Lifecycle verdicts, skipping categories whose capture was incomplete."""
    t, run = _first_run(spark, location, run_id)
    completeness = L.capture_completeness(t.page_items.where(F.col("run_id") == run.run_id),
                                          t.target_outcomes.where(F.col("run_id") == run.run_id),
                                          t.categories)
    return L.infer_lifecycle_guarded(run, completeness)


def apply_category_run(spark: SparkSession, location: str, run_id: int | None = None) -> DataFrame:
    """Listing state after one category run: upsert, then lifecycle verdicts."""
    return L.apply_category_run(_first_run(spark, location, run_id)[1])


def price_changes(spark: SparkSession, location: str) -> DataFrame:
    """Listings whose price changed between consecutive runs they were seen in."""
    from marktspur.operators.reports import price_changes as changes

    return changes(S.sightings_from_items(Tables(spark, location).page_items))
