"""Replaying sightings runs into listing state: each job takes a session and a location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktspur.operators import replay as RP
from marktspur.operators.lifecycle import capture_completeness
from marktspur.operators.sightings import sightings_from_items
from marktspur.session import scratch_path, shared_root
from marktspur.sources.tables import Tables, write_and_read, write_version


def checkpointed(spark: SparkSession):
    """Store a table once in the shared checkpoint folder and read it back (cuts lineage,
    survives lost executors).  Parquet keeps it small, and later steps read only the columns they use."""
    shared_root(spark)
    return lambda df: write_and_read(spark, df, scratch_path(spark, "step"))


def replay(spark: SparkSession, location: str) -> RP.Replay:
    t = Tables(spark, location)
    cut = checkpointed(spark)
    sightings = cut(sightings_from_items(t.page_items))
    runs = (t.scrape_runs.where(F.col("run_type") == "categories").select(F.col("id").alias("run_id"))
            .join(t.page_items.select("run_id").distinct(), "run_id", "left_semi"))
    return RP.replay_runs(t.listings, sightings, t.target_outcomes, t.categories, runs, materialize=cut)


def replay_all_runs(spark: SparkSession, location: str, guarded: bool = False,
                    tables: dict[str, DataFrame] | None = None) -> tuple[RP.Replay, DataFrame]:
    """Every run with page items applied to the listings, and how complete each capture was.

    ``guarded``: incomplete captures do not judge listings that they did not show.
    ``tables`` take the place of those at ``location``.
    """
    t = tables or Tables(spark, location)
    cut = checkpointed(spark)
    completeness = cut(capture_completeness(t["page_items"], t["target_outcomes"], t["categories"]))
    judging = completeness.where("complete").select("run_id", "category_id") if guarded else None
    done = RP.replay_runs(t["listings"], cut(sightings_from_items(t["page_items"])), t["target_outcomes"], t["categories"],
                          t["page_items"].select("run_id").distinct(), materialize=cut, judging=judging)
    return done, completeness


def guarded_listing_state(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Listing state after every run, where listings that an incomplete capture did not show keep their
    status.  Written as a new version; the listings it starts from stay as they are."""
    state = replay_all_runs(spark, location, guarded=True)[0].state
    path = write_version(state, store or scratch_path(spark, "guarded-listings"), uuid.uuid4().hex[:12])
    return spark.read.schema(state.schema).parquet(path)


def category_depth_pressure(spark: SparkSession, location: str) -> DataFrame:
    """How hard new posts press on the tracked depth, and how many vanished listings were classed sold."""
    return RP.category_depth_pressure(replay_all_runs(spark, location)[0], Tables(spark, location).categories)


def lifecycle_verdict_accuracy(spark: SparkSession, location: str) -> DataFrame:
    """How often a listing classed sold, reposted or pushed out turned up again later."""
    return RP.lifecycle_verdict_accuracy(*replay_all_runs(spark, location))


def replay_sightings_to_state(spark: SparkSession, location: str) -> DataFrame:
    """Listing state after applying every sightings run, in run order, to the start state."""
    return replay(spark, location).state


def vanished_listing_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Per sightings run: listings that vanished, classed as reposted, sold or pushed out."""
    t = Tables(spark, location)
    runs = (t.scrape_runs.where(F.col("run_type") == "categories").select(F.col("id").alias("run_id"))
            .join(t.page_items.select("run_id").distinct(), "run_id", "left_semi"))
    return RP.vanished_listing_outcomes(replay(spark, location).verdicts, runs)


def listing_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Every lifecycle verdict of the replay: which listing vanished in which run, how it
    was classed, and when the run started."""
    t = Tables(spark, location)
    started = t.scrape_runs.select(F.col("id").alias("run_id"), "started_at")
    return (replay(spark, location).verdicts.join(started, "run_id", "left")
            .select("run_id", "started_at", "listing_id", "category_id", "status", "reposted_as_id"))
