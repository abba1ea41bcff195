"""Streaming jobs run to completion over a table location (``availableNow``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marktspur.plans.replay_jobs import checkpointed
from marktspur.session import scratch_path
from marktspur.sources.tables import Tables, table_path
from marktspur.streaming import tracker as TR


def category_snapshot_stream(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Stream page items and outcome rows; emit each complete run's snapshot rows."""
    t, store = Tables(spark, location), store or scratch_path(spark, "snapshot-stream")
    paths = {"item": table_path(location, "page_items"), "outcome": table_path(location, "target_outcomes")}
    checkpointed(spark)
    return TR.category_snapshots(spark, paths, t.scrape_runs, store, os.path.join(store, "_checkpoint"))


def deal_alerts_stream(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Stream sightings; as runs complete, write their deal alerts to the outbox."""
    t, store = Tables(spark, location), store or scratch_path(spark, "alert-stream")
    paths = {"item": table_path(location, "page_items"), "outcome": table_path(location, "target_outcomes")}
    return TR.deal_alerts(spark, paths, t.scrape_runs, t.listings, t.search_keywords, t.search_snapshots, store,
                          os.path.join(store, "_checkpoint"), checkpointed(spark))


def track_runs_stream(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Stream every captured run (page items, outcome log, raw pages) and fold the
    complete ones, in run order, into the store; returns the published listing state."""
    t, store = Tables(spark, location), store or scratch_path(spark, "tracker-stream")
    paths = {"item": table_path(location, "page_items"), "outcome": table_path(location, "target_outcomes"),
             "page": table_path(location, "raw_pages")}
    return TR.track_runs(spark, paths, t.scrape_runs, t.listings, t.categories, t.search_keywords,
                         t.search_snapshots, store, os.path.join(store, "_checkpoint"), checkpointed(spark))
