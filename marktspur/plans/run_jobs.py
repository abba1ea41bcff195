"""Whole run jobs over a table location; outputs go to a store under the checkpoint root."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marktspur.operators.snapshots import category_snapshot as snapshot_rows
from marktspur.plans import pipeline as PL
from marktspur.plans.replay_jobs import checkpointed, replay_all_runs
from marktspur.plans.report_jobs import load_validated_tables, validated_tables
from marktspur.session import scratch_path
from marktspur.sources.tables import Tables, read_runs, write_and_read, write_runs


def category_snapshot(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Category snapshot rows of every captured run, appended to ``store`` one
    partition per run (a rerun replaces its own rows), read back from there."""
    t = Tables(spark, location)
    path = store or scratch_path(spark, "category-snapshots")
    rows = snapshot_rows(t.page_items, t.target_outcomes, t.scrape_runs)
    return write_and_read(spark, rows, path, by_run=True, runs=t.target_outcomes.select("run_id"))


def category_run_from_pages(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Run the category job over the captured HTML pages, on the listing state that the runs
    before them leave.  Rows that break a rule of the tables take no part.  Writes violations,
    snapshots, verdicts, alerts, ledger and a new state version to the store and returns the
    ledger rows of those runs."""
    store = store or scratch_path(spark, "category-runs")
    t = validated_tables(spark, location, load_validated_tables(spark, location, os.path.join(store, "violations")))
    state = checkpointed(spark)(replay_all_runs(spark, location, tables=t)[0].state)
    outputs = PL.category_runs_from_pages(t["raw_pages"], t["categories"], t["search_keywords"], state,
                                          t["search_snapshots"], t["scrape_runs"], checkpointed(spark))
    PL.write_outputs(outputs, store, uuid.uuid4().hex[:12])
    return read_runs(spark, os.path.join(store, "ledger"), outputs.ledger.schema).select(
        "run_id", "run_type", "started_at", "finished_at", "status", "items_processed", "error_message")


def keyword_run_from_pages(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Run the keyword job over captured search pages: appends one search snapshot per
    successful keyword page and the ledger rows; returns the snapshot rows."""
    t = Tables(spark, location)
    store = store or scratch_path(spark, "keyword-runs")
    snaps, ledger = PL.keyword_runs_from_pages(t.raw_pages, t.search_keywords, t.scrape_runs, t.categories,
                                               checkpointed(spark))
    write_runs(ledger, os.path.join(store, "ledger"))
    return write_and_read(spark, snaps, os.path.join(store, "search_snapshots"), by_run=True, runs=ledger.select("run_id")).select(
        "run_id", "keyword_id", "scraped_at", "result_count", "avg_price_sample")
