"""The tracker's run jobs: fold captured category runs into snapshots, listing state,
lifecycle verdicts, deal alerts and ledger rows, and write them to a store.

A store is a folder of tables: snapshot, alert and ledger tables are partitioned by
``run_id`` (a rerun replaces its own partition), and listing state is written as a new
version folder and published last, so a reader never sees a half-written state.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktspur.operators import deals as D
from marktspur.operators import pages as P
from marktspur.operators import replay as RP
from marktspur.operators.runs import summarize_runs
from marktspur.operators.sightings import sightings_from_items
from marktspur.operators.snapshots import category_snapshot_from_sightings
from marktspur.sources.tables import write_runs, write_version


@dataclass
class RunOutputs:
    snapshots: DataFrame
    state: DataFrame
    verdicts: DataFrame
    alerts: DataFrame
    ledger: DataFrame


def _identity(df: DataFrame) -> DataFrame:
    return df


def fold_category_runs(state0: DataFrame, items: DataFrame, outcomes: DataFrame, categories: DataFrame,
                       keywords: DataFrame, keyword_snapshots: DataFrame, ledger: DataFrame,
                       result_counts: DataFrame | None = None, materialize=_identity) -> RunOutputs:
    """Apply the category runs logged in ``outcomes`` (in run order) to ``state0``.

    ``items``: page items of those runs; ``ledger``: scrape_runs rows (id, started_at,
    ...); ``result_counts``: optional advertised totals (run_id, target_id, result_count).
    """
    runs = outcomes.where(F.col("target_type") == "category").select("run_id").distinct()
    sightings = materialize(sightings_from_items(items.join(runs, "run_id", "left_semi")))
    replay = RP.replay_runs(state0, sightings, outcomes, categories, runs, materialize=materialize)
    snaps = category_snapshot_from_sightings(sightings.select("run_id", "category_id", "price"), outcomes, ledger)
    if result_counts is not None:
        totals = result_counts.where(F.col("target_type") == "category").select(
            "run_id", F.col("target_id").alias("category_id"), F.col("result_count").alias("total_listings"))
        snaps = snaps.join(totals, ["run_id", "category_id"], "left")
    else:
        snaps = snaps.withColumn("total_listings", F.lit(None).cast("int"))
    snaps = snaps.withColumn("total_listings", F.coalesce("total_listings", F.lit(0)))
    started = ledger.select(F.col("id").alias("run_id"), "started_at").join(runs, "run_id", "left_semi")
    deals = D.deals_by_run(replay.new.select("run_id", "listing_id", "title", "price"), keywords,
                           keyword_snapshots, started)
    details = replay.new.select("run_id", "listing_id", "title", "location", "listing_url", "thumbnail_url",
                                "seller_rating")
    alerts = D.build_deal_alerts(deals.join(details, ["run_id", "listing_id"]), by=["run_id"])
    ledger_rows = summarize_runs(ledger.join(runs.select(F.col("run_id").alias("id")), "id", "left_semi"), outcomes)
    return RunOutputs(snapshots=snaps, state=replay.state, verdicts=replay.verdicts, alerts=alerts,
                      ledger=ledger_rows)


def write_outputs(outputs: RunOutputs, store: str, version: str) -> str:
    """Write every output; the state version is written last and its path returned."""
    runs = outputs.ledger.select("run_id")
    write_runs(outputs.snapshots, os.path.join(store, "category_snapshots"), runs)
    write_runs(outputs.verdicts, os.path.join(store, "verdicts"), runs)
    write_runs(outputs.alerts, os.path.join(store, "alert_outbox"), runs)
    write_runs(outputs.ledger, os.path.join(store, "ledger"))
    return write_version(outputs.state, os.path.join(store, "listings"), version)


def category_runs_from_pages(raw_pages: DataFrame, categories: DataFrame, keywords: DataFrame,
                             state0: DataFrame, keyword_snapshots: DataFrame, ledger: DataFrame,
                             materialize=_identity) -> RunOutputs:
    """Whole category job from captured HTML: extract, normalise, snapshot, update state,
    infer lifecycle, find deals and close the ledger rows."""
    pages = materialize(P.captured_pages(raw_pages.where(F.col("target_type") == "category")))
    items = P.page_items_from_pages(pages)
    outcomes = materialize(P.outcomes_from_pages(pages, categories, keywords))
    return fold_category_runs(state0, items, outcomes, categories, keywords, keyword_snapshots, ledger,
                              P.extract_result_counts(pages), materialize)


def keyword_runs_from_pages(raw_pages: DataFrame, keywords: DataFrame, ledger: DataFrame,
                            categories: DataFrame, materialize=_identity) -> tuple[DataFrame, DataFrame]:
    """Whole keyword job from captured HTML: (search snapshot rows, ledger rows)."""
    pages = materialize(P.captured_pages(raw_pages.where(F.col("target_type") == "keyword")))
    return keyword_runs_from_captured(pages, P.outcomes_from_pages(pages, categories, keywords), ledger)


def keyword_runs_from_captured(pages: DataFrame, outcomes: DataFrame,
                               ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyword snapshot and ledger rows from already parsed pages and their outcomes."""
    pages = pages.where(F.col("target_type") == "keyword")
    outcomes = outcomes.where(F.col("target_type") == "keyword")
    ok = outcomes.where(F.col("ok")).select("run_id", F.col("target_id").alias("keyword_id"))
    started = ledger.select(F.col("id").alias("run_id"), F.col("started_at").alias("scraped_at"))
    snaps = (P.keyword_snapshot(pages).join(ok, ["run_id", "keyword_id"], "left_semi")
             .join(started, "run_id", "left")
             .select("run_id", "keyword_id", "scraped_at", "result_count", "avg_price_sample"))
    runs = outcomes.select(F.col("run_id").alias("id")).distinct()
    return snaps, summarize_runs(ledger.join(runs, "id", "left_semi"), outcomes)
