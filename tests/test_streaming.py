"""Streaming jobs agree with their batch forms and survive a restart."""

import os

from pyspark.sql import functions as F
from marktspur.operators.sightings import sightings_from_items
from marktspur.plans import run_jobs, stream_jobs
from marktspur.schemas import TABLES
from marktspur.sources.tables import Tables, table_path
from marktspur.streaming.tracker import Staging


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def in_many_files(spark, location, copy, files=40):
    """The tables with the streamed ones as folders of many files."""
    for name in TABLES:
        rows = spark.read.parquet(f"{location}/{name}.parquet")
        split = name in ("page_items", "target_outcomes", "raw_pages")
        (rows.repartition(files) if split else rows.coalesce(1)).write.parquet(f"{copy}/{name}.parquet")
    return copy


def test_snapshot_stream_equals_batch_and_restarts(spark, data_dir, tmp_path):
    location = f"{data_dir}/sf0.001"
    store = str(tmp_path / "store")
    streamed = stream_jobs.category_snapshot_stream(spark, location, store)
    batch = run_jobs.category_snapshot(spark, location, str(tmp_path / "batch"))
    assert same(streamed, batch)
    again = stream_jobs.category_snapshot_stream(spark, location, store)
    assert same(again, batch)


def test_alert_stream_equals_batch_fold(spark, data_dir, tmp_path):
    from marktspur.plans import pipeline as PL

    location = f"{data_dir}/sf0.01"
    t = Tables(spark, location)
    streamed = stream_jobs.deal_alerts_stream(spark, location, str(tmp_path / "alerts"))
    batch = PL.fold_category_runs(t.listings, t.page_items, t.target_outcomes, t.categories, t.search_keywords,
                                  t.search_snapshots, t.scrape_runs).alerts
    cols = ["run_id", "listing_id", "channel", "savings", "discount_pct", "rating_label", "has_image", "payload"]
    assert batch.count() > 0
    assert same(streamed.select(*cols), batch.select(*cols))


def test_rows_land_without_a_copy_in_memory(spark, data_dir, tmp_path, monkeypatch):
    location, held = f"{data_dir}/sf0.001", []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: held.append(df) or df)
    staging = Staging(spark, str(tmp_path / "store"))
    staging.land_all({"item": table_path(location, "page_items"), "outcome": table_path(location, "target_outcomes")},
                     str(tmp_path / "checkpoint"))
    t = Tables(spark, location)
    assert not held
    assert same(staging.read("item").select(*t.page_items.columns), t.page_items)
    assert same(staging.read("outcome").select(*t.target_outcomes.columns), t.target_outcomes)


def test_later_rows_of_any_table_are_noticed(spark, data_dir, tmp_path):
    t, staging = Tables(spark, f"{data_dir}/sf0.001"), Staging(spark, str(tmp_path / "store"))
    run = t.page_items.agg(F.min("run_id")).first()[0]
    batches = []
    for kind, rows, number in [("item", t.page_items, 0), ("item", t.page_items, 1), ("outcome", t.target_outcomes, 0)]:
        staging.land(kind, rows.where(F.col("run_id") == run), number)
        batches.append(staging.complete(t.scrape_runs).first().batch)
    assert batches == sorted(set(batches))
