"""Streaming forms of the tracker: streams land captured files, complete runs are folded after.

Captured data arrives as files: page items, outcome-log rows and raw pages.  A stream for each
of them lands new rows in a staging area partitioned by run.  Only when all files there
are have landed does a job process the runs that the ledger marks complete (finish time or
fatal error set), so it does not matter over how many files or batches a run is spread.

What has been processed is told by a marker in the store, written last.  A crash between any
two writes leaves the old marker, and the next start does the same runs again.  If rows of an
older run arrive, listing state is folded again from the version before that run.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marktspur.operators import deals as D
from marktspur.operators import pages as P
from marktspur.operators.replay import first_seen
from marktspur.operators.sightings import sightings_from_items
from marktspur.operators.snapshots import category_snapshot
from marktspur.plans import pipeline as PL
from marktspur.schemas import PAGE_ITEMS, RAW_PAGES, TARGET_OUTCOMES
from marktspur.sources.tables import read_if_exists, read_runs, write_runs

KINDS = {"item": PAGE_ITEMS, "outcome": TARGET_OUTCOMES, "page": RAW_PAGES}
SEEN = "run_id bigint, batch bigint"


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def file_stream(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """The rows of a Parquet table, which may be a folder of files or a single file, as a stream."""
    reader = spark.readStream.schema(KINDS[kind])
    if not _is_folder(spark, path):
        path, name = os.path.split(path)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


class Staging:
    """The landing area of a streaming job: one table per kind, partitioned by run and batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, kind: str) -> str:
        return os.path.join(self.root, "staging", kind)

    def land(self, kind: str, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's rows; a batch that is replayed after a crash replaces its own."""
        (batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "_batch").parquet(self.path(kind)))

    def land_all(self, paths: dict[str, str], checkpoint: str) -> None:
        """Land every file that is there and has not landed yet.  Rows go from their file to the
        staging area in one step, so no task holds more than its share of a file."""
        for kind, path in paths.items():
            (file_stream(self.spark, kind, path).writeStream.foreachBatch(partial(self.land, kind))
             .option("checkpointLocation", os.path.join(checkpoint, kind)).trigger(availableNow=True).start().awaitTermination())

    def _read(self, kind: str) -> DataFrame:
        schema = StructType([*(StructField(f.name, f.dataType, True) for f in KINDS[kind]), StructField("_batch", LongType())])
        found = read_if_exists(self.spark, self.path(kind), schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def read(self, kind: str) -> DataFrame:
        return self._read(kind).select(*KINDS[kind].fieldNames())

    def complete(self, ledger: DataFrame) -> DataFrame:
        """(run_id, batch) of the landed runs that are complete.  ``batch`` adds up the last batches of
        all kinds that brought rows of the run, so it grows with every one that does."""
        landed = None
        for kind in KINDS:
            runs = self._read(kind).groupBy("run_id").agg((F.max("_batch") + 1).alias("batch"))
            landed = runs if landed is None else landed.union(runs)
        done = ledger.where(F.col("finished_at").isNotNull() | F.col("fatal_error").isNotNull()).select(F.col("id").alias("run_id"))
        return landed.groupBy("run_id").agg(F.sum("batch").alias("batch")).join(done, "run_id", "left_semi")


class Progress:
    """The store's marker: which runs are done, and the state versions that still hold."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store
        self.path = os.path.join(store, "current")
        found = read_if_exists_text(spark, self.path)
        self.done = json.loads(found) if found else {"seen": None, "versions": []}

    def first_new(self, complete: DataFrame) -> int | None:
        """The first complete run that is new or has got more rows since it was processed."""
        if self.done["seen"]:
            complete = complete.join(self.spark.read.schema(SEEN).parquet(self.done["seen"]), ["run_id", "batch"], "left_anti")
        return complete.agg(F.min("run_id")).first()[0]

    def before(self, run: int) -> list[dict]:
        return [v for v in self.done["versions"] if v["last_run"] < run]

    def publish(self, complete: DataFrame, versions: list[dict]) -> None:
        seen = os.path.join(self.store, "seen", uuid.uuid4().hex[:12])
        complete.select(F.col("run_id").cast("long"), F.col("batch").cast("long")).write.parquet(seen)
        text = json.dumps({"seen": seen, "versions": versions})
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(self.path)


def read_if_exists_text(spark: SparkSession, path: str) -> str | None:
    rows = spark.read.text(path).take(1) if _exists(spark, path) else []
    return rows[0][0] if rows else None


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def category_snapshots(spark: SparkSession, paths: dict[str, str], ledger: DataFrame, store: str,
                       checkpoint: str) -> DataFrame:
    """Land new files, then write the snapshot rows of every run from the first new one on."""
    staging, progress = Staging(spark, store), Progress(spark, store)
    staging.land_all(paths, checkpoint)
    complete = staging.complete(ledger).checkpoint()
    first, since = progress.first_new(complete), F.col("run_id")
    out = os.path.join(store, "category_snapshots")
    runs = F.broadcast(complete.where(since >= first) if first is not None else complete.limit(0))  # a row per run
    rows = category_snapshot(staging.read("item").join(runs, "run_id", "left_semi"),
                             staging.read("outcome").join(runs, "run_id", "left_semi"), ledger)
    if first is not None:
        write_runs(rows, out, runs)
        progress.publish(complete, [])
    return read_runs(spark, out, rows.schema)


def deal_alerts(spark: SparkSession, paths: dict[str, str], ledger: DataFrame, state0: DataFrame, keywords: DataFrame,
                keyword_snapshots: DataFrame, store: str, checkpoint: str, materialize=PL._identity) -> DataFrame:
    """Land new files, then write the deal alerts of every run from the first new one on.

    New listings are judged against the keyword baselines in force when their run started."""
    staging, progress = Staging(spark, store), Progress(spark, store)
    staging.land_all(paths, checkpoint)
    complete = staging.complete(ledger).checkpoint()
    first = progress.first_new(complete)
    runs = F.broadcast(complete.where(F.col("run_id") >= first) if first is not None else complete.limit(0))  # a row per run
    sightings = sightings_from_items(staging.read("item").join(F.broadcast(complete), "run_id", "left_semi"))
    new = materialize(first_seen(state0, sightings, staging.read("outcome")).join(runs, "run_id", "left_semi"))
    started = ledger.select(F.col("id").alias("run_id"), "started_at").join(runs, "run_id", "left_semi")
    deals = D.deals_by_run(new.select("run_id", "listing_id", "title", "price"), keywords, keyword_snapshots, started)
    details = new.select("run_id", "listing_id", "title", "location", "listing_url", "thumbnail_url", "seller_rating")
    alerts = D.build_deal_alerts(deals.join(details, ["run_id", "listing_id"]), by=["run_id"])
    out = os.path.join(store, "alert_outbox")
    if first is not None:
        write_runs(alerts, out, runs)
        progress.publish(complete, [])
    return read_runs(spark, out, alerts.schema)


def track_runs(spark: SparkSession, paths: dict[str, str], ledger: DataFrame, state0: DataFrame,
               categories: DataFrame, keywords: DataFrame, keyword_snapshots: DataFrame,
               store: str, checkpoint: str, materialize=PL._identity) -> DataFrame:
    """Land new files, then fold every complete run from the first new one on, in run order,
    into snapshots, listing state, alerts and the ledger; returns the listing state.

    Category runs come from page items with their outcome log, or from raw pages (outcomes
    derived from the pages); keyword runs from raw search pages."""
    staging, progress = Staging(spark, store), Progress(spark, store)
    staging.land_all(paths, checkpoint)
    complete = staging.complete(ledger).checkpoint()
    first = progress.first_new(complete)
    if first is None:
        return published_state(spark, store) if progress.done["versions"] else state0
    versions = progress.before(first)
    base = spark.read.schema(state0.schema).parquet(versions[-1]["path"]) if versions else state0
    runs = F.broadcast(complete.where(F.col("run_id") > versions[-1]["last_run"]) if versions else complete)  # a row per run

    pages = materialize(P.captured_pages(staging.read("page").join(runs, "run_id", "left_semi")))
    page_outcomes = materialize(P.outcomes_from_pages(pages, categories, keywords))
    kw_snaps, kw_ledger = PL.keyword_runs_from_captured(pages, page_outcomes, ledger)
    snapshots_path = os.path.join(store, "search_snapshots")
    write_runs(kw_snaps, snapshots_path, runs)
    write_runs(kw_ledger, os.path.join(store, "ledger"))
    known = keyword_snapshots.unionByName(read_runs(spark, snapshots_path, kw_snaps.schema)
                                          .select(F.lit(None).cast("bigint").alias("id"), "keyword_id", "scraped_at",
                                                  "result_count", "avg_price_sample"))
    outcomes = (staging.read("outcome").join(runs, "run_id", "left_semi").unionByName(page_outcomes)
                .where(F.col("target_type") == "category"))
    items = staging.read("item").join(runs, "run_id", "left_semi").unionByName(P.page_items_from_pages(pages))
    last = outcomes.agg(F.max("run_id")).first()[0]
    if last is not None:
        outputs = PL.fold_category_runs(base, items, outcomes, categories, keywords, known, ledger,
                                        P.extract_result_counts(pages), materialize)
        versions = [*versions, {"last_run": last, "path": PL.write_outputs(outputs, store, uuid.uuid4().hex[:12])}]
    progress.publish(complete, versions)
    return published_state(spark, store) if versions else state0


def published_state(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(Progress(spark, store).done["versions"][-1]["path"])
