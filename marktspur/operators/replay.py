"""Replay many category runs into listing state in one pass, without a loop over runs.

Applying runs one by one (upsert, then classify listings that vanished) is a fold, but
each listing's fate depends only on its own timeline:

* an ok-category sighting makes it ``active`` and refreshes its fields;
* the first later run in which its category was captured successfully but the
  listing was seen nowhere is where it "vanished" -- it is classified there, if it
  was active -- and it stays classified until it is sighted again.

So the replay first looks only at ids: every listing gets a sorted list of events (its
sightings, plus a start event for rows of the starting state), and windows over ``listing_id``
find the run where each active stretch ends.  The "next successful run of a category after
run x" lookup is a window over (category, run) pairs only, so no window ever spans the
sightings of a category.

Then the whole rows, of the starting state and of all sightings, are exchanged once by
listing.  Of each listing that pass keeps the rows that later steps need: as it was when it was
new, each time just before it vanished, and at the end.  The decision table runs once for all
(run, listing) pairs, keyed by run.  K and the repost candidates of a run are the listings
first seen in that run.

Every window is partitioned by ``listing_id`` (bounded by the runs a listing lives
through) or by category over run-sized rows; the joins are keyed by listing id or by
(run, category) and reduced to one row per key before they fan in.  Joins by listing ask for
a sort-merge join: a Parquet file tells little about the size of its rows in memory, and a
table of all listings, broadcast by mistake, would have to fit into the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marktspur.operators.lifecycle import (LISTING_COLUMNS, ORDER, PAGE_SIZE, collapse_sightings,
                                           count_new_organic, decide, match_by_attributes,
                                           match_by_thumbnail)
from marktspur.operators.sightings import ok_targets

START = -1  # run id of the starting-state event, before every real run


def default_materialize(df: DataFrame):
    """Reliable checkpoint if a checkpoint folder is set, else persist (memory, disk)."""
    from pyspark import StorageLevel

    if df.sparkSession.sparkContext.getCheckpointDir():
        return lambda d: d.checkpoint(eager=True)
    return lambda d: d.persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class Replay:
    state: DataFrame      # final listing state, LISTING_COLUMNS
    verdicts: DataFrame   # run_id, listing_id, category_id, status, reposted_as_id
    new: DataFrame        # listings first seen per run, with their row after that run
    captured: DataFrame   # run_id, category_id: successful captures
    last_seen: DataFrame  # listing_id, last_run: the last run that refreshed a listing


def replay_runs(state0: DataFrame, sightings: DataFrame, outcomes: DataFrame,
                categories: DataFrame, runs: DataFrame | None = None,
                materialize=None, judging: DataFrame | None = None) -> Replay:
    """Apply the runs in ``runs`` (default: every run with sightings), in run order.

    ``judging`` (run_id, category_id) names the successful captures that may classify listings
    they did not see; by default all.  The others still add and refresh listings.

    ``sightings``: output of ``sightings_from_items`` (all categories, ok or not).
    ``materialize``: callable DataFrame -> DataFrame that stores the shared
    intermediate tables once; by default a reliable checkpoint when the session has a
    checkpoint folder, else a persisted copy.  Without it every consumer would recompute
    the whole timeline plan.
    """
    cut = materialize or default_materialize(sightings)
    if runs is None:
        runs = sightings.select("run_id").distinct()
    sightings = sightings.join(runs, "run_id", "left_semi")
    ok = cut(ok_targets(outcomes).select("run_id", F.col("target_id").alias("category_id"))
             .join(runs, "run_id", "left_semi"))
    judges = ok if judging is None else ok.join(judging, ["run_id", "category_id"], "left_semi")
    kept = cut(_turning_points(state0, sightings.join(ok, ["run_id", "category_id"], "left_semi"),
                               _vanished_runs(cut(_events(state0, sightings, ok)), judges)))

    fields = ["title", "price", "location", "is_topad", "thumbnail_url"]
    missing = (kept.where(F.col("vanished_run").isNotNull())
               .select(F.col("vanished_run").alias("run_id"), "listing_id", F.col("origin.category_id").alias("category_id"),
                       *fields, "last_position"))
    new = (kept.where("is_new")
           .select("run_id", "listing_id", "origin.category_id", "origin.listing_url", *fields, "seller_rating"))
    # A thumbnail match takes precedence in the decision, so both kinds are looked up for every row.
    depths = categories.select(F.col("id").alias("category_id"), (F.col("max_pages") * PAGE_SIZE).alias("depth"))
    verdicts = cut(decide(missing, match_by_thumbnail(missing, new, by=["run_id"]),
                          match_by_attributes(missing, new, by=["run_id"]),
                          count_new_organic(new, ok, by=["run_id"]), depths, by=["run_id"]))

    ends = kept.where("is_end")
    return Replay(state=_final_state(ends, verdicts), verdicts=verdicts, new=new, captured=ok,
                  last_seen=ends.where(F.col("run_id") != START).select("listing_id", F.col("run_id").alias("last_run")))


def _events(state0: DataFrame, sightings: DataFrame, ok: DataFrame) -> DataFrame:
    """The runs that saw each listing, by ids only: its home category, the next run that saw it, and the
    last one so far that left it active.  Rows before it was ever active are left out."""
    captured = F.col("captured").isNotNull()
    seen = (sightings.select("run_id", "category_id", "listing_id")
            .join(ok.withColumn("captured", F.lit(True)), ["run_id", "category_id"], "left")
            .select("listing_id", "run_id", F.when(captured, F.col("category_id")).alias("category_id"), captured.alias("anchor")))
    starts = state0.select("listing_id", F.lit(START).cast("bigint").alias("run_id"), "category_id",
                           (F.col("status") == "active").alias("anchor"))
    timeline = Window.partitionBy("listing_id").orderBy("run_id")
    return (seen.unionByName(starts).repartition("listing_id")  # serves the grouping and the windows
            .groupBy("listing_id", "run_id").agg(F.min("category_id").alias("category_id"), F.max("anchor").alias("anchor"))
            .select("listing_id", "run_id", F.lead("run_id").over(timeline).alias("next_event"),
                    F.first("category_id", ignorenulls=True).over(timeline).alias("h"),
                    F.max(F.when(F.col("anchor"), F.col("run_id"))).over(timeline).alias("anchor_run"))
            .where(F.col("anchor_run").isNotNull()))


def _vanished_runs(events: DataFrame, judges: DataFrame) -> DataFrame:
    """Per listing that ever vanished, a map from the run that last saw it to the run that missed it."""
    # Next successful run of the listing's category after each event's run.
    probes = events.select("h", "run_id").distinct().withColumn("kind", F.lit(1))
    ok_rows = judges.select(F.col("category_id").alias("h"), "run_id").withColumn("kind", F.lit(0))
    after = (Window.partitionBy("h").orderBy("run_id", "kind")
             .rowsBetween(1, Window.unboundedFollowing))
    next_ok = (probes.unionByName(ok_rows)
               .withColumn("next_ok", F.min(F.when(F.col("kind") == 0, F.col("run_id"))).over(after))
               .where((F.col("kind") == 1) & F.col("next_ok").isNotNull()).drop("kind"))
    return (events.join(next_ok, ["h", "run_id"])
            .where(F.col("next_event").isNull() | (F.col("next_ok") < F.col("next_event")))
            .select("listing_id", "anchor_run", "next_ok").repartition("listing_id")  # serves both groupings
            .groupBy("listing_id", "anchor_run").agg(F.min("next_ok").alias("vanished_run"))
            .groupBy("listing_id").agg(F.map_from_entries(F.collect_list(F.struct("anchor_run", "vanished_run"))).alias("vanished")))


def _turning_points(state0: DataFrame, sightings: DataFrame, vanished: DataFrame) -> DataFrame:
    """Each listing as a run left it, for the runs that matter: the first (``is_new``, if it was not in the
    starting state), those after which it vanished (``vanished_run``), and the last (``is_end``).

    ``origin`` is its starting row, else its first sighting.  One exchange by listing serves all of it."""
    seen = sightings.select(
        "run_id", "page_num", "item_idx", "listing_id", "category_id", "title", "price", "location", "listing_url",
        F.col("observed_at").alias("first_seen_at"), F.col("observed_at").alias("last_seen_at"),
        F.lit("active").alias("status"), F.col("rank").alias("last_position"), "is_topad",
        F.lit(None).cast("string").alias("reposted_as_id"), "thumbnail_url", "seller_rating")
    starts = state0.select(F.lit(START).cast("bigint").alias("run_id"), F.lit(0).alias("page_num"), F.lit(0).alias("item_idx"),
                           *LISTING_COLUMNS)
    timeline = Window.partitionBy("listing_id").orderBy("run_id", *ORDER)
    origin = F.struct("run_id", "category_id", "listing_url", "first_seen_at", "status", "reposted_as_id")
    return (seen.unionByName(starts)
            .withColumn("origin", F.first(origin).over(timeline))
            .withColumn("next_run", F.lead("run_id").over(timeline))
            .where(F.col("next_run").isNull() | (F.col("next_run") != F.col("run_id")))
            .join(vanished.hint("merge"), "listing_id", "left")
            .select("run_id", "listing_id", "title", "price", "location", "is_topad", "thumbnail_url", "seller_rating",
                    "last_position", "last_seen_at", "origin", F.try_element_at("vanished", "run_id").alias("vanished_run"),
                    ((F.col("run_id") == F.col("origin.run_id")) & (F.col("run_id") != START)).alias("is_new"),
                    F.col("next_run").isNull().alias("is_end"))
            .where(F.col("is_new") | F.col("is_end") | F.col("vanished_run").isNotNull()))


def new_listings_by_run(collapsed: DataFrame, first_runs: DataFrame) -> DataFrame:
    """Listings first seen in each run, with their row after that run.

    ``collapsed``: per (run_id, listing_id) first and last ok sightings;
    ``first_runs``: listing_id, first_run for ids absent from the starting state."""
    return (collapsed.join(first_runs.hint("merge"), "listing_id")
            .where(F.col("run_id") == F.col("first_run"))
            .select("run_id", "listing_id", F.col("first.category_id").alias("category_id"),
                    F.col("first.listing_url").alias("listing_url"),
                    *[F.col(f"last.{f}").alias(f) for f in ["title", "price", "location", "is_topad",
                                                           "thumbnail_url", "seller_rating"]]))


def first_seen(state0: DataFrame, sightings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Listings absent from ``state0`` with the run of their first ok-category sighting
    and their row after that run (as ``new_listings_by_run``)."""
    ok = ok_targets(outcomes).select("run_id", F.col("target_id").alias("category_id"))
    collapsed = collapse_sightings(sightings.join(ok, ["run_id", "category_id"], "left_semi"), by=["run_id"])
    firsts = (collapsed.join(state0.select("listing_id").hint("merge"), "listing_id", "left_anti")
              .groupBy("listing_id").agg(F.min("run_id").alias("first_run")))
    return new_listings_by_run(collapsed, firsts)


def _final_state(ends: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Listing state after the last run: ``ends`` with the last verdict and the last repost link."""
    fate = verdicts.groupBy("listing_id").agg(
        F.max_by("status", "run_id").alias("end_status"),
        F.max_by("reposted_as_id", F.when(F.col("status") == "reposted", F.col("run_id"))).alias("new_link"))
    status = (F.when((F.col("run_id") == START) & (F.col("origin.status") != "active"), F.col("origin.status"))
              .when(F.col("vanished_run").isNull(), F.lit("active"))
              .otherwise(F.col("end_status")))
    return (ends.join(fate.hint("merge"), "listing_id", "left")
            .select("listing_id", "origin.category_id", "title", "price", "location", "origin.listing_url",
                    "origin.first_seen_at", "last_seen_at", status.alias("status"), "last_position", "is_topad",
                    F.coalesce("new_link", "origin.reposted_as_id").alias("reposted_as_id"), "thumbnail_url", "seller_rating"))


def category_depth_pressure(replay: Replay, categories: DataFrame) -> DataFrame:
    """Per replayed capture: new posts against the tracked depth, and how many vanished listings were classed sold."""
    key = ["run_id", "category_id"]
    vanished = replay.verdicts.groupBy(*key).agg(F.count("*").alias("vanished"), F.count_if(F.col("status") == "sold").alias("sold"))
    depths = categories.select(F.col("id").alias("category_id"), (F.col("max_pages") * PAGE_SIZE).cast("int").alias("depth"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return (count_new_organic(replay.new, replay.captured, by=["run_id"])
            .join(vanished, key, "left").join(depths, "category_id", "left")
            .select(*key, "new_count", "depth", F.try_divide("new_count", "depth").alias("pressure"),
                    count("vanished").alias("vanished"), count("sold").alias("sold"), F.try_divide("sold", "vanished").alias("sold_share")))


def lifecycle_verdict_accuracy(replay: Replay, completeness: DataFrame) -> DataFrame:
    """How many verdicts of each kind were followed by a return of the listing, by completeness of the capture that judged.

    ``completeness``: output of ``capture_completeness``.  A listing's last sighting decides for all
    its verdicts, so no verdict is paired with every later sighting.
    """
    complete = completeness.select("run_id", "category_id", "complete")
    return (replay.verdicts.join(replay.last_seen.hint("merge"), "listing_id", "left").join(complete, ["run_id", "category_id"], "left")
            .groupBy("category_id", "status", F.coalesce("complete", F.lit(False)).alias("complete"))
            .agg(F.count("*").alias("verdicts"), F.count_if(F.col("last_run") > F.col("run_id")).alias("seen_again"))
            .withColumn("seen_again_share", F.col("seen_again") / F.col("verdicts")))


def vanished_listing_outcomes(verdicts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per replayed run: listings that vanished, by verdict."""
    counts = verdicts.groupBy("run_id").agg(
        F.count("*").alias("vanished"),
        F.count_if(F.col("status") == "reposted").alias("reposted"),
        F.count_if(F.col("status") == "sold").alias("sold"),
        F.count_if(F.col("status") == "pushed_out").alias("pushed_out"))
    zero = F.lit(0).cast("bigint")
    return (runs.join(counts, "run_id", "left")
            .select("run_id", *[F.coalesce(F.col(c), zero).alias(c)
                                for c in ["vanished", "reposted", "sold", "pushed_out"]]))
