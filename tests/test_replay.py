"""The one-pass replay equals applying the runs one at a time."""

from collections import Counter
from functools import reduce

import pytest

from pyspark.sql import functions as F

from marktspur.operators import lifecycle as L
from marktspur.operators import replay as RP
from marktspur.operators.sightings import sightings_from_items
from marktspur.plans import replay_jobs as J
from marktspur.sources.tables import Tables


def run_by_run(t, sightings, complete):
    """Final state, verdicts, K per category and refreshed listings, one run after another."""
    state, verdicts, counts, seen = t.listings, [], [], []
    for run_id in sorted(r.run_id for r in t.page_items.select("run_id").distinct().collect()):
        run = L.prepare_run(state, sightings, t.target_outcomes, t.categories, run_id)
        found = L.infer_lifecycle_full(run) if complete is None else L.infer_lifecycle_full(run).join(
            complete.where(F.col("run_id") == run_id), "category_id", "left_semi")
        found = found.withColumn("run_id", F.lit(run_id).cast("bigint")).checkpoint()
        verdicts.append(found)
        counts += [(run_id, r.category_id, r.new_count) for r in L.new_listing_counts(run).collect()]
        seen += [(r.listing_id, run_id) for r in run.collapsed.select("listing_id").collect()]
        state = L.apply_category_run(run, found).checkpoint()
    return state, reduce(lambda a, b: a.unionByName(b), verdicts), counts, seen


@pytest.mark.parametrize("scale, guarded", [("sf0.001", False), ("sf0.001", True)])
def test_replay_equals_run_by_run(spark, data_dir, scale, guarded):
    location = f"{data_dir}/{scale}"
    t = Tables(spark, location)
    sightings = sightings_from_items(t.page_items).checkpoint()
    completeness = L.capture_completeness(t.page_items, t.target_outcomes, t.categories).checkpoint()
    complete = completeness.where("complete").select("run_id", "category_id") if guarded else None
    state, loop, counts, seen = run_by_run(t, sightings, complete)
    result = RP.replay_runs(t.listings, sightings, t.target_outcomes, t.categories,
                            materialize=lambda df: df.checkpoint(), judging=complete)
    got = result.verdicts.select(*loop.columns)
    assert got.exceptAll(loop).count() == 0 and loop.exceptAll(got).count() == 0
    assert result.state.exceptAll(state).count() == 0 and state.exceptAll(result.state).count() == 0
    assert loop.count() > 0
    if guarded:
        stored = J.guarded_listing_state(spark, location)
        assert stored.exceptAll(state).count() == 0 and stored.count() == state.count()
        return
    # The reports over the replay, counted by hand from the loop.
    rows, last = loop.collect(), dict(sorted(seen, key=lambda s: s[1]))
    vanished = Counter((r.run_id, r.category_id) for r in rows)
    sold = Counter((r.run_id, r.category_id) for r in rows if r.status == "sold")
    depth = {c.id: c.max_pages * 25 for c in t.categories.collect()}
    pressure = {(r.run_id, r.category_id): r for r in J.category_depth_pressure(spark, location).collect()}
    assert len(pressure) == len(counts)
    for run, category, new in counts:
        row, key = pressure[run, category], (run, category)
        assert (row.new_count, row.depth, row.vanished, row.sold) == (new, depth.get(category), vanished[key], sold[key])
        assert row.sold_share == (sold[key] / vanished[key] if vanished[key] else None)
    whole = {(r.run_id, r.category_id) for r in completeness.where("complete").collect()}
    verdicts, again = Counter(), Counter()
    for r in rows:
        key = r.category_id, r.status, (r.run_id, r.category_id) in whole
        verdicts[key] += 1
        again[key] += last.get(r.listing_id, -1) > r.run_id
    accuracy = J.lifecycle_verdict_accuracy(spark, location).collect()
    assert {tuple(r)[:3]: (r.verdicts, r.seen_again) for r in accuracy} == {k: (n, again[k]) for k, n in verdicts.items()}


def replay_of_one_run(spark, materialize=None):
    # Made-up state: listing 1 was reposted as 9 earlier and shows up again.
    state = spark.createDataFrame(
        [("1", 5, "Sofa", None, None, "u1", "2026-01-01 00:00:00", "2026-01-01 00:00:00", "reposted", 3, False,
          "9", None, None),
         ("2", 5, "Tisch", None, None, "u2", "2026-01-01 00:00:00", "2026-01-01 00:00:00", "active", 1, False,
          None, None, None)],
        "listing_id string, category_id long, title string, price decimal(10,2), location string, listing_url string, "
        "first_seen_at string, last_seen_at string, status string, last_position int, is_topad boolean, "
        "reposted_as_id string, thumbnail_url string, seller_rating string")
    state = (state.withColumn("first_seen_at", F.to_timestamp("first_seen_at"))
             .withColumn("last_seen_at", F.to_timestamp("last_seen_at")))
    sightings = spark.createDataFrame(
        [(10, 5, 1, 0, "2026-01-02 00:00:00", "1", "Sofa", "u1", None, None, None, False, None, None, 1)],
        "run_id long, category_id long, page_num int, item_idx int, observed_at string, listing_id string, "
        "title string, listing_url string, price_text string, price decimal(10,2), location string, "
        "is_topad boolean, thumbnail_url string, seller_rating string, rank int"
    ).withColumn("observed_at", F.to_timestamp("observed_at"))
    outcomes = spark.createDataFrame([(10, "category", 5, "C", True, None)],
                                     "run_id long, target_type string, target_id long, target_name string, ok boolean, error string")
    cats = spark.createDataFrame([(5, "c", "C", "u", 1)],
                                 "id long, category_code string, category_name string, category_url string, max_pages int")
    return RP.replay_runs(state, sightings, outcomes, cats, materialize=materialize)


def test_reactivation_keeps_link(spark):
    result = replay_of_one_run(spark)
    rows = {r.listing_id: r for r in result.state.collect()}
    assert rows["1"].status == "active" and rows["1"].reposted_as_id == "9"
    # Listing 2 vanished at position 1 with K = 0 within depth 25: sold.
    assert rows["2"].status == "sold"


def test_listings_are_not_broadcast(spark):
    """Tables with a row per listing outgrow the driver, however small their files look."""
    assert "BroadcastHashJoin" not in replay_of_one_run(spark).state._jdf.queryExecution().sparkPlan().toString()


def test_whole_listings_are_stored_once(spark):
    """All later steps read one table of whole rows; the other shared tables hold ids and verdicts."""
    stored = []
    replay_of_one_run(spark, lambda df: stored.append(df.schema.simpleString()) or df.checkpoint())
    assert sum("thumbnail_url" in columns for columns in stored) == 1


def test_sightings_are_exchanged_once(spark, data_dir):
    """Removing copies and ranking share one exchange of all page items."""
    plan = sightings_from_items(Tables(spark, f"{data_dir}/sf0.001").page_items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
