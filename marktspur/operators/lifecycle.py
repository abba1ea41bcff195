"""Listing state and lifecycle inference for one category run.

A run's sightings are merged into the listing state (upsert), then every active
listing of a successfully captured category that the run did not see is classified:

1. it was a top ad: ``pushed_out``;
2. a listing new in this run and category shows the same thumbnail: ``reposted``;
3. a new listing has the same lower-cased title, price and location: ``reposted``;
4. ``coalesce(last_position, depth) + K <= depth``: ``sold`` -- K new organic posts
   push it down K places, so if it should still be visible but is not, it was sold;
5. otherwise ``pushed_out``.

depth is the category's configured pages x 25 and K the number of organic listings
first seen in the run and category.

Joins: sightings collapse to one row per listing id (min/max of structs, no window),
the state join is on ``listing_id``, the repost lookups first reduce candidates to one
row per match key, so a shared placeholder image or a common title cannot fan out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktspur.operators.sightings import ok_targets, sightings_from_items

LISTING_COLUMNS = ["listing_id", "category_id", "title", "price", "location", "listing_url",
                   "first_seen_at", "last_seen_at", "status", "last_position", "is_topad",
                   "reposted_as_id", "thumbnail_url", "seller_rating"]

PAGE_SIZE = 25

ORDER = ["category_id", "page_num", "item_idx"]
FIRST_FIELDS = ["category_id", "listing_url", "observed_at"]
LAST_FIELDS = ["title", "price", "location", "is_topad", "thumbnail_url", "seller_rating",
               "rank", "observed_at"]


def collapse_sightings(sightings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per listing (and ``by`` columns) with its first and last sighting.

    Sightings are ordered by (category_id, page_num, item_idx).  The first fixes the
    category and URL of a new listing, the last sets everything else.
    """
    keys = (by or []) + ["listing_id"]
    first = F.min(F.struct(*[F.col(c).alias("_k" + c) for c in ORDER],
                           *[F.col(c) for c in FIRST_FIELDS])).alias("first")
    last = F.max(F.struct(*[F.col(c).alias("_k" + c) for c in ORDER],
                          *[F.col(c) for c in LAST_FIELDS])).alias("last")
    return sightings.groupBy(*keys).agg(first, last)


def merge_collapsed(state: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Full outer merge of state with collapsed sightings of one run."""
    s, c = state.alias("s"), collapsed.alias("c")
    seen = F.col("c.listing_id").isNotNull()
    known = F.col("s.listing_id").isNotNull()

    def last(field: str):
        return F.col(f"c.last.{field}")

    def pick(field: str):
        return F.when(seen, last(field)).otherwise(F.col(f"s.{field}"))

    return (s.join(c, F.col("s.listing_id") == F.col("c.listing_id"), "full_outer")
            .select(F.coalesce(F.col("s.listing_id"), F.col("c.listing_id")).alias("listing_id"),
                    F.when(known, F.col("s.category_id")).otherwise(F.col("c.first.category_id")).alias("category_id"),
                    pick("title").alias("title"),
                    pick("price").alias("price"),
                    pick("location").alias("location"),
                    F.when(known, F.col("s.listing_url")).otherwise(F.col("c.first.listing_url")).alias("listing_url"),
                    F.when(known, F.col("s.first_seen_at")).otherwise(F.col("c.first.observed_at")).alias("first_seen_at"),
                    F.when(seen, last("observed_at")).otherwise(F.col("s.last_seen_at")).alias("last_seen_at"),
                    F.when(seen, F.lit("active")).otherwise(F.col("s.status")).alias("status"),
                    F.when(seen, last("rank")).otherwise(F.col("s.last_position")).alias("last_position"),
                    pick("is_topad").alias("is_topad"),
                    F.when(known, F.col("s.reposted_as_id")).alias("reposted_as_id"),
                    pick("thumbnail_url").alias("thumbnail_url"),
                    pick("seller_rating").alias("seller_rating"),
                    (seen & ~known).alias("is_new")))


@dataclass
class RunInputs:
    """Everything one run's state update needs, as lazy DataFrames."""

    run_id: int
    state: DataFrame           # listing state before the run
    sighted: DataFrame         # listing ids kept from any page of the run
    collapsed: DataFrame       # one row per listing sighted in an ok category
    ok_categories: DataFrame   # category_id captured successfully in the run
    depths: DataFrame          # category_id, depth

    @property
    def merged(self) -> DataFrame:
        return merge_collapsed(self.state, self.collapsed)


def prepare_run(state: DataFrame, sightings: DataFrame, outcomes: DataFrame,
                categories: DataFrame, run_id: int, materialize=None) -> RunInputs:
    """Slice one run out of all sightings (``sightings_from_items``) and outcomes.

    The run filter reaches the page-items scan.  ``materialize`` (e.g. a reliable
    checkpoint) stores the one-run slice once, because the upsert, the missing set, K
    and both repost lookups all read it.
    """
    run = sightings.where(F.col("run_id") == run_id)
    if materialize is not None:
        run = materialize(run)
    ok = (ok_targets(outcomes.where(F.col("run_id") == run_id))
          .select(F.col("target_id").alias("category_id")))
    ok_run = run.join(ok, "category_id", "left_semi")
    depths = categories.select(F.col("id").alias("category_id"),
                               (F.col("max_pages") * PAGE_SIZE).alias("depth"))
    return RunInputs(run_id=run_id, state=state,
                     sighted=run.select("listing_id").distinct(),
                     collapsed=collapse_sightings(ok_run),
                     ok_categories=ok, depths=depths)


def prepare_run_from_tables(listings: DataFrame, page_items: DataFrame, outcomes: DataFrame,
                            categories: DataFrame, run_id: int, materialize=None) -> RunInputs:
    return prepare_run(listings, sightings_from_items(page_items), outcomes, categories, run_id, materialize)


def upsert_listings(run: RunInputs) -> DataFrame:
    """State after merging the run's sightings: new ids inserted, seen ids refreshed."""
    return run.merged.select(*LISTING_COLUMNS)


def missing_rows(run: RunInputs) -> DataFrame:
    """Active state rows of captured categories that the run did not see (all columns)."""
    return (run.state.where(F.col("status") == "active")
            .join(run.ok_categories, "category_id", "left_semi")
            .join(run.sighted, "listing_id", "left_anti"))


def missing_listings(run: RunInputs) -> DataFrame:
    return missing_rows(run).select("listing_id", "category_id", "last_position", "is_topad")


def new_listings(run: RunInputs) -> DataFrame:
    """Ids new in the run with their merged row (category of the first sighting)."""
    c = run.collapsed
    return (c.join(run.state.select("listing_id"), "listing_id", "left_anti")
            .select("listing_id",
                    F.col("first.category_id").alias("category_id"),
                    F.col("last.title").alias("title"),
                    F.col("last.price").alias("price"),
                    F.col("last.location").alias("location"),
                    F.col("last.is_topad").alias("is_topad"),
                    F.col("last.thumbnail_url").alias("thumbnail_url")))


def count_new_organic(new: DataFrame, ok_categories: DataFrame, by: list[str] | None = None) -> DataFrame:
    keys = (by or []) + ["category_id"]
    counts = (new.where(~F.col("is_topad")).groupBy(*keys)
              .agg(F.count("*").alias("new_count")))
    return (ok_categories.join(counts, keys, "left")
            .select(*keys, F.coalesce(F.col("new_count"), F.lit(0)).cast("bigint").alias("new_count")))


def new_listing_counts(run: RunInputs) -> DataFrame:
    """K per successfully captured category: organic listings first seen in the run."""
    return count_new_organic(new_listings(run), run.ok_categories)


def thumbnail_keys(candidates: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Smallest new id per (category, thumbnail); one row per key before any join."""
    keys = (by or []) + ["category_id", "thumbnail_url"]
    return (candidates.where(F.col("thumbnail_url").isNotNull() & (F.col("thumbnail_url") != ""))
            .groupBy(*keys).agg(F.min("listing_id").alias("reposted_as_id")))


def attribute_keys(candidates: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Smallest new id per (category, lower-cased title, price, location)."""
    keys = (by or []) + ["category_id", "title_lc", "price", "location"]
    return (candidates.withColumn("title_lc", F.lower("title"))
            .groupBy(*keys).agg(F.min("listing_id").alias("reposted_as_id")))


def match_by_thumbnail(missing: DataFrame, candidates: DataFrame,
                       by: list[str] | None = None) -> DataFrame:
    keys = (by or []) + ["category_id", "thumbnail_url"]
    lookup = thumbnail_keys(candidates, by)
    probe = missing.select(*keys, "listing_id")
    return (probe.where(F.col("thumbnail_url").isNotNull() & (F.col("thumbnail_url") != ""))
            .join(lookup.hint("merge"), keys).select(*(by or []), "listing_id", "reposted_as_id"))


def match_by_attributes(missing: DataFrame, candidates: DataFrame,
                        by: list[str] | None = None) -> DataFrame:
    """Attribute matches for every missing row (callers drop thumbnail matches)."""
    lookup = attribute_keys(candidates, by).alias("k")
    m = (missing.select(*(by or []), "listing_id", "category_id", "price", "location",
                        F.lower("title").alias("title_lc")).alias("m"))
    cond = [F.col(f"m.{k}") == F.col(f"k.{k}") for k in (by or []) + ["category_id", "title_lc"]]
    cond += [F.col("m.price").eqNullSafe(F.col("k.price")),
             F.col("m.location").eqNullSafe(F.col("k.location"))]
    return (m.join(lookup.hint("merge"), cond)
            .select(*[F.col(f"m.{k}") for k in (by or [])], F.col("m.listing_id"), F.col("k.reposted_as_id")))


def match_reposts_by_thumbnail(run: RunInputs) -> DataFrame:
    return match_by_thumbnail(missing_rows(run), new_listings(run))


def match_reposts_by_attributes(run: RunInputs) -> DataFrame:
    missing = missing_rows(run)
    thumb = match_by_thumbnail(missing, new_listings(run)).select("listing_id")
    return (match_by_attributes(missing.join(thumb, "listing_id", "left_anti"), new_listings(run))
            .select("listing_id", "reposted_as_id"))


def decide(missing: DataFrame, thumb: DataFrame, attr: DataFrame, counts: DataFrame,
           depths: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Apply the decision table to missing rows joined with their evidence."""
    keys = by or []
    t = thumb.withColumnRenamed("reposted_as_id", "_thumb")
    a = attr.withColumnRenamed("reposted_as_id", "_attr")
    base = missing.select(*keys, "listing_id", "category_id", "is_topad", "last_position")
    joined = (base.join(t.hint("merge"), keys + ["listing_id"], "left")
              .join(a.hint("merge"), keys + ["listing_id"], "left")
              .join(counts, keys + ["category_id"], "left")
              .join(depths, "category_id", "left"))
    k = F.coalesce(F.col("new_count"), F.lit(0))
    sold = (F.coalesce(F.col("last_position"), F.col("depth")) + k) <= F.col("depth")
    status = (F.when(F.col("is_topad"), "pushed_out")
              .when(F.col("_thumb").isNotNull() | F.col("_attr").isNotNull(), "reposted")
              .when(sold, "sold")
              .otherwise("pushed_out"))
    link = F.when(~F.col("is_topad"), F.coalesce("_thumb", "_attr"))
    return joined.select(*keys, "listing_id", "category_id", status.alias("status"),
                         link.alias("reposted_as_id"))


def infer_lifecycle_full(run: RunInputs) -> DataFrame:
    missing = missing_rows(run)
    new = new_listings(run)
    thumb = match_by_thumbnail(missing, new)
    attr = match_by_attributes(missing.join(thumb.select("listing_id"), "listing_id", "left_anti"), new)
    counts = count_new_organic(new, run.ok_categories)
    return decide(missing, thumb, attr, counts, run.depths)


def infer_lifecycle(run: RunInputs) -> DataFrame:
    """Verdict per listing that vanished in the run: status and repost link."""
    return infer_lifecycle_full(run).select("listing_id", "status", "reposted_as_id")


def apply_verdicts(merged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Write verdicts into the merged state.  Only a repost sets the link; sold and
    pushed-out keep whatever link the listing had; ``last_seen_at`` is untouched."""
    v = verdicts.select("listing_id", F.col("status").alias("_v_status"),
                        F.col("reposted_as_id").alias("_v_link"))
    return (merged.join(v, "listing_id", "left")
            .withColumn("status", F.coalesce("_v_status", "status"))
            .withColumn("reposted_as_id", F.when(F.col("_v_status") == "reposted", F.col("_v_link"))
                        .otherwise(F.col("reposted_as_id")))
            .select(*LISTING_COLUMNS))


def apply_category_run(run: RunInputs, verdicts: DataFrame | None = None) -> DataFrame:
    """State after one category run: upsert, then lifecycle verdicts."""
    return apply_verdicts(run.merged.select(*LISTING_COLUMNS),
                          infer_lifecycle(run) if verdicts is None else verdicts)


def capture_completeness(page_items: DataFrame, outcomes: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Per run and category: captured pages versus configured pages.

    An ok target whose page 1 was empty has no items and so is not complete.
    """
    targets = (outcomes.where(F.col("target_type") == "category")
               .select("run_id", F.col("target_id").alias("category_id"), "ok")
               .dropDuplicates(["run_id", "category_id"]))
    items = (page_items.select("run_id", "category_id", "page_num", "item_idx")
             .dropDuplicates()
             .groupBy("run_id", "category_id")
             .agg(F.countDistinct("page_num").alias("pages_captured"),
                  F.count("*").alias("sightings")))
    cats = categories.select(F.col("id").alias("category_id"), "max_pages")
    pages = F.coalesce(F.col("pages_captured"), F.lit(0))
    return (targets.join(items, ["run_id", "category_id"], "left")
            .join(cats, "category_id", "left")
            .select("run_id", "category_id", "ok", pages.alias("pages_captured"), "max_pages",
                    F.coalesce(F.col("sightings"), F.lit(0)).alias("sightings"),
                    (F.col("ok") & (pages == F.col("max_pages"))).alias("complete")))


def infer_lifecycle_guarded(run: RunInputs, completeness: DataFrame) -> DataFrame:
    """Verdicts of the run, minus categories whose capture was incomplete."""
    complete = (completeness.where((F.col("run_id") == run.run_id) & F.col("complete"))
                .select("category_id"))
    return (infer_lifecycle_full(run).join(complete, "category_id", "left_semi")
            .select("listing_id", "status", "reposted_as_id"))
