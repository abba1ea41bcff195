"""Dashboard reports over snapshots and listing state.

"Latest per key" is an aggregation (max of a struct led by the ordering columns), not a
window: it combines map-side, so a category with a huge history never lands whole in
one task.  Dimensions (categories, keywords) are joined without hints; Spark broadcasts
them only when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktspur.functions.text import exact_avg
from marktspur.functions.timecalc import (MICROS_PER_HOUR, day_name, micros_between, round_ratio,
                                          seconds_between, utc_day_of_week, utc_hour)

SNAPSHOT_STATS = ["total_listings", "avg_price_sample", "min_price_sample", "max_price_sample",
                  "sample_size"]


def latest_per(snapshots: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Newest row per key: greatest scraped_at, ties broken by greatest id."""
    newest = F.max(F.struct("scraped_at", "id", *columns)).alias("newest")
    return (snapshots.groupBy(key).agg(newest)
            .select(key, "newest.scraped_at", *[F.col(f"newest.{c}") for c in columns]))


def latest_category_snapshots(categories: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every category with its newest snapshot, or NULLs if it has none."""
    latest = latest_per(snapshots, "category_id", SNAPSHOT_STATS)
    return (categories.select(F.col("id").alias("category_id"), "category_name", "category_code",
                              "category_url")
            .join(latest, "category_id", "left")
            .select("category_id", "category_name", "category_code", "category_url", "scraped_at",
                    *SNAPSHOT_STATS))


def category_trends(categories: DataFrame, snapshots: DataFrame) -> DataFrame:
    """All snapshots of known categories with name and code, oldest first."""
    cats = categories.select(F.col("id").alias("category_id"), "category_name", "category_code")
    return (snapshots.join(cats, "category_id")
            .select(F.col("id").alias("snapshot_id"), "category_id", "category_name", "category_code",
                    "scraped_at", *SNAPSHOT_STATS)
            .orderBy("scraped_at", "snapshot_id"))


def latest_keyword_snapshots(keywords: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every keyword, inactive ones too, with its newest search snapshot or NULLs."""
    latest = latest_per(snapshots, "keyword_id", ["result_count", "avg_price_sample"])
    return (keywords.select(F.col("id").alias("keyword_id"), "keyword", "active")
            .join(latest, "keyword_id", "left")
            .select("keyword_id", "keyword", "active", "scraped_at", "result_count", "avg_price_sample"))


def keyword_trends(keywords: DataFrame, snapshots: DataFrame) -> DataFrame:
    """All search snapshots of known keywords, oldest first."""
    kws = keywords.select(F.col("id").alias("keyword_id"), "keyword")
    return (snapshots.join(kws, "keyword_id")
            .select(F.col("id").alias("snapshot_id"), "keyword_id", "keyword", "scraped_at",
                    "result_count", "avg_price_sample")
            .orderBy("scraped_at", "snapshot_id"))


def clean_title(title):
    """Lower case with leading and trailing U+0020 removed (SQL TRIM semantics)."""
    return F.lower(F.trim(title))


def top_repeated_titles(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Titles offered by two or more listings within a category name."""
    cats = categories.select(F.col("id").alias("category_id"), "category_name")
    return (listings.join(cats, "category_id")
            .groupBy("category_name", clean_title(F.col("title")).alias("clean_title"))
            .agg(F.count("*").alias("appearance_count"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 exact_avg(F.col("price")).alias("avg_price"),
                 F.min("first_seen_at").alias("earliest_seen"),
                 F.max("last_seen_at").alias("latest_seen"))
            .where(F.col("appearance_count") >= 2)
            .orderBy(F.col("appearance_count").desc(), "category_name", "clean_title"))


QUICK_DELETION_HOURS = 2
NATURAL_EXPIRATION_HOURS = 719  # 29 days 23 hours


def sold_listings_analysis(listings: DataFrame) -> DataFrame:
    """Sold listings with lifetime and a class: quick deletion, probable sale or natural
    expiration (listed for the site's maximum run time)."""
    micros = micros_between(F.col("first_seen_at"), F.col("last_seen_at"))
    cls = (F.when(micros < QUICK_DELETION_HOURS * MICROS_PER_HOUR, "quick_deletion")
           .when(micros >= NATURAL_EXPIRATION_HOURS * MICROS_PER_HOUR, "natural_expiration")
           .otherwise("probable_sale"))
    return (listings.where(F.col("status") == "sold")
            .select("listing_id", "category_id", "title", "price", "location", "first_seen_at",
                    "last_seen_at",
                    seconds_between(F.col("first_seen_at"), F.col("last_seen_at")).alias("lifetime_seconds"),
                    cls.alias("sales_classification")))


def sales_velocity(listings: DataFrame) -> DataFrame:
    """Count and average price of sold listings per class."""
    return (sold_listings_analysis(listings).groupBy("sales_classification")
            .agg(F.count("*").alias("total_count"), exact_avg(F.col("price")).alias("average_sold_price")))


def sales_velocity_by_category(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Probable sales per category: count, average price and hours to sell."""
    micros = micros_between(F.col("first_seen_at"), F.col("last_seen_at"))
    per_cat = (sold_listings_analysis(listings).where(F.col("sales_classification") == "probable_sale")
               .withColumn("micros", micros)
               .groupBy("category_id")
               .agg(F.count("*").alias("sold_count"),
                    exact_avg(F.col("price")).alias("average_sold_price"),
                    F.sum(F.col("micros").cast("decimal(38,0)")).alias("_micros")))
    cats = categories.select(F.col("id").alias("category_id"), "category_name")
    hours = round_ratio(F.col("_micros"), F.col("sold_count") * MICROS_PER_HOUR, 2, "decimal(12,2)")
    return (per_cat.join(cats, "category_id", "left")
            .select("category_id", "category_name", "sold_count", "average_sold_price",
                    hours.alias("avg_hours_to_sell")))


def best_time_to_post(listings: DataFrame) -> DataFrame:
    """Speed of sale by UTC weekday and hour of first sighting, fastest first."""
    micros = micros_between(F.col("first_seen_at"), F.col("last_seen_at"))
    sold = (listings.where((F.col("status") == "sold") & (F.col("last_seen_at") > F.col("first_seen_at")))
            .select(utc_day_of_week(F.col("first_seen_at")).alias("post_day_of_week"),
                    utc_hour(F.col("first_seen_at")).alias("post_hour"),
                    micros.alias("micros")))
    grouped = (sold.groupBy("post_day_of_week", "post_hour")
               .agg(F.count("*").alias("total_sold_listings"),
                    F.sum(F.col("micros").cast("decimal(38,0)")).alias("_sum"),
                    F.min("micros").alias("_min"), F.max("micros").alias("_max")))
    hour = F.lit(MICROS_PER_HOUR)
    return (grouped.select(
        "post_day_of_week", day_name(F.col("post_day_of_week")).alias("post_day_name"), "post_hour",
        "total_sold_listings",
        round_ratio(F.col("_sum"), F.col("total_sold_listings") * hour, 2, "decimal(12,2)").alias("avg_hours_to_sell"),
        round_ratio(F.col("_min"), hour, 2, "decimal(12,2)").alias("min_hours_to_sell"),
        round_ratio(F.col("_max"), hour, 2, "decimal(12,2)").alias("max_hours_to_sell"))
        .orderBy("avg_hours_to_sell", "post_day_of_week", "post_hour"))


def best_time_to_post_top(listings: DataFrame, k: int = 10) -> DataFrame:
    """The k weekday-hour slots whose sold listings went fastest (a top-k report)."""
    return (best_time_to_post(listings)
            .select("post_day_name", "post_day_of_week", "post_hour", "total_sold_listings",
                    "avg_hours_to_sell")
            .orderBy("avg_hours_to_sell", "post_day_of_week", "post_hour")
            .limit(k))


def price_changes(sightings: DataFrame) -> DataFrame:
    """Listings whose price changed from one run to the next they were seen in.

    The price of a run is that of the listing's last sighting in the run (category,
    page, position order).  A price appearing or disappearing counts as a change.
    Windows are partitioned by listing, bounded by the runs a listing lives through.
    """
    from pyspark.sql import Window

    per_run = (sightings.groupBy("listing_id", "run_id")
               .agg(F.max(F.struct("category_id", "page_num", "item_idx", "price")).alias("s"))
               .select("listing_id", "run_id", F.col("s.price").alias("price")))
    timeline = Window.partitionBy("listing_id").orderBy("run_id")
    with_prev = (per_run.withColumn("previous_run_id", F.lag("run_id").over(timeline))
                 .withColumn("old_price", F.lag("price").over(timeline)))
    change = F.when((F.col("old_price") > 0) & F.col("price").isNotNull(),
                    F.round((F.col("price") - F.col("old_price")) * 100 / F.col("old_price"), 2).cast("decimal(12,2)"))
    return (with_prev.where(F.col("previous_run_id").isNotNull() & ~F.col("price").eqNullSafe(F.col("old_price")))
            .select("listing_id", "run_id", "previous_run_id", "old_price", F.col("price").alias("new_price"),
                    change.alias("change_pct")))
