"""From raw page items to typed, cleaned and ranked sightings.

A page item is one listing container cut out of a captured result page.  The capture
sometimes stores a page twice, so items are first made distinct on their position
(run, category, page, item).  Then ids are recovered, links made absolute, prices
parsed, top ads and seller ratings tagged, and each organic sighting ranked across the
pages of its category.

Partitioning: one exchange by (run_id, category_id) serves the de-duplication and the
organic rank.  A run shows a category down to its tracked depth at most, so a category that
holds a third of all rows still spreads over many tasks, run by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marktspur.functions.text import collapse_ws, empty_to_null, parse_price, ustrip

SITE_ORIGIN = "https://www.markt.example"

# Words that mark a top-row text as the seller's rating badge; matched as lower-case
# substrings, so 'ok' also matches 'Oktober'.
RATING_WORDS = ("zufriedenheit", "freundlich", "zuverlässig", "top", "ok", "naja")

POSITION = ["run_id", "category_id", "page_num", "item_idx"]
CAPTURE = ["run_id", "category_id"]


def dedupe_page_items(page_items: DataFrame) -> DataFrame:
    """One row per distinct page item with the number of identical copies stored.

    All columns are compared (nulls equal, lists element by element).  The same listing
    at two positions of a run is two rows.
    """
    return (page_items.groupBy(*page_items.columns).count()
            .select(*POSITION, F.col("count").alias("n_copies")))


def distinct_items(page_items: DataFrame) -> DataFrame:
    """Page items with copies stored by the capture removed.

    Copies share their position, so the position is the de-duplication key.  The
    exchange is on the capture of a category, which the ranking window reuses.
    """
    return page_items.repartition(*CAPTURE).dropDuplicates(POSITION)


def listing_id_expr(ad_id: Column, link: Column) -> Column:
    from_link = F.regexp_extract(link, r"(?U)/s-anzeige/.*/(\d+)-", 1)
    return F.coalesce(empty_to_null(ad_id), empty_to_null(from_link))


def clean_listings(items: DataFrame, site_origin: str = SITE_ORIGIN) -> DataFrame:
    """Keep trackable containers and tidy their fields.

    The id comes from ``data-adid``, else from the link; rows without a title element
    or without an id are dropped (an empty title is kept).  Links are made absolute,
    locations have their white space collapsed (empty becomes NULL).
    """
    link = F.col("link")
    return (items
            .withColumn("listing_id", listing_id_expr(F.col("ad_id"), link))
            .where(F.col("title").isNotNull() & F.col("listing_id").isNotNull())
            .select(*POSITION, "observed_at", "listing_id",
                    ustrip(F.col("title")).alias("title"),
                    F.when(link.startswith("http") | link.isNull() | (link == ""), link)
                     .otherwise(F.concat(F.lit(site_origin), link)).alias("listing_url"),
                    "price_text",
                    empty_to_null(collapse_ws(F.col("location_text"))).alias("location")))


def is_topad_expr() -> Column:
    return F.col("topad_badge") | F.col("css_class").rlike(r"(?U)(^|\s)is-topad(\s|$)")


def seller_rating_expr(words: tuple[str, ...] = RATING_WORDS) -> Column:
    """First top-row text naming a rating word (under 50 characters), else the badge."""
    pattern = "|".join(words)
    texts = F.transform("top_texts", lambda t: F.struct(
        collapse_ws(t).alias("clean"), F.lower(t).rlike(pattern).alias("hit")))
    picked = F.filter(texts, lambda s: s["hit"] & (F.length(s["clean"]) < 50)
                      & (s["clean"] != ""))
    badge = collapse_ws(F.col("badge_text"))
    return F.coalesce(F.try_element_at(picked, F.lit(1))["clean"],
                      F.when((badge != "") & (F.length(badge) < 50), badge))


def thumbnail_expr() -> Column:
    return F.coalesce(empty_to_null(F.col("img_src")), empty_to_null(F.col("img_data_src")))


def tag_listings(items: DataFrame, words: tuple[str, ...] = RATING_WORDS) -> DataFrame:
    """Top-ad flag, seller rating and thumbnail for every page item."""
    return items.select(*POSITION, is_topad_expr().alias("is_topad"),
                        seller_rating_expr(words).alias("seller_rating"),
                        thumbnail_expr().alias("thumbnail_url"))


def normalize_prices(page_items: DataFrame) -> DataFrame:
    """Each distinct price text with the price it denotes."""
    texts = page_items.select("price_text").distinct()
    return texts.select("price_text", parse_price(F.col("price_text")).alias("price"))


def typed_items(items: DataFrame, site_origin: str = SITE_ORIGIN,
                words: tuple[str, ...] = RATING_WORDS) -> DataFrame:
    """Cleaned, tagged and priced containers in one projection (no join)."""
    link = F.col("link")
    return (items
            .withColumn("listing_id", listing_id_expr(F.col("ad_id"), link))
            .where(F.col("title").isNotNull() & F.col("listing_id").isNotNull())
            .select(*POSITION, "observed_at", "listing_id",
                    ustrip(F.col("title")).alias("title"),
                    F.when(link.startswith("http") | link.isNull() | (link == ""), link)
                     .otherwise(F.concat(F.lit(site_origin), link)).alias("listing_url"),
                    "price_text",
                    parse_price(F.col("price_text")).alias("price"),
                    empty_to_null(collapse_ws(F.col("location_text"))).alias("location"),
                    is_topad_expr().alias("is_topad"),
                    thumbnail_expr().alias("thumbnail_url"),
                    seller_rating_expr(words).alias("seller_rating")))


def with_organic_rank(sightings: DataFrame) -> DataFrame:
    """Add ``rank``: 1-based position among organic sightings of (run, category).

    Top ads get NULL and take no rank; a listing seen twice uses up two ranks.  A run shows a
    category down to its tracked depth at most, a few hundred rows, so one window over them
    is enough.
    """
    so_far = (Window.partitionBy(*CAPTURE).orderBy("page_num", "item_idx")
              .rowsBetween(Window.unboundedPreceding, 0))
    organic = ~F.col("is_topad")
    return sightings.withColumn("rank", F.when(organic, F.count_if(organic).over(so_far).cast("int")))


def sightings_from_items(page_items: DataFrame, site_origin: str = SITE_ORIGIN,
                         words: tuple[str, ...] = RATING_WORDS) -> DataFrame:
    """Typed, cleaned, ranked sightings: one per kept container, copies removed."""
    return with_organic_rank(typed_items(distinct_items(page_items), site_origin, words))


def organic_rank(page_items: DataFrame) -> DataFrame:
    return sightings_from_items(page_items).select(*POSITION, "listing_id", "rank")


def ok_targets(outcomes: DataFrame, target_type: str = "category") -> DataFrame:
    """(run_id, target_id) of targets logged as captured; repeated log rows once."""
    return (outcomes.where((F.col("target_type") == target_type) & F.col("ok"))
            .select("run_id", "target_id").distinct())


def run_sightings(sightings: DataFrame, outcomes: DataFrame, run_id: int) -> DataFrame:
    """Sightings of one run in the categories that run captured successfully."""
    ok = (ok_targets(outcomes.where(F.col("run_id") == run_id))
          .select(F.col("target_id").alias("category_id")))
    return sightings.where(F.col("run_id") == run_id).join(ok, "category_id", "left_semi")


def first_sightings_run(page_items: DataFrame) -> int:
    """The earliest run present in page items (a single scalar aggregate)."""
    value = page_items.agg(F.min("run_id")).first()[0]
    if value is None:
        raise ValueError("page_items holds no run")
    return int(value)
