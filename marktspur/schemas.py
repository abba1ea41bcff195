"""Declared schemas of the tracker's tables.

Tables are read under these schemas, never inferred, so a renamed or retyped column
fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

PRICE = DecimalType(10, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


CATEGORIES = _schema(
    ("id", LongType(), False), ("category_code", StringType(), False),
    ("category_name", StringType(), False), ("category_url", StringType(), False),
    ("max_pages", IntegerType(), False))

SEARCH_KEYWORDS = _schema(
    ("id", LongType(), False), ("keyword", StringType(), False), ("active", BooleanType(), False))

SCRAPE_RUNS = _schema(
    ("id", LongType(), False), ("run_type", StringType(), False),
    ("started_at", TimestampType(), False), ("finished_at", TimestampType(), True),
    ("fatal_error", StringType(), True))

TARGET_OUTCOMES = _schema(
    ("run_id", LongType(), False), ("target_type", StringType(), False),
    ("target_id", LongType(), False), ("target_name", StringType(), False),
    ("ok", BooleanType(), False), ("error", StringType(), True))

RAW_PAGES = _schema(
    ("run_id", LongType(), False), ("target_type", StringType(), False),
    ("target_id", LongType(), False), ("page_num", IntegerType(), False),
    ("url", StringType(), False), ("fetched_at", TimestampType(), False),
    ("html", StringType(), True), ("error", StringType(), True))

PAGE_ITEMS = _schema(
    ("run_id", LongType(), False), ("category_id", LongType(), False),
    ("page_num", IntegerType(), False), ("item_idx", IntegerType(), False),
    ("observed_at", TimestampType(), False), ("ad_id", StringType(), True),
    ("title", StringType(), True), ("link", StringType(), True),
    ("price_text", StringType(), True), ("location_text", StringType(), True),
    ("css_class", StringType(), False), ("topad_badge", BooleanType(), False),
    ("img_src", StringType(), True), ("img_data_src", StringType(), True),
    ("top_texts", ArrayType(StringType(), True), False), ("badge_text", StringType(), True))

LISTINGS = _schema(
    ("listing_id", StringType(), False), ("category_id", LongType(), False),
    ("title", StringType(), False), ("price", PRICE, True), ("location", StringType(), True),
    ("listing_url", StringType(), False), ("first_seen_at", TimestampType(), False),
    ("last_seen_at", TimestampType(), False), ("status", StringType(), False),
    ("last_position", IntegerType(), True), ("is_topad", BooleanType(), False),
    ("reposted_as_id", StringType(), True), ("thumbnail_url", StringType(), True),
    ("seller_rating", StringType(), True))

CATEGORY_SNAPSHOTS = _schema(
    ("id", LongType(), False), ("category_id", LongType(), False),
    ("scraped_at", TimestampType(), False), ("total_listings", IntegerType(), False),
    ("avg_price_sample", PRICE, True), ("min_price_sample", PRICE, True),
    ("max_price_sample", PRICE, True), ("sample_size", IntegerType(), False))

SEARCH_SNAPSHOTS = _schema(
    ("id", LongType(), False), ("keyword_id", LongType(), False),
    ("scraped_at", TimestampType(), False), ("result_count", IntegerType(), False),
    ("avg_price_sample", PRICE, True))

KEYWORD_ITEMS = _schema(
    ("run_id", LongType(), False), ("keyword_id", LongType(), False), ("item_idx", IntegerType(), False),
    ("observed_at", TimestampType(), False), ("price_text", StringType(), True))

TABLES: dict[str, StructType] = {
    "categories": CATEGORIES,
    "search_keywords": SEARCH_KEYWORDS,
    "scrape_runs": SCRAPE_RUNS,
    "target_outcomes": TARGET_OUTCOMES,
    "raw_pages": RAW_PAGES,
    "page_items": PAGE_ITEMS,
    "listings": LISTINGS,
    "category_snapshots": CATEGORY_SNAPSHOTS,
    "search_snapshots": SEARCH_SNAPSHOTS,
    "keyword_items": KEYWORD_ITEMS,
}

# Declared keys: one value per row.
KEYS: dict[str, list[str]] = {
    "categories": ["id", "category_code"],
    "search_keywords": ["id", "keyword"],
    "scrape_runs": ["id"],
    "listings": ["listing_id"],
    "category_snapshots": ["id"],
    "search_snapshots": ["id"],
}

# Columns naming the row in violation reports, for tables without a single key.
ROW_IDS: dict[str, list[str]] = {
    "target_outcomes": ["run_id", "target_type", "target_id"],
    "raw_pages": ["run_id", "target_type", "target_id", "page_num"],
    "page_items": ["run_id", "category_id", "page_num", "item_idx"],
    "keyword_items": ["run_id", "keyword_id", "item_idx"],
}

# Most characters that a column may hold.
LENGTHS: dict[str, dict[str, int]] = {
    "categories": {"category_code": 50, "category_name": 100},
    "search_keywords": {"keyword": 100},
    "scrape_runs": {"run_type": 50},
    "listings": {"listing_id": 50, "reposted_as_id": 50, "seller_rating": 50, "status": 20},
}

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("listings", "category_id", "categories", "id"),
    ("listings", "reposted_as_id", "listings", "listing_id"),
    ("category_snapshots", "category_id", "categories", "id"),
    ("search_snapshots", "keyword_id", "search_keywords", "id"),
    ("page_items", "category_id", "categories", "id"),
    ("page_items", "run_id", "scrape_runs", "id"),
    ("raw_pages", "run_id", "scrape_runs", "id"),
    ("target_outcomes", "run_id", "scrape_runs", "id"),
    ("keyword_items", "keyword_id", "search_keywords", "id"),
    ("keyword_items", "run_id", "scrape_runs", "id"),
]
