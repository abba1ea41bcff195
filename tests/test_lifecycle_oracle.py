"""Sightings and one-run lifecycle jobs against DuckDB statements of the same rules."""

import pytest

from marktspur.operators import lifecycle_sql as LS
from marktspur.operators import sightings_sql as SS
from marktspur.plans import sightings_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.dedupe_page_items, SS.DEDUPE_PAGE_ITEMS_SQL),
    (J.normalize_prices, SS.NORMALIZE_PRICES_SQL),
    (J.clean_listings, SS.CLEAN_LISTINGS_SQL),
    (J.tag_listings, SS.TAG_LISTINGS_SQL),
    (J.organic_rank, SS.ORGANIC_RANK_SQL),
    (J.repeat_sightings, SS.REPEAT_SIGHTINGS_SQL),
    (J.listing_sighting_counts, SS.LISTING_SIGHTING_COUNTS_SQL),
    (J.upsert_listings, LS.UPSERT_LISTINGS_SQL),
    (J.missing_listings, LS.MISSING_LISTINGS_SQL),
    (J.new_listing_counts, LS.NEW_LISTING_COUNTS_SQL),
    (J.match_reposts_by_thumbnail, LS.MATCH_REPOSTS_BY_THUMBNAIL_SQL),
    (J.match_reposts_by_attributes, LS.MATCH_REPOSTS_BY_ATTRIBUTES_SQL),
    (J.infer_lifecycle, LS.INFER_LIFECYCLE_SQL),
    (J.capture_completeness, LS.CAPTURE_COMPLETENESS_SQL),
    (J.infer_lifecycle_guarded, LS.INFER_LIFECYCLE_GUARDED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_dir, job, sql, scale):
    location = f"{data_dir}/{scale}" if scale != "odd" else f"{data_dir}/odd"
    assert_same(job(spark, location), location, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_changes(spark, data_dir, scale):
    location = f"{data_dir}/{scale}"
    assert assert_same(J.price_changes(spark, location), location, SS.PRICE_CHANGES_SQL) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_sightings_and_applied_run(spark, data_dir, scale):
    location = f"{data_dir}/{scale}"
    assert_same(J.sightings_from_items(spark, location), location, SS.SIGHTINGS_FROM_ITEMS_SQL)
    assert_same(J.apply_category_run(spark, location), location, LS.APPLY_CATEGORY_RUN_SQL)
