"""DuckDB statements of the reports and run-health rules, an independent check for the tests.

Money is averaged in integer cents and rounded half up; durations are in microseconds.
"""

from marktspur.operators.sightings_sql import SIGHTINGS_CTE

# Exact mean of a decimal(10,2) column, half up, as decimal(10,2).
def _avg_cents(col: str) -> str:
    return (f"CASE WHEN count({col}) > 0 THEN (floor((2 * sum(({col} * 100)::HUGEINT) + count({col})) "
            f"/ (2 * count({col}))) / 100)::DECIMAL(10,2) END")


def _hours(num: str, den: str) -> str:
    return f"(floor((200 * ({num})::HUGEINT + ({den})::HUGEINT) / (2 * ({den})::HUGEINT)) / 100)::DECIMAL(12,2)"


LIFETIME_US = "(epoch_us(last_seen_at) - epoch_us(first_seen_at))"

SUMMARY_CTE = """
o AS (SELECT DISTINCT ON (run_id, target_type, target_id) * FROM target_outcomes),
per_run AS (
  SELECT run_id, count(*) AS total, count(*) FILTER (WHERE ok) AS succeeded,
         string_agg(CASE WHEN target_type = 'keyword' THEN 'Keyword' ELSE 'Category' END
                    || ' ''' || target_name || ''': ' || coalesce(error, ''), chr(10) ORDER BY target_id)
           FILTER (WHERE NOT ok) AS failures
  FROM o GROUP BY run_id
),
summary AS (
  SELECT r.id AS run_id, r.run_type, r.started_at, r.finished_at,
         CASE WHEN r.finished_at IS NULL AND r.fatal_error IS NULL THEN 'running'
              WHEN r.fatal_error IS NOT NULL OR coalesce(p.succeeded, 0) = 0 THEN 'failed'
              WHEN p.succeeded < p.total THEN 'partial' ELSE 'success' END AS status,
         (CASE WHEN r.fatal_error IS NOT NULL THEN 0 ELSE coalesce(p.succeeded, 0) END)::INTEGER AS items_processed,
         CASE WHEN r.fatal_error IS NOT NULL THEN r.fatal_error ELSE p.failures END AS error_message
  FROM scrape_runs r LEFT JOIN per_run p ON p.run_id = r.id
)"""

SUMMARIZE_RUNS_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM summary"

JOB_HEALTH_SQL = f"""
WITH {SUMMARY_CTE}
SELECT run_id, run_type, started_at, finished_at,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       status, items_processed, error_message
FROM summary
"""

TARGET_FAILURE_RATES_SQL = """
WITH o AS (SELECT DISTINCT ON (run_id, target_type, target_id) * FROM target_outcomes)
SELECT target_type, target_id, arg_max(target_name, run_id) AS target_name, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS failures,
       (count(*) FILTER (WHERE NOT ok))::DOUBLE / count(*) AS failure_rate,
       arg_max(error, run_id) FILTER (WHERE NOT ok) AS last_error
FROM o GROUP BY target_type, target_id
"""

RUN_CAPTURE_VOLUME_SQL = f"""
WITH {SIGHTINGS_CTE},
v AS (SELECT run_id, count(*) AS n, count(DISTINCT listing_id) AS l, count(DISTINCT category_id) AS c
      FROM kept GROUP BY run_id),
ok AS (SELECT run_id, count(DISTINCT target_id) AS t FROM target_outcomes
       WHERE target_type = 'category' AND ok GROUP BY run_id)
SELECT r.id AS run_id, r.started_at, coalesce(v.n, 0)::BIGINT AS sightings,
       coalesce(v.l, 0)::BIGINT AS distinct_listings, coalesce(v.c, 0)::BIGINT AS categories_seen,
       coalesce(ok.t, 0)::BIGINT AS targets_ok
FROM scrape_runs r LEFT JOIN v ON v.run_id = r.id LEFT JOIN ok ON ok.run_id = r.id
WHERE r.run_type = 'categories'
"""

LATEST_CATEGORY_SNAPSHOTS_SQL = """
WITH s AS (SELECT * FROM category_snapshots QUALIFY row_number() OVER (
             PARTITION BY category_id ORDER BY scraped_at DESC, id DESC) = 1)
SELECT c.id AS category_id, c.category_name, c.category_code, c.category_url, s.scraped_at,
       s.total_listings, s.avg_price_sample, s.min_price_sample, s.max_price_sample, s.sample_size
FROM categories c LEFT JOIN s ON s.category_id = c.id
"""

CATEGORY_TRENDS_SQL = """
SELECT s.id AS snapshot_id, s.category_id, c.category_name, c.category_code, s.scraped_at,
       s.total_listings, s.avg_price_sample, s.min_price_sample, s.max_price_sample, s.sample_size
FROM category_snapshots s JOIN categories c ON c.id = s.category_id
"""

LATEST_KEYWORD_SNAPSHOTS_SQL = """
WITH s AS (SELECT * FROM search_snapshots QUALIFY row_number() OVER (
             PARTITION BY keyword_id ORDER BY scraped_at DESC, id DESC) = 1)
SELECT k.id AS keyword_id, k.keyword, k.active, s.scraped_at, s.result_count, s.avg_price_sample
FROM search_keywords k LEFT JOIN s ON s.keyword_id = k.id
"""

KEYWORD_TRENDS_SQL = """
SELECT s.id AS snapshot_id, s.keyword_id, k.keyword, s.scraped_at, s.result_count, s.avg_price_sample
FROM search_snapshots s JOIN search_keywords k ON k.id = s.keyword_id
"""

TOP_REPEATED_TITLES_SQL = f"""
SELECT c.category_name, lower(trim(l.title, ' ')) AS clean_title, count(*)::BIGINT AS appearance_count,
       min(l.price) AS min_price, max(l.price) AS max_price, {_avg_cents('l.price')} AS avg_price,
       min(l.first_seen_at) AS earliest_seen, max(l.last_seen_at) AS latest_seen
FROM listings l JOIN categories c ON c.id = l.category_id
GROUP BY ALL HAVING count(*) >= 2
"""

SOLD_LISTINGS_ANALYSIS_SQL = f"""
SELECT listing_id, category_id, title, price, location, first_seen_at, last_seen_at,
       {LIFETIME_US} / 1e6 AS lifetime_seconds,
       CASE WHEN {LIFETIME_US} < 2 * 3600 * 1000000::BIGINT THEN 'quick_deletion'
            WHEN {LIFETIME_US} >= 719 * 3600 * 1000000::BIGINT THEN 'natural_expiration'
            ELSE 'probable_sale' END AS sales_classification
FROM listings WHERE status = 'sold'
"""

SALES_VELOCITY_SQL = f"""
SELECT sales_classification, count(*)::BIGINT AS total_count, {_avg_cents('price')} AS average_sold_price
FROM ({SOLD_LISTINGS_ANALYSIS_SQL}) GROUP BY ALL
"""

SALES_VELOCITY_BY_CATEGORY_SQL = f"""
SELECT s.category_id, c.category_name, count(*)::BIGINT AS sold_count,
       {_avg_cents('s.price')} AS average_sold_price,
       {_hours('sum(round(s.lifetime_seconds * 1e6))', 'count(*) * 3600000000')} AS avg_hours_to_sell
FROM ({SOLD_LISTINGS_ANALYSIS_SQL}) s LEFT JOIN categories c ON c.id = s.category_id
WHERE s.sales_classification = 'probable_sale'
GROUP BY s.category_id, c.category_name
"""

BEST_TIME_TO_POST_SQL = f"""
SELECT dayofweek(first_seen_at)::INTEGER AS post_day_of_week, dayname(first_seen_at) AS post_day_name,
       hour(first_seen_at)::INTEGER AS post_hour, count(*)::BIGINT AS total_sold_listings,
       {_hours(f'sum({LIFETIME_US})', 'count(*) * 3600000000')} AS avg_hours_to_sell,
       {_hours(f'min({LIFETIME_US})', '3600000000')} AS min_hours_to_sell,
       {_hours(f'max({LIFETIME_US})', '3600000000')} AS max_hours_to_sell
FROM listings WHERE status = 'sold' AND last_seen_at > first_seen_at
GROUP BY ALL
"""

BEST_TIME_TO_POST_TOP10_SQL = f"""
SELECT post_day_name, post_day_of_week, post_hour, total_sold_listings, avg_hours_to_sell
FROM ({BEST_TIME_TO_POST_SQL}) ORDER BY avg_hours_to_sell, post_day_of_week, post_hour LIMIT 10
"""
