"""DuckDB statement of the category snapshot rule, an independent check for the tests."""

from marktspur.operators.sightings_sql import SIGHTINGS_CTE

CATEGORY_SNAPSHOT_SQL = f"""
WITH {SIGHTINGS_CTE},
ok AS (SELECT DISTINCT run_id, target_id AS category_id FROM target_outcomes WHERE target_type = 'category' AND ok),
stats AS (
  SELECT run_id, category_id,
         CASE WHEN count(price) > 0 THEN (floor((2 * sum((price * 100)::HUGEINT) + count(price))
              / (2 * count(price))) / 100)::DECIMAL(10,2) END AS avg_price_sample,
         min(price) AS min_price_sample, max(price) AS max_price_sample, count(price)::INTEGER AS sample_size
  FROM kept GROUP BY ALL
)
SELECT ok.run_id, ok.category_id, r.started_at AS scraped_at, s.avg_price_sample, s.min_price_sample,
       s.max_price_sample, coalesce(s.sample_size, 0) AS sample_size
FROM ok LEFT JOIN stats s USING (run_id, category_id) LEFT JOIN scrape_runs r ON r.id = ok.run_id
"""
