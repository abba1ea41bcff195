"""DuckDB statements of the one-run lifecycle rules, an independent check for the tests.

The run is the earliest run of page_items.
"""

from marktspur.operators.sightings_sql import SIGHTINGS_CTE

RUN_CTE = SIGHTINGS_CTE + """,
run AS (SELECT min(run_id) AS r FROM page_items),
ok_cat AS (
  SELECT DISTINCT target_id AS category_id FROM target_outcomes, run
  WHERE run_id = r AND target_type = 'category' AND ok
),
run_all AS (SELECT s.* FROM sightings s, run WHERE s.run_id = r),
run_ok AS (SELECT * FROM run_all WHERE category_id IN (SELECT category_id FROM ok_cat)),
collapsed AS (
  SELECT listing_id,
         arg_min(category_id, (category_id, page_num, item_idx)) AS first_category_id,
         arg_min(listing_url, (category_id, page_num, item_idx)) AS first_url,
         arg_min(observed_at, (category_id, page_num, item_idx)) AS first_observed,
         arg_max(title, (category_id, page_num, item_idx)) AS title,
         arg_max(price, (category_id, page_num, item_idx)) AS price,
         arg_max(location, (category_id, page_num, item_idx)) AS location,
         arg_max(is_topad, (category_id, page_num, item_idx)) AS is_topad,
         arg_max(thumbnail_url, (category_id, page_num, item_idx)) AS thumbnail_url,
         arg_max(seller_rating, (category_id, page_num, item_idx)) AS seller_rating,
         arg_max(rank, (category_id, page_num, item_idx)) AS rank,
         arg_max(observed_at, (category_id, page_num, item_idx)) AS last_observed
  FROM run_ok GROUP BY listing_id
),
new AS (
  SELECT listing_id, first_category_id AS category_id, title, price, location, is_topad, thumbnail_url
  FROM collapsed WHERE listing_id NOT IN (SELECT listing_id FROM listings)
),
missing AS (
  SELECT * FROM listings
  WHERE status = 'active' AND category_id IN (SELECT category_id FROM ok_cat)
    AND listing_id NOT IN (SELECT listing_id FROM run_all)
),
k AS (
  SELECT o.category_id, count(n.listing_id)::BIGINT AS new_count
  FROM ok_cat o LEFT JOIN new n ON n.category_id = o.category_id AND NOT n.is_topad
  GROUP BY o.category_id
),
thumb AS (
  SELECT m.listing_id, min(n.listing_id) AS reposted_as_id
  FROM missing m JOIN new n ON n.category_id = m.category_id AND n.thumbnail_url = m.thumbnail_url
  WHERE m.thumbnail_url IS NOT NULL AND m.thumbnail_url <> ''
  GROUP BY m.listing_id
),
attr AS (
  SELECT m.listing_id, min(n.listing_id) AS reposted_as_id
  FROM missing m JOIN new n ON n.category_id = m.category_id AND lower(n.title) = lower(m.title)
       AND n.price IS NOT DISTINCT FROM m.price AND n.location IS NOT DISTINCT FROM m.location
  WHERE m.listing_id NOT IN (SELECT listing_id FROM thumb)
  GROUP BY m.listing_id
),
verdict AS (
  SELECT m.listing_id, m.category_id,
         CASE WHEN m.is_topad THEN 'pushed_out'
              WHEN t.reposted_as_id IS NOT NULL OR a.reposted_as_id IS NOT NULL THEN 'reposted'
              WHEN coalesce(m.last_position, c.max_pages * 25) + coalesce(k.new_count, 0) <= c.max_pages * 25
                THEN 'sold'
              ELSE 'pushed_out' END AS status,
         CASE WHEN NOT m.is_topad THEN coalesce(t.reposted_as_id, a.reposted_as_id) END AS reposted_as_id
  FROM missing m
  LEFT JOIN thumb t USING (listing_id)
  LEFT JOIN attr a USING (listing_id)
  LEFT JOIN k USING (category_id)
  LEFT JOIN categories c ON c.id = m.category_id
)"""

UPSERT_LISTINGS_SQL = f"""
WITH {RUN_CTE}
SELECT coalesce(l.listing_id, c.listing_id) AS listing_id,
       CASE WHEN l.listing_id IS NOT NULL THEN l.category_id ELSE c.first_category_id END AS category_id,
       CASE WHEN c.listing_id IS NOT NULL THEN c.title ELSE l.title END AS title,
       CASE WHEN c.listing_id IS NOT NULL THEN c.price ELSE l.price END AS price,
       CASE WHEN c.listing_id IS NOT NULL THEN c.location ELSE l.location END AS location,
       CASE WHEN l.listing_id IS NOT NULL THEN l.listing_url ELSE c.first_url END AS listing_url,
       CASE WHEN l.listing_id IS NOT NULL THEN l.first_seen_at ELSE c.first_observed END AS first_seen_at,
       CASE WHEN c.listing_id IS NOT NULL THEN c.last_observed ELSE l.last_seen_at END AS last_seen_at,
       CASE WHEN c.listing_id IS NOT NULL THEN 'active' ELSE l.status END AS status,
       CASE WHEN c.listing_id IS NOT NULL THEN c.rank ELSE l.last_position END AS last_position,
       CASE WHEN c.listing_id IS NOT NULL THEN c.is_topad ELSE l.is_topad END AS is_topad,
       l.reposted_as_id,
       CASE WHEN c.listing_id IS NOT NULL THEN c.thumbnail_url ELSE l.thumbnail_url END AS thumbnail_url,
       CASE WHEN c.listing_id IS NOT NULL THEN c.seller_rating ELSE l.seller_rating END AS seller_rating
FROM listings l FULL OUTER JOIN collapsed c ON l.listing_id = c.listing_id
"""

MISSING_LISTINGS_SQL = f"""
WITH {RUN_CTE}
SELECT listing_id, category_id, last_position, is_topad FROM missing
"""

NEW_LISTING_COUNTS_SQL = f"""
WITH {RUN_CTE}
SELECT category_id, new_count FROM k
"""

MATCH_REPOSTS_BY_THUMBNAIL_SQL = f"""
WITH {RUN_CTE}
SELECT listing_id, reposted_as_id FROM thumb
"""

MATCH_REPOSTS_BY_ATTRIBUTES_SQL = f"""
WITH {RUN_CTE}
SELECT listing_id, reposted_as_id FROM attr
"""

INFER_LIFECYCLE_SQL = f"""
WITH {RUN_CTE}
SELECT listing_id, status, reposted_as_id FROM verdict
"""

CAPTURE_COMPLETENESS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (run_id, target_id) run_id, target_id AS category_id, ok
  FROM target_outcomes WHERE target_type = 'category'
),
i AS (
  SELECT run_id, category_id, count(DISTINCT page_num) AS pages, count(*) AS n
  FROM (SELECT DISTINCT run_id, category_id, page_num, item_idx FROM page_items)
  GROUP BY ALL
)
SELECT t.run_id, t.category_id, t.ok, coalesce(i.pages, 0)::BIGINT AS pages_captured, c.max_pages,
       coalesce(i.n, 0)::BIGINT AS sightings, t.ok AND coalesce(i.pages, 0) = c.max_pages AS complete
FROM t LEFT JOIN i USING (run_id, category_id) LEFT JOIN categories c ON c.id = t.category_id
"""

INFER_LIFECYCLE_GUARDED_SQL = f"""
WITH {RUN_CTE},
pages AS (
  SELECT category_id, count(DISTINCT page_num) AS n FROM page_items, run WHERE run_id = r GROUP BY ALL
)
SELECT v.listing_id, v.status, v.reposted_as_id
FROM verdict v JOIN categories c ON c.id = v.category_id JOIN pages p ON p.category_id = v.category_id
WHERE p.n = c.max_pages
"""

APPLY_CATEGORY_RUN_SQL = f"""
WITH {RUN_CTE},
merged AS ({UPSERT_LISTINGS_SQL.replace("WITH " + RUN_CTE, "", 1)})
SELECT m.listing_id, m.category_id, m.title, m.price, m.location, m.listing_url, m.first_seen_at, m.last_seen_at,
       coalesce(v.status, m.status) AS status, m.last_position, m.is_topad,
       CASE WHEN v.status = 'reposted' THEN v.reposted_as_id ELSE m.reposted_as_id END AS reposted_as_id,
       m.thumbnail_url, m.seller_rating
FROM merged m LEFT JOIN verdict v USING (listing_id)
"""
