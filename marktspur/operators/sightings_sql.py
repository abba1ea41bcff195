"""DuckDB statements of the sightings rules, used by the tests as an independent check.

They run over views named like the tables.  DuckDB regexes are RE2: ``\\s`` is ASCII
only, so Unicode white space is spelled out.
"""

# White space as Python's str.isspace() defines it.
WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

PRICE_EXPR = f"""
CASE WHEN price_text IS NULL OR price_text = '' THEN NULL
     WHEN contains(lower(price_text), 'verschenken') THEN 0::DECIMAL(10,2)
     WHEN contains(lower(price_text), 'tausche') THEN NULL
     ELSE (SELECT CASE WHEN n = '' OR NOT regexp_full_match(n, '[0-9]*\\.?[0-9]*')
                            OR NOT regexp_matches(n, '[0-9]') THEN NULL
                       ELSE try_cast(round(try_cast(CASE WHEN contains(n, '.') THEN '0' || n || '0' ELSE n END
                                                    AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END
           FROM (SELECT CASE WHEN contains(r, ',') THEN replace(replace(r, '.', ''), ',', '.')
                             WHEN contains(r, '.') AND length(string_split(r, '.')[-1]) = 3 THEN replace(r, '.', '')
                             ELSE r END AS n
                 FROM (SELECT regexp_extract(price_text, '([0-9.,]+)', 1) AS r)))
END"""

NORMALIZE_PRICES_SQL = f"""
SELECT price_text, {PRICE_EXPR} AS price
FROM (SELECT DISTINCT price_text FROM page_items)
"""

# Distinct page items, cleaned, tagged, priced and ranked.
SIGHTINGS_CTE = f"""
items AS (
  SELECT DISTINCT ON (run_id, category_id, page_num, item_idx) * FROM page_items
),
typed AS (
  SELECT *, coalesce(nullif(ad_id, ''),
                     nullif(regexp_extract(link, '/s-anzeige/.*/(\\d+)-', 1), '')) AS listing_id
  FROM items
),
kept AS (
  SELECT run_id, category_id, page_num, item_idx, observed_at, listing_id,
         regexp_replace(title, '^{WS}+|{WS}+$', '', 'g') AS title,
         CASE WHEN link IS NULL OR link = '' OR starts_with(link, 'http') THEN link
              ELSE 'https://www.markt.example' || link END AS listing_url,
         price_text,
         {PRICE_EXPR} AS price,
         nullif(trim(regexp_replace(location_text, '{WS}+', ' ', 'g')), '') AS location,
         (topad_badge OR regexp_matches(css_class, '(^|{WS})is-topad({WS}|$)')) AS is_topad,
         coalesce(nullif(img_src, ''), nullif(img_data_src, '')) AS thumbnail_url,
         coalesce(
           list_filter(list_transform(top_texts, lambda t: trim(regexp_replace(t, '{WS}+', ' ', 'g'))),
                       lambda c: c <> '' AND length(c) < 50
                         AND regexp_matches(lower(c), 'zufriedenheit|freundlich|zuverlässig|top|ok|naja'))[1],
           CASE WHEN length(trim(regexp_replace(badge_text, '{WS}+', ' ', 'g'))) BETWEEN 1 AND 49
                THEN trim(regexp_replace(badge_text, '{WS}+', ' ', 'g')) END) AS seller_rating
  FROM typed
  WHERE title IS NOT NULL AND listing_id IS NOT NULL
),
sightings AS (
  SELECT *, CASE WHEN NOT is_topad THEN
              sum(CASE WHEN is_topad THEN 0 ELSE 1 END) OVER (
                PARTITION BY run_id, category_id ORDER BY page_num, item_idx
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::INTEGER END AS rank
  FROM kept
)"""

ORGANIC_RANK_SQL = f"""
WITH {SIGHTINGS_CTE}
SELECT run_id, category_id, page_num, item_idx, listing_id, rank FROM sightings
"""

DEDUPE_PAGE_ITEMS_SQL = """
SELECT run_id, category_id, page_num, item_idx, count(*)::BIGINT AS n_copies
FROM page_items
GROUP BY ALL
"""

CLEAN_LISTINGS_SQL = f"""
WITH {SIGHTINGS_CTE}
SELECT k.run_id, k.category_id, k.page_num, k.item_idx, k.observed_at, k.listing_id, k.title,
       k.listing_url, k.price_text, k.location
FROM kept k JOIN page_items p USING (run_id, category_id, page_num, item_idx)
"""

TAG_LISTINGS_SQL = f"""
SELECT run_id, category_id, page_num, item_idx,
       (topad_badge OR regexp_matches(css_class, '(^|{WS})is-topad({WS}|$)')) AS is_topad,
       coalesce(
         list_filter(list_transform(top_texts, lambda t: trim(regexp_replace(t, '{WS}+', ' ', 'g'))),
                     lambda c: c <> '' AND length(c) < 50
                       AND regexp_matches(lower(c), 'zufriedenheit|freundlich|zuverlässig|top|ok|naja'))[1],
         CASE WHEN length(trim(regexp_replace(badge_text, '{WS}+', ' ', 'g'))) BETWEEN 1 AND 49
              THEN trim(regexp_replace(badge_text, '{WS}+', ' ', 'g')) END) AS seller_rating,
       coalesce(nullif(img_src, ''), nullif(img_data_src, '')) AS thumbnail_url
FROM page_items
"""

REPEAT_SIGHTINGS_SQL = f"""
WITH {SIGHTINGS_CTE}
SELECT run_id, listing_id, count(*)::BIGINT AS positions,
       arg_min(category_id, (category_id, page_num, item_idx)) AS first_category_id,
       arg_min(page_num, (category_id, page_num, item_idx)) AS first_page,
       arg_min(item_idx, (category_id, page_num, item_idx)) AS first_idx,
       arg_max(category_id, (category_id, page_num, item_idx)) AS last_category_id,
       arg_max(page_num, (category_id, page_num, item_idx)) AS last_page,
       arg_max(item_idx, (category_id, page_num, item_idx)) AS last_idx
FROM sightings GROUP BY run_id, listing_id HAVING count(*) >= 2
"""

LISTING_SIGHTING_COUNTS_SQL = f"""
WITH {SIGHTINGS_CTE}
SELECT listing_id, count(DISTINCT run_id)::BIGINT AS runs_seen, count(*)::BIGINT AS sightings,
       min(observed_at) AS first_observed, max(observed_at) AS last_observed,
       count(DISTINCT category_id)::BIGINT AS categories, min(rank) AS best_rank,
       max(rank) AS worst_rank, count(*) FILTER (WHERE is_topad)::BIGINT AS topad_sightings
FROM sightings GROUP BY listing_id
"""

PRICE_CHANGES_SQL = f"""
WITH {SIGHTINGS_CTE},
per_run AS (
  SELECT listing_id, run_id, arg_max(price, (category_id, page_num, item_idx)) AS price
  FROM sightings GROUP BY ALL
),
t AS (
  SELECT listing_id, run_id, price,
         lag(run_id) OVER (PARTITION BY listing_id ORDER BY run_id) AS previous_run_id,
         lag(price) OVER (PARTITION BY listing_id ORDER BY run_id) AS old_price
  FROM per_run
)
SELECT listing_id, run_id, previous_run_id, old_price, price AS new_price,
       CASE WHEN old_price > 0 AND price IS NOT NULL
            THEN round((price - old_price) * 100 / old_price, 2)::DECIMAL(12,2) END AS change_pct
FROM t WHERE previous_run_id IS NOT NULL AND price IS DISTINCT FROM old_price
"""

SIGHTINGS_FROM_ITEMS_SQL = f"""
WITH {SIGHTINGS_CTE}
SELECT * FROM sightings
"""
