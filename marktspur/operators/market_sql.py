"""DuckDB statements of the market reports, an independent check for the tests.

They count day by day and take medians of gathered values, which the Spark jobs avoid.
"""

from marktspur.operators.deals_sql import KEYWORD_TITLE_MATCHES_SQL

OFFERS_CTE = """
offers AS (
  SELECT *, epoch_us(last_seen_at) - epoch_us(first_seen_at) AS micros, status = 'sold'
    AND epoch_us(last_seen_at) - epoch_us(first_seen_at) >= 2 * 3600000000
    AND epoch_us(last_seen_at) - epoch_us(first_seen_at) < 719 * 3600000000 AS sale
  FROM listings)"""

TIME_ON_MARKET_SURVIVAL_SQL = f"""
WITH {OFFERS_CTE},
lives AS (SELECT category_id, (micros // 86400000000)::INTEGER AS days, sale FROM offers WHERE micros >= 0),
steps AS (
  SELECT d.category_id, d.days, count(*) AS at_risk, count(*) FILTER (l.days = d.days AND l.sale) AS sold
  FROM (SELECT DISTINCT category_id, days FROM lives WHERE sale) d
  JOIN lives l ON l.category_id = d.category_id AND l.days >= d.days GROUP BY ALL)
SELECT s.category_id, s.days, s.at_risk, s.sold, product(1 - e.sold / e.at_risk) AS unsold_share
FROM steps s JOIN steps e ON e.category_id = s.category_id AND e.days <= s.days GROUP BY ALL
"""

KEYWORD_SELL_THROUGH_SQL = f"""
WITH {OFFERS_CTE}, pairs AS ({KEYWORD_TITLE_MATCHES_SQL}),
counts AS (
  SELECT keyword_id, count(*) AS listed, count(*) FILTER (sale) AS sold,
         list_sort(list(micros) FILTER (sale)) AS hours,
         list_sort(list((price * 100)::BIGINT) FILTER (sale AND price IS NOT NULL)) AS prices
  FROM pairs JOIN offers USING (listing_id) GROUP BY keyword_id)
SELECT k.id AS keyword_id, k.keyword, coalesce(listed, 0) AS listed, coalesce(sold, 0) AS sold, sold / listed AS sell_through,
       ((((hours[(len(hours) + 1) // 2] + hours[len(hours) // 2 + 1]) * 100 + 3600000000) // 7200000000)::DECIMAL(18,2) / 100)::DECIMAL(12,2)
         AS median_hours_to_sell,
       (((prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1] + 1) // 2)::DECIMAL(18,2) / 100)::DECIMAL(10,2) AS median_sold_price
FROM search_keywords k LEFT JOIN counts c ON c.keyword_id = k.id WHERE k.active
"""

CATEGORY_ACTIVITY_BY_DAY_SQL = f"""
WITH {OFFERS_CTE},
stays AS (SELECT category_id, first_seen_at::DATE AS first_day, last_seen_at::DATE AS last_day, sale,
                 unnest(generate_series(first_seen_at::DATE, last_seen_at::DATE, INTERVAL 1 DAY))::DATE AS day
          FROM offers WHERE micros >= 0)
SELECT s.category_id, c.category_name, day, count(*) FILTER (day = first_day) AS new_listings,
       count(*) FILTER (day = last_day AND sale) AS sold, count(*) AS on_site
FROM stays s LEFT JOIN categories c ON c.id = s.category_id GROUP BY ALL
"""
