"""DuckDB statements of the deal rules, an independent check for the tests.

They test every (listing, keyword) pair by brute force, which checks the token join of
the Spark jobs.  RE2 has no look-around, so each edge is spelled out by whether the
keyword's edge character is a word character.
"""

from marktspur.operators.lifecycle_sql import RUN_CTE

W = r"[\pL\pN_]"
NW = r"[^\pL\pN_]"


def whole_word(title: str, keyword: str) -> str:
    return (f"CASE WHEN NOT contains({title}, {keyword}) THEN false ELSE regexp_matches({title}, "
            f"CASE WHEN regexp_matches(left({keyword}, 1), '^{W}$') THEN '(^|{NW})' ELSE '{W}' END"
            f" || regexp_escape({keyword}) || "
            f"CASE WHEN regexp_matches(right({keyword}, 1), '^{W}$') THEN '({NW}|$)' ELSE '{W}' END) END")


BASELINES_CTE = """
baselines AS (
  SELECT k.id AS keyword_id, lower(k.keyword) AS keyword_lc, s.avg_price_sample AS avg_price, s.scraped_at
  FROM search_keywords k
  JOIN (SELECT * FROM search_snapshots QUALIFY row_number() OVER (
          PARTITION BY keyword_id ORDER BY scraped_at DESC, id DESC) = 1) s ON s.keyword_id = k.id
  WHERE k.active AND s.avg_price_sample IS NOT NULL
)"""

KEYWORD_BASELINES_SQL = f"WITH {BASELINES_CTE} SELECT * FROM baselines"

KEYWORD_TITLE_MATCHES_SQL = f"""
SELECT l.listing_id, k.id AS keyword_id
FROM listings l, search_keywords k
WHERE k.active AND {whole_word('lower(l.title)', 'lower(k.keyword)')}
"""

KEYWORD_CASE_COLLISIONS_SQL = """
WITH g AS (
  SELECT lower(keyword) AS keyword_lc, min(id) FILTER (WHERE active) AS winner_id
  FROM search_keywords GROUP BY 1 HAVING count(*) >= 2
)
SELECT k.id AS keyword_id, k.keyword, g.keyword_lc, k.active, g.winner_id,
       coalesce(k.id = g.winner_id, false) AS is_winner
FROM search_keywords k JOIN g ON lower(k.keyword) = g.keyword_lc
"""

DEALS_CTE = RUN_CTE + "," + BASELINES_CTE + f""",
base AS (SELECT DISTINCT ON (keyword_lc) * FROM baselines ORDER BY keyword_lc, keyword_id),
cand AS (
  SELECT c.* FROM collapsed c
  WHERE c.listing_id NOT IN (SELECT listing_id FROM listings) AND c.price IS NOT NULL
),
deals AS (
  SELECT DISTINCT ON (c.listing_id) c.listing_id, b.keyword_id, b.keyword_lc, b.avg_price, c.price
  FROM cand c JOIN base b ON {whole_word('lower(c.title)', 'b.keyword_lc')}
   AND c.price <= b.avg_price * 0.70
  ORDER BY c.listing_id, b.keyword_id
)"""

DETECT_DEALS_SQL = f"WITH {DEALS_CTE} SELECT * FROM deals"

BUILD_DEAL_ALERTS_SQL = f"""
WITH {DEALS_CTE}
SELECT d.listing_id, ch.channel,
       (CASE WHEN d.price = 0 OR d.avg_price = 0 THEN 0 ELSE d.avg_price - d.price END)::DECIMAL(11,2) AS savings,
       (CASE WHEN d.price = 0 OR d.avg_price = 0 THEN 0
             ELSE round_even((d.avg_price - d.price) * 100 / d.avg_price, 0) END)::INTEGER AS discount_pct,
       CASE WHEN c.seller_rating IS NULL OR c.seller_rating = '' THEN 'Not Rated'
            ELSE '⭐ ' || c.seller_rating ||
                 CASE WHEN contains(lower(c.seller_rating), 'naja') THEN ' ⚠️ LOW TRUST SELLER' ELSE '' END
       END AS rating_label,
       (c.thumbnail_url IS NOT NULL AND c.thumbnail_url <> '') AS has_image
FROM deals d JOIN collapsed c USING (listing_id)
CROSS JOIN (VALUES ('discord'), ('telegram'), ('slack')) ch(channel)
"""
