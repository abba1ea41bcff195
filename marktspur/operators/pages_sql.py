"""DuckDB statements of the page-capture rules, an independent check for the tests.

Whether a page holds a listing container is decided here by a regex over the markup
(an article or li start tag whose class list has the token 'aditem'), not by the
parser the Spark jobs use.
"""

CAPTURES_CTE = """
captures AS (
  SELECT * FROM raw_pages
  QUALIFY row_number() OVER (PARTITION BY run_id, target_type, target_id, page_num ORDER BY fetched_at) = 1
),
marked AS (
  SELECT *, (html IS NULL OR error IS NOT NULL) AS failed,
         NOT coalesce(regexp_matches(html, '<(article|li)\\s[^>]*class="([^"]*\\s)?aditem(\\s[^"]*)?"'), false) AS empty,
         min(page_num) OVER (PARTITION BY run_id, target_type, target_id) AS first_page
  FROM captures
)"""

FAILED_CAPTURES_SQL = f"""
WITH {CAPTURES_CTE}
SELECT run_id, target_type, target_id, page_num, url, fetched_at, error, page_num = first_page AS fails_target
FROM marked WHERE failed
"""

TRUNCATE_PAGES_SQL = f"""
WITH {CAPTURES_CTE},
stops AS (
  SELECT run_id, target_type, target_id,
         arg_min(page_num, page_num) FILTER (WHERE failed OR empty) AS stop_page,
         arg_min(CASE WHEN failed THEN 'failed' ELSE 'empty' END, page_num) FILTER (WHERE failed OR empty) AS reason,
         min(first_page) AS first_page, count(*) AS pages,
         bool_or(failed AND page_num = first_page) AS first_failed
  FROM marked GROUP BY ALL
)
SELECT run_id, target_type, target_id, first_page::INTEGER AS first_page,
       (CASE WHEN stop_page IS NULL THEN pages ELSE stop_page - first_page END)::INTEGER AS kept_pages,
       coalesce(reason, 'end') AS stop_reason, NOT first_failed AS target_ok
FROM stops
"""
