"""DuckDB statements of the repost-graph rules (recursive CTEs), an independent check."""

REPOST_CHAINS_SQL = """
WITH RECURSIVE walk(start, cur, hops, path) AS (
  SELECT listing_id, reposted_as_id, 1, [listing_id] FROM listings WHERE reposted_as_id IS NOT NULL
  UNION ALL
  SELECT w.start, l.reposted_as_id, w.hops + 1, list_append(w.path, w.cur)
  FROM walk w JOIN listings l ON l.listing_id = w.cur
  WHERE l.reposted_as_id IS NOT NULL AND NOT list_contains(w.path, w.cur)
),
ends AS (
  SELECT w.*, l.listing_id IS NOT NULL AS known, list_contains(w.path, w.cur) AS cyc
  FROM walk w LEFT JOIN listings l ON l.listing_id = w.cur
  WHERE list_contains(w.path, w.cur) OR l.listing_id IS NULL OR l.reposted_as_id IS NULL
)
SELECT start AS listing_id,
       CASE WHEN cyc THEN list_min(path[list_position(path, cur):]) ELSE cur END AS final_id,
       hops::INTEGER AS hops, (cyc OR known) AS found, cyc AS cyclic
FROM ends
"""

REPOST_FAMILIES_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT a, b FROM (
    SELECT l.listing_id AS a, l.reposted_as_id AS b FROM listings l
    WHERE l.reposted_as_id IN (SELECT listing_id FROM listings) AND l.reposted_as_id <> l.listing_id
    UNION ALL
    SELECT l.reposted_as_id, l.listing_id FROM listings l
    WHERE l.reposted_as_id IN (SELECT listing_id FROM listings) AND l.reposted_as_id <> l.listing_id)
),
reach(node, other) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other
)
SELECT node AS listing_id, least(node, min(other)) AS family_id, count(DISTINCT other)::BIGINT AS family_size
FROM reach GROUP BY node
"""
