"""Repost chains and families against brute force; sketches within their error bounds."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from marktspur.operators import approx as A
from marktspur.operators import graph as G
from marktspur.sources.tables import Tables

# Made-up links: a 3-hop chain, a loop with a tail, a self-loop, a dangling link.
LINKS = [("10", "11"), ("11", "12"), ("12", None), ("20", "21"), ("21", "22"), ("22", "20"), ("23", "21"),
         ("30", "30"), ("40", "99"), ("50", None)]


def brute_chain(links, start):
    nxt = dict(links)
    path, cur, hops = [start], nxt[start], 1
    while True:
        if cur in path:
            cyc = path[path.index(cur):]
            return min(cyc), hops, True, True
        if cur not in nxt:
            return cur, hops, False, False
        if nxt[cur] is None:
            return cur, hops, True, False
        path.append(cur)
        cur, hops = nxt[cur], hops + 1


def listings_of(spark, links):
    return spark.createDataFrame(links, "listing_id string, reposted_as_id string")


def test_chains(spark):
    got = {r.listing_id: (r.final_id, r.hops, r.found, r.cyclic)
           for r in G.repost_chains(listings_of(spark, LINKS)).collect()}
    want = {s: brute_chain(LINKS, s) for s, t in LINKS if t is not None}
    assert got == want


def test_families(spark):
    got = {r.listing_id: (r.family_id, r.family_size)
           for r in G.repost_families(listings_of(spark, LINKS)).collect()}
    ids = {a for a, _ in LINKS}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in LINKS:
        if b in ids and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(set)
    for i in ids:
        groups[find(i)].add(i)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketch_bounds(spark, data_dir, scale):
    t = Tables(spark, f"{data_dir}/{scale}")
    est = {r.category_id: r.distinct_listings
           for r in A.approx_distinct_listings_per_category(t.page_items).collect()}
    from marktspur.operators.sightings import clean_listings
    exact = {r.category_id: r.n for r in clean_listings(t.page_items).groupBy("category_id")
             .agg(F.countDistinct("listing_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(est[c] - n) <= (0.03 * n if n >= 1000 else 30)
    prices = collections.defaultdict(list)
    for r in t.listings.where("price IS NOT NULL").collect():
        prices[r.category_id].append(r.price)
    for r in A.approx_price_quantiles(t.listings).collect():
        values = sorted(prices[r.category_id])
        n = len(values)
        assert r.priced == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_graph_jobs_match_duckdb(spark, data_dir, scale):
    from marktspur.operators import graph_sql as Q
    from tests.oracle import assert_same

    location = f"{data_dir}/{scale}"
    listings = Tables(spark, location).listings
    assert_same(G.repost_chains(listings), location, Q.REPOST_CHAINS_SQL)
    assert_same(G.repost_families(listings), location, Q.REPOST_FAMILIES_SQL)
