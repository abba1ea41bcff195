"""Deal jobs against brute-force DuckDB statements, plus hand-made edge cases."""

import json

import pytest
from decimal import Decimal

from marktspur.operators import deals as D
from marktspur.operators import deals_sql as Q
from marktspur.plans import deal_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.keyword_baselines, Q.KEYWORD_BASELINES_SQL),
    (J.keyword_title_matches, Q.KEYWORD_TITLE_MATCHES_SQL),
    (J.keyword_case_collisions, Q.KEYWORD_CASE_COLLISIONS_SQL),
    (J.detect_deals, Q.DETECT_DEALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_dir, job, sql, scale):
    location = f"{data_dir}/{scale}"
    assert_same(job(spark, location), location, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alert_columns_match_duckdb(spark, data_dir, scale):
    location = f"{data_dir}/{scale}"
    alerts = J.build_deal_alerts(spark, location)
    assert_same(alerts.drop("payload"), location, Q.BUILD_DEAL_ALERTS_SQL)
    for row in alerts.limit(20).collect():
        body = json.loads(row.payload)
        assert body["url"] and ("image" in body) == row.has_image


def test_deal_rules(spark):
    keywords = spark.createDataFrame(
        [(1, "konsole", Decimal("100.00")), (2, "konsole 5", Decimal("400.00")), (3, "uhr", Decimal("90.00")),
         (4, "Uhr", Decimal("1000.00")), (5, "laptop (neu)", Decimal("500.00"))],
        "keyword_id long, keyword_lc string, avg_price decimal(10,2)")
    keywords = keywords.selectExpr("keyword_id", "lower(keyword_lc) AS keyword_lc", "avg_price")
    candidates = spark.createDataFrame(
        [("a", "Konsole 5 neu", Decimal("250.00")), ("b", "Konsole 5 neu", Decimal("60.00")),
         ("c", "Alte Uhr", Decimal("63.00")), ("d", "Alte Uhr", Decimal("63.01")),
         ("e", "Menüuhr", Decimal("5.00")), ("f", "Uhr", Decimal("0.00")), ("g", "Alte Uhr", None),
         ("h", "laptop (neu)x", Decimal("1.00")), ("i", "laptop (neu) top", Decimal("1.00"))],
        "listing_id string, title string, price decimal(10,2)")
    got = {r.listing_id: r.keyword_id for r in D.detect_deals(candidates, keywords).collect()}
    # 'konsole 5' needs price <= 280; 'Uhr' collapses into 'uhr' (smallest id wins);
    # a keyword ending in ')' needs a word character right after it.
    assert got == {"a": 2, "b": 1, "c": 3, "f": 3, "h": 5}


def test_baselines_as_of_match_brute_force(spark, data_dir):
    from marktspur.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.01")
    runs = t.scrape_runs.where("run_type = 'categories'").selectExpr("id AS run_id", "started_at")
    keys = [(r.run_id, r.started_at) for r in runs.collect()]
    kw = [r.id for r in t.search_keywords.collect()]
    # Every keyword probed at every category run start (a small hand-built probe set).
    probe_rows = [(run, k, ts) for run, ts in keys for k in kw]
    probes = spark.createDataFrame(probe_rows, "run_id long, keyword_id long, started_at timestamp")
    got = {(r.run_id, r.keyword_id): r.avg_price for r in D.baselines_as_of(probes, t.search_keywords, t.search_snapshots).collect()}
    snaps = {}
    for r in t.search_snapshots.collect():
        snaps.setdefault(r.keyword_id, []).append((r.scraped_at, r.id, r.avg_price_sample))
    active = {r.id for r in t.search_keywords.collect() if r.active}
    want = {}
    for run, k, ts in probe_rows:
        before = [s for s in snaps.get(k, []) if s[0] <= ts]
        if k in active and before:
            latest = max(before)
            if latest[2] is not None:
                want[(run, k)] = latest[2]
    assert got == want and len(want) > 0
