"""Report and run-health jobs against DuckDB statements of the same rules."""

import pytest

from marktspur.operators import reports_sql as Q
from marktspur.plans import report_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.summarize_runs, Q.SUMMARIZE_RUNS_SQL),
    (J.job_health, Q.JOB_HEALTH_SQL),
    (J.export_run_history_csv, Q.JOB_HEALTH_SQL),
    (J.target_failure_rates, Q.TARGET_FAILURE_RATES_SQL),
    (J.run_capture_volume, Q.RUN_CAPTURE_VOLUME_SQL),
    (J.latest_category_snapshots, Q.LATEST_CATEGORY_SNAPSHOTS_SQL),
    (J.category_trends, Q.CATEGORY_TRENDS_SQL),
    (J.latest_keyword_snapshots, Q.LATEST_KEYWORD_SNAPSHOTS_SQL),
    (J.keyword_trends, Q.KEYWORD_TRENDS_SQL),
    (J.top_repeated_titles, Q.TOP_REPEATED_TITLES_SQL),
    (J.sold_listings_analysis, Q.SOLD_LISTINGS_ANALYSIS_SQL),
    (J.sales_velocity, Q.SALES_VELOCITY_SQL),
    (J.sales_velocity_by_category, Q.SALES_VELOCITY_BY_CATEGORY_SQL),
    (J.best_time_to_post, Q.BEST_TIME_TO_POST_SQL),
    (J.best_time_to_post_top10, Q.BEST_TIME_TO_POST_TOP10_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_dir, job, sql, scale):
    location = f"{data_dir}/{scale}"
    assert_same(job(spark, location), location, sql)


def test_orderings(spark, sf001):
    rows = J.job_health(spark, sf001).collect()
    keys = [(r.started_at, r.run_id) for r in rows]
    assert keys == sorted(keys, reverse=True)
    trend = [(r.scraped_at, r.snapshot_id) for r in J.category_trends(spark, sf001).collect()]
    assert trend == sorted(trend)
    top = [(-r.appearance_count, r.category_name, r.clean_title)
           for r in J.top_repeated_titles(spark, sf001).collect()]
    assert top == sorted(top)
    best = J.best_time_to_post(spark, sf001).collect()
    assert [(r.avg_hours_to_sell, r.post_day_of_week, r.post_hour) for r in best] == sorted(
        (r.avg_hours_to_sell, r.post_day_of_week, r.post_hour) for r in best)
    top10 = J.best_time_to_post_top10(spark, sf001).collect()
    assert [r.post_hour for r in top10] == [r.post_hour for r in best[:10]]


def test_csv_keeps_multiline_errors(spark, sf001, tmp_path):
    back = J.export_run_history_csv(spark, sf001, str(tmp_path / "runs"))
    messages = [r.error_message for r in back.collect() if r.error_message]
    assert any("\n" in m for m in messages)
    header = next(p for p in sorted((tmp_path / "runs").glob("part-*.csv"))).read_text().splitlines()[0]
    assert header.startswith("run_id,run_type,started_at")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_snapshot(spark, data_dir, scale, tmp_path):
    from marktspur.operators.snapshots_sql import CATEGORY_SNAPSHOT_SQL
    from marktspur.plans import run_jobs

    location = f"{data_dir}/{scale}"
    store = str(tmp_path / "snapshots")
    assert_same(run_jobs.category_snapshot(spark, location, store), location, CATEGORY_SNAPSHOT_SQL)
    # A rerun replaces its own partitions instead of adding rows.
    assert_same(run_jobs.category_snapshot(spark, location, store), location, CATEGORY_SNAPSHOT_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_validated_tables(spark, data_dir, scale, tmp_path):
    from marktspur.operators.maintenance_sql import LOAD_VALIDATED_TABLES_SQL

    location = f"{data_dir}/{scale}"
    assert_same(J.load_validated_tables(spark, location, str(tmp_path / "violations")), location,
                LOAD_VALIDATED_TABLES_SQL)
