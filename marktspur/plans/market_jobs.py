"""Market report jobs, and the dashboard's views: each takes a session and a table location."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marktspur.operators import market as M
from marktspur.plans import report_jobs
from marktspur.sources.tables import Tables

# The names under which dashboards query the reports.
REPORT_VIEWS = {
    "v_latest_category_snapshots": report_jobs.latest_category_snapshots,
    "v_category_trends": report_jobs.category_trends,
    "v_latest_keyword_snapshots": report_jobs.latest_keyword_snapshots,
    "v_keyword_trends": report_jobs.keyword_trends,
    "v_top_repeated_listing_titles": report_jobs.top_repeated_titles,
    "v_scrape_job_health": report_jobs.job_health,
    "v_sold_listings_analysis": report_jobs.sold_listings_analysis,
    "v_best_time_to_post_analysis": report_jobs.best_time_to_post,
}


def time_on_market_survival(spark: SparkSession, location: str) -> DataFrame:
    """Share of offers still unsold after each day on the site, per category."""
    return M.time_on_market_survival(Tables(spark, location).listings)


def keyword_sell_through(spark: SparkSession, location: str) -> DataFrame:
    """How many offers that match each tracked search sold, how fast and at what price."""
    t = Tables(spark, location)
    return M.keyword_sell_through(t.listings, t.search_keywords)


def category_activity_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Offers that appeared, sold and stood on the site, per category and day."""
    t = Tables(spark, location)
    return M.category_activity_by_day(t.listings, t.categories)


def publish_report_views(spark: SparkSession, location: str) -> DataFrame:
    """Open every dashboard report to SQL in this session; returns each view's rows and columns.

    The views hold no data: a query on one plans the report together with the query's own
    filters, so it reads only what it needs, and always from the tables as they are then.
    """
    for name, report in REPORT_VIEWS.items():
        report(spark, location).createOrReplaceTempView(name)
    counts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count, "
                        f"'{', '.join(spark.table(name).columns)}' AS column_names FROM {name}") for name in REPORT_VIEWS]
    return reduce(DataFrame.unionAll, counts)
