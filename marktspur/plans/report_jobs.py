"""Report and run-health jobs: each takes a session and a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktspur.operators import reports as R
from marktspur.operators import runs as U
from marktspur.session import scratch_path
from marktspur.sources.tables import Tables


def summarize_runs(spark: SparkSession, location: str) -> DataFrame:
    """Each run's derived status, processed target count and error message."""
    t = Tables(spark, location)
    return U.summarize_runs(t.scrape_runs, t.target_outcomes)


def job_health(spark: SparkSession, location: str) -> DataFrame:
    """Run history with duration and status, newest first."""
    t = Tables(spark, location)
    return U.job_health(t.scrape_runs, t.target_outcomes)


def export_run_history_csv(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Write the run history as CSV (to ``path`` or a fresh folder under the
    checkpoint root) and return the rows read back from the files."""
    t = Tables(spark, location)
    target = path or scratch_path(spark, "run-history-csv")
    U.export_run_history_csv(U.job_health(t.scrape_runs, t.target_outcomes), target)
    return U.read_run_history_csv(spark, target).orderBy(
        F.col("started_at").desc(), F.col("run_id").desc())


def target_failure_rates(spark: SparkSession, location: str) -> DataFrame:
    """How often each category or keyword failed to capture."""
    return U.target_failure_rates(Tables(spark, location).target_outcomes)


def run_capture_volume(spark: SparkSession, location: str) -> DataFrame:
    """Per category run: sightings, distinct listings, categories and ok targets."""
    t = Tables(spark, location)
    return U.run_capture_volume(t.scrape_runs, t.page_items, t.target_outcomes)


def latest_category_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Every category with its newest snapshot."""
    t = Tables(spark, location)
    return R.latest_category_snapshots(t.categories, t.category_snapshots)


def category_trends(spark: SparkSession, location: str) -> DataFrame:
    """All category snapshots with names, oldest first."""
    t = Tables(spark, location)
    return R.category_trends(t.categories, t.category_snapshots)


def latest_keyword_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Every keyword with its newest search snapshot."""
    t = Tables(spark, location)
    return R.latest_keyword_snapshots(t.search_keywords, t.search_snapshots)


def keyword_trends(spark: SparkSession, location: str) -> DataFrame:
    """All search snapshots with keyword text, oldest first."""
    t = Tables(spark, location)
    return R.keyword_trends(t.search_keywords, t.search_snapshots)


def top_repeated_titles(spark: SparkSession, location: str) -> DataFrame:
    """Titles offered two or more times within a category name."""
    t = Tables(spark, location)
    return R.top_repeated_titles(t.listings, t.categories)


def sold_listings_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Sold listings with lifetime and sales class."""
    return R.sold_listings_analysis(Tables(spark, location).listings)


def sales_velocity(spark: SparkSession, location: str) -> DataFrame:
    """Count and average price of sold listings per sales class."""
    return R.sales_velocity(Tables(spark, location).listings)


def sales_velocity_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Probable sales per category."""
    t = Tables(spark, location)
    return R.sales_velocity_by_category(t.listings, t.categories)


def best_time_to_post(spark: SparkSession, location: str) -> DataFrame:
    """Speed of sale by weekday and hour of first sighting."""
    return R.best_time_to_post(Tables(spark, location).listings)


def best_time_to_post_top10(spark: SparkSession, location: str) -> DataFrame:
    """The ten fastest-selling weekday-hour slots."""
    return R.best_time_to_post_top(Tables(spark, location).listings, 10)


def load_validated_tables(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Every row of the tracker tables that breaks a key, not-null, reference or length rule,
    written as a violations table (``validated_tables`` then leaves those rows out)."""
    from marktspur.operators.maintenance import validate_tables
    from marktspur.schemas import TABLES
    from marktspur.sources.tables import write_and_read

    t = Tables(spark, location)
    return write_and_read(spark, validate_tables({name: t[name] for name in TABLES}),
                          store or scratch_path(spark, "violations"))


def validated_tables(spark: SparkSession, location: str, violations: DataFrame) -> dict[str, DataFrame]:
    """The tracker tables, read under their schemas, without the violating rows."""
    from marktspur.operators.maintenance import without_violations
    from marktspur.schemas import TABLES

    t = Tables(spark, location)
    return without_violations({name: t[name] for name in TABLES}, violations)
