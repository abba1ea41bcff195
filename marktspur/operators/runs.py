"""Run ledger and capture health.

The ledger keeps only start, finish and a fatal error; status, processed count and the
error message are derived from the per-target outcome log.  The log sometimes writes a
row twice, so outcomes are made distinct on (run, target type, target) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from marktspur.functions.timecalc import seconds_between
from marktspur.operators.sightings import clean_listings, distinct_items, ok_targets

TARGET_KEY = ["run_id", "target_type", "target_id"]


def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.dropDuplicates(TARGET_KEY)


def summarize_runs(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Status, processed target count and error message of every run.

    'running' while neither finish time nor fatal error is set; 'failed' on a fatal
    error or when no target succeeded; 'partial' when some failed; else 'success'.
    The message lists failed targets in ascending id, one per line.
    """
    label = F.when(F.col("target_type") == "keyword", F.lit("Keyword")).otherwise(F.lit("Category"))
    line = F.concat(label, F.lit(" '"), F.col("target_name"), F.lit("': "),
                    F.coalesce(F.col("error"), F.lit("")))
    per_run = (distinct_outcomes(outcomes)
               .groupBy("run_id")
               .agg(F.count("*").alias("total"),
                    F.count_if(F.col("ok")).alias("succeeded"),
                    F.sort_array(F.collect_list(F.when(~F.col("ok"), F.struct("target_id", line.alias("line")))))
                    .alias("failures")))
    r = runs.withColumnRenamed("id", "run_id").join(per_run, "run_id", "left")
    succeeded = F.coalesce(F.col("succeeded"), F.lit(0))
    total = F.coalesce(F.col("total"), F.lit(0))
    fatal = F.col("fatal_error").isNotNull()
    status = (F.when(F.col("finished_at").isNull() & ~fatal, "running")
              .when(fatal | (succeeded == 0), "failed")
              .when(succeeded < total, "partial")
              .otherwise("success"))
    joined = F.array_join(F.transform(F.coalesce(F.col("failures"), F.array()), lambda s: s["line"]), "\n")
    message = F.when(fatal, F.col("fatal_error")).when(F.size(F.coalesce(F.col("failures"), F.array())) > 0, joined)
    return r.select("run_id", "run_type", "started_at", "finished_at", status.alias("status"),
                    F.when(fatal, 0).otherwise(succeeded).cast("int").alias("items_processed"),
                    message.alias("error_message"))


def job_health(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Run history with duration and derived status, newest first."""
    s = summarize_runs(runs, outcomes)
    return (s.select("run_id", "run_type", "started_at", "finished_at",
                     seconds_between(F.col("started_at"), F.col("finished_at")).alias("duration_seconds"),
                     "status", "items_processed", "error_message")
            .orderBy(F.col("started_at").desc(), F.col("run_id").desc()))


RUN_HISTORY_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("run_type", StringType()),
    StructField("started_at", TimestampType()), StructField("finished_at", TimestampType()),
    StructField("duration_seconds", DoubleType()), StructField("status", StringType()),
    StructField("items_processed", IntegerType()), StructField("error_message", StringType())])

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_run_history_csv(history: DataFrame, path: str) -> None:
    """Write the run history as CSV with a header; multi-line errors are quoted.

    Rows are range-partitioned by start time so the part files, read in name order,
    are newest first, without funnelling the history through one task.
    """
    (history.orderBy(F.col("started_at").desc(), F.col("run_id").desc())
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def read_run_history_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_HISTORY_SCHEMA).options(**CSV_OPTIONS).csv(path)


def target_failure_rates(outcomes: DataFrame) -> DataFrame:
    """How often each category or keyword failed, with its latest error."""
    o = distinct_outcomes(outcomes)
    return (o.groupBy("target_type", "target_id")
            .agg(F.max_by("target_name", "run_id").alias("target_name"),
                 F.count("*").alias("runs"),
                 F.count_if(~F.col("ok")).alias("failures"),
                 F.max_by(F.when(~F.col("ok"), F.col("error")),
                          F.when(~F.col("ok"), F.col("run_id"))).alias("last_error"))
            .withColumn("failure_rate", F.col("failures").cast("double") / F.col("runs"))
            .select("target_type", "target_id", "target_name", "runs", "failures",
                    "failure_rate", "last_error"))


def run_capture_volume(runs: DataFrame, page_items: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per category run: sightings, distinct listings and categories captured."""
    kept = clean_listings(distinct_items(page_items))
    volume = (kept.groupBy("run_id")
              .agg(F.count("*").alias("sightings"),
                   F.countDistinct("listing_id").alias("distinct_listings"),
                   F.countDistinct("category_id").alias("categories_seen")))
    ok = ok_targets(outcomes).groupBy("run_id").agg(F.count("*").alias("targets_ok"))
    zero = F.lit(0).cast("bigint")
    return (runs.where(F.col("run_type") == "categories")
            .select(F.col("id").alias("run_id"), "started_at")
            .join(volume, "run_id", "left").join(ok, "run_id", "left")
            .select("run_id", "started_at",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ["sightings", "distinct_listings", "categories_seen", "targets_ok"]]))

