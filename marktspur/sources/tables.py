"""Reading and writing the tracker's tables.

Every table is a Parquet dataset read under its declared schema.  State tables
(listings, dimensions) are written as a new version folder and never overwrite the
folder being read; snapshot tables are appended one ``run_id`` partition at a time, so
rerunning a run replaces exactly its own rows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from marktspur.schemas import TABLES
from marktspur.session import scratch_path


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one tracker table under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(location, name))


class Tables:
    """Lazy access to the tables of one location: ``Tables(spark, path).listings``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return scan_table(self.spark, self.location, name)

    def __getitem__(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.location, name)


def write_version(df: DataFrame, folder: str, version: str) -> str:
    """Write ``df`` as a new version folder ``folder/v=<version>`` and return its path.

    A reader of an older version is never disturbed; publishing means handing out the
    returned path.  Writing the same version twice replaces that version only.
    """
    path = os.path.join(folder, f"v={version}")
    df.write.mode("overwrite").parquet(path)
    return path


def write_runs(df: DataFrame, path: str, runs: DataFrame | None = None) -> None:
    """Write ``df`` one ``run_id`` partition at a time; a rewritten run replaces only its own rows.

    ``runs`` (run_id) names the runs that ``df`` speaks for.  One that has no rows any more
    is written as an empty partition, so its earlier rows don't stay.  ``df`` is computed once:
    which runs it lacks is read from a staged copy.
    """
    if runs is not None:
        staged = scratch_path(df.sparkSession, "run-rows")
        df.write.parquet(staged)
        df = df.sparkSession.read.schema(df.schema).parquet(staged)
    rows = df.withColumn("_present", F.lit(True))
    if runs is not None:
        absent = runs.select(F.col("run_id").cast("long").alias("run_id")).distinct().join(df.select("run_id"), "run_id", "left_anti")
        rows = rows.unionByName(absent.withColumn("_present", F.lit(False)), allowMissingColumns=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


def read_runs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``write_runs`` keeps at ``path``, under its declared schema; empty if nothing was written yet."""
    columns = StructType([StructField(f.name, f.dataType, True) for f in schema])
    found = read_if_exists(spark, path, StructType([*columns, StructField("_present", BooleanType())]))
    if found is None:
        return spark.createDataFrame([], columns)
    return found.where("_present").select(*columns.fieldNames())


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; a damaged one raises an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_and_read(spark: SparkSession, df: DataFrame, path: str, by_run: bool = False,
                   runs: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (one ``run_id`` partition at a time when ``by_run``, else
    as a whole new table) and return the table as written, with the columns of ``df``."""
    if by_run:
        write_runs(df, path, runs)
        return read_runs(spark, path, df.schema)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
