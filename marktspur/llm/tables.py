"""Reading the text tables, writing intermediate ones to the cluster's shared folder, and
giving Python workers tools that they keep between tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktspur.session import scratch_path

Tool = TypeVar("Tool")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage, survives lost executors, and gives the planner the true size of the
    result, so that a join with it is broadcast only below Spark's own threshold.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_by_workers(spark: SparkSession, tool: Tool) -> Callable[[], Tool]:
    """A function for use in tasks that returns the worker's own copy of ``tool``.

    The copy lives as long as the worker, so what it remembers serves later tasks too.
    """
    holder = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(tool)})

    def get() -> Tool:
        kept = holder.value
        if "tool" not in kept:
            kept["tool"] = pickle.loads(kept["pickled"])
        return kept["tool"]

    return get


def broadcast_if_small(keys: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """``keys`` (one number a row, stored), marked for broadcast only if it has few enough rows."""
    return F.broadcast(keys) if keys.count() <= most_rows else keys
