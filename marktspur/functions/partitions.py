"""How rows are spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_rows(df: DataFrame, most: int, at_least: int = 1) -> DataFrame:
    """``df`` with at most about ``most`` rows in a partition, and rows in ``at_least`` partitions.

    Rows are counted per partition, as the number of partitions tells little: a Parquet file is
    cut by its size, but all rows of a row group go to one of the cuts.  What is spread well
    enough stays where it is.
    """
    held = (df.select(F.spark_partition_id().alias("part")).groupBy("part").count()
            .agg(F.count("*").alias("filled"), F.max("count").alias("largest"), F.sum("count").alias("rows")).first())
    if not held.rows or (held.largest <= most and held.filled >= at_least):
        return df
    return df.repartition(max(at_least * 2 if at_least > 1 else 1, -(-held.rows // most)))
