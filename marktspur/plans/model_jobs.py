"""Model jobs: each trains on a table location and scores its active listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktspur.operators import models as MD
from marktspur.sources.tables import Tables


def sale_outcome_model(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each active listing ends as a sale, with the held-out AUC of
    the model that produced it."""
    t = Tables(spark, location)
    fitted = MD.fit_sale_outcome(t.listings)
    return (MD.score_sale_outcome(fitted, t.listings)
            .withColumn("model_auc", F.lit(float(fitted.metric))))


def time_to_sell_estimate(spark: SparkSession, location: str) -> DataFrame:
    """Predicted hours to sale for each active listing, with the held-out mean absolute
    error of the model and of a constant guess."""
    t = Tables(spark, location)
    fitted = MD.fit_time_to_sell(t.listings)
    return (MD.score_time_to_sell(fitted, t.listings)
            .withColumn("model_mae_hours", F.lit(float(fitted.metric)))
            .withColumn("baseline_mae_hours", F.lit(float(fitted.baseline))))
