"""Learned estimates over listing state, with Spark ML pipelines.

* Sale outcome: listings whose status is settled (sold, reposted, pushed out) teach a
  logistic regression how likely a listing is to end as a sale; active listings are
  scored with that probability.
* Time to sell: probable sales (sold after 2 h and before the 719 h expiry) teach a
  gradient-boosted regression (absolute loss) of hours to sale from category, price and posting time;
  active listings get a predicted number of hours.

Features are column expressions; training and scoring are distributed Spark ML stages,
so nothing is collected to the driver.  Weekday and hour are taken in UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktspur.functions.partitions import spread_rows
from marktspur.functions.timecalc import MICROS_PER_HOUR, micros_between, utc_day_of_week, utc_hour
from marktspur.operators.reports import NATURAL_EXPIRATION_HOURS, QUICK_DELETION_HOURS

SETTLED = ["sold", "reposted", "pushed_out"]
SEED = 7
ROWS_PER_TASK = 100_000  # training rows that one task keeps in memory, about 30 MB


def listing_features(listings: DataFrame) -> DataFrame:
    """Numeric and categorical features of each listing."""
    price = F.col("price").cast("double")
    return listings.select(
        "listing_id", "category_id", "status", "first_seen_at", "last_seen_at",
        F.col("category_id").cast("string").alias("category_key"),
        F.log1p(F.coalesce(price, F.lit(0.0))).alias("log_price"),
        price.isNull().cast("double").alias("no_price"),
        F.coalesce(price == 0, F.lit(False)).cast("double").alias("free"),
        F.col("is_topad").cast("double").alias("topad"),
        F.coalesce(F.col("last_position").cast("double"), F.lit(0.0)).alias("position"),
        F.col("last_position").isNull().cast("double").alias("no_position"),
        F.col("thumbnail_url").isNotNull().cast("double").alias("has_image"),
        F.col("seller_rating").isNotNull().cast("double").alias("has_rating"),
        F.coalesce(F.length("title"), F.lit(0)).cast("double").alias("title_length"),
        utc_hour(F.col("first_seen_at")).cast("double").alias("post_hour"),
        utc_day_of_week(F.col("first_seen_at")).cast("double").alias("post_dow"))


def _encoders(numeric: list[str]):
    index = StringIndexer(inputCol="category_key", outputCol="category_index", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["category_index"], outputCols=["category_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["category_vec", *numeric], outputCol="features")
    return [index, onehot, assemble]


SALE_FEATURES = ["log_price", "no_price", "free", "topad", "position", "no_position", "has_image",
                 "has_rating", "title_length", "post_hour", "post_dow"]
TIME_FEATURES = ["log_price", "no_price", "free", "post_hour", "post_dow"]


@dataclass
class Fitted:
    model: PipelineModel
    metric: float   # held-out AUC (sale outcome) or MAE in hours (time to sell)
    baseline: float  # the same metric for the best constant guess (0.5 AUC, median hours)


def fit_sale_outcome(listings: DataFrame, holdout: float = 0.2) -> Fitted:
    """Train on settled listings; evaluate AUC on a held-out share."""
    settled = (listing_features(listings).where(F.col("status").isin(SETTLED))
               .withColumn("label", (F.col("status") == "sold").cast("double")))
    train, test = settled.randomSplit([1 - holdout, holdout], seed=SEED)
    pipeline = Pipeline(stages=_encoders(SALE_FEATURES) + [
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipeline.fit(spread_rows(train, ROWS_PER_TASK))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return Fitted(model=model, metric=auc, baseline=0.5)


def score_sale_outcome(fitted: Fitted, listings: DataFrame) -> DataFrame:
    """Probability of ending as a sale for every active listing."""
    active = listing_features(listings).where(F.col("status") == "active")
    scored = fitted.model.transform(active)
    return scored.select("listing_id", "category_id",
                         vector_to_array("probability")[1].alias("sale_probability"))


def probable_sales(listings: DataFrame) -> DataFrame:
    micros = micros_between(F.col("first_seen_at"), F.col("last_seen_at"))
    return (listing_features(listings).where(F.col("status") == "sold")
            .withColumn("micros", micros)
            .where((F.col("micros") >= QUICK_DELETION_HOURS * MICROS_PER_HOUR)
                   & (F.col("micros") < NATURAL_EXPIRATION_HOURS * MICROS_PER_HOUR))
            .withColumn("label", F.col("micros").cast("double") / MICROS_PER_HOUR))


def fit_time_to_sell(listings: DataFrame, holdout: float = 0.2) -> Fitted:
    """Train on probable sales; evaluate mean absolute error (hours) on a held-out share."""
    sales = probable_sales(listings)
    train, test = sales.randomSplit([1 - holdout, holdout], seed=SEED)
    pipeline = Pipeline(stages=_encoders(TIME_FEATURES) + [
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=20, maxDepth=2,
                     stepSize=0.1, minInstancesPerNode=20, seed=SEED)])
    model = pipeline.fit(spread_rows(train, ROWS_PER_TASK))
    mae = RegressionEvaluator(labelCol="label", metricName="mae").evaluate(model.transform(test))
    median = train.agg(F.percentile_approx("label", 0.5, 10_000)).first()[0] or 0.0
    base = test.agg(F.avg(F.abs(F.col("label") - F.lit(median)))).first()[0] or 0.0
    return Fitted(model=model, metric=mae, baseline=base)


def score_time_to_sell(fitted: Fitted, listings: DataFrame) -> DataFrame:
    """Predicted hours from first sighting to sale for every active listing."""
    active = listing_features(listings).where(F.col("status") == "active")
    return (fitted.model.transform(active)
            .select("listing_id", "category_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_hours"),
                    (F.col("first_seen_at") + F.make_dt_interval(secs=F.greatest(F.col("prediction"), F.lit(0.0)) * 3600))
                    .alias("expected_sale_at")))
