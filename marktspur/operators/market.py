"""Market reports over listing state: how long offers stand, what sells, and how much is on offer.

Counts per (group, day) or (group, value) come first, map-side combined; windows then run over those
few rows, so a category or keyword with a third of all listings is no heavier than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marktspur.functions.timecalc import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between, round_ratio
from marktspur.operators.deals import keyword_title_matches
from marktspur.operators.reports import NATURAL_EXPIRATION_HOURS, QUICK_DELETION_HOURS


def lifetime() -> Column:
    return micros_between(F.col("first_seen_at"), F.col("last_seen_at"))


def is_probable_sale() -> Column:
    """Sold, and neither deleted within hours nor taken down by the site after its maximum run time."""
    return ((F.col("status") == "sold") & (lifetime() >= QUICK_DELETION_HOURS * MICROS_PER_HOUR)
            & (lifetime() < NATURAL_EXPIRATION_HOURS * MICROS_PER_HOUR))


def time_on_market_survival(listings: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of offers still unsold after each day with a sale, per category.

    Listings that are still open, or ended without a sale, count as on offer up to their last sighting.
    """
    by_day = (listings.where(lifetime() >= 0)
              .groupBy("category_id", F.floor(lifetime() / MICROS_PER_DAY).cast("int").alias("days"))
              .agg(F.count("*").alias("ended"), F.count_if(is_probable_sale()).alias("sold")))
    days = Window.partitionBy("category_id").orderBy("days")
    at_risk = by_day.withColumn("at_risk", F.sum("ended").over(days.rowsBetween(0, Window.unboundedFollowing)))
    share = F.product(1 - F.col("sold") / F.col("at_risk")).over(days.rowsBetween(Window.unboundedPreceding, 0))
    return (at_risk.where(F.col("sold") > 0)
            .select("category_id", "days", "at_risk", "sold", share.alias("unsold_share")))


def middle_values(rows: DataFrame, key: str, value: str, bucket: int) -> DataFrame:
    """The two middle values of each group (twice the middle one if their number is odd): key, low, high.

    ``value`` is a whole number and never null.  Values are counted in buckets of ``bucket`` numbers
    first; only those of the buckets that hold the middle are then looked at one by one.  So no
    task needs all values of a large group.
    """
    bucketed = rows.select(key, F.col(value).alias("value"), F.floor(F.col(value) / bucket).alias("bucket"))
    upward = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    counts = (bucketed.groupBy(key, "bucket").agg(F.count("*").alias("n"))
              .withColumn("upto", F.sum("n").over(upward)).withColumn("total", F.sum("n").over(Window.partitionBy(key))))
    ranks = F.explode(F.array(F.struct(F.floor((F.col("total") + 1) / 2).alias("rank"), F.lit("low").alias("side")),
                              F.struct((F.floor(F.col("total") / 2) + 1).alias("rank"), F.lit("high").alias("side"))))
    wanted = (counts.select(key, "bucket", (F.col("upto") - F.col("n")).alias("before"), "upto", ranks.alias("w"))
              .where((F.col("w.rank") > F.col("before")) & (F.col("w.rank") <= F.col("upto")))
              .groupBy(key, "bucket").agg(F.first("before").alias("before"),
                                          *[F.max(F.when(F.col("w.side") == side, F.col("w.rank"))).alias(side) for side in ("low", "high")]))
    within = Window.partitionBy(key, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    singles = (bucketed.join(wanted, [key, "bucket"]).groupBy(key, "bucket", "value")
               .agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("before", "low", "high")])
               .withColumn("upto", F.col("before") + F.sum("n").over(within)))
    return singles.groupBy(key).agg(*[F.min(F.when(F.col("upto") >= F.col(side), F.col("value"))).alias(side) for side in ("low", "high")])


def keyword_sell_through(listings: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per active keyword: matching offers, those sold, and the median hours and price of a sale."""
    offers = listings.select("listing_id", is_probable_sale().alias("sale"), lifetime().alias("micros"),
                             F.round(F.col("price") * 100).cast("bigint").alias("cents"))
    matches = keyword_title_matches(listings, keywords).join(offers, "listing_id")
    counts = matches.groupBy("keyword_id").agg(F.count("*").alias("listed"), F.count_if("sale").alias("sold"))
    sales = matches.where("sale")
    hours = middle_values(sales, "keyword_id", "micros", MICROS_PER_HOUR).select(
        "keyword_id", round_ratio(F.col("low") + F.col("high"), F.lit(2 * MICROS_PER_HOUR), 2, "decimal(12,2)").alias("median_hours_to_sell"))
    prices = middle_values(sales.where("cents IS NOT NULL"), "keyword_id", "cents", 100).select(
        "keyword_id", round_ratio(F.col("low") + F.col("high"), F.lit(200), 2, "decimal(10,2)").alias("median_sold_price"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return (keywords.where("active").select(F.col("id").alias("keyword_id"), "keyword")
            .join(counts, "keyword_id", "left").join(hours, "keyword_id", "left").join(prices, "keyword_id", "left")
            .select("keyword_id", "keyword", count("listed").alias("listed"), count("sold").alias("sold"),
                    F.try_divide("sold", "listed").alias("sell_through"), "median_hours_to_sell", "median_sold_price"))


def category_activity_by_day(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category and UTC day: offers that appeared, sold and stood on the site.

    A listing adds one to the day it appears and takes one off the day after it goes, so it costs
    the same however long it stands; days without such a change are filled in from the last sum.
    """
    day = lambda time: F.date_from_unix_date(F.floor(F.unix_micros(time) / MICROS_PER_DAY).cast("int"))
    changes = F.array(F.struct(day("first_seen_at").alias("day"), F.lit(1).alias("new"), F.lit(0).alias("sold"), F.lit(1).alias("change")),
                      F.struct(day("last_seen_at").alias("day"), F.lit(0).alias("new"), is_probable_sale().cast("int").alias("sold"), F.lit(0).alias("change")),
                      F.struct(F.date_add(day("last_seen_at"), 1).alias("day"), F.lit(0).alias("new"), F.lit(0).alias("sold"), F.lit(-1).alias("change")))
    by_day = (listings.where(lifetime() >= 0).select("category_id", F.inline(changes))
              .groupBy("category_id", "day").agg(*[F.sum(c).alias(c) for c in ("new", "sold", "change")]))
    days = Window.partitionBy("category_id").orderBy("day")
    standing = (by_day.withColumn("on_site", F.sum("change").over(days.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("next", F.lead("day").over(days)).where(F.col("on_site") > 0))
    filled = standing.select("category_id", "new", "sold", "on_site",
                             F.posexplode(F.sequence("day", F.date_sub("next", 1))).alias("later", "day"))
    first_day = lambda name: F.when(F.col("later") == 0, F.col(name)).otherwise(0)
    names = categories.select(F.col("id").alias("category_id"), "category_name")
    return (filled.join(names, "category_id", "left")
            .select("category_id", "category_name", "day", first_day("new").alias("new_listings"),
                    first_day("sold").alias("sold"), "on_site"))
