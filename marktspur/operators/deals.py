"""Deal detection: new listings priced well under a keyword's recent average.

Baselines come from the newest search snapshot of each active keyword (an older value
is never used when the newest is NULL).  A title matches a keyword when it holds the
keyword as whole words.  Instead of testing every (listing, keyword) pair, titles are
split into word tokens and equi-joined to one token of each keyword -- any title
holding the keyword must hold each of its word tokens -- and only those candidate
pairs run the exact regex.  Keywords made only of punctuation (no token) are few and
are tested with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktspur.functions.text import whole_word_pattern

DEAL_THRESHOLD = "0.70"
CHANNELS = ["discord", "telegram", "slack"]
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# A run of other characters between two word characters: where a keyword without any
# word character (such as "&") can stand as a whole word.
INNER_RUN = r"(?<=[\p{L}\p{N}_])([^\p{L}\p{N}_]+)(?=[\p{L}\p{N}_])"


def keyword_baselines(keywords: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Latest average price of each active keyword (dropped when that value is NULL)."""
    latest = (snapshots.groupBy("keyword_id")
              .agg(F.max(F.struct("scraped_at", "id", "avg_price_sample")).alias("n")))
    active = keywords.where(F.col("active")).select(F.col("id").alias("keyword_id"), "keyword")
    return (active.join(latest, "keyword_id")
            .where(F.col("n.avg_price_sample").isNotNull())
            .select("keyword_id", F.lower("keyword").alias("keyword_lc"),
                    F.col("n.avg_price_sample").alias("avg_price"), F.col("n.scraped_at").alias("scraped_at")))


def keyword_case_collisions(keywords: DataFrame) -> DataFrame:
    """Keywords equal after lower-casing; only the smallest active id drives deals."""
    lc = keywords.withColumn("keyword_lc", F.lower("keyword"))
    groups = (lc.groupBy("keyword_lc")
              .agg(F.count("*").alias("n"), F.min(F.when(F.col("active"), F.col("id"))).alias("winner_id"))
              .where(F.col("n") >= 2))
    return (lc.join(groups, "keyword_lc")
            .select(F.col("id").alias("keyword_id"), "keyword", "keyword_lc", "active", "winner_id",
                    F.coalesce(F.col("id") == F.col("winner_id"), F.lit(False)).alias("is_winner")))


def _key_token(keyword_lc: Column) -> Column:
    """The keyword's longest word token (first on ties); NULL if it has none."""
    tokens = F.filter(F.split(keyword_lc, NON_WORD_RUN), lambda t: t != "")
    ranked = F.transform(tokens, lambda t, i: F.struct((-F.length(t)).alias("l"), i.alias("i"), t.alias("t")))
    return F.try_element_at(F.sort_array(ranked), F.lit(1))["t"]


def title_keyword_matches(titles: DataFrame, keywords: DataFrame) -> DataFrame:
    """(listing_id, keyword_id) where the title holds the keyword as whole words.

    ``titles``: listing_id, title.  ``keywords``: keyword_id, keyword_lc.
    """
    kw = keywords.select("keyword_id", "keyword_lc",
                         F.coalesce(_key_token(F.col("keyword_lc")), "keyword_lc").alias("token"))
    words = F.filter(F.split("title_lc", NON_WORD_RUN), lambda t: t != "")
    tokens = (titles.select("listing_id", F.lower("title").alias("title_lc"))
              .select("listing_id", "title_lc", F.explode(F.array_union(
                  words, F.regexp_extract_all("title_lc", F.lit(INNER_RUN)))).alias("token")))
    return (tokens.join(kw, "token")
            .where(F.regexp_like(F.col("title_lc"), whole_word_pattern(F.col("keyword_lc"))))
            .select("listing_id", "keyword_id"))


def keyword_title_matches(listings: DataFrame, keywords: DataFrame) -> DataFrame:
    """Every pair of listing (any status) and active keyword that matches."""
    kws = keywords.where(F.col("active")).select(F.col("id").alias("keyword_id"),
                                                  F.lower("keyword").alias("keyword_lc"))
    return title_keyword_matches(listings.select("listing_id", "title"), kws)


def detect_deals(candidates: DataFrame, baselines: DataFrame, threshold: str = DEAL_THRESHOLD,
                 by: list[str] | None = None) -> DataFrame:
    """One deal per candidate: the smallest-id keyword that matches and whose average
    times ``threshold`` is at least the price, compared exactly in decimals.

    ``candidates``: listing_id, title, price (new, active, priced listings).
    Keywords equal after lower-casing count once, under their smallest id.
    """
    keys = by or []
    base = (baselines.groupBy("keyword_lc")
            .agg(F.min(F.struct("keyword_id", "avg_price")).alias("b"))
            .select(F.col("b.keyword_id").alias("keyword_id"), "keyword_lc",
                    F.col("b.avg_price").alias("avg_price")))
    priced = candidates.where(F.col("price").isNotNull())
    pairs = title_keyword_matches(priced.select("listing_id", "title").distinct(),
                                  base.select("keyword_id", "keyword_lc"))
    passing = (priced.select(*keys, "listing_id", "price").join(pairs, "listing_id")
               .join(base, "keyword_id")
               .where(F.col("price") <= F.col("avg_price") * F.lit(threshold).cast("decimal(3,2)")))
    return (passing.groupBy(*keys, "listing_id", "price")
            .agg(F.min(F.struct("keyword_id", "keyword_lc", "avg_price")).alias("d"))
            .select(*keys, "listing_id", F.col("d.keyword_id").alias("keyword_id"),
                    F.col("d.keyword_lc").alias("keyword_lc"), F.col("d.avg_price").alias("avg_price"),
                    "price"))


def baselines_as_of(probes: DataFrame, keywords: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join: for each probe (run_id, keyword_id, started_at), the keyword's newest
    search snapshot taken at or before the run started; a NULL average there (or an
    inactive keyword) gives no baseline.

    Probes and snapshots are merged into one timeline per keyword and the latest
    snapshot is carried forward with a window, so no (run, snapshot) pairs are formed;
    a keyword's partition holds its own history and probes only.
    """
    from pyspark.sql import Window

    active = keywords.where(F.col("active")).select(F.col("id").alias("keyword_id"), "keyword")
    snaps = snapshots.select("keyword_id", F.col("scraped_at").alias("ts"), F.lit(0).alias("kind"),
                             F.struct("scraped_at", "id", "avg_price_sample").alias("snap"),
                             F.lit(None).cast("bigint").alias("run_id"))
    wanted = probes.select("keyword_id", F.col("started_at").alias("ts"), F.lit(1).alias("kind"),
                           F.lit(None).cast(snaps.schema["snap"].dataType).alias("snap"), "run_id")
    keyed = snaps.join(wanted.select("keyword_id").distinct(), "keyword_id", "left_semi").unionByName(wanted)
    timeline = (Window.partitionBy("keyword_id").orderBy("ts", "kind", F.col("snap.id"))
                .rowsBetween(Window.unboundedPreceding, 0))
    carried = keyed.withColumn("latest", F.last("snap", ignorenulls=True).over(timeline))
    return (carried.where((F.col("kind") == 1) & F.col("latest.avg_price_sample").isNotNull())
            .join(active, "keyword_id")
            .select("run_id", "keyword_id", F.lower("keyword").alias("keyword_lc"),
                    F.col("latest.avg_price_sample").alias("avg_price")))


def deals_by_run(candidates: DataFrame, keywords: DataFrame, snapshots: DataFrame, runs: DataFrame,
                 threshold: str = DEAL_THRESHOLD) -> DataFrame:
    """``detect_deals`` for many runs at once, each run judged against the baselines in
    force when it started.  ``candidates``: run_id, listing_id, title, price;
    ``runs``: run_id, started_at."""
    priced = candidates.where(F.col("price").isNotNull())
    kws = keywords.where(F.col("active")).select(F.col("id").alias("keyword_id"),
                                                  F.lower("keyword").alias("keyword_lc"))
    pairs = title_keyword_matches(priced.select("listing_id", "title").distinct(), kws)
    matched = priced.select("run_id", "listing_id", "price").join(pairs, "listing_id")
    probes = matched.select("run_id", "keyword_id").distinct().join(runs, "run_id")
    base = baselines_as_of(probes, keywords, snapshots)
    one_per_text = (base.groupBy("run_id", "keyword_lc")
                    .agg(F.min(F.struct("keyword_id", "avg_price")).alias("b"))
                    .select("run_id", F.col("b.keyword_id").alias("keyword_id"), "keyword_lc",
                            F.col("b.avg_price").alias("avg_price")))
    passing = (matched.join(one_per_text, ["run_id", "keyword_id"])
               .where(F.col("price") <= F.col("avg_price") * F.lit(threshold).cast("decimal(3,2)")))
    return (passing.groupBy("run_id", "listing_id", "price")
            .agg(F.min(F.struct("keyword_id", "keyword_lc", "avg_price")).alias("d"))
            .select("run_id", "listing_id", F.col("d.keyword_id").alias("keyword_id"),
                    F.col("d.keyword_lc").alias("keyword_lc"), F.col("d.avg_price").alias("avg_price"), "price"))


def _escape_markdown(col: Column) -> Column:
    return F.regexp_replace(col, r"([\\*_~`|>\[\]()])", r"\\$1")


def _escape_html(col: Column) -> Column:
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit("'"), F.lit("&#39;"))


def _escape_slack(col: Column) -> Column:
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def build_deal_alerts(deals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Alert outbox: one payload per deal and channel; delivery happens elsewhere.

    ``deals``: detect_deals columns plus title, location, listing_url, thumbnail_url
    and seller_rating of the listing.
    """
    zero = (F.col("price") == 0) | (F.col("avg_price") == 0)
    savings = F.when(zero, F.lit(0)).otherwise(F.col("avg_price") - F.col("price")).cast("decimal(11,2)")
    discount = F.when(zero, F.lit(0)).otherwise(
        F.bround((F.col("avg_price") - F.col("price")) * 100 / F.col("avg_price"), 0)).cast("int")
    rating = F.col("seller_rating")
    label = (F.when(rating.isNull() | (rating == ""), F.lit("Not Rated"))
             .otherwise(F.concat(F.lit("⭐ "), rating,
                                 F.when(F.lower(rating).contains("naja"), F.lit(" ⚠️ LOW TRUST SELLER"))
                                 .otherwise(F.lit("")))))
    has_image = F.col("thumbnail_url").isNotNull() & (F.col("thumbnail_url") != "")
    base = deals.select("*", savings.alias("savings"), discount.alias("discount_pct"),
                        label.alias("rating_label"), has_image.alias("has_image"))
    def money(name: str) -> Column:
        return F.col(name).cast("string")

    image = F.when(F.col("has_image"), F.col("thumbnail_url"))
    common = [money("price").alias("price"), money("avg_price").alias("avg_price"),
              money("savings").alias("savings"), F.col("discount_pct"),
              F.coalesce(F.col("location"), F.lit("Unknown")).alias("location"),
              F.col("rating_label"), F.col("keyword_lc").alias("keyword"),
              F.col("listing_url").alias("url"), image.alias("image")]
    payload = (F.when(F.col("channel") == "discord",
                      F.to_json(F.struct(_escape_markdown(F.col("title")).alias("title"), *common)))
               .when(F.col("channel") == "telegram",
                     F.to_json(F.struct(_escape_html(F.col("title")).alias("title"), *common)))
               .otherwise(F.to_json(F.struct(_escape_slack(F.col("title")).alias("title"), *common))))
    return (base.withColumn("channel", F.explode(F.array(*[F.lit(c) for c in CHANNELS])))
            .select(*(by or []), "listing_id", "channel", "savings", "discount_pct", "rating_label",
                    "has_image", payload.alias("payload")))

