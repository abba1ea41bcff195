"""Following repost links between listings.

A reposted listing points at the listing that now carries its offer, which may itself
be reposted later.  Both jobs iterate joins over the link table; each step is written
to the shared checkpoint folder (lineage stays one step long, and a lost executor only
recomputes one step).  The number of steps is the longest chain or family diameter,
not the number of listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _identity(df: DataFrame) -> DataFrame:
    return df


def repost_chains(listings: DataFrame, materialize=_identity) -> DataFrame:
    """Per reposted listing: the listing that carries the offer now, links followed,
    whether it exists, and whether the links loop (then the smallest id on the loop)."""
    links = listings.select("listing_id", F.col("reposted_as_id").alias("next_id"))
    frontier = materialize(listings.where(F.col("reposted_as_id").isNotNull()).select(
        F.col("listing_id").alias("start"), F.col("reposted_as_id").alias("cur"), F.lit(1).alias("hops"),
        F.array(F.col("listing_id")).alias("path")))
    finished = []
    while True:
        joined = frontier.join(links, frontier.cur == links.listing_id, "left")
        in_path = F.array_contains("path", F.col("cur"))
        exists = F.col("listing_id").isNotNull()
        done = in_path | ~exists | F.col("next_id").isNull()
        cycle = F.slice("path", F.array_position("path", F.col("cur")).cast("int"), F.size("path"))
        ended = joined.where(done).select(
            F.col("start").alias("listing_id"),
            F.when(in_path, F.array_min(cycle)).otherwise(F.col("cur")).alias("final_id"),
            F.col("hops").cast("int").alias("hops"),
            (in_path | exists).alias("found"),
            in_path.alias("cyclic"))
        finished.append(materialize(ended))
        frontier = materialize(joined.where(~done).select(
            "start", F.col("next_id").alias("cur"), (F.col("hops") + 1).alias("hops"),
            F.concat("path", F.array(F.col("cur"))).alias("path")))
        if frontier.isEmpty():
            break
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result


def repost_families(listings: DataFrame, materialize=_identity) -> DataFrame:
    """Connected components of the undirected repost graph (links to unknown ids are
    ignored): every listing of a family of two or more, labelled by its smallest id.

    Min-label propagation: each round a node takes the smallest label among itself and
    its neighbours; it stops when no label changes.
    """
    ids = listings.select("listing_id")
    edges = (listings.where(F.col("reposted_as_id").isNotNull())
             .select(F.col("listing_id").alias("a"), F.col("reposted_as_id").alias("b"))
             .join(ids.select(F.col("listing_id").alias("b")), "b", "left_semi")
             .where(F.col("a") != F.col("b")))
    both = materialize(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        offered = (both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("offer")), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer")))
        updated = materialize(labels.join(offered, "node", "left")
                              .select("node", F.least("label", F.coalesce("offer", "label")).alias("label")))
        stable = updated.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).isEmpty()
        labels = updated
        if stable:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("family_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("listing_id"), F.col("label").alias("family_id"), "family_size"))
