"""Connected components of a table of links, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktspur.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Each round, every link (node, parent) hands the least neighbour on to all neighbours, so a
    chain halves its length instead of losing one node.  Rounds end when every node points
    straight at the least one of its component.  Counting is map-side combined, and joins on a node with very many
    links can be split, so no component is ever gathered in one task.
    """
    both = links.filter("a != b").select("a", "b")
    state = stored(both.union(both.select("b", "a")).groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    edges = stored(both.distinct(), "links")
    while True:
        left = state.withColumnsRenamed({"node": "a", "component": "at_a"})
        right = state.withColumnsRenamed({"node": "b", "component": "at_b"})
        seen = edges.join(left, "a").join(right, "b")
        least = F.least("at_a", "at_b")
        # Both ends, and the nodes that they pointed at, learn of the lesser component.
        news = seen.filter("at_a != at_b").select(F.explode(F.array("a", "b", "at_a", "at_b")).alias("node"), least.alias("news"))
        news = news.groupBy("node").agg(F.min("news").alias("news"))
        met = state.join(news, "node", "left").select("node", F.least("component", "news").alias("component"))
        met = stored(met, "components")
        jump = met.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = stored(met.join(jump, "component", "left")
                       .select("node", F.least("component", "further").alias("component")), "components")
        if after.join(state, "node").filter(after.component != state.component).isEmpty():
            return after
        state = after
