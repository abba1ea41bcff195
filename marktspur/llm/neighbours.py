"""Approximate nearest neighbours by cosine: neighbour graphs, and greedy search on them.

The vectors are dealt at random to blocks of some thousands, and each block is one task's work:

**Index.**  NN-descent: from rough first neighbours, each round introduces the neighbours of
the vectors around a vector to it, since neighbours of neighbours are likely neighbours.

**Search.**  Each query walks the graph from the nearest of a few entry points, always on to
the neighbours of the best vectors found so far, until none of them is left to look at.

Every query visits every block, and the nearest of all blocks are its answer.  A block's size does
not grow with the table, so neither does the number of vectors that a query must keep in it to
find its nearest ones.  Queries stream past the graph, so a task holds one block and some of them.

Equal vectors are one node, so thousands of copies neither fill a neighbour list nor gather
in one task; a node keeps the smallest ids that have its vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marktspur.llm.tables import stored

BLOCK = 8192  # vectors in a graph, about
NEIGHBOURS = 16
MOST_ROUNDS = 10
SETTLED = 0.03  # share of new neighbours below which rounds end
FIRST_DIRECTIONS = 4
FIRST_GROUP = 2048
ENTRY_POINTS = 512
BEAM = 96
STEP = 8  # vectors whose neighbours a query looks at together
AT_ONCE = 128  # vectors or queries compared in one go, which bounds memory


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector as array<double>) of the rows that have a direction: no nulls, all finite, not all zero."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", values.alias("vector"))
            .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .filter(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)))


def _matrix(lists: pa.Array, kind: type = np.float32) -> np.ndarray:
    return np.asarray(lists.flatten(), dtype=kind).reshape(len(lists), -1)


def unit_vectors(vector: Column) -> Column:
    """Vectors of unit length, as array<float>; all must have the same number of components."""

    @F.arrow_udf("array<float>")
    def unit(lists: pa.Array) -> pa.Array:
        values = _matrix(lists, np.float64)
        values = values / np.abs(values).max(axis=1, keepdims=True)
        values = (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(np.float32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))

    return unit(vector)


def _distinct_nearest(rows: np.ndarray, close: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each line of row numbers the ``most`` nearest, their closeness, and their places in the line.

    A row counts where it stands first; its repeats have a closeness of -2."""
    order = np.argsort(rows, axis=1, kind="stable")
    ordered = np.take_along_axis(rows, order, axis=1)
    close = np.take_along_axis(close, order, axis=1)
    close[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -2
    best = np.argpartition(-close, most - 1, axis=1)[:, :most]
    return tuple(np.take_along_axis(x, best, axis=1) for x in (ordered, close, order))


def _closeness(sought: np.ndarray, units: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.matmul(units[rows], sought[:, :, None])[:, :, 0]


def _first_neighbours(units: np.ndarray, most: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest among the vectors that lie next to each other along some random directions."""
    found = []
    for direction in np.random.default_rng(seed).normal(size=(FIRST_DIRECTIONS, units.shape[1])):
        to, close = np.empty((len(units), most), np.int64), np.empty((len(units), most), np.float32)
        for group in np.array_split(np.argsort(units @ direction), max(1, len(units) // FIRST_GROUP)):
            near = units[group] @ units[group].T
            np.fill_diagonal(near, -2)
            best = np.argpartition(-near, most - 1, axis=1)[:, :most]
            to[group], close[group] = group[best], np.take_along_axis(near, best, axis=1)
        found.append((to, close))
    return _distinct_nearest(*(np.hstack(x) for x in zip(*found)), most)[:2]


def _either_way(to: np.ndarray, close: np.ndarray) -> np.ndarray:
    """Each row's neighbours and, of the rows that have it as theirs, as many of the nearest (else itself)."""
    count, most = to.shape
    order = np.lexsort((-close.ravel(), to.ravel()))
    target = to.ravel()[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.repeat(np.arange(count)[:, None], most, axis=1)
    kept = place < most
    back[target[kept], place[kept]] = order[kept] // most
    return np.hstack([to, back])


def neighbour_graph(units: np.ndarray, neighbours: int = NEIGHBOURS, most_rounds: int = MOST_ROUNDS, seed: int = 11) -> np.ndarray:
    """For each of some unit vectors the rows of its neighbours, and of vectors whose neighbour it is.

    In each round a vector meets the neighbours of all these.  Rounds go on until hardly any
    neighbours are new.
    """
    most = min(neighbours, len(units) - 1)
    if most < 1:
        return np.zeros((len(units), 1), np.int64)
    to, close = _first_neighbours(units, most, seed)
    for _ in range(most_rounds):
        around, new = _either_way(to, close), 0
        before = to.copy()
        for a in range(0, len(units), AT_ONCE):
            own = np.arange(a, min(a + AT_ONCE, len(units)))
            met = before[around[own]].reshape(len(own), -1)
            near = _closeness(units[own], units, met)
            near[met == own[:, None]] = -2
            to[own], close[own], place = _distinct_nearest(np.hstack([before[own], met]), np.hstack([close[own], near]), most)
            new += np.count_nonzero(place >= most)
        if new <= SETTLED * to.size:
            break
    return _either_way(to, close)


def greedy_search(sought: np.ndarray, units: np.ndarray, graph: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the nearest ``units`` found for each vector of ``sought``, and how close they are (-2: none).

    ``beam`` of them are kept for each query.  A step looks at the neighbours of the nearest not
    looked at yet; the search ends when no query has any left.
    """
    beam = min(beam, len(units))
    close = sought @ units[:ENTRY_POINTS].T
    at = np.argpartition(-close, beam - 1, axis=1)[:, :beam]
    close, seen = np.take_along_axis(close, at, axis=1), np.zeros(at.shape, bool)
    while (~seen & (close > -2)).any():
        following = np.argsort(np.where(seen, 3, -close), axis=1)[:, :STEP]
        np.put_along_axis(seen, following, True, axis=1)
        reached = graph[np.take_along_axis(at, following, axis=1)].reshape(len(at), -1)
        at, close, place = _distinct_nearest(np.hstack([at, reached]), np.hstack([close, _closeness(sought, units, reached)]), beam)
        seen = np.take_along_axis(np.hstack([seen, np.zeros(reached.shape, bool)]), place, axis=1)
    return at, close


def _search_blocks(most: int):
    """Index each block and search it.  Rows (part, node, vector) come sorted by part: 2 b has the
    vectors of block b, 2 b + 1 the queries.  Returns the ``most`` nearest nodes of each query and block."""

    def nearest(queries: pa.RecordBatch, nodes: np.ndarray, units: np.ndarray, graph: np.ndarray) -> pa.RecordBatch:
        at, close = greedy_search(_matrix(queries["vector"]), units, graph)
        best = np.argsort(-close, axis=1)[:, :most]
        kept = np.take_along_axis(close, best, axis=1) > -2
        asked = np.repeat(queries["node"].to_numpy(), kept.sum(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(asked), pa.array(nodes[np.take_along_axis(at, best, axis=1)[kept]])], ["query_id", "node"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            part = batch["part"].to_numpy()
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if part[a] // 2 != block:
                    block, held, index = part[a] // 2, [], None
                if part[a] % 2 == 0:
                    held.append(batch.slice(a, b - a))
                    continue
                if held:
                    rows = pa.Table.from_batches(held).combine_chunks()
                    units = _matrix(rows["vector"].combine_chunks())
                    held, index = [], (rows["node"].to_numpy(), units, neighbour_graph(units))
                if index:  # a block can be empty
                    for start in range(a, b, AT_ONCE):
                        yield nearest(batch.slice(start, min(AT_ONCE, b - start)), *index)

    return run


def search_graphs(queries: DataFrame, nodes: DataFrame, most: int) -> DataFrame:
    """(query_id, node): for ``queries`` the ``most`` nearest found in each block of ``nodes``; both are
    (node, vector), with unit vectors of one length."""
    blocks = -(-nodes.count() // BLOCK) or 1
    dealt = nodes.select((F.pmod("node", F.lit(blocks)) * 2).alias("part"), "node", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "node", "vector")
    rows = dealt.union(asked.select((F.col("block") * 2 + 1).cast("long"), "node", "vector")).withColumn("block", F.expr("part div 2"))
    return (rows.repartitionByRange(blocks, "block").sortWithinPartitions("part", "node").select("part", "node", "vector")
            .mapInArrow(_search_blocks(most), "query_id long, node long"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its ``k`` nearest other rows.

    ``is_query`` is a condition on vec_id.  ``score`` is the cosine of the original vectors in
    double precision; ties go to the smaller vec_id.  Vectors without a direction take no
    part.  Only vectors of the same length are compared, and each length is indexed alone.
    """
    rows = stored(usable_vectors(vectors, vector).withColumn("node", F.xxhash64("vector")), "vectors")
    answers = None
    for size in sorted(r.n for r in rows.select(F.size("vector").alias("n")).distinct().collect()):
        some = rows.filter(F.size("vector") == size)
        originals = stored(some.groupBy("node").agg(F.first("vector").alias("vector")), "originals")
        nodes = stored(originals.select("node", unit_vectors(F.col("vector")).alias("vector")), "nodes")
        # The k + 1 smallest ids of a node are all that a query can need of it.
        order = Window.partitionBy("node").orderBy("vec_id")
        least = (some.select("node", "vec_id").distinct().withColumn("nth", F.row_number().over(order))
                 .filter(F.col("nth") <= k + 1))
        asked = some.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector", "node").dropDuplicates(["query_id", "node"])
        queries = nodes.join(asked.select("node").distinct(), "node").select("node", "vector")
        # A query's own node may have other ids.
        itself = queries.select("node", "node")
        found = stored(search_graphs(queries, nodes, k + 1).union(itself).distinct(), "found")
        near = (asked.withColumnsRenamed({"node": "at", "vector": "sought"})
                .join(found.withColumnRenamed("query_id", "at"), "at").join(originals, "node")
                .select("query_id", "node", _cosine("sought", "vector").alias("score")))
        # The nearest k + 1 nodes, ties included, hold the answer; then their ids.
        order = Window.partitionBy("query_id").orderBy(F.desc("score"))
        near = near.withColumn("place", F.rank().over(order)).filter(F.col("place") <= k + 1)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        best = (near.join(least, "node").filter("vec_id != query_id").withColumn("rank", F.row_number().over(order))
                .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
        answers = best if answers is None else answers.union(best)
    if answers is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    return answers


def _cosine(a: str, b: str) -> Column:
    def total(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    return total(a, b) / (F.sqrt(total(a, a)) * F.sqrt(total(b, b)))
