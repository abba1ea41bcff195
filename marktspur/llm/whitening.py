"""Whitening of vectors by their principal components.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X.  Each
step is one pass of Spark over them that forms a product Xv and, from it, the product of X
transposed with the result.  New directions are made orthogonal to all earlier ones.  The driver
holds only numbers per dimension, never per vector: as each left direction is X times a short
vector, tasks recompute it from that one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from marktspur.llm.tables import stored

NOTHING = 1e-12  # directions this much shorter than the longest are rounding errors
CONVERGED = 1e-14


@dataclass
class Whitening:
    """Components of ``count`` vectors: unit rows, by falling ``variances`` along them."""

    count: int
    sums: np.ndarray  # of the vectors, per dimension; exact if those are whole numbers
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean.  Whole numbers are subtracted before the division, so nothing cancels."""
        if vectors.dtype.kind == "i":
            return (self.count * vectors - self.sums) / self.count
        return vectors - self.sums / self.count

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.variances)


def usable_vectors(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose vector can be whitened, with its entries as bigint (whole numbers) or double.

    Left out: vectors that are null or empty, hold null or non-finite entries, or differ in length
    from most others (of equally common lengths, the larger counts).
    """
    whole = isinstance(rows.schema[vector].dataType.elementType, IntegralType)
    entries = F.col(vector).cast("array<bigint>" if whole else "array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = stored(rows.filter((F.size(vector) > 0) & finite).withColumn(vector, entries), "vectors")
    sizes = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size(vector) == sizes["size"]) if sizes else rows


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` (an array of fixed size) over blocks of vectors; tasks add up their own blocks first."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(matrix(batch.column(0))) for batch in batches if batch.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0).tolist()])], ["sums"])

    sums = rows.select(vector).mapInArrow(partial, "sums array<double>")
    return sums.agg(Summarizer.sum(array_to_vector(F.col("sums")))).first()[0].toArray()


def fit_whitening(rows: DataFrame, vector: str = "vector", most: int = 32) -> Whitening | None:
    """The first ``most`` components of vectors from ``usable_vectors``; None if there are no vectors.

    Components without variance are left out, so equal vectors have none.
    """
    first = rows.select(vector).first()
    if first is None:
        return None
    size = len(first[0])
    totals = (rows.select(F.posexplode(vector)).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("count"))
              .orderBy("pos").collect())  # one row per dimension
    model = Whitening(totals[0]["count"], np.array([t["sum"] for t in totals]), np.zeros((0, size)), np.zeros(0), 0.0)
    model.total_variance = summed(rows, vector, lambda x: np.array([(model.centred(x) ** 2).sum()]))[0] / model.count
    if model.total_variance == 0:
        return model

    steps, draw = min(size, 2 * model.count), np.random.default_rng(1)
    right = np.zeros((0, size))            # v: orthonormal
    makers = np.zeros((steps, size))       # w: Xw is the left direction u, orthonormal too
    images = np.zeros((steps, size))       # X transposed times u
    diagonal, beside = np.zeros(steps), np.zeros(steps)
    v = apart(draw.normal(size=size), right)[0]
    for step in range(steps):
        right = np.vstack([right, v])
        maker = v - beside[step - 1] * makers[step - 1] if step else v
        known = np.vstack([makers, maker])

        def products(x: np.ndarray) -> np.ndarray:
            x = model.centred(x)
            lefts = x @ known.T
            return np.concatenate([lefts.T @ lefts[:, -1], x.T @ lefts[:, -1]])

        found = summed(rows, vector, products)
        overlap, square, image = found[:steps], found[steps], found[steps + 1:]
        diagonal[step] = np.sqrt(max(square - overlap @ overlap, 0.0))
        if diagonal[step] > NOTHING * np.sqrt(model.total_variance * model.count):
            makers[step] = (maker - overlap @ makers) / diagonal[step]
            images[step] = (image - overlap @ images) / diagonal[step]
        else:
            diagonal[step] = 0.0
        if step + 1 == size:
            break
        v, beside[step] = apart(images[step], right)
        if beside[step] <= NOTHING * np.sqrt(model.total_variance * model.count):
            beside[step] = 0.0             # all that these directions can reach is found: start afresh
            v = apart(draw.normal(size=size), right)[0]
        elif step + 1 >= most:
            left, lengths, _ = np.linalg.svd(bidiagonal(diagonal, beside, step + 1))
            if (beside[step] * np.abs(left[-1, :most]) <= CONVERGED * lengths[0]).all():
                break
    _, lengths, turns = np.linalg.svd(bidiagonal(diagonal, beside, len(right)))
    kept = np.flatnonzero(lengths[:most] > NOTHING * lengths[0])
    model.components, model.variances = turns[kept] @ right, lengths[kept] ** 2 / model.count
    return model


def bidiagonal(diagonal: np.ndarray, beside: np.ndarray, size: int) -> np.ndarray:
    return np.diag(diagonal[:size]) + np.diag(beside[:size - 1], 1)


def apart(vector: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, float]:
    """The part of ``vector`` orthogonal to ``others``, as a unit vector, and its length."""
    for _ in range(2):  # the second time removes what rounding left
        vector = vector - others.T @ (others @ vector)
    length = float(np.linalg.norm(vector))
    return vector / (length or 1.0), length


def whiten(vectors: Column, model: Whitening) -> Column:
    """array<double>: each vector along the components, with variance 1 over the fitted vectors."""

    @F.arrow_udf("array<double>")
    def project(some: pa.Array) -> pa.Array:
        if not len(some):
            return pa.array([], pa.list_(pa.float64()))
        values = model.project(matrix(some))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))

    return project(vectors)


def identity_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    size = len(model.components)

    def moments(x: np.ndarray) -> np.ndarray:
        x = model.project(x)
        return np.concatenate([x.sum(0), (x.T @ x).ravel()])

    if not size:
        return 0.0
    found = summed(rows, vector, moments) / model.count
    mean, square = found[:size], found[size:].reshape(size, size)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(size)).max())
