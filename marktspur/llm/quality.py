"""Score texts for quality, learned from trusted good texts and unlabelled ones.

No bad examples are needed.  The share of good texts among the unlabelled ones (the class
prior) is estimated first; then a model over the shape of a text is fitted by minimising the
non-negative unbiased risk, which treats the unlabelled texts as the known mixture of good
and bad that they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktspur.llm.tables import kept_by_workers
from marktspur.llm.words import slices, split_words

SAMPLE_PARTS = 64
_COUNTED = (r"[\pL\pN]", r"\p{Lu}", r"[.,;:]", r"[^\pL\pM\pN\s.,;:'\"()-]")  # characters whose shares are features


def _shape(texts: pa.Array) -> np.ndarray:
    offsets, codes, words = split_words(texts, separator=None)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    total = np.maximum(np.diff(offsets), 1)
    by_word = [pc.utf8_length(words), *(pc.count_substring_regex(words, pattern) for pattern in _COUNTED)]
    sums = np.stack([np.bincount(owner, np.asarray(column)[codes], n) for column in by_word], axis=1)
    chars = np.maximum(sums[:, :1], 1)
    together = owner[1:] == owner[:-1]
    repeats = np.bincount(owner[1:][together & (codes[1:] == codes[:-1])], minlength=n) / total
    triple = (codes[:-2] * 1_000_003 + codes[1:-1]) * 1_000_003 + codes[2:]
    inside = owner[2:] == owner[:-2]
    distinct = np.bincount(np.unique(np.stack([owner[2:][inside], triple[inside]]), axis=1)[0], minlength=n)
    triples = np.maximum(np.bincount(owner[2:][inside], minlength=n), 1)
    return np.column_stack([sums[:, 1:] / chars, sums[:, 0] / total / 10, repeats, 1 - distinct / triples,
                            np.log1p(np.diff(offsets)) / 10])


def text_shape(texts: pa.Array) -> np.ndarray:
    """Features of each text (null: empty): shares of letters and digits, capitals, punctuation
    and symbols, mean word length, share of words that repeat the one before, share of repeated
    word triples, and length."""
    parts = [_shape(some) for some in slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, 8))


@dataclass
class QualityModel:
    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, shape: np.ndarray) -> np.ndarray:
        """Features in robust units, their squares (a text can be odd either way), and a constant."""
        unit = np.clip((shape - self.middle) / self.spread, -6, 6)
        return np.column_stack([unit, unit ** 2 / 6, np.ones(len(unit))])

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(text_shape(texts)) @ self.weights, -30, 30)))


def _descend(slope_at, size: int, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    weights, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slope = slope_at(weights)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def class_prior(good: np.ndarray, mixed: np.ndarray, least_share: float = 0.05) -> float:
    """Share of good texts in ``mixed``, from scores of a good-against-mixed classifier.

    Above any threshold the mixture holds at least prior x (share of good texts above it), so
    the least ratio of the two shares, over thresholds that enough good texts pass, estimates
    the prior.  The allowance for sampling error keeps thresholds with few texts from winning.
    """
    thresholds = np.quantile(good, np.linspace(0, 1 - least_share, 100))
    passed_good = 1 - np.searchsorted(np.sort(good), thresholds) / len(good)
    passed_mixed = 1 - np.searchsorted(np.sort(mixed), thresholds) / len(mixed)
    allowance = np.sqrt(1 / len(good)) + np.sqrt(1 / len(mixed))
    best = np.argmin((passed_mixed + allowance) / passed_good)
    return float(np.clip(passed_mixed[best] / passed_good[best], 0.05, 0.99))


def train(g: np.ndarray, u: np.ndarray, decay: float = 1e-3) -> QualityModel:
    """Fit the model to the features of good and unlabelled texts; without either it scores everything 0.5."""
    size = 2 * g.shape[1] + 1
    if not len(g) or not len(u):
        return QualityModel(np.zeros(g.shape[1]), np.ones(g.shape[1]), np.zeros(size), 0.5)
    model = QualityModel(np.median(g, axis=0), np.std(g, axis=0) + 1e-3, np.zeros(size), 0.5)
    g, u = model.inputs(g), model.inputs(u)

    # Every other text fits the classifier whose scores on the rest give the prior.
    def against_mixture(w: np.ndarray) -> np.ndarray:
        a, b = g[::2], u[::2]
        return (a.T @ (_sigmoid(a @ w) - 1) / len(a) + b.T @ _sigmoid(b @ w) / len(b)) / 2 + decay * w

    plain = _descend(against_mixture, size)
    prior = class_prior(g[1::2] @ plain, u[1::2] @ plain) if min(len(g), len(u)) >= 20 else 0.5

    def unbiased(w: np.ndarray) -> np.ndarray:
        # Logistic loss: -log s(z) for good, -log s(-z) for bad.
        zg, zu = g @ w, u @ w
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zg).mean()
        bad_slope = u.T @ _sigmoid(zu) / len(u) - prior * g.T @ _sigmoid(zg) / len(g)
        if bad_risk < 0:  # impossible for a true risk: step back instead of following it down
            return -bad_slope + decay * w
        return prior * g.T @ (_sigmoid(zg) - 1) / len(g) + bad_slope + decay * w

    model.weights, model.prior = _descend(unbiased, size), prior
    return model


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            shape = text_shape(batch["text"])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(shape.ravel()), shape.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["order"], batch["good"], lists], ["order", "good", "shape"])


def fit_quality(docs: DataFrame, good: DataFrame, text: str = "text", most_good: int = 4000,
                most_unlabelled: int = 8000) -> QualityModel:
    """Train on the documents of ``good`` (doc_id) and on others whose labels, if any, stay hidden.

    The sample is bounded by the two numbers of documents, chosen by hashes of their ids.  Tasks
    read those whole and hand on only their features.  Unlabelled text is drawn from all of
    ``docs``, so it may include good documents, as the method expects.
    """
    ids = docs.select("doc_id").filter("doc_id IS NOT NULL").distinct()

    def drawn(some: DataFrame, most: int, is_good: bool) -> DataFrame:
        order = F.xxhash64("doc_id", F.lit(is_good))
        return some.select("doc_id", order.alias("order"), F.lit(is_good).alias("good")).orderBy("order", "doc_id").limit(most)

    chosen = drawn(good.select("doc_id").distinct().join(ids, "doc_id", "left_semi"), most_good, True).union(drawn(ids, most_unlabelled, False))
    rows = (docs.select("doc_id", F.col(text).alias("text"))
            .join(F.broadcast(chosen), "doc_id")  # a few thousand rows at most
            .groupBy("doc_id", "order", "good").agg(F.min("text").alias("text")).filter("text IS NOT NULL")
            .repartition(SAMPLE_PARTS, "doc_id").select("order", "good", "text")
            .mapInArrow(_shapes, "order long, good boolean, shape array<double>").toArrow().sort_by("order"))
    shape = pc.list_flatten(rows["shape"]).to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 8))
    is_good = np.asarray(rows["good"].to_pylist(), dtype=bool)
    return train(shape[is_good], shape[~is_good])


def quality_score(model: QualityModel, docs: DataFrame, text: str = "text") -> Column:
    """Column of scores from 0 to 1 for ``docs``; a null text counts as empty."""
    of_worker = kept_by_workers(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(of_worker().score(texts), pa.float64())

    return score(F.col(text))
