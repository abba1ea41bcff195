"""Score texts for toxicity from the character n-grams of their words.

A word is the mean of the vectors of its n-grams, a text the mean of its distinct words, and a linear
softmax over that mean gives the score.  Vectors and softmax are trained together, in numpy,
on a bounded number of labelled texts: tasks read those whole, and hand on only the n-grams
that tell the classes apart.  A misspelt or newly inflected word shares most of its
n-grams with words seen in training, and so their vectors.

For scoring, each n-gram's vector is projected onto the softmax once, which leaves one
number per n-gram; whole texts are then scored in Arrow batches inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktspur.llm.tables import kept_by_workers, stored
from marktspur.llm.words import slices, split_words

NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 18
NEUTRAL_WORDS = 20  # added to each average, so that a few chance n-grams don't decide a short text
SCALE = 30.0  # of text averages in the softmax: telling words are a few in a hundred
SAMPLE_PARTS = 64


def ngram_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word index, bucket) of every character n-gram of ``words``, each word marked ``<word>``."""
    marked = pc.binary_join_element_wise("<", words, ">", "")
    sizes = np.asarray(pc.utf8_length(marked), dtype=np.int64)
    points = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    owners, buckets = [], []
    rolling = points.copy()
    for n in range(2, max(NGRAM_SIZES) + 1):
        rolling = rolling[:-1] * np.uint64(1_000_003) + points[n - 1:]
        if n in NGRAM_SIZES:
            whole = owner[:len(rolling)] == owner[n - 1:]
            mixed = rolling[whole] * np.uint64(0x9E3779B97F4A7C15)
            owners.append(owner[:len(rolling)][whole])
            buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


def _text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(text index, word code) of the distinct words of each text, and the words that codes point to."""
    offsets, codes, words = split_words(pc.utf8_lower(texts), separator=None)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = np.unique(owner * max(len(words), 1) + codes)
    return pairs // max(len(words), 1), pairs % max(len(words), 1), words


@dataclass
class ToxicityModel:
    """What scoring needs of a trained model: a weight per n-gram bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxic for each text; a text without words scores 0."""
        scores = []
        for some in slices(texts):
            owner, codes, words = _text_words(some)
            word, bucket = ngram_buckets(words)
            grams = np.maximum(np.bincount(word, minlength=len(words)), 1)
            by_word = np.bincount(word, self.weights[bucket], len(words)) / grams
            counts = np.bincount(owner, minlength=len(some))
            logit = np.bincount(owner, by_word[codes], len(some)) / (counts + NEUTRAL_WORDS) + self.bias
            scores.append(np.where(counts > 0, 1 / (1 + np.exp(-np.clip(logit, -30, 30))), 0.0))
        return np.concatenate(scores) if scores else np.zeros(0)


def _gram_shares(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, bucket, share in the text's average) of every n-gram of every text, some texts at a time."""
    start = 0
    for some in slices(texts, 1 << 20):
        owner, codes, words = _text_words(some)
        word, bucket = ngram_buckets(words)
        bucket = bucket[np.argsort(word, kind="stable")]
        grams = np.bincount(word, minlength=len(words))
        counts = grams[codes]
        at = np.arange(counts.sum()) + np.repeat((np.cumsum(grams) - grams)[codes] - np.cumsum(counts) + counts, counts)
        share = np.repeat(1 / (np.bincount(owner, minlength=len(some)) + NEUTRAL_WORDS)[owner] / np.maximum(counts, 1), counts)
        pair, where = np.unique((np.repeat(owner, counts) << BUCKET_BITS) + bucket[at], return_inverse=True)
        yield start + (pair >> BUCKET_BITS), pair & ((1 << BUCKET_BITS) - 1), np.bincount(where, share, len(pair))
        start += len(some)


def _texts_with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, toxic, clean): in how many toxic and clean texts of a partition each n-gram occurs."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        toxic = np.asarray(batch["toxic"]) == 1
        for text, gram, _ in _gram_shares(batch["text"]):
            counts[0] += np.bincount(gram[toxic[text]], minlength=1 << BUCKET_BITS)
            counts[1] += np.bincount(gram[~toxic[text]], minlength=1 << BUCKET_BITS)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                                     ["bucket", "toxic", "clean"])


def _telling_grams(telling: np.ndarray):
    """Task code: (doc_id, toxic, buckets, shares) of each text, for the ``telling`` buckets alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << BUCKET_BITS, bool)
        wanted[telling] = True
        for batch in batches:
            kept = [(text[wanted[gram]], gram[wanted[gram]], share[wanted[gram]]) for text, gram, share in _gram_shares(batch["text"])]
            if kept:
                text, gram, share = (np.concatenate(part) for part in zip(*kept))
                offsets = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["toxic"], pa.ListArray.from_arrays(offsets, pa.array(gram, pa.int64())),
                     pa.ListArray.from_arrays(offsets, pa.array(share))], ["doc_id", "toxic", "buckets", "shares"])

    return run


def train(text: np.ndarray, gram: np.ndarray, value: np.ndarray, truth: np.ndarray, dimensions: int = 8,
          steps: int = 150, rate: float = 0.1, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and the softmax over their averages together, by Adam over all texts.

    ``value`` is the share of n-gram ``gram`` in the average of ``text``, whose class is ``truth[text]``.
    """
    value = SCALE * value
    used, gram = np.unique(gram, return_inverse=True)

    rng = np.random.default_rng(seed)
    state = [rng.normal(0, 0.01, (len(used), dimensions)), rng.normal(0, 1, (dimensions, 2)), np.zeros(2)]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]

    def summed(index: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(index, column, n) for column in rows.T], axis=1)

    for step in range(1, steps + 1):
        vectors, softmax, bias = state
        means = summed(text, vectors[gram] * value[:, None], len(truth))
        logits = means @ softmax + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        wrong = odds / odds.sum(axis=1, keepdims=True)
        wrong[np.arange(len(truth)), truth] -= 1
        wrong /= len(truth)
        slopes = [summed(gram, (wrong @ softmax.T)[text] * value[:, None], len(used)), means.T @ wrong, wrong.sum(axis=0)]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope ** 2
            state[k] = state[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-12)
    vectors, softmax, bias = state
    weights = np.zeros(1 << BUCKET_BITS)
    weights[used] = SCALE * (vectors @ (softmax[:, 1] - softmax[:, 0]))
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", most_toxic: int = 1500,
                 most_clean: int = 3000, least_z: float = 5.0) -> ToxicityModel:
    """Train on the documents of ``labels`` (doc_id, toxic 0/1).

    The sample is bounded by ``most_toxic`` and ``most_clean`` documents, chosen by a hash of
    their ids and read whole.  A document labelled both ways is toxic.

    Only n-grams take part whose share of texts differs between the classes by ``least_z``
    standard errors; the rest would only let the model learn the sample by heart.  With one
    class only, or nothing that tells the classes apart, every text scores 0.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = (known.filter("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_toxic)
              .union(known.filter("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_clean)))
    sample = stored(docs.select("doc_id", F.col(text).alias("text"))
                    .join(F.broadcast(chosen), "doc_id")  # a few thousand rows at most
                    .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
                    .filter("text IS NOT NULL").repartition(SAMPLE_PARTS, "doc_id"), "labelled-sample")
    nothing = ToxicityModel(np.zeros(1 << BUCKET_BITS), -30.0)
    n_toxic, n_all = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < n_toxic < n_all:
        return nothing
    n_clean = n_all - n_toxic
    overall = (F.col("toxic") + F.col("clean")) / n_all
    error = F.sqrt(overall * (1 - overall) * (1 / n_toxic + 1 / n_clean)) + 1e-12
    telling = (sample.mapInArrow(_texts_with_grams, "bucket long, toxic long, clean long")
               .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .filter(F.abs(F.col("toxic") / n_toxic - F.col("clean") / n_clean) >= least_z * error)
               .select("bucket").toArrow()["bucket"].to_numpy())
    if not len(telling):
        return nothing
    rows = (sample.mapInArrow(_telling_grams(telling), f"doc_id {sample.schema['doc_id'].dataType.simpleString()}, "
                              "toxic int, buckets array<long>, shares array<double>").toArrow().sort_by("doc_id"))
    sizes = pc.list_value_length(rows["buckets"]).to_numpy()
    return train(np.repeat(np.arange(len(sizes)), sizes), pc.list_flatten(rows["buckets"]).to_numpy(),
                 pc.list_flatten(rows["shares"]).to_numpy(), rows["toxic"].to_numpy().astype(np.int64))


def toxicity_score(model: ToxicityModel, docs: DataFrame, text: str = "text") -> Column:
    """Column of scores from 0 to 1 for ``docs``; a null or blank text scores 0."""
    of_worker = kept_by_workers(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(of_worker().score(texts), pa.float64())

    return score(F.col(text))
