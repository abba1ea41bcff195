"""Classifiers by held-out accuracy, vector search by brute force, and the whole pipeline."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marktspur.llm import jobs, neighbours, quality, toxicity


@pytest.fixture(scope="module")
def sf_large(data_dir):
    return os.path.join(data_dir, "sf0.1")


def held_out_rates(scores, labels, label):
    rows = scores.filter("held_out").join(labels, "doc_id").select("predicted", F.col(label).alias("truth")).collect()
    truth, predicted = (np.array([r[k] for r in rows]) for k in ("truth", "predicted"))
    return predicted[truth == 1].mean(), predicted[truth == 0].mean()


def test_toxicity_on_held_out_documents(spark, sf_large):
    labels = spark.read.parquet(f"{sf_large}/labels.parquet")
    caught, wrong = held_out_rates(jobs.toxicity_scores(spark, sf_large), labels, "toxic")
    assert caught > 0.8 and wrong < 0.01


def test_quality_on_held_out_documents(spark, sf_large):
    labels = spark.read.parquet(f"{sf_large}/labels.parquet")
    kept, wrong = held_out_rates(jobs.quality_scores(spark, sf_large), labels, "quality")
    assert kept > 0.97 and wrong < 0.1


def test_misspelt_words_share_their_score(spark):
    # Insults made up for the test.
    clean = ["the quick report of market prices and weather today number %d" % i for i in range(200)]
    toxic = [text + " you blockheaded fool" for text in clean]
    docs = spark.createDataFrame([(i, text, int(i >= 200)) for i, text in enumerate(clean + toxic)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    seen, misspelt, plain = model.score(pa.array(["a blockheaded man", "a blokheaded man", "a bearded man"]))
    assert seen > misspelt > plain


def test_words_late_in_long_texts_are_learned(spark):
    # Insults made up for the test.
    long = "the quick report of market prices and weather today " * 800
    docs = spark.createDataFrame([(i, long + ("you blockheaded fool" if i % 2 else "and so on"), i % 2) for i in range(120)],
                                 "doc_id long, text string, toxic int")
    toxic, clean = toxicity.fit_toxicity(docs, docs).score(pa.array(["a blockheaded fool", "a market report"]))
    assert toxic > clean


def test_quality_is_learned_when_every_document_has_a_label(spark, sf_large):
    docs = spark.read.parquet(f"{sf_large}/documents.parquet")
    labels = spark.read.parquet(f"{sf_large}/labels.parquet")
    docs = docs.join(labels.select("doc_id", F.col("quality").alias("truth")).dropDuplicates(["doc_id"]), "doc_id")
    model = quality.fit_quality(docs, docs.filter("truth = 1"))
    means = {r.truth: r.score for r in docs.groupBy("truth").agg(F.avg(quality.quality_score(model, docs)).alias("score")).collect()}
    assert means[1] > means[0] + 0.3


def test_models_without_examples_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (None, "y")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    model = toxicity.fit_toxicity(docs, labels)
    assert all(r[0] < 0.01 for r in docs.select(toxicity.toxicity_score(model, docs)).collect())
    good = quality.fit_quality(docs, labels)
    assert {r[0] for r in docs.select(quality.quality_score(good, docs)).collect()} == {0.5}
    assert docs.limit(0).select(quality.quality_score(good, docs)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16))
    vectors[900:1200] = vectors[7]  # many copies of one vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, 1500, 50):
        close = np.round(units @ units[q], 12)
        close[q] = -2
        want = np.lexsort((np.arange(1500), -close))[:5].tolist()
        hits, total = hits + len(set(want) & set(found[q])), total + 5
        if 900 <= q < 1200:
            assert found[q] == [i for i in (7, 900, 901, 902, 903, 904) if i != q][:5]
    assert hits >= 0.9 * total and not {5000, 5050, 5100, 5150} & set(found)
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_are_found_in_a_large_table(spark):
    vectors = np.random.default_rng(4).normal(size=(20 * neighbours.BLOCK, 64)).astype(np.float32)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), 64).cast(pa.list_(pa.float32()))
    table = spark.createDataFrame(pa.table({"vec_id": pa.array(range(len(vectors)), pa.int64()), "embedding": lists}))
    found = {}
    for row in neighbours.nearest_vectors(table, F.col("vec_id") % 200 == 0).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units[::200] @ units.T
    nearest = np.argsort(-close, axis=1)[:, 1:6]  # the first is the vector itself
    assert np.mean([len(found[200 * i] & set(row.tolist())) / 5 for i, row in enumerate(nearest)]) >= 0.9


def test_a_query_gets_a_fixed_number_of_vectors_from_each_graph(spark):
    units = np.random.default_rng(5).normal(size=(2 * neighbours.BLOCK, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    nodes = spark.createDataFrame([(i, v) for i, v in enumerate(units.tolist())], "node long, vector array<float>")
    queries = nodes.filter("node % 1000 = 0")
    found = {}
    for row in neighbours.search_graphs(queries, nodes, 6).collect():
        found.setdefault(row.query_id, []).append(row.node)
    assert len(found) == 17 and {len(x) for x in found.values()} == {12}
    nearest = {q: set(np.argsort(-(units @ units[q]))[:6].tolist()) for q in found}
    assert np.mean([len(nearest[q] & set(x)) / 6 for q, x in found.items()]) >= 0.9


def test_pipeline_keeps_clean_documents_once(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert 0.6 * docs.count() < got.count() < docs.count()
    assert got.groupBy("doc_id").count().filter("count > 1").isEmpty()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "line_dedup", "near_duplicates", "decontamination", "tokens"]
