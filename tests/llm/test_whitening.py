"""Whitening against a full eigendecomposition."""

import numpy as np
import pytest

from marktspur.llm import whitening as W


def fitted(spark, vectors, kind="array<double>", most=32):
    rows = W.usable_vectors(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], f"id long, vector {kind}"))
    return rows, W.fit_whitening(rows, most=most)


def check(spark, vectors, kind, most, count):
    rows, model = fitted(spark, vectors.tolist(), kind, most)
    x = vectors.astype(np.longdouble)
    x = (x - x.mean(0)).astype(float)
    values, axes = np.linalg.eigh(x.T @ x / len(x))
    assert len(model.components) == count
    assert np.allclose(model.variances, values[::-1][:count], rtol=1e-9)
    assert np.isclose(model.total_variance, values.sum())
    assert np.allclose(np.abs(np.sum(model.components * axes[:, ::-1].T[:count], axis=1)), 1, atol=1e-8)
    assert W.identity_error(rows, "vector", model) < 1e-8
    got = {r.id: r.y for r in rows.select("id", W.whiten(rows["vector"], model).alias("y")).collect()}
    assert np.allclose([got[i] for i in range(len(x))], x @ model.components.T / np.sqrt(model.variances), atol=1e-8)


def test_equals_eigendecomposition(spark):
    draw = np.random.default_rng(3)
    spread = draw.normal(size=(300, 12)) * np.linspace(1, 9, 12)
    check(spark, np.floor(spread * 64).astype(int) + 1_000_000, "array<bigint>", 5, 5)
    check(spark, spread @ draw.normal(size=(12, 12)) + 50, "array<double>", 32, 12)


def test_few_dimensions_vary(spark):
    draw = np.random.default_rng(5)
    flat = draw.normal(size=(60, 3)) * [3, 2, 1] @ np.linalg.qr(draw.normal(size=(8, 8)))[0][:3]
    check(spark, flat, "array<double>", 32, 3)


def test_equal_variances(spark):
    corners = np.vstack([np.eye(6), -np.eye(6)])
    rows, model = fitted(spark, corners.tolist())
    assert np.allclose(model.variances, [1 / 6] * 6) and W.identity_error(rows, "vector", model) < 1e-12


@pytest.mark.parametrize("vectors, count", [([], 0), ([[1.0, 2.0]], 1), ([[1.0, 2.0]] * 4, 4)])
def test_nothing_to_whiten(spark, vectors, count):
    rows, model = fitted(spark, vectors)
    assert rows.count() == count
    if vectors:
        assert len(model.components) == 0 and W.identity_error(rows, "vector", model) == 0
        assert {tuple(r.y) for r in rows.select(W.whiten(rows["vector"], model).alias("y")).collect()} == {()}
    else:
        assert model is None


def test_unusable_vectors_are_left_out(spark):
    odd = [None, [], [1.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0], [3.0, 4.0]]
    rows, model = fitted(spark, odd)
    assert sorted(r.id for r in rows.collect()) == [6, 7] and np.allclose(model.variances, [2.0])
