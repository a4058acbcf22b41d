"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from formaflow.llm.whitening import components, fit_whitening, whiten


def _symmetric(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [np.linspace(1, 9, 40), np.geomspace(1, 1e-12, 30), np.repeat([5.0, 1.0, 0.0], 7),
                                    np.zeros(3), np.array([-2.0, 0.0, 3.0]), np.array([4.0])])
def test_components_are_eigenvectors(values):
    a = _symmetric(values)
    a = (a + a.T) / 2
    found, vectors = components(a)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-12 * max(1, abs(values).max()))
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((700, 6)) @ rng.standard_normal((6, 6)) + 3).astype(np.float32)
    vectors = [v.tolist() for v in x]
    # Repeated and unusable vectors, and one of another length.
    vectors += vectors[:50] + [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5, []]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, x string")
    model, error = fit_whitening(rows)
    steps = np.floor(x.astype(float) * 256).astype(int)
    fit = np.unique(steps, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert model.n == len(fit) and error < 1e-9
    assert np.allclose(model.explained(), values / values.sum(), rtol=1e-9)
    got = {r.vec_id: r for r in whiten(rows, model, 4).collect()}
    assert sorted(got) == list(range(750))
    white = (steps - fit.mean(0)) @ axes[:, :4] / np.sqrt(values[:4])
    found = np.array([got[i].whitened for i in range(700)])
    assert np.allclose(found * np.sign((found * white).sum(0)), white, atol=1e-9)
    away = ((steps.astype(object) * len(fit) - fit.sum(0).astype(object)) ** 2).sum(1)
    assert [got[i].deviation for i in range(700)] == away.tolist()


def test_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    model, error = fit_whitening(same)
    assert model.n == 1 and error == 0
    assert [tuple(r)[1:] for r in whiten(same, model, 4).collect()] == [(0, [0.0, 0.0])] * 3
    none = same.limit(0)
    assert whiten(none, fit_whitening(none)[0], 4).count() == 0
