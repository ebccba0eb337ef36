"""Whitening, held against dense linear algebra over small made-up vectors."""

import numpy as np
import pytest

from starmart.llm import whitening

VECTORS = "vec_id long, embedding array<double>, whitened string"


@pytest.mark.parametrize(("length", "wanted"), [(1, 3), (20, 32), (60, 8), (250, 12)])
def test_eigenpairs_are_exact(length, wanted):
    random = np.random.default_rng(length)
    x = random.standard_normal((800, length)) * np.where(np.arange(length) < 2, 4, 1)
    square = x.T @ x / len(x)
    values, vectors = whitening.leading_eigenpairs(lambda right: square @ right, length, wanted)
    exact = np.linalg.eigvalsh(square)[::-1][:wanted]
    assert np.allclose(values, exact, rtol=1e-13, atol=0)
    assert np.abs(square @ vectors - vectors * values).max() < 1e-13 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_repeated_eigenvalues_are_all_found():
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((90, 90)))[0]
    square = turn * np.r_[np.full(6, 3.0), np.full(84, 1.0)] @ turn.T
    values, _ = whitening.leading_eigenpairs(lambda right: square @ right, 90, 10)
    assert np.allclose(values, [3] * 6 + [1] * 4, rtol=1e-13)


def test_whitened_vectors_match_dense_algebra(spark):
    x = np.random.default_rng(2).integers(-50, 50, (700, 12)) * np.arange(1, 13) + 1_000_000
    rows = [(i, [float(v) for v in row], "replaced") for i, row in enumerate(x)]
    odd = [(900, None, None), (901, [], None), (902, [None] * 12, None), (903, [float("inf")] * 12, None), (904, [1.0, 2.0], None)]
    table = spark.createDataFrame([*rows, *odd], VECTORS).repartition(5)
    fit = whitening.fit_whitening(table, 4)
    away = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    assert fit.count == 700 and np.allclose(fit.variances, values[::-1][:4], rtol=1e-12)
    assert fit.total_variance == pytest.approx(values.sum(), rel=1e-12)
    whitened = whitening.whiten(table, fit)
    found = {r.vec_id: r.whitened for r in whitened.collect()}
    assert sorted(found) == list(range(700))
    wanted = away @ vectors[:, ::-1][:, :4] / np.sqrt(fit.variances)
    got = np.array([found[i] for i in range(700)])
    assert np.abs(got * np.sign((got * wanted).sum(axis=0)) - wanted).max() < 1e-9
    assert whitening.identity_error(whitened, fit) < 1e-12


def test_directions_without_variance_and_no_vectors(spark):
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], None) for i in range(9)], VECTORS)
    fit = whitening.fit_whitening(flat)
    assert fit.components.shape == (1, 3) and len(whitening.whiten(flat, fit).first().whitened) == 1
    equal = flat.where("vec_id = 3")
    fit = whitening.fit_whitening(equal.union(equal))
    assert fit.count == 2 and whitening.whiten(equal, fit).first().whitened == []
    none = flat.limit(0)
    fit = whitening.fit_whitening(none)
    assert fit.count == 0 and whitening.whiten(flat, fit).count() == 0 and whitening.identity_error(none, fit) == 0
