"""Whitening against a dense eigenvalue solver."""

import numpy as np
import pytest

from tidewater.llm.whitening import fit_whitening, identity_error, polar_factor, top_components, whiten

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("values", [[5.0], [3, 2, 1], [2, 2, 2, 2], [3, 3, 1, 1, 0], [1e-9, 1, 1e6], list(range(40))])
def test_components_match_dense_solver(values):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    a = basis * np.array(values, dtype=float) @ basis.T
    found, vectors = top_components((a + a.T) / 2, 8)
    top = sorted(values, reverse=True)[:8]
    assert np.allclose(found, top, atol=1e-13 * max(values)) and np.allclose(vectors.T @ vectors, np.eye(len(top)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * max(values))


def test_polar_factor_is_the_matrix_sign():
    a = np.array([[2.0, 1, 0], [1, -3, 1], [0, 1, 1e-6]])
    values, vectors = np.linalg.eigh(a)
    assert np.allclose(polar_factor(a), vectors * np.sign(values) @ vectors.T, atol=1e-13)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    plain = (rng.standard_normal((300, 10)) * np.arange(1, 11) / 9).astype(np.float32)
    plain[200:] = plain[0]                                     # one vector in many rows
    rows = [(i, v.tolist()) for i, v in enumerate(plain)]
    odd = [(900, None), (901, []), (902, [1.0] * 9 + [None]), (903, [1.0] * 9 + [float("nan")]),
           (904, [float("inf")] * 10), (905, [1.0] * 3), (906, [1e30] * 10)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    model = fit_whitening(vectors)
    found = whiten(vectors, model).collect()
    assert len(found) == 300 * 8 and identity_error(vectors, model) < 1e-9

    x = np.floor(1024 * plain.astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    assert np.allclose(model.values, values, rtol=1e-10)
    assert np.allclose(model.explained, values / np.trace(centred.T @ centred / 300), rtol=1e-10)
    want = centred @ directions / np.sqrt(values)
    got = np.zeros((300, 8))
    apart = 300 * x - x.sum(axis=0)
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == int((apart[r["vec_id"]] ** 2).sum())
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)


def test_tables_without_usable_vectors_or_variance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fit_whitening(empty) is None
    assert fit_whitening(spark.createDataFrame([(1, None), (2, [])], SCHEMA)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], SCHEMA)
    model = fit_whitening(same)
    assert model.n == 3 and whiten(same, model).count() == 0
    line = spark.createDataFrame([(None, [1.0, 2.0]), (2, [3.0, 2.0])], SCHEMA).selectExpr("*", "1 as n", "2 as component", "3 as vector")
    assert sorted(abs(r["whitened"]) for r in whiten(line, fit_whitening(line)).collect()) == pytest.approx([1, 1])
