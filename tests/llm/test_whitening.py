"""Whitening against a dense eigenvalue routine, on small vectors that the tests make up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from advisor.llm import whitening


def rotated(values):
    q = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values), len(values))))[0]
    return q @ np.diag(np.array(values, float)) @ q.T


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 1, 0.5], [5, 5, 5, 3, 3 + 1e-12, 1], [1e12, 1e6, 1, 1e-3, 0, 0], [4], [2, 1], [0, 0, 0], [1] * 20, range(40)])
def test_leading_components_are_eigenvectors(values):
    a = rotated(values)
    got, vectors = whitening.leading_components(a, 16)
    want = np.sort(np.array(values, float))[::-1][:16]
    scale = max(want[0], 1e-300)
    assert len(got) == (want > 1e-13 * scale).sum() or len(got) == (want > 0).sum()
    assert np.abs(got - want[:len(got)]).max(initial=0) <= 1e-13 * scale
    assert np.abs(a @ vectors - vectors * got).max(initial=0) <= 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(got))).max(initial=0) < 1e-12


def test_whitened_vectors_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    real = (rng.standard_normal((80, 5)) * [1, 2, 3, 4, 5] + 1e7).tolist()
    odd = [None, [None] * 5, [math.nan] * 5, [1.0, 2.0, 3.0, 4.0, math.inf], [1e300] * 5, [1.0, 2.0], []]
    rows = [(i, v, "extra") for i, v in enumerate([*real, *odd, real[0], real[0]])] + [(None, real[1], None), (3, real[3], "again")]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(3)
    got = whitening.whiten(whitening.on_grid(docs, 64), most=3).toPandas()
    x = np.floor(64 * np.array(real)).astype(object)
    n, total = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((x - total // n).astype(float).T, bias=True))
    want = ((x - total / n).astype(float) @ vectors[:, ::-1][:, :3]) / np.sqrt(values[::-1][:3])
    assert len(got) == 3 * 84 and set(got["n"]) == {80} and got["identity_error"].max() < 1e-9
    for component, rows in got.dropna(subset="vec_id").groupby("component"):
        of = {i: (w, d) for i, w, d in zip(rows["vec_id"], rows["whitened"], rows["deviation"])}
        sign = np.sign(of[0][0] * want[0, component - 1])
        assert np.allclose([of[i][0] * sign for i in range(80)], want[:, component - 1], atol=1e-6)
        assert [of[i][1] for i in range(80)] == ((n * x - total) ** 2).sum(axis=1).tolist() and of[88] == of[0]
        assert math.isclose(rows["explained"].iloc[0], values[-component] / values.sum(), rel_tol=1e-9)


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)], [(1, [])]):
        assert whitening.whiten(whitening.on_grid(spark.createDataFrame(rows, schema))).collect() == []


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[10**9, -(10**9)], [0, 1]])
    assert whitening.squared_deviation(x, 10**6, [10**15, 10**15]) == [None, None]
    assert whitening.squared_deviation(x, 2, [10**9, 1 - 10**9]) == [10**18 + (10**9 + 1) ** 2, 10**18 + (10**9 + 1) ** 2]
