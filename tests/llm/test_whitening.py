"""Whitened vectors equal those of a dense eigenvalue solver."""

import numpy as np
import pytest

from bankspark.llm.whitening import fit_whitening, leading_eigenvectors


@pytest.mark.parametrize("size, wanted", [(1, 1), (7, 32), (64, 32), (150, 5)])
def test_eigenvectors_without_the_matrix(size, wanted):
    a = np.random.default_rng(size).standard_normal((size, size))
    a = a @ a.T
    values, vectors = leading_eigenvectors(lambda q: a @ q, size, wanted)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:wanted], rtol=1e-11)
    assert np.abs(a @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def vectors_of(spark, x):
    return spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "deviation long, x array<long>")


def test_a_large_mean_costs_no_digits(spark):
    random = np.random.default_rng(3)
    x = np.floor(random.standard_normal((400, 12)) * np.arange(3, 15)).astype(int) + 10**9
    fit = fit_whitening(vectors_of(spark, x), "x", components=4)
    rows = sorted(fit.transform(vectors_of(spark, x).withColumnRenamed("deviation", "id"), "id", "x").collect())
    apart = len(x) * x - x.sum(axis=0)
    assert [r["deviation"] for r in rows] == np.square(apart).sum(axis=1).tolist()
    centred = apart / len(x)
    values, found = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ found[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r["whitened"] for r in rows])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert fit.identity_error < 1e-12 and np.isclose(fit.total_variance, values.sum())


def test_directions_without_variance_are_left_out(spark):
    x = np.array([[1, 5, 2], [2, 5, 4], [3, 5, 6], [3, 5, 6]])
    assert len(fit_whitening(vectors_of(spark, x), "x").variances) == 1
    assert fit_whitening(vectors_of(spark, x[-2:]), "x") is None
    assert fit_whitening(vectors_of(spark, x[:0]), "x") is None


def test_deviations_beyond_a_long_are_null(spark):
    x = np.array([[0, 0], [4 * 10**9, 1], [0, 3], [0, 4]])
    rows = fit_whitening(vectors_of(spark, x), "x").transform(
        vectors_of(spark, x).withColumnRenamed("deviation", "id"), "id", "x").collect()
    assert {r["id"]: r["deviation"] for r in rows}[1] is None


def test_unequal_lengths_are_refused(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [1])], "id long, x array<long>")
    with pytest.raises(ValueError):
        fit_whitening(df, "x")
