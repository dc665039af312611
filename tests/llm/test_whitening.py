from __future__ import annotations

import numpy as np
import pytest

from daybook.llm import spectrum, whitening

_RNG = np.random.default_rng(7)


def _turned(values: list[float]) -> np.ndarray:
    turn = np.linalg.qr(_RNG.normal(size=(len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "matrix",
    [
        _turned([9.0, 4.0, 1.0, 0.5]),
        _turned([5.0] * 6 + [5.0 + 1e-13] * 3 + [1.0] * 9),  # Equal and almost equal eigenvalues.
        _turned([3.0, 2.0, 0.0, 0.0]),
        np.cov(_RNG.normal(size=(30, 400))),
        np.eye(5),
        np.diag([2.0, 2.0, 1.0]),
        np.array([[3.0]]),
        np.zeros((3, 3)),
    ],
)
def test_leading_eigenvalues(matrix):
    values, vectors = spectrum.leading(matrix, 12)
    expected = np.linalg.eigvalsh(matrix)[::-1][:12]
    expected = expected[expected > 1e-12]
    assert values == pytest.approx(expected, rel=1e-12)
    assert np.allclose(vectors @ matrix, vectors * values[:, None], atol=1e-13 * max([1.0, *values]))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)


def test_counts_equal_the_eigenvalues_above():
    matrix = _turned([8.0, 5.0, 5.0, 2.0, -1.0])
    counts = spectrum.count_above(*spectrum.tridiagonal(matrix), np.array([-2.0, 0.0, 3.0, 6.0, 9.0]))
    assert counts.tolist() == [5, 4, 3, 1, 0]


def test_whitened_vectors_equal_a_plain_computation(spark):
    vectors = (_RNG.normal(size=(60, 8)) * np.arange(1, 9)).tolist()
    odd = [None, [], [1.0], [None, *[1.0] * 7], [float("nan")] * 8, [float("-inf")] * 8, [1e300] * 8]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd])] + [(0, vectors[0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(3)
    got = whitening.whitened(df, 5).toPandas().sort_values(["vec_id", "component"], kind="stable")

    used = np.array([vectors[0], *vectors])
    x = np.floor(64 * used).astype(int)
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = np.sort(np.abs(centred @ axes[:, :-6:-1] / np.sqrt(values[:-6:-1])), axis=0)
    found = np.sort(np.abs(np.array([g.whitened.to_numpy() for _, g in got.groupby("component")]).T), axis=0)
    assert np.allclose(found, expected, atol=1e-9)
    assert got.n.unique().tolist() == [n]
    assert got.identity_error.max() < 1e-9
    assert got.groupby("component").explained.first().to_numpy() == pytest.approx((values / values.sum())[:-6:-1], rel=1e-9)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert got[got.component == 1].deviation.tolist() == deviation.tolist()


def test_deviations_stay_exact_when_large():
    assert whitening.deviations(np.array([[3, 4]]), 2, [1, 0]) == [5**2 + 8**2]
    assert whitening.deviations(np.array([[1, 0], [1, 1]]), 2**31, [0, 0]) == [2**62, None]
    assert whitening.deviations(np.array([[2**40, 0]]), 2**20, [2**60 - 3, 5]) == [34]


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
