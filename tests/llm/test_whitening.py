"""Whitening, compared with numpy's own eigenvalues on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from storepulse.llm.whitening import orthogonal_columns, pivoted_cholesky, squared_deviations, whiten

ROWS = "id int, embedding array<double>, steps string, entry int"


def covariance(vectors: np.ndarray) -> np.ndarray:
    centred = vectors - vectors.mean(0)
    return centred.T @ centred / len(vectors)


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (2, 1), (5, 5), (6, 3), (40, 40), (41, 17)])
def test_eigenvalues_and_vectors(size, rank):
    random = np.random.default_rng(size)
    matrix = covariance(random.normal(size=(300, rank)) @ random.normal(size=(rank, size)) * 50)
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    values = (columns**2).sum(0)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9)
    unit = columns / np.sqrt(values)
    assert np.allclose(matrix @ unit, unit * values, atol=1e-9 * values[0])


def test_whitened_rows_equal_numpy(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(200, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist()
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    table = [(i, v, "x", 1) for i, v in enumerate(vectors + vectors[:40] + [vectors[0]] * 100 + bad)]
    found, model = whiten(spark.createDataFrame(table, ROWS), components=4)
    found = found.orderBy("id").collect()
    assert [r["id"] for r in found] == list(range(340)) and found[0]["steps"] == "x"
    x = np.floor(np.array(vectors) * 256)
    values, components = np.linalg.eigh(covariance(x))
    values, components = values[::-1][:4], components.T[::-1][:4]
    expected = (x - x.mean(0)) @ components.T / np.sqrt(values)
    got = np.array([r["whitened"]["values"] for r in found])
    signs = np.sign((got[:200] * expected).sum(0))
    assert np.allclose(got[:200] * signs, expected, atol=1e-9) and np.array_equal(got[200:240], got[:40])
    assert model.n == 200 and model.error < 1e-9 and np.allclose(model.explained, values / np.trace(covariance(x)))
    assert [int(r["whitened"]["deviation"]) for r in found[:200]] == [sum(int(d) ** 2 for d in row) for row in 200 * x - x.sum(0)]


def test_deviations_beyond_64_bits_stay_exact():
    x, total = np.array([[3 * 10**9, -5]]), np.array([7, 10**15], object)
    assert squared_deviations(x, 10**6, total) == [(3 * 10**15 - 7) ** 2 + (-5 * 10**6 - 10**15) ** 2]


def test_tables_without_variance_or_rows(spark):
    same, model = whiten(spark.createDataFrame([(1, [0.5, 1.0], "x", 1), (2, [0.5, 1.0], "x", 1)], ROWS))
    assert [r["whitened"]["values"] for r in same.collect()] == [[], []] and model.n == 1
    for rows in ([], [(1, None, "x", 1)]):
        none, model = whiten(spark.createDataFrame(rows, ROWS))
        assert none.count() == 0 and model is None
