"""Whitened embeddings against numpy, on vectors made up for the tests."""

import numpy as np
import pytest

from feedsync.llm import spectral, whitening


@pytest.mark.parametrize("matrix", [np.diag([3.0, 2, 2, 0]), np.zeros((3, 3)), np.ones((6, 6)), np.array([[2.0]]), None])
def test_components_equal_numpy(matrix):
    if matrix is None:
        rows = np.random.default_rng(1).standard_normal((90, 60)) * np.geomspace(1, 1e-4, 60)
        matrix = rows.T @ rows
    values, vectors = spectral.leading_components(matrix, 5)
    scale = np.abs(matrix).max() + 1e-300
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:5]).max() < 1e-13 * scale
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_whitened_vectors(spark):
    r = np.random.default_rng(4)
    vectors = [list(map(float, row)) for row in r.standard_normal((300, 6)) @ r.standard_normal((6, 6))]
    odd = [None, [], [1.0], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")]]
    rows = [(i, vector, "x") for i, vector in enumerate(vectors + odd)] + [(0, vectors[0], "y"), (None, vectors[1], "y")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(5)
    found = whitening.whiten(table, components=4).collect()
    used = [(key, vector) for key, vector, _ in rows if key is None or key < 300]
    x = np.floor(64 * np.array([vector for _, vector in used]).astype(np.float32).astype(float)).astype(int) + 1_000_000
    n = len(x)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 4 * n
    by_key = {(row["vec_id"], row["component"]): row for row in found}
    for component in range(1, 5):
        got = np.array([by_key[key, component]["whitened"] for key, _ in used])
        assert np.abs(np.abs(got) - np.abs(white[:, component - 1])).max() < 1e-8
        assert abs(abs(got @ white[:, component - 1]) / n - 1) < 1e-8
        assert by_key[5, component]["explained"] == pytest.approx(values[-component] / values.sum(), rel=1e-9)
    assert all(by_key[key, 1]["deviation"] == d for (key, _), d in zip(used, deviation))
    assert {row["n"] for row in found} == {n} and max(row["identity_error"] for row in found) < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
