"""Whitened embeddings against NumPy's own eigenvectors and exact integers."""

import math

import numpy as np
import pytest

from fleetcast.llm import whitening
from fleetcast.llm.corpus import table


def plain(rows):
    """Grid vectors by id, the distinct ones, and the falling eigenvalues and eigenvectors of their covariance."""
    usable = {i: v for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    grid = {i: tuple(math.floor(256 * c) for c in v) for i, v in usable.items()}
    fit = np.array(sorted(set(grid.values())))
    centred = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    return grid, fit, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_embedding_components(spark, root, which):
    grid, fit, values, vectors = plain([(r.vec_id, r.embedding) for r in table(spark, f"{root}/{which}", "embeddings").collect()])
    sums, n = fit.sum(0), len(fit)
    found = whitening.embedding_components(spark, f"{root}/{which}").collect()
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, c) for i in grid for c in (1, 2, 3, 4))
    signs = {}
    for r in found:
        x, c = np.array(grid[r.vec_id]), r.component - 1
        white = (x - sums / n) @ vectors[:, c] / math.sqrt(values[c])
        signs.setdefault(c, np.sign(white * r.whitened))
        assert r.whitened == pytest.approx(signs[c] * white, abs=1e-9)
        assert (r.n, r.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


@pytest.mark.parametrize("spread", [[9, 9, 9, 9, 9, 1], [1e6, 1e3, 1, 1e-3, 1e-6, 0], [5, 4.999999, 4.999998, 2, 1, 0], [0] * 6])
def test_no_eigenvalue_is_missed(spread):
    turned, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))
    matrix = turned @ np.diag(spread) @ turned.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    expected = [v for v in spread[:4] if v > 0]
    assert values == pytest.approx(expected, rel=1e-6)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(spread[0], 1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-9)
    assert [whitening.count_above(matrix, s) for s in (-1, 1.5)] == [6, sum(v > 1.5 for v in spread)]


@pytest.mark.parametrize("noise", [1e-1, 1e-3, 1e-6])
def test_close_eigenvalues_are_told_apart(noise):
    """Nearly equal variances in all directions, as random vectors have."""
    draw = np.random.default_rng(4)
    turned, _ = np.linalg.qr(draw.standard_normal((64, 64)))
    matrix = turned @ np.diag(1 + noise * draw.random(64)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[:-5:-1], abs=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13


def test_unusable_rows_and_few_components(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-1.0, 0.0]), (None, [0.5, 0.0]), (4, None), (5, [nan, 0.0]), (6, [inf, 0.0]), (7, [None, 0.0]), (8, []), (9, [1.0])]
    frame = spark.createDataFrame([(*r, 0, 0) for r in rows], "key long, x array<double>, n int, deviation int")
    found = whitening.whiten(frame, "x", "key").collect()
    assert sorted(str(r.key) for r in found) == ["1", "2", "3", "None"]
    assert all(r.n == 3 and len(r.whitened) == 1 for r in found)
    same = whitening.whiten(frame.where("key < 3"), "x", "key").collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [])] * 2
    assert whitening.whiten(frame.where("key = 0"), "x", "key").count() == 0
    large = spark.createDataFrame([(1, [1e12]), (2, [-1e12]), (3, [0.0])], "key long, x array<double>")
    assert {r.key: r.deviation for r in whitening.whiten(large, "x", "key").collect()} == {1: None, 2: None, 3: 0}
