"""Whitening against numpy's own eigenvalues, and rows that cannot take part."""

from __future__ import annotations

import numpy as np
import pytest

from accesslens.llm.spectrum import largest
from accesslens.llm.whitening import Grid, fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def random_covariance(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    turn, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    values = {
        "spread": np.logspace(0, -4, 40),
        "equal": np.ones(40),
        "groups": np.repeat([5.0, 3.0, 2.9999999, 1.0], [12, 1, 1, 26]),
        "few": np.repeat([4.0, 0.0], [6, 34]),
        "close": 1 + np.arange(40) * 1e-7,
    }[kind]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("kind", ["spread", "equal", "groups", "few", "close"])
@pytest.mark.parametrize("k", [1, 10, 60])
def test_largest_eigenvalues(kind, k):
    matrix = random_covariance(kind)
    values, vectors = largest(matrix, k)
    assert len(values) == min(k, 6 if kind == "few" else 40)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: len(values)], rtol=0, atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-9


def test_no_variance():
    assert largest(np.zeros((3, 3)), 2)[1].shape == (3, 0)


def test_rows_equal_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((60, 7)) * [3, 2, 1, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    rows = [(k, x.tolist(), "clash") for k, x in enumerate(good)]
    odd = [None, [], [1.0] * 6 + [None], [1.0] * 6 + [float("nan")], [1.0] * 6 + [float("inf")], [1.0, 2.0], [3e38] * 7]
    rows += [(100 + k, x, "clash") for k, x in enumerate(odd)] + [rows[5], (None, rows[6][1], "clash")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = fit_whitening(vectors, components=4)
    x = np.floor(64 * np.vstack([good, good[5:7]]).astype(float)).astype(int) + 1_000_000
    off = x - x.mean(0)
    values, directions = np.linalg.eigh(off.T @ off / 62)
    expected = (off @ directions / np.sqrt(values))[:, ::-1][:, :4]
    got = {r["vec_id"]: r for r in whiten(vectors, model).collect()}
    assert sorted(got, key=lambda i: (i is not None, i)) == [None, *range(60)]
    assert model.n == 62
    for k in range(60):
        assert np.allclose(np.abs(got[k]["whitened"]), np.abs(expected[k]), atol=1e-9)
        assert got[k]["deviation"] == int(((62 * x[k] - x.sum(0)) ** 2).sum())
    assert identity_error(vectors, model) < 1e-9
    assert np.allclose(model.variances / model.total, values[::-1][:4] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_nothing_to_whiten(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    model = fit_whitening(vectors)
    assert [r["whitened"] for r in whiten(vectors, model).collect()] == [[] for r in rows if r[1]]
    assert identity_error(vectors, model) == 0


def test_distances_too_great_for_a_long_are_null(spark):
    vectors = spark.createDataFrame([(1, [4e9], ""), (2, [-4e9], "")], SCHEMA)
    assert [r["deviation"] for r in whiten(vectors, fit_whitening(vectors, grid=Grid(100.0, 0))).collect()] == [None, None]
