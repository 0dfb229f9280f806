"""Whitening against a dense eigensolver, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from chainbook.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, deviation int"


def table(spark, vectors):
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], "w", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("spectrum", ["even", "steep", "low rank", "repeated", "close"])
def test_leading_eigenpairs(spectrum):
    size = 40
    values = {
        "even": np.arange(size, 0, -1.0),
        "steep": 1e8 * 10.0 ** -np.arange(size),
        "low rank": np.r_[5.0, 3.0, np.zeros(size - 2)],
        "repeated": np.r_[9.0, np.full(size - 1, 2.0)],
        "close": 1 + 1e-6 * np.arange(size, 0, -1.0),
    }[spectrum]
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 8)
    assert len(found) == (2 if spectrum == "low rank" else 8)
    assert found == pytest.approx(values[: len(found)], rel=1e-9, abs=1e-12 * values[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-9
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values[0]


def test_inertia_counts():
    matrix = np.random.default_rng(2).standard_normal((30, 30))
    matrix += matrix.T
    values = np.linalg.eigvalsh(matrix)
    for shift in (values[1:] + values[:-1]) / 2:
        assert whitening.count_above(whitening.tridiagonal(matrix), shift) == (values > shift).sum()


def test_whitened_vectors_match_dense_version(spark):
    draw = np.random.default_rng(3)
    good = draw.standard_normal((300, 70)) * np.linspace(1, 3, 70) + 5
    odd = [None, [], [1.0, 2.0], [None] * 70, [float("nan")] * 70, [float("inf"), *[0.0] * 69], good[0]]
    vectors = table(spark, [*good, *odd])
    model = whitening.fit_whitening(vectors)
    x = np.floor(1024 * np.r_[good, good[:1]].astype(np.float32).astype(float)).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert model.rows == n and model.sums.tolist() == x.sum(axis=0).tolist()
    assert model.values == pytest.approx(values)
    assert whitening.identity_error(vectors, model) < 1e-9
    rows = {r["vec_id"]: r for r in whitening.whiten(vectors, model).collect()}
    assert sorted(rows) == [*range(300), 306]
    signs = np.sign((axes * model.vectors).sum(axis=0))
    for i, row in rows.items():
        at = i if i < 300 else 300
        assert row["deviation"] == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[at], x.sum(axis=0)))
        assert row["whitened"] == pytest.approx(signs * (centred[at] @ axes) / np.sqrt(values), abs=1e-9)


def test_deviation_is_null_beyond_a_long(spark):
    vectors = table(spark, [*[[0.0, 0.0]] * 400, [1e4, 1.0]])
    rows = whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect()
    assert len(rows) == 401 and [r["vec_id"] for r in rows if r["deviation"] is None] == [400]


def test_without_usable_vectors_and_without_spread(spark):
    assert whitening.fit_whitening(table(spark, [])) is None
    assert whitening.fit_whitening(table(spark, [None, [], [None]])) is None
    same = table(spark, [[1.0, 2.0]] * 3)
    model = whitening.fit_whitening(same)
    assert len(model.values) == 0 and whitening.identity_error(same, model) == 0.0
    assert [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[]] * 3
