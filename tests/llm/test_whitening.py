"""Whitening against a dense eigensolver. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from civic_metrics.llm import whitening
from civic_metrics.llm.leading_eigenvectors import leading

VECTORS = "vec_id long, vector array<long>, n int"


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5.0, 5.0, 1.0, 0.0]),                    # equal eigenvalues, no reflections needed
    np.zeros((3, 3)), np.array([[4.0]]), np.ones((6, 6)),  # without variance, one dimension, one rank
    np.cov(np.random.default_rng(1).normal(size=(40, 300)) * np.linspace(3, 1, 40)[:, None]),
    np.eye(30) + 1e-9 * np.cov(np.random.default_rng(2).normal(size=(30, 90))),  # one tight cluster
])
def test_leading_eigenvectors(matrix):
    values, vectors = leading(matrix, 4)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], abs=1e-13 * max(1, np.abs(matrix).max()))
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-12)
    assert matrix @ vectors.T == pytest.approx(vectors.T * values, abs=1e-12 * max(1, np.abs(matrix).max()))


def test_whitened_rows(spark):
    pick = np.random.default_rng(6)
    distinct = (pick.normal(size=(150, 7)) * [90, 50, 30, 20, 9, 5, 2]).astype(int)
    rows = [(n, distinct[n % 150].tolist(), 0) for n in range(200)] + [(5, distinct[5].tolist(), 0)]
    odd = [(900, None, 0), (901, [], 0), (902, [1, 2, 3], 0)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(5)).collect()
    assert len(found) == 4 * len(rows)
    fit = np.unique(distinct, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    sums = fit.sum(axis=0)
    signs = {}
    for row in found:
        vector, place = distinct[row["vec_id"] % 150], -row["component"]
        assert row["n"] == len(fit) and row["deviation"] == sum((len(fit) * vector - sums) ** 2)
        assert row["explained"] == pytest.approx(values[place] / values.sum()) and row["identity_error"] < 1e-9
        expected = (vector - sums / len(fit)) @ axes[:, place] / np.sqrt(values[place])
        sign = signs.setdefault(place, 1 if abs(row["whitened"] - expected) < 1e-6 else -1)
        assert row["whitened"] == pytest.approx(sign * expected, abs=1e-9)


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, 0)], [(1, [3, 4], 0), (2, [3, 4], 0)]):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0


def test_fewer_components_than_asked_for(spark):
    found = whitening.whiten(spark.createDataFrame([(1, [0, 0], 0), (2, [2, 0], 0)], VECTORS)).collect()
    assert sorted((r["vec_id"], r["component"], abs(r["whitened"]), r["deviation"]) for r in found) == [
        (1, 1, pytest.approx(1), 4), (2, 1, pytest.approx(1), 4)]


def test_deviations_are_exact_or_null():
    table, sums = np.array([[2 ** 40, 1], [3, 2 ** 31]]), np.array([2 ** 41, 5])
    exact = [sum((3 * int(x) - int(s)) ** 2 for x, s in zip(row, sums, strict=True)) for row in table]
    assert whitening.deviations(table, 3, sums) == [value if value < 2 ** 63 else None for value in exact]
    small = np.array([[7, -9], [0, 4]])
    assert whitening.deviations(small, 5, np.array([11, 2])) == [(35 - 11) ** 2 + 47 ** 2, 11 ** 2 + 18 ** 2]
