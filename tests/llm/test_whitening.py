"""Whitening against exact sums and a double-precision eigensolver."""

import math
from fractions import Fraction

import numpy as np
import pytest

from lakeshelf.llm.whitening import fit, fixed_point, refined_eigenvectors, whiten, whitened_embeddings
from lakeshelf.plans.inputs import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, tables, "embeddings").collect()]
    usable = [(i, [math.floor(1024 * float(c)) + 100000 for c in e]) for i, e in rows if e is not None and all(c is not None and math.isfinite(c) for c in e)]
    n, sums = len(usable), np.sum([x for _, x in usable], axis=0)
    centered = np.array([[float(Fraction(v) - Fraction(int(s), n)) for v, s in zip(x, sums)] for _, x in usable])
    values, vectors = np.linalg.eigh(centered.T @ centered / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = centered @ vectors[:, :8] / np.sqrt(values[:8])
    got = whitened_embeddings(spark, tables).collect()
    assert len(got) == 8 * n
    place = {i: at for at, (i, _) in enumerate(usable)}
    found = np.zeros_like(want)
    for r in got:
        found[place[r["vec_id"]], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-12
        assert r["deviation"] == sum((n * v - int(s)) ** 2 for v, s in zip(usable[place[r["vec_id"]]][1], sums))
    found *= np.sign((found * want).sum(axis=0))
    assert np.abs(found - want).max() < 1e-8


@pytest.mark.parametrize("values", [[9, 4, 1], [5, 5, 5, 1], [1, 1 + 1e-7, 1 + 2e-7, 1 + 1e-11, 3, 0], [0, 0], [1e12, 1e12 + 1, 1, 1e-3], np.arange(40) ** 3])
def test_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(len(values),) * 2))
    turn = turn.astype(np.longdouble)
    matrix = (turn * np.array(values, np.longdouble)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    size = max(1e-300, np.abs(found).max())
    assert np.abs(np.sort(found) - np.sort(np.array(values, float))).max() <= 1e-15 * size * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15 * len(values)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 2e-15 * size * len(values)
    assert (np.diff(found) <= 0).all()


def test_odd_rows(spark):
    rows = [(1, [3, 4]), (1, [3, 4]), (2, [5]), (3, []), (4, None), (5, [None, 1]), (None, [9, 9]), (6, [2**40, -(2**40)])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    model = fit(table)
    found = whiten(table, model).collect()
    assert model.rows == len(found) == 6 and model.sums == [2**40 + 20, 17 - 2**40]
    assert [r["deviation"] for r in found if r["vec_id"] == 6] == [None]  # beyond 64 bits
    whitened = np.array([r["whitened"] for r in found])
    assert whitened.shape == (6, 1)  # beside the last row's size, the other direction has no variance
    assert np.abs(whitened.T @ whitened / 6 - np.eye(1)).max() < 1e-12


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(i, [7, 8]) for i in range(5)], "vec_id long, vector array<long>")
    assert [(r["whitened"], r["deviation"]) for r in whiten(same, fit(same)).collect()] == [([], 0)] * 5
    assert fit(same.limit(0)) is None and whiten(same, None).collect() == []


def test_fixed_point(spark):
    rows = [([0.5, -0.00001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    table = spark.createDataFrame(rows, "e array<float>")
    assert [r[0] for r in table.select(fixed_point("e")).collect()] == [[100512, 99999], None, None, None, None, []]
