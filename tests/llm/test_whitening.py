"""Whitening against plain integer arithmetic and a numerical eigenvalue solver."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from shelfscope.llm import whitening as w

SCHEMA = "vec_id long, x array<long>, n string, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "extra", "extra") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def plain_polynomial(a):
    """Faddeev and LeVerrier's recurrence in fractions."""
    size = len(a)
    a = [[Fraction(int(v)) for v in row] for row in a]
    m, found = [[Fraction(0)] * size for _ in a], [Fraction(1)]
    for k in range(1, size + 1):
        m = [[sum(a[i][l] * m[l][j] for l in range(size)) + (found[-1] if i == j else 0) for j in range(size)] for i in range(size)]
        found.append(-sum(a[i][l] * m[l][i] for i in range(size) for l in range(size)) / k)
    return [int(c) for c in reversed(found)]


@pytest.mark.parametrize("size,rows", [(1, 4), (2, 5), (5, 3), (7, 40)])
def test_polynomial_is_exact(size, rows):
    x = np.random.default_rng(size).integers(-900, 900, (rows, size)).astype(object)
    x[:, size // 2] = 0                              # a dimension without variance gives zero pivots
    a = x.T @ x
    assert w.characteristic_polynomial(a) == plain_polynomial(a)


def test_repeated_roots_and_their_axes():
    a = np.diag([5, 9, 5, 0, 5, 1]).astype(object)
    roots = w.largest_roots(w.characteristic_polynomial(a), 9)
    assert [float(r) for r in roots] == pytest.approx([9, 5, 5, 5, 1])
    axes = w.eigenvectors(a, roots)
    assert np.allclose(axes @ axes.T, np.eye(5), atol=1e-14)
    assert np.allclose(axes @ a.astype(float), np.array([[9], [5], [5], [5], [1]]) * axes, atol=1e-13)


def test_products_of_any_longs_are_exact():
    x = np.array([[2 ** 61, -3, 7], [-2 ** 61 + 5, 1 << 20, -(1 << 20)], [0, 1, -1]])
    assert (w.exact_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_rows_match_a_numerical_solver(spark):
    rng = np.random.default_rng(1)
    base = (rng.normal(size=(200, 6)) * [50, 30, 20, 9, 5, 2] @ np.linalg.qr(rng.normal(size=(6, 6)))[0]).round().astype(int) + 10 ** 6
    base = np.unique(base, axis=0)
    odd = [None, [], [1, None, 3, 4, 5, 6], [1, 2], base[0].tolist(), base[0].tolist()]
    got = w.whiten(table(spark, base.tolist() + odd), components=4).collect()
    n = len(base)
    assert len(got) == 4 * (n + 2)
    exact = base.astype(object)
    sums = exact.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(base.T.astype(float), bias=True))
    for r in got:
        x = exact[r.vec_id if r.vec_id < n else 0]
        assert r.n == n and int(r.deviation) == sum(int(v) ** 2 for v in n * x - sums)
        want = (x - sums / n).astype(float) @ vectors[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.identity_error < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for vectors in ([], [None], [[3, 4]] * 5, [[], None]):
        assert w.whiten(table(spark, vectors)).count() == 0


def test_floats_become_whole_numbers(spark):
    rows = [([0.5, -0.01],), ([float("nan"), 1.0],), ([float("inf")],), ([None, 1.0],), (None,), ([1e300],), ([],)]
    got = spark.createDataFrame(rows, "e array<double>").select(w.whole_numbers("e")).collect()
    assert [r[0] for r in got] == [[1000032, 999999], None, None, None, None, None, []]
