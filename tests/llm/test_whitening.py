"""Whitening against a full eigendecomposition; vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.whitening import bidiagonalise, squared_deviation, whiten

SCHEMA = "vec_id long, steps array<long>, whitened int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)


@pytest.mark.parametrize("size,block", [(24, 8), (24, 1), (5, 8), (40, 3)])
def test_singular_values_of_plain_and_degenerate_matrices(size, block):
    rng = np.random.RandomState(size)
    for x in (rng.normal(size=(300, size)), rng.normal(size=(300, size)) * 2.0 ** -np.arange(size), np.eye(size),
              rng.normal(size=(300, 3)) @ rng.normal(size=(3, size))):
        axes, spread = bidiagonalise(lambda p: np.vstack([x.T @ (x @ p), (x @ p).T @ (x @ p)]), size, 8, block)
        exact = np.linalg.svd(x)[1]
        count = min(8, size)
        assert np.allclose(spread, np.append(exact, np.zeros(8))[:count], atol=1e-7 * exact[0])
        assert np.allclose(axes.T @ axes, np.eye(count), atol=1e-10)
        assert np.allclose(x.T @ (x @ axes), axes * spread**2, atol=1e-9 * exact[0] ** 2)


def test_whitened_rows_match_an_eigendecomposition(spark):
    rng = np.random.RandomState(4)
    x = (rng.normal(size=(400, 20)) * (1 + np.arange(20)) * 40).astype(int) + 100000
    x[17] = x[3]
    rows = list(enumerate(x.tolist())) + [(900, None), (901, [None] * 20), (902, [1, 2]), (None, x[0].tolist()), (5, x[5].tolist())]
    got = whiten(table(spark, rows), vector_column="steps", extra=squared_deviation).collect()
    used = np.array([v for _, v in rows if v is not None and len(v) == 20 and None not in v])
    n, sums = len(used), used.sum(axis=0)
    centred = used - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    for r in got:
        if r.vec_id is not None and r.vec_id < 400:
            own = x[r.vec_id]
            assert r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(own, sums))
            place = (own - sums / n) @ axes[:, -r.component] / np.sqrt(values[-r.component])
            assert abs(abs(r.whitened) - abs(place)) < 1e-8
            assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12


def test_few_equal_or_no_rows(spark):
    assert whiten(table(spark, []), vector_column="steps").collect() == []
    assert whiten(table(spark, [(1, None), (2, [None])]), vector_column="steps").collect() == []
    equal = whiten(table(spark, [(1, [3, 4]), (2, [3, 4])]), vector_column="steps").collect()
    assert [(r.vec_id, r.component, r.whitened, r.explained) for r in sorted(equal, key=lambda r: (r.vec_id, r.component))] == [
        (1, 1, None, 0.0), (1, 2, None, 0.0), (2, 1, None, 0.0), (2, 2, None, 0.0)]
    line = whiten(table(spark, [(1, [0, 0]), (2, [2, 2])]), vector_column="steps").where(F.col("component") == 1).collect()
    assert sorted(round(r.whitened, 9) for r in line) == [-1.0, 1.0]
