"""Whitened vectors against exact fractions and numpy."""

from fractions import Fraction

import numpy as np
import pytest

from ontime.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, vector array<long>, component string"


def _rows(n=60, dims=5, shift=10**6, seed=3):
    rng = np.random.default_rng(seed)
    mix = rng.normal(size=(dims, dims)) * 20
    return [[int(v) + shift for v in rng.normal(size=dims) @ mix] for _ in range(n)]


@pytest.mark.parametrize("shift", [0, 10**6, 10**15])
def test_equals_the_definition(spark, shift):
    vectors = _rows(shift=shift)
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:20] + [vectors[0]] * 30)] + [(999, None, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    model, distinct = fit_whitening(table, components=3)
    got = whiten(table, model).collect()
    assert len(got) == 3 * (len(rows) - 1) and model.n == len(set(map(tuple, vectors)))

    sums = [sum(c) for c in zip(*set(map(tuple, vectors)))]
    centred = {v: [float(Fraction(model.n * a - s, model.n)) for a, s in zip(v, sums)] for v in map(tuple, vectors)}
    values, axes = np.linalg.eigh(np.cov(np.array(list(centred.values())).T, bias=True))
    for r in got:
        v = tuple(dict((i, x) for i, x, _ in rows)[r["vec_id"]])
        assert r["deviation"] == sum((model.n * a - s) ** 2 for a, s in zip(v, sums))
        expected = np.array(centred[v]) @ axes[:, -r["component"]] / np.sqrt(values[-r["component"]])
        assert abs(abs(r["whitened"]) - abs(expected)) < 1e-9
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
    assert identity_error(model, distinct) < 1e-9


def test_directions_without_spread_and_odd_lengths_are_left_out(spark):
    rows = [(1, [5, 1, 0], ""), (2, [5, 3, 0], ""), (3, [5, 2, 0], ""), (4, [1], ""), (5, [], ""), (6, [5, 2, 0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    model, distinct = fit_whitening(table)
    got = sorted((r["vec_id"], r["component"], abs(round(r["whitened"], 6))) for r in whiten(table, model).collect())
    assert got == [(1, 1, 1.224745), (2, 1, 1.224745), (3, 1, 0.0), (6, 1, 0.0)]
    assert identity_error(model, distinct) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [3, 4], ""), (2, [3, 4], "")]])
def test_nothing_to_whiten(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    model, distinct = fit_whitening(table)
    assert whiten(table, model).collect() == [] and identity_error(model, distinct) == 0.0
