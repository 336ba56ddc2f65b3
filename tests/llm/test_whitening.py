"""Whitening against exact arithmetic and numpy. All vectors are made up for the tests."""

from fractions import Fraction

import numpy as np
import pytest

from skyops.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, component string, n int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", 7) for i, v in rows], SCHEMA).repartition(3)


def usable(rows):
    return [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]


def test_whitening_equals_exact_covariance(spark):
    random = np.random.default_rng(3)
    mixed = random.normal(size=(6, 6))
    rows = [(i, (random.normal(size=6) @ mixed).tolist()) for i in range(300)]
    rows += [(7, rows[7][1]), (None, rows[8][1])]  # a repeated row and one without an id
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [1.0] * 5 + [float("-inf")])]
    got = whiten(table(spark, rows + odd), components=4).toPandas()

    whole = np.array([[int(np.floor(64 * x)) + 1000000 for x in v] for _, v in rows], object)
    n, sums = len(whole), whole.sum(axis=0)
    centred = whole * n - sums
    exact = [[float(Fraction(int((centred[:, i] * centred[:, j]).sum()), n ** 3)) for j in range(6)] for i in range(6)]
    values = np.linalg.eigvalsh(np.array(exact))[::-1]
    assert len(got) == 4 * n and set(got.n) == {n}
    assert sorted(map(int, got[got.component == 1].deviation)) == sorted((centred ** 2).sum(axis=1).tolist())
    for k in range(4):
        own = got[got.component == k + 1]
        assert own.explained.iloc[0] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert own.whitened.mean() == pytest.approx(0, abs=1e-9) and (own.whitened ** 2).mean() == pytest.approx(1)
    assert got.identity_error.max() < 1e-9
    one = got[got.vec_id == 5].sort_values("component").whitened.to_numpy()
    vectors = np.linalg.eigh(np.array(exact))[1][:, ::-1][:, :4]
    want = (centred[5].astype(float) / n) @ vectors / np.sqrt(values[:4])
    assert np.abs(one) == pytest.approx(np.abs(want))


def test_very_large_entries_stay_exact(spark):
    rows = [(1, [2.0 ** 30, 0.0]), (2, [-2.0 ** 30, 1.0]), (3, [0.0, 2.0])]
    got = {(r.vec_id, r.component): r for r in whiten(table(spark, rows)).collect()}
    whole = np.array([[int(64 * x) + 1000000 for x in v] for _, v in rows], object)
    exact = ((whole * 3 - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(got[i, 1].deviation) for i in (1, 2, 3)] == exact.tolist()


def test_components_without_variance_have_no_values(spark):
    got = whiten(table(spark, [(i, [float(i), 1.0, 2.0]) for i in range(5)] + [(9, [1.0, 2.0])])).collect()
    assert {(r.component, r.n, r.whitened is None) for r in got if r.vec_id != 9} == {(1, 5, False), (2, 5, True), (3, 5, True)}
    assert [(r.whitened, r.explained, r.n) for r in got if r.vec_id == 9] == [(None, 0.0, 1)] * 2


def test_tables_without_usable_vectors(spark):
    assert whiten(table(spark, [(1, None), (2, [])])).count() == 0
    assert whiten(table(spark, [(1, None)]).limit(0)).count() == 0
