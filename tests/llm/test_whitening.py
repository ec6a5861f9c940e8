"""Whitening against numpy and plain Python integers, on made-up vectors."""

import math

import numpy as np
import pytest

from dimloom.llm.whitening import cross_products, whiten

TABLE = "component int, vector array<float>, n string"  # two columns named like the operator's own


@pytest.mark.parametrize("reach", [1, 1000, 1 << 58])
def test_bit_counts_give_exact_cross_products(reach):
    values = np.random.default_rng(3).integers(-reach, reach + 1, (130, 5))
    exact = values.astype(object)
    assert (cross_products(values) == exact.T @ exact).all()


def test_whitened_rows_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(90, 4)) @ rng.normal(size=(4, 4))).astype(np.float32)
    good[10:40] = good[10]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)]
    odd = [None, [], [1.0, None, 2.0, 3.0], [math.nan, 1.0, 1.0, 1.0], [math.inf, 1.0, 1.0, 1.0], [1.0, 2.0], [3e38, 1.0, 1.0, 1.0]]
    found = whiten(spark.createDataFrame([*rows, *[(900 + i, v, None) for i, v in enumerate(odd)]], TABLE).repartition(5), "vector", 3)
    got = {(r["row"]["component"], r["component"]): r for r in found.collect()}
    assert len(got) == 90 * 3 and {r["row"]["n"] for r in got.values()} == {"x"}

    x = np.floor(1024 * good.astype(np.float64)).astype(int) + 100000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for component in range(3):
        expected = (x - x.mean(axis=0)) @ directions[:, -1 - component] / math.sqrt(values[-1 - component])
        actual = np.array([got[i, component + 1]["whitened"] for i in range(90)])
        assert min(np.abs(actual - expected).max(), np.abs(actual + expected).max()) < 1e-9
        assert math.isclose(got[0, component + 1]["explained"], values[-1 - component] / values.sum(), rel_tol=1e-9)
    for i in range(90):
        row = got[i, 1]
        assert row["deviation"] == sum((90 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0))) == int(row["deviation_digits"])
        assert row["n"] == 90 and row["identity_error"] < 1e-9


def test_vectors_without_spread_and_empty_tables(spark):
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], TABLE), "vector").collect()
    assert [(r["whitened"], r["explained"], r["deviation"]) for r in same] == [(None, 0.0, 0)] * 4
    empty = whiten(spark.createDataFrame([(1, None, None)], TABLE), "vector")
    assert empty.collect() == [] and empty.columns == whiten(spark.createDataFrame([], TABLE), "vector").columns


def test_deviations_beyond_64_bits_stay_exact(spark):
    vectors = [[float(1 << 40)], [0.0], [0.0]]
    rows = whiten(spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], "component int, vector array<double>, n string"), "vector").collect()
    step = 1 << 50
    assert {r["row"]["component"]: int(r["deviation_digits"]) for r in rows} == {0: (2 * step) ** 2, 1: step**2, 2: step**2}
    assert {r["deviation"] for r in rows} == {None}
