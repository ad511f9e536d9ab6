"""Operators compared with brute-force versions on rows the tests build, including hot values."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railbands.operators.correlation import correlation_matrix
from railbands.operators.numbering import row_index
from railbands.operators.quantiles import approx_quantiles, exact_quantiles


def _brute_cuts(values, k):
    vals = sorted(v for v in values if v is not None and v == v)
    n = len(vals)
    return [vals[(i * n + k - 1) // k - 1] for i in range(1, k)] if n else []


def _rows(seed=3, n=3000):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", "d"])
        v = 42.0 if rnd.random() < 0.3 else round(rnd.uniform(-50, 500), 2)
        if rnd.random() < 0.02:
            v = None
        elif rnd.random() < 0.01:
            v = float("nan")
        rows.append((g, v))
    return rows


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_exact_quantiles_global(spark, ranges):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = [r.cut for r in exact_quantiles(df, "v", 15, ranges=ranges).orderBy("cut_index").collect()]
    assert got == _brute_cuts([v for _, v in rows], 15)


def test_exact_quantiles_grouped(spark):
    rows = _rows(seed=9)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {}
    for r in exact_quantiles(df, "v", 10, group_cols=["g"], ranges=7).collect():
        got.setdefault(r.g, {})[r.cut_index] = r.cut
    for g in {g for g, _ in rows}:
        want = _brute_cuts([v for gg, v in rows if gg == g], 10)
        assert [got[g][i] for i in range(1, 10)] == want


def test_exact_quantiles_with_null_group(spark):
    rows = [(None, float(i)) for i in range(1, 21)] + [("x", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.cut_index): r.cut for r in exact_quantiles(df, "v", 4, group_cols=["g"]).collect()}
    assert [got[(None, i)] for i in (1, 2, 3)] == [5.0, 10.0, 15.0]
    assert [got[("x", i)] for i in (1, 2, 3)] == [5.0, 5.0, 5.0]


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(5)
    values = [rnd.gauss(0, 1) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    arr = np.sort(np.array(values))
    n = len(values)
    for r in approx_quantiles(df, "v", 15, 0.001).collect():
        target = r.cut_index * n / 15
        below = np.searchsorted(arr, r.cut, side="left")
        at_most = np.searchsorted(arr, r.cut, side="right")
        assert below <= target + 0.001 * n and at_most >= target - 0.001 * n


@pytest.mark.parametrize("parts", [1, 4])
def test_row_index_is_consecutive_in_order(spark, parts):
    rows = [(i % 97, float(i % 13) if i % 50 else float("nan")) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, price double").repartition(3)
    out = row_index(df, [F.col("price").asc(), F.col("id").asc()], partitions=parts).collect()
    by_num = sorted(out, key=lambda r: r.row_num)
    assert [r.row_num for r in by_num] == list(range(2000))
    keys = [(1 if r.price != r.price else 0, r.price if r.price == r.price else 0, r.id) for r in by_num]
    assert keys == sorted(keys)


def test_row_index_restarts_per_group(spark):
    rows = [("a" if i % 3 else None, i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v long")
    out = row_index(df, [F.col("v").desc()], name="n", partition_by=["g"]).collect()
    for g in ("a", None):
        grp = sorted((r for r in out if r.g == g), key=lambda r: r.n)
        assert [r.n for r in grp] == list(range(len(grp)))
        assert [r.v for r in grp] == sorted((r.v for r in grp), reverse=True)


def test_correlation_matches_numpy(spark):
    rnd = np.random.default_rng(1)
    a = rnd.integers(0, 20, 500)
    b = a + rnd.integers(0, 5, 500)
    c = rnd.integers(0, 3, 500)
    df = spark.createDataFrame([(int(x), int(y), int(z)) for x, y, z in zip(a, b, c)], "a int, b int, c int")
    cells = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    want = np.corrcoef(np.vstack([a, b, c]))
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            assert abs(cells[(x, y)] - want[i, j]) < 1e-9


def _newest_first(day):
    return 0 if day is None else -int(day[8:10])


def test_cuts_of_several_columns_in_one_pass(spark):
    from railbands.models.encoding import fit_cuts, fit_cuts_of

    rows = _rows(seed=11)
    df = spark.createDataFrame([(v, None if v is None else (v or 0) * 3 % 17) for _, v in rows], "a double, b double")
    together = fit_cuts_of(df, {"a": 15, "b": 10})
    assert together == {"a": fit_cuts(df, "a", 15), "b": fit_cuts(df, "b", 10)}
    assert together["a"] == _brute_cuts([r[0] for r in df.collect()], 15)
    assert together["b"] == _brute_cuts([r[1] for r in df.collect()], 10)
