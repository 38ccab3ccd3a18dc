"""Correlation operators against pandas on generated series with gaps and constants."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from hearth.operators.correlation import corr_matrix, corr_series_matrix
from hearth.operators.filters import complete_periods


def generated_long(seed=7, n_periods=30):
    rng = np.random.default_rng(seed)
    rows = []
    for name in ["n1", "n2", "n3", "flat"]:
        for t in range(n_periods):
            if name == "flat":
                v = 5.0
            else:
                v = float(t * rng.uniform(0.5, 2) + rng.normal())
            if name == "n3" and t % 4 == 0:
                v = None
            if name == "n2" and t > 25:
                continue
            rows.append((name, 2000 + t // 4, t % 4 + 1, v))
    return rows


def test_series_matrix_matches_pandas_pairwise(spark):
    rows = generated_long()
    long = spark.createDataFrame(rows, "place_name string, yr int, period int, v double")
    got = {(r.left_name, r.right_name): (r.n, r.corr)
           for r in corr_series_matrix(long, ["n1", "n2", "n3", "flat"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["p", "yr", "period", "v"]).pivot_table(
        index=["yr", "period"], columns="p", values="v", dropna=False)
    expected = pdf.corr()
    for a in ["n1", "n2", "n3"]:
        for b in ["n1", "n2", "n3"]:
            n, c = got[(a, b)]
            assert n == int(pdf[[a, b]].dropna().shape[0])
            assert math.isclose(c, expected.loc[a, b], rel_tol=1e-9, abs_tol=1e-12)
    assert got[("flat", "n1")][1] is None and got[("flat", "flat")][1] is None
    assert got[("n1", "n2")] == got[("n2", "n1")]


def test_column_matrix_matches_pandas(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=50)
    pdf = pd.DataFrame({"a": x, "b": 2 * x + rng.normal(size=50), "c": rng.normal(size=50)})
    pdf.loc[[3, 7, 11], "b"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "a double, b double, c double")
    got = {(r.left_name, r.right_name): r.corr for r in corr_matrix(df, ["a", "b", "c"]).collect()}
    exp = pdf.corr()
    for (a, b), c in got.items():
        assert math.isclose(c, exp.loc[a, b], rel_tol=1e-9)


def test_complete_periods_requires_every_series(spark):
    rows = [("a", 1, 1, 1.0), ("b", 1, 1, 2.0), ("a", 1, 2, 1.0), ("b", 1, 2, None),
            ("a", 1, 3, 1.0)]
    long = spark.createDataFrame(rows, "s string, yr int, period int, v double")
    got = [(r.yr, r.period, r.n_series) for r in complete_periods(long, ["s"], "v").collect()]
    assert got == [(1, 1, 2)]


def test_benchmark_correlation_pair_by_pair_and_on_complete_periods(spark):
    from hearth.operators.correlation import corr_benchmark_complete, corr_with_benchmark
    from hearth.operators.joins import attach_benchmark
    nation = spark.createDataFrame([(2000, q, float(q)) for q in range(1, 6)],
                                   "yr int, period int, index_nsa double")
    places = {"A": [2, 4, 6, 8, 10], "B": [5, 3, 4, 1, 2], "C": [None, None, 1, 3, 2],
              "D": [7, 7, 7, 7, 7]}
    rows = [(p, 2000, q + 1, float(v) if v is not None else None)
            for p, vals in places.items() for q, v in enumerate(vals)]
    series = spark.createDataFrame(rows, "place_name string, yr int, period int, index_nsa double")
    pairwise = {r.place_name: r.corr for r in corr_with_benchmark(
        attach_benchmark(series, nation, "index_nsa", "usa"), "index_nsa", "usa",
        ["place_name"]).collect()}
    assert math.isclose(pairwise["A"], 1.0) and math.isclose(pairwise["B"], -0.8)
    assert math.isclose(pairwise["C"], 0.5) and pairwise["D"] is None
    complete = {r.place_name: (r.n, r.corr)
                for r in corr_benchmark_complete(series, nation, ["place_name"]).collect()}
    assert complete["A"][0] == 3 and math.isclose(complete["A"][1], 1.0)
    assert math.isclose(complete["B"][1], -0.6546536707, rel_tol=1e-9)
    assert math.isclose(complete["C"][1], 0.5) and complete["D"][1] is None
