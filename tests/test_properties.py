"""Property checks against brute force on generated rows (NULLs, zeros and repeats included)."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hearth.functions.stats import pair_count, pearson
from hearth.operators.changes import pct_change_between

values = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 100.0]),
                   # Squares of smaller values than these lose their digits.
                   st.floats(min_value=-1e3, max_value=1e3, allow_nan=False).map(lambda v: v if abs(v) > 1e-140 else 0.0))
pairs = st.lists(st.tuples(st.sampled_from("abc"), values, values), min_size=0, max_size=25)


def brute_pearson(xs, ys):
    both = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    if len(both) < 2:
        return len(both), None
    x = np.array([b[0] for b in both])
    y = np.array([b[1] for b in both])
    sxx, syy = ((x - x.mean()) ** 2).sum(), ((y - y.mean()) ** 2).sum()
    if sxx == 0 or syy == 0:
        return len(both), None
    return len(both), float(((x - x.mean()) * (y - y.mean())).sum() / (math.sqrt(sxx) * math.sqrt(syy)))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=pairs)
def test_pearson_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: (r.n, r.c) for r in df.groupBy("g").agg(
        pair_count("x", "y").alias("n"), pearson("x", "y").alias("c")).collect()}
    for g in {r[0] for r in rows}:
        n, c = brute_pearson([r[1] for r in rows if r[0] == g], [r[2] for r in rows if r[0] == g])
        assert got[g][0] == n
        if c is None:
            assert got[g][1] is None
        else:
            assert got[g][1] is not None and math.isclose(got[g][1], c, rel_tol=1e-6, abs_tol=1e-6)


years = st.lists(st.tuples(st.sampled_from(["p", "q", "r"]), st.sampled_from([2008, 2009, 2010]),
                           st.one_of(st.none(), st.sampled_from([0.0, 50.0, 80.0, 120.0]))),
                 max_size=12, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=years)
def test_two_year_change_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(p, y, 4, v) for p, y, v in rows],
                               "place_name string, yr int, period int, index_nsa double")
    got = {r.place_name: r.pct_diff_2008_2010_4
           for r in pct_change_between(df, 2010, 2008, key=["place_name"]).collect()}
    want = {}
    for p in {r[0] for r in rows}:
        v = {y: val for q, y, val in rows if q == p}
        if 2008 in v and 2010 in v and v[2008] not in (None, 0.0) and v[2010] is not None:
            want[p] = 100.0 * (v[2010] - v[2008]) / v[2008]
    assert set(got) == set(want)
    for p in want:
        assert math.isclose(got[p], want[p], rel_tol=1e-12)
