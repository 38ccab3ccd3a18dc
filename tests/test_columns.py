"""Column-level operators and the remaining helpers, on small invented rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from hearth.functions.scalars import extract_bounds, parse_date
from hearth.operators.columns import (
    clean_numeric, distinct_rows, project_columns, rename_columns, sort_rows, year_quarter,
)
from hearth.operators.correlation import corr_numeric, corr_pair, corr_since
from hearth.operators.filters import drop_missing, filter_matches
from hearth.operators.joins import align_series
from hearth.operators.ranking import last_rows
from hearth.operators.regression import polynomial_features


def test_renames_projections_and_distinct(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (1, "a", 2.0), (2, None, 3.0)], "Year int, s string, v double")
    r = rename_columns(df, {"Year": "yr", "missing": "x"})
    assert r.columns == ["yr", "s", "v"]
    assert project_columns(r, keep=["v", "yr"]).columns == ["v", "yr"]
    assert project_columns(r, drop=["s"]).columns == ["yr", "v"]
    assert distinct_rows(r).count() == 2 and distinct_rows(r, ["yr"]).count() == 2
    got = [x.s for x in sort_rows(r, ["s"], [True], nulls_last=True).collect()]
    assert got[-1] is None


def test_clean_numeric_and_year_quarter(spark):
    df = spark.createDataFrame([("1,234.5", "Oct 01, 2008")], "Open string, Time string")
    row = year_quarter(clean_numeric(df, exclude=["Time"]).withColumn("d", parse_date("Time")),
                       "d").first()
    assert row.Open == 1234.5 and row.d == dt.date(2008, 10, 1) and (row.yr, row.period) == (2008, 4)


def test_parse_date_forms_and_bounds(spark):
    df = spark.createDataFrame([("2019-03-31",), ("Jan 5, 2001",), ("1999",), ("N/A",)], "t string")
    assert [r[0] for r in df.select(parse_date("t")).collect()] == [
        dt.date(2019, 3, 31), dt.date(2001, 1, 5), dt.date(1999, 1, 1), None]
    text, first = extract_bounds("2024-05-17")
    row = spark.range(1).select(text.alias("t"), first.alias("f")).first()
    assert row.t == "2024-05-17" and row.f == dt.date(2024, 5, 1)


def test_filters_and_ordering(spark):
    df = spark.createDataFrame([("United States", "1"), ("Statesboro", "."), ("Alpha", "x")],
                               "p string, v string")
    assert [r.p for r in filter_matches(df, "p", "tates$").collect()] == ["United States"]
    assert [r.p for r in drop_missing(df, "v", sentinel=".").collect()] == ["United States"]
    nums = spark.range(10).toDF("k")
    assert [r.k for r in last_rows(nums, 3, ["k"]).collect()] == [7, 8, 9]
    a = spark.createDataFrame([(1, 1.0), (2, 2.0)], "date int, a double")
    b = spark.createDataFrame([(2, 5.0), (3, 6.0)], "date int, b double")
    assert align_series([a, b]).count() == 3


def test_corr_numeric_since_and_pair(spark):
    rng = np.random.default_rng(5)
    dates = pd.date_range("1995-01-01", periods=40, freq="QS").date
    x = rng.normal(size=40)
    pdf = pd.DataFrame({"d": dates, "g": ["a"] * 20 + ["b"] * 20, "x": x,
                        "y": x + rng.normal(size=40), "n": np.arange(40)})
    df = spark.createDataFrame(pdf, "d date, g string, x double, y double, n long")
    names = {(r.left_name, r.right_name) for r in corr_numeric(df).collect()}
    assert names == {(a, b) for a in ("x", "y", "n") for b in ("x", "y", "n")}
    since = {(r.since_date, r.left_name, r.right_name): r.corr
             for r in corr_since(df, ["x", "y"], ["2000-01-01"], "d").collect()}
    sub = pdf[pdf.d >= dt.date(2000, 1, 1)]
    assert math.isclose(since[(dt.date(2000, 1, 1), "x", "y")], sub.x.corr(sub.y), rel_tol=1e-9)
    pair = {r.g: r.corr for r in corr_pair(df, "x", "y", by=["g"]).collect()}
    assert math.isclose(pair["a"], pdf[pdf.g == "a"].x.corr(pdf[pdf.g == "a"].y), rel_tol=1e-9)


def test_polynomial_features_term_count(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "avg_close double, fed_interest_rate double, yr double")
    v = polynomial_features(df, 4).first().features
    assert len(v) == 34
    assert sorted(np.round(v.toArray(), 6))[-1] == 81.0


def test_top_k_per_group_matches_brute_force_with_a_hot_group(spark):
    from hearth.operators.ranking import top_k_per_group
    rng = np.random.default_rng(9)
    # Group "hot" holds most rows; scores repeat so ties must break by id.
    rows = [("hot" if i % 10 else f"g{i % 7}", f"id{i:05d}", float(rng.integers(0, 50)))
            for i in range(3000)] + [("hot", "idnull", None)]
    df = spark.createDataFrame(rows, "g string, id string, s double")
    got = {(r.g, r["rank"]): r.id for r in top_k_per_group(df, ["g"], 4, "s", "id", buckets=8).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "id", "s"]).dropna()
    for g, part in pdf.groupby("g"):
        best = part.sort_values(["s", "id"], ascending=[False, True]).head(4)
        for rank, ident in enumerate(best.id, start=1):
            assert got[(g, rank)] == ident
    assert len(got) == 4 * pdf.g.nunique()
