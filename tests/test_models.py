"""Regression fits against NumPy, split stability, and forecast laws on planted signals."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hearth.operators.forecast import fit_predict, forecast
from hearth.operators.regression import (
    fit, linear_coefficients, linear_pipeline, polynomial_pipeline, split_train_test,
)


def regression_rows(seed=11, n=400):
    # Years 1975-2022, prices about 80 to 4,000, rates 0-15; label a known quartic plus noise.
    rng = np.random.default_rng(seed)
    yr = rng.integers(1975, 2023, n)
    close = rng.uniform(80, 4000, n)
    rate = rng.uniform(0, 15, n)
    z = (yr - 2000) / 10.0
    label = 100 + 0.05 * close + 3 * rate + 20 * z ** 4 - 5 * z ** 3 + rng.normal(size=n)
    return pd.DataFrame({"id": np.arange(n), "yr": yr.astype("int32"), "avg_close": close,
                         "fed_interest_rate": rate, "label": label})


def to_spark(spark, pdf):
    return spark.createDataFrame(pdf, "id long, yr int, avg_close double, "
                                      "fed_interest_rate double, label double")


def test_linear_fit_matches_lstsq(spark):
    pdf = regression_rows()
    model = fit(linear_pipeline(), to_spark(spark, pdf))
    got = dict(linear_coefficients(model))
    x = np.column_stack([np.ones(len(pdf)), pdf.avg_close, pdf.fed_interest_rate, pdf.yr])
    beta, *_ = np.linalg.lstsq(x, pdf.label.to_numpy(), rcond=None)
    for name, b in zip(["intercept", "avg_close", "fed_interest_rate", "yr"], beta):
        assert math.isclose(got[name], b, rel_tol=1e-6, abs_tol=1e-6)


def test_polynomial_fit_matches_lstsq(spark):
    pdf = regression_rows()
    df = to_spark(spark, pdf)
    fitted = {r.id: r.prediction for r in fit(polynomial_pipeline(4), df).transform(df)
              .select("id", "prediction").collect()}
    raw = pdf[["avg_close", "fed_interest_rate", "yr"]].to_numpy(dtype=float)
    z = (raw - raw.mean(axis=0)) / raw.std(axis=0, ddof=1)
    terms = [np.ones(len(pdf))]
    for d in range(1, 5):
        for combo in itertools.combinations_with_replacement(range(3), d):
            terms.append(np.prod(z[:, combo], axis=1))
    x = np.column_stack(terms)
    assert x.shape[1] == 35
    beta, *_ = np.linalg.lstsq(x, pdf.label.to_numpy(), rcond=None)
    expected = x @ beta
    got = np.array([fitted[i] for i in pdf.id])
    assert np.allclose(got, expected, rtol=1e-6, atol=1e-5)
    assert np.sqrt(np.mean((got - pdf.label) ** 2)) < 1.5


def test_split_is_stable_and_near_share(spark):
    pdf = regression_rows(n=2000)
    df = to_spark(spark, pdf)
    a = {r.id: r.split for r in split_train_test(df, ["id"]).collect()}
    b = {r.id: r.split for r in split_train_test(df.repartition(7).orderBy(F.rand(1)), ["id"])
         .collect()}
    assert a == b
    n_test = sum(v == "test" for v in a.values())
    assert abs(n_test - 0.3 * 2000) <= 3 * math.sqrt(0.21 * 2000) + 1


def planted_series(n=80, slope1=1.0, slope2=3.0, season=(0.0, 2.0, -1.0, 4.0)):
    rows = []
    for i in range(n):
        yr, q = 1990 + i // 4, i % 4 + 1
        trend = 100 + slope1 * i if i < 50 else 100 + slope1 * 50 + slope2 * (i - 50)
        rows.append((yr, q, pd.Timestamp(yr, 3 * q, 1).date(), trend + season[q - 1]))
    return rows


def test_forecast_recovers_planted_trend_and_season():
    rows = planted_series()
    hist = pd.DataFrame({"ds": [r[2] for r in rows], "y": [r[3] for r in rows]})
    future = [pd.Timestamp(2010, 3, 31).date(), pd.Timestamp(2010, 6, 30).date()]
    out = fit_predict(hist, pd.DataFrame({"ds": list(hist.ds) + future}))
    in_sample = out.predicted_index.to_numpy()[:len(hist)]
    assert np.mean(np.abs(in_sample - hist.y.to_numpy())) < 0.5
    # 2010 Q1 lies 0 steps past the history's end trend (index 80 -> 100 + 50 + 3 * 30).
    assert abs(out.predicted_index.iloc[-2] - (100 + 50 + 3 * 30 + 0.0)) < 3.0
    assert (out.predicted_lower_bounds <= out.predicted_index).all()
    assert (out.predicted_index <= out.predicted_upper_bounds).all()
    widths = (out.predicted_upper_bounds - out.predicted_lower_bounds).to_numpy()
    assert widths[-1] >= widths[0]


def test_forecast_many_series_laws(spark):
    rows = [("planted", yr, q, d, v) for yr, q, d, v in planted_series()]
    rows += [("flat", yr, q, d, 50.0) for yr, q, d, _ in planted_series(40)]
    rows += [("gappy", yr, q, d, (None if i % 3 == 0 else v))
             for i, (yr, q, d, v) in enumerate(planted_series(60))]
    rows += [("short", yr, q, d, v) for yr, q, d, v in planted_series(6)]
    hist = spark.createDataFrame(rows, "s string, yr int, period int, ds date, y double")
    out = forecast(hist.select("s", "ds", "y"), ["s"], 12).collect()
    by = {}
    for r in out:
        by.setdefault(r.s, []).append(r)
    assert len(by["planted"]) == 80 + 12 and len(by["short"]) == 6 + 12
    assert all(r.predicted_index is None for r in by["short"])
    for s in ("planted", "flat", "gappy"):
        for r in by[s]:
            assert r.predicted_lower_bounds <= r.predicted_index <= r.predicted_upper_bounds
            assert math.isfinite(r.predicted_index)
    alone = forecast(hist.where("s = 'planted'").select("s", "ds", "y"), ["s"], 12).collect()
    assert sorted((r.ds, r.predicted_index) for r in alone) == sorted(
        (r.ds, r.predicted_index) for r in by["planted"])


def test_forecast_dates_match_the_horizon_operator(spark):
    from hearth.operators.forecast import future_dates
    rows = [("a", d, v) for _, _, d, v in planted_series(30)]
    hist = spark.createDataFrame(rows, "s string, ds date, y double")
    got = sorted(r.ds for r in forecast(hist, ["s"], 12).collect())
    want = sorted(r.ds for r in future_dates(hist, ["s"], 12).collect())
    assert got == want and len(got) == 42
