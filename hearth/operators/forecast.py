"""Per-series forecasts with a piecewise-linear trend and quarterly seasonality.

Every series is fitted on its own in a grouped ``applyInPandas`` call, so the
job scales with the number of series while each fit sees one short history.
The model, after Taylor and Letham, "Forecasting at Scale" (2018):

* time is scaled to [0, 1] over the history;
* the trend is a line plus hinge terms at up to 25 change points spread over
  the first 80 % of the history, with a ridge penalty on the slope changes;
* the season is one level per calendar quarter (history and forecast dates
  fall on different days of the quarter, so quarter indicators are used
  rather than a Fourier series);
* the interval adds to the residual variance that of future slope changes,
  so it widens with the horizon.  It is taken from the fitted changes, or from
  how far the series strayed from its course over as many quarters in the
  past, whichever is more.

Everything is closed-form: reruns give the same numbers.
"""

from __future__ import annotations

import calendar
import datetime as dt
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.scalars import quarter_ends_after

MIN_POINTS = 8
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
RIDGE = 1e-3
Z80 = 1.2815515655446004  # standard normal quantile for a central 80% interval


def future_dates(history: DataFrame, keys: Sequence[str], periods: int = 12,
                 ds: str = "ds") -> DataFrame:
    """History dates (``is_future`` false) plus the next ``periods`` quarter ends per series."""
    last = history.groupBy(*keys).agg(F.max(ds).alias("_last"))
    future = last.select(*keys, F.explode(quarter_ends_after(F.col("_last"), periods)).alias(ds),
                         F.lit(True).alias("is_future"))
    past = history.select(*keys, ds, F.lit(False).alias("is_future")).distinct()
    return past.unionByName(future)


def _design(t: np.ndarray, quarter: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - c, 0.0) for c in changepoints]
    cols += [(quarter == q).astype(float) for q in (2, 3, 4)]
    return np.column_stack(cols)


def _days(values) -> np.ndarray:
    return np.asarray(values, dtype="datetime64[D]").astype(np.int64)


def _quarters(days: np.ndarray) -> np.ndarray:
    months = days.astype("datetime64[D]").astype("datetime64[M]").astype(np.int64) % 12
    return months // 3 + 1


def past_misses(quarter: np.ndarray, y: np.ndarray, horizon: int) -> np.ndarray:
    """Mean square by which a series left the course of its last four quarters, 0 to ``horizon`` quarters on.

    Misses are taken relative to the value they start from and given for the latest value.  Horizons that
    the history does not cover get the greatest miss of the shorter ones.
    """
    values = np.full(quarter[-1] - quarter[0] + 1, np.nan)
    values[quarter - quarter[0]] = y
    start = np.where(values[4:] == 0, np.nan, values[4:])
    pace = (values[4:] - values[:-4]) / 4
    found = np.zeros(horizon + 1)
    for ahead in range(1, min(horizon, len(start) - 1) + 1):
        miss = (start[ahead:] - start[:-ahead] - ahead * pace[:-ahead]) / start[:-ahead]
        miss = miss[~np.isnan(miss)]
        found[ahead] = np.mean(miss ** 2) if len(miss) else 0.0
    return np.maximum.accumulate(found) * y[-1] ** 2


def fit_predict(history: pd.DataFrame, dates: pd.DataFrame) -> pd.DataFrame:
    """Fit one series' history ``(ds, y)`` and predict on ``dates`` (``ds``).

    Returns ``ds, predicted_index, predicted_lower_bounds,
    predicted_upper_bounds``; all NULL when the history has fewer than eight
    points with a value.
    """
    target = dates["ds"].to_numpy()
    y_all = history["y"].to_numpy(dtype=float)
    keep = ~np.isnan(y_all)
    if int(keep.sum()) < MIN_POINTS:
        empty = np.full(len(target), np.nan)
        return pd.DataFrame({"ds": target, "predicted_index": empty,
                             "predicted_lower_bounds": empty, "predicted_upper_bounds": empty})
    day = _days(history["ds"].to_numpy()[keep])
    order = np.argsort(day, kind="stable")
    day = day[order]
    y = y_all[keep][order]
    t0, t1 = day[0], day[-1]
    span = float(max(t1 - t0, 1))
    t = (day - t0) / span
    scale = max(float(np.max(np.abs(y))), 1e-12)
    ys = y / scale
    n_cp = int(min(MAX_CHANGEPOINTS, max(0, len(y) // 4)))
    cp_candidates = np.unique(t[t <= CHANGEPOINT_RANGE])
    if n_cp and len(cp_candidates) > 2:
        idx = np.linspace(1, len(cp_candidates) - 1, n_cp + 1)[:-1].round().astype(int)
        changepoints = np.unique(cp_candidates[idx])
    else:
        changepoints = np.array([])
    x = _design(t, _quarters(day), changepoints)
    k = len(changepoints)
    penalty = np.zeros(x.shape[1])
    penalty[2:2 + k] = np.sqrt(RIDGE)
    xa = np.vstack([x, np.diag(penalty)])
    ya = np.concatenate([ys, np.zeros(x.shape[1])])
    beta, *_ = np.linalg.lstsq(xa, ya, rcond=None)
    resid = ys - x @ beta
    dof = max(len(y) - x.shape[1], 1)
    sigma2 = float(resid @ resid) / dof
    deltas = beta[2:2 + k]
    slope_var = float(np.mean(deltas ** 2)) if k else 0.0

    dday = _days(target)
    dt_ = (dday - t0) / span
    pred = _design(dt_, _quarters(dday), changepoints) @ beta
    ahead = np.maximum(dt_ - 1.0, 0.0)
    # A change point is expected about every (1 / k) of the history; each
    # moves the slope by a draw with the fitted changes' variance.
    rate = k / CHANGEPOINT_RANGE if k else 0.0
    number = day.astype("datetime64[D]").astype("datetime64[M]").astype(np.int64) // 3
    beyond = np.maximum(dday.astype("datetime64[D]").astype("datetime64[M]").astype(np.int64) // 3 - number[-1], 0)
    strayed = past_misses(number, ys, int(beyond.max(initial=0)))[beyond]
    var = sigma2 + np.maximum(slope_var * rate * ahead ** 3 / 3.0, strayed)
    half = Z80 * np.sqrt(var)
    return pd.DataFrame({"ds": target, "predicted_index": pred * scale,
                         "predicted_lower_bounds": (pred - half) * scale,
                         "predicted_upper_bounds": (pred + half) * scale})


def quarter_ends_after_date(d: dt.date, count: int) -> list[dt.date]:
    """The ``count`` earliest quarter-end dates strictly after ``d`` (as ``quarter_ends_after``)."""
    year, month = d.year, ((d.month - 1) // 3 + 1) * 3
    ends = []
    while len(ends) < count:
        end = dt.date(year, month, calendar.monthrange(year, month)[1])
        if end > d:
            ends.append(end)
        month += 3
        if month > 12:
            year, month = year + 1, month - 12
    return ends


def forecast(history: DataFrame, keys: Sequence[str], periods: int = 12) -> DataFrame:
    """Forecast every series of ``history`` (``keys, ds, y``) on its dates plus ``periods`` ahead.

    Returns ``keys, ds, predicted_index, predicted_lower_bounds,
    predicted_upper_bounds`` with one row per history date and per future
    quarter end.  The history is read once: each series' future dates are
    derived inside its own group.
    """
    keys = list(keys)
    types = {f.name: f.dataType for f in history.schema.fields}
    schema = T.StructType(
        [T.StructField(k, types[k]) for k in keys]
        + [T.StructField("ds", T.DateType())]
        + [T.StructField(c, T.DoubleType()) for c in
           ("predicted_index", "predicted_lower_bounds", "predicted_upper_bounds")])

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        past = sorted(set(pdf["ds"].dropna()))
        target = pd.DataFrame({"ds": past + quarter_ends_after_date(past[-1], periods)})
        res = fit_predict(pdf, target)
        for k in keys:
            res.insert(len(res.columns) - 4, k, pdf[k].iloc[0])
        return res[[f.name for f in schema.fields]]

    return _by_series(history.select(*keys, "ds", "y"), keys, per_series, schema)


def _by_series(rows: DataFrame, keys: Sequence[str], fit, schema: T.StructType) -> DataFrame:
    """``fit`` applied to each series' dated rows."""
    rows = rows.where(F.col("ds").isNotNull())
    # Ship this module's model code with the function, so executors need
    # only NumPy and pandas, not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # Fitting is CPU-bound while the rows are few bytes, so adaptive execution
    # would pack all series into one task; spreading the series over the
    # cluster's cores by key keeps the fits parallel (the grouping reuses it).
    spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)
    return spread.groupBy(*keys).applyInPandas(fit, schema)


def score_forecasts(rows: DataFrame, keys: Sequence[str], periods: int = 12) -> DataFrame:
    """Each series' forecast against what followed, beside a forecast of no change.

    ``rows`` are ``keys, ds, y, known``: the forecast sees the known rows only and is matched to the others
    by calendar quarter.  Actual values that are missing or zero are ignored, and so are series without a
    match.  Returns per series the number of actuals, both mean absolute percentage errors, and the share of
    actuals within the forecast's bounds.  History and outcome come in one pass over the rows.
    """
    keys = list(keys)
    types = {f.name: f.dataType for f in rows.schema.fields}
    scores = ["naive_mape", "model_mape", "in_interval"]
    schema = T.StructType([T.StructField(k, types[k]) for k in keys] + [T.StructField("n_actuals", T.LongType())]
                          + [T.StructField(c, T.DoubleType()) for c in scores])
    columns = schema.fieldNames()

    def quarter(days) -> np.ndarray:
        return _days(days).astype("datetime64[D]").astype("datetime64[M]").astype(np.int64) // 3

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        history, after = pdf[pdf["known"]], pdf[~pdf["known"] & pdf["y"].notna() & (pdf["y"] != 0)]
        if history.empty or after.empty:
            return pd.DataFrame(columns=columns)
        ends = pd.DataFrame({"ds": quarter_ends_after_date(history["ds"].max(), periods)})
        predicted = fit_predict(history, ends).assign(quarter=quarter(ends["ds"].to_numpy()))
        found = after.assign(quarter=quarter(after["ds"].to_numpy())).merge(predicted, on="quarter")
        if found.empty:
            return pd.DataFrame(columns=columns)
        valued = history[history["y"].notna()].sort_values("ds")["y"]
        last = valued.iloc[-1] if len(valued) else np.nan
        size = found["y"].abs()
        model = (100 * (found["y"] - found["predicted_index"]).abs() / size).mean()
        inside = found["y"].between(found["predicted_lower_bounds"], found["predicted_upper_bounds"]).mean()
        return pd.DataFrame([[*pdf[keys].iloc[0], len(found), (100 * (found["y"] - last).abs() / size).mean(),
                              model, inside if model == model else np.nan]], columns=columns)

    return _by_series(rows.select(*keys, "ds", "y", "known"), keys, per_series, schema)
