"""Quarterly aggregates of market prices, monthly datasets and rates.

All are ``groupBy(keys, year, quarter)`` aggregates: Spark computes partial
aggregates before the shuffle, so the shuffled data is one row per key and
quarter per task, whatever the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _year_quarter(date_col: str):
    return [F.year(date_col).alias("yr"), F.quarter(date_col).alias("period")]


def quarterly_market(daily: DataFrame, keys: Sequence[str] = ("symbol",),
                     date_col: str = "trade_date") -> DataFrame:
    """Per key and calendar quarter: mean open and close, highest high, lowest low, day count.

    These are means over the quarter's days, not first or last prices; NULL
    prices are ignored.
    """
    return (daily.groupBy(*keys, *_year_quarter(date_col))
            .agg(F.avg("open").alias("avg_open"),
                 F.avg("close").alias("avg_close"),
                 F.max("high").alias("max_high"),
                 F.min("low").alias("min_low"),
                 F.count(F.lit(1)).alias("n_days")))


def quarterly_mean(values: DataFrame, keys: Sequence[str] = ("dataset_code",),
                   date_col: str = "obs_date", value_col: str = "value",
                   start: str | None = None, out_col: str = "mean_value",
                   count_col: str = "n_rows") -> DataFrame:
    """Unweighted mean of each quarter's rows, from ``start`` on (inclusive)."""
    rows = values.where(F.col(value_col).isNotNull())
    if start is not None:
        rows = rows.where(F.col(date_col) >= F.lit(start).cast("date"))
    return (rows.groupBy(*keys, *_year_quarter(date_col))
            .agg(F.avg(value_col).alias(out_col), F.count(F.lit(1)).alias(count_col)))


def quarterly_rates(rates: DataFrame, start: str | None = None, end: str | None = None,
                    keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Mean rate per series and quarter over typed observations dated within [start, end]."""
    rows = rates
    if start is not None:
        rows = rows.where(F.col("obs_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("obs_date") <= F.lit(end).cast("date"))
    return (rows.groupBy(*keys, *_year_quarter("obs_date"))
            .agg(F.avg("value").alias("rate"), F.count(F.lit(1)).alias("n_obs")))
