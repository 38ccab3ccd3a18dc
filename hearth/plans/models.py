"""Named model jobs: regression tables, splits, fits, holdout metrics and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.scalars import business_quarter_date
from hearth.operators.filters import filter_matches
from hearth.operators.forecast import forecast, future_dates, score_forecasts
from hearth.operators.regression import (
    fit, linear_coefficients, linear_pipeline, polynomial_pipeline, regression_features as features,
    regression_metrics, split_train_test as split_rows,
)
from hearth.plans.panels import QUARTERLY_PANEL_SQL, build_quarterly_panel
from hearth.schemas import ALL_TRANSACTIONS, NATION_LEVEL, SERIES_KEY

SPLIT_KEY = SERIES_KEY + ["yr", "period"]
TEST_SHARE = 0.3
SPLIT_SEED = 0
HISTORY_END_YEAR = 2018
HORIZON_QUARTERS = 12
NATION_PATTERN = "tates$"
ACTUAL_YEARS = [2020, 2021]


def regression_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-transactions panel rows with close, rate and year as features and the index as label."""
    return features(build_quarterly_panel(spark, source_dir), ALL_TRANSACTIONS, key=SERIES_KEY)


def split_train_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded 70/30 split of the regression rows, stable across runs and partitionings."""
    rows = regression_features(spark, source_dir)
    return split_rows(rows, SPLIT_KEY, TEST_SHARE, SPLIT_SEED).select(*SPLIT_KEY, "split")


def fit_linear_index_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled least-squares coefficients of the index on close, rate and year."""
    model = fit(linear_pipeline(), regression_features(spark, source_dir))
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(linear_coefficients(model), schema)


def _national_and_divisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return regression_features(spark, source_dir).where(F.col("level") == NATION_LEVEL)


def fit_polynomial_index_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Degree-4 polynomial fit pooled over the nation and divisions; fitted value per row."""
    rows = _national_and_divisions(spark, source_dir)
    model = fit(polynomial_pipeline(4), rows)
    return model.transform(rows).select(*SPLIT_KEY, F.col("prediction").alias("fitted"))


def _holdout(rows: DataFrame, pipeline) -> DataFrame:
    split = split_rows(rows, SPLIT_KEY, TEST_SHARE, SPLIT_SEED).persist()
    try:
        model = fit(pipeline, split.where(F.col("split") == "train"))
        metrics = regression_metrics(model.transform(split)).select("split", "n", "rmse", "r2")
        found = metrics.collect()  # one row for each part
    finally:
        split.unpersist()
    return rows.sparkSession.createDataFrame(found, metrics.schema)


def linear_model_holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE and R squared of the linear model on its training and test rows."""
    return _holdout(regression_features(spark, source_dir), linear_pipeline())


def polynomial_holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE and R squared of the degree-4 model on the nation and divisions, by split."""
    return _holdout(_national_and_divisions(spark, source_dir), polynomial_pipeline(4))


def forecast_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The national all-transactions index through 2018 as ``place_name, ds, y``."""
    panel = build_quarterly_panel(spark, source_dir)
    rows = filter_matches(panel, "place_name", NATION_PATTERN).where(
        (F.col("level") == NATION_LEVEL) & (F.col("hpi_flavor") == ALL_TRANSACTIONS) & (F.col("yr") <= HISTORY_END_YEAR))
    return rows.select("place_name", business_quarter_date().alias("ds"),
                       F.col("index_nsa").alias("y"))


def future_quarter_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """History dates plus the next twelve quarter ends after each place's last date."""
    return future_dates(forecast_history(spark, source_dir), ["place_name"], HORIZON_QUARTERS)


def forecast_national_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve-quarter forecast of the national all-transactions index with an 80% interval."""
    return forecast(forecast_history(spark, source_dir), ["place_name"], HORIZON_QUARTERS)


def forecast_all_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of every quarterly series of the panel, one model per series."""
    panel = build_quarterly_panel(spark, source_dir).where(F.col("yr") <= HISTORY_END_YEAR)
    history = panel.select(*SERIES_KEY, business_quarter_date().alias("ds"),
                           F.col("index_nsa").alias("y"))
    return forecast(history, SERIES_KEY, HORIZON_QUARTERS)


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each series' forecast from 2018 was off in the years after, beside a forecast of no change."""
    panel = build_quarterly_panel(spark, source_dir)
    return score_forecasts(panel.select(
        *SERIES_KEY, business_quarter_date().alias("ds"), F.col("index_nsa").alias("y"),
        (F.col("yr") <= HISTORY_END_YEAR).alias("known")), SERIES_KEY, HORIZON_QUARTERS)


def forecast_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """The national forecast beside the actual index of 2020 and 2021, matched by quarter."""
    panel = build_quarterly_panel(spark, source_dir)
    actual = panel.where((F.col("level") == NATION_LEVEL) & (F.col("hpi_flavor") == ALL_TRANSACTIONS)
                         & F.col("place_name").rlike(NATION_PATTERN)
                         & F.col("yr").isin(ACTUAL_YEARS))
    fc = forecast_national_index(spark, source_dir).select(
        "place_name", F.year("ds").alias("yr"), F.quarter("ds").alias("period"), "predicted_index")
    return (actual.select("place_name", "yr", "period", F.col("index_nsa").alias("actual_value"))
            .join(fc, ["place_name", "yr", "period"], "left"))


# --------------------------------------------- the same results in DuckDB SQL

_PANEL_CTE = f"WITH panel AS ({QUARTERLY_PANEL_SQL})\n"

REGRESSION_FEATURES_SQL = _PANEL_CTE + """
SELECT hpi_type, hpi_flavor, frequency, level, place_name, place_id, yr, period, avg_close,
       fed_interest_rate, index_nsa AS label
FROM panel WHERE hpi_flavor = 'all-transactions' AND avg_close IS NOT NULL
  AND fed_interest_rate IS NOT NULL AND index_nsa IS NOT NULL"""

FORECAST_HISTORY_SQL = _PANEL_CTE + """
SELECT place_name,
       CASE dayofweek(make_date(yr, 3 * period, 1)) WHEN 6 THEN make_date(yr, 3 * period, 1) + 2
            WHEN 0 THEN make_date(yr, 3 * period, 1) + 1 ELSE make_date(yr, 3 * period, 1) END AS ds,
       index_nsa AS y
FROM panel WHERE level = 'USA or Census Division' AND hpi_flavor = 'all-transactions'
  AND yr <= 2018 AND regexp_matches(place_name, 'tates$')"""

FUTURE_QUARTER_DATES_SQL = f"""
WITH h AS ({FORECAST_HISTORY_SQL}),
last AS (SELECT place_name, max(ds) AS d FROM h GROUP BY place_name),
firstq AS (SELECT place_name,
                  CASE WHEN last_day(make_date(year(d), 3 * quarter(d), 1)) > d
                       THEN last_day(make_date(year(d), 3 * quarter(d), 1))
                       ELSE last_day(make_date(year(d), 3 * quarter(d), 1) + INTERVAL 3 MONTH) END AS q
           FROM last)
SELECT DISTINCT place_name, ds, false AS is_future FROM h
UNION ALL
SELECT place_name, CAST(last_day(date_trunc('month', q) + to_months(CAST(3 * i AS INTEGER))) AS DATE) AS ds,
       true AS is_future
FROM firstq, range(12) r(i)"""
