"""Physical-plan checks: pushdown, broadcast joins, no Python in the panel, partition-independence."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_same_rows, source_dir
from hearth.operators.joins import checked_broadcast
from hearth.plans import panels, reports
from hearth.plans.models import split_train_test
from hearth.plans.sql import register_panel, run_sql


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_broadcasts_and_pushes_filters(spark):
    df = reports.state_two_year_change(spark, source_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(level,State)" in formatted and "EqualTo(period,4)" in formatted


def test_checked_broadcast_falls_back_over_the_bound(spark):
    small = spark.range(10).toDF("k")
    big = spark.range(1000).toDF("k")
    assert "BroadcastHashJoin" in big.join(checked_broadcast(small, 100), "k")._jdf \
        .queryExecution().sparkPlan().toString()
    joined = big.join(checked_broadcast(big, 100), "k")
    assert joined.count() == 1000


def test_results_do_not_depend_on_partitioning(spark):
    d = source_dir("sf0.001")
    a = panels.build_quarterly_panel(spark, d).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = panels.build_quarterly_panel(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    # Means may differ in the last bits with the summation order.
    assert_same_rows(a, b)
    s1 = {tuple(r) for r in split_train_test(spark, d).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        s2 = {tuple(r) for r in split_train_test(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert s1 == s2


def test_panel_view_and_parameterised_sql(spark):
    register_panel(panels.build_quarterly_panel(spark, source_dir("sf0.001")))
    n = run_sql(spark, "SELECT count(*) AS n FROM housing WHERE yr = :yr AND period = 4",
                yr=2008).first().n
    assert n == panels.build_quarterly_panel(spark, source_dir("sf0.001")).where(
        "yr = 2008 AND period = 4").count()


def test_windows_are_partitioned_by_series(spark):
    d = source_dir("sf0.001")
    for job in (reports.state_yearly_change, reports.state_forward_change,
                reports.series_yearly_change, reports.watchlist_changes):
        plan = job(spark, d)._jdf.queryExecution().sparkPlan().toString()
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert windows, job.__name__
        for line in windows:
            # The partition spec follows the window expressions: it must name the series key.
            assert "place_name" in line.split("],")[1], line


def test_panel_from_csv_landing_equals_the_table_panel(spark):
    from pyspark.sql import functions as F

    d = source_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="landing-")
    hpi = spark.read.parquet(os.path.join(d, "hpi_master.parquet"))
    hpi.coalesce(1).write.option("header", True).csv(os.path.join(folder, "hpi"))
    days = panels.curate_daily_bars(spark, d).where("symbol = 'SPX'")
    text = days.select(*[F.format_number(c, 2).alias(n) for c, n in
                         (("open", "Open"), ("close", "Close"), ("high", "High"), ("low", "Low"),
                          ("adj_close", "Adj_Close"))],
                       F.coalesce(F.format_number("volume", 0), F.lit("-")).alias("Volume"),
                       F.date_format("trade_date", "MMM dd, yyyy").alias("Time"))
    text.coalesce(1).write.option("header", True).csv(os.path.join(folder, "daily"))
    rates = panels.ingest_rate_observations(spark, d).where("series_id = 'FEDFUNDS'").select(
        F.date_format("obs_date", "yyyy-MM-dd").alias("DATE"),
        F.col("value").cast("string").alias("FEDFUNDS"))
    rates.unionByName(spark.createDataFrame([("1974-06-01", ".")], "DATE string, FEDFUNDS string")) \
        .coalesce(1).write.option("header", True).csv(os.path.join(folder, "rate"))
    got = panels.build_panel_from_csv(spark, os.path.join(folder, "hpi"), os.path.join(folder, "daily"),
                                      os.path.join(folder, "rate"))
    want = panels.build_quarterly_panel(spark, d)
    # Prices were rendered with two decimals, which the scraped text already had.
    assert_same_rows(got.collect(), want.collect())
