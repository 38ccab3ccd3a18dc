"""Inputs that the sample tables do not hold, with results written by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hearth.functions.stats import pearson
from hearth.operators.correlation import corr_with_benchmark
from hearth.plans.analysis import largest_falls
from hearth.plans.sql import FALLING_STATES_REPORT, register_panel, run_sql
from hearth.plans.streams import stream_daily_bars
from hearth.schemas import PRICE_BARS
from hearth.streaming.bars import read_stream_bars, read_stream_quarters, run_bar_stream


def test_constant_series_have_no_correlation(spark):
    rows = spark.range(0, 196, 1, 4).select(F.lit("a").alias("k"), F.lit(1.0).alias("x"), (F.col("id") * 0.1).alias("y"))
    assert rows.agg(pearson("x", "y").alias("r"), pearson("y", "x").alias("s"), pearson("x", "x").alias("t")).first()[:] == (None, None, None)
    assert corr_with_benchmark(rows, "x", "y", ["k"]).first()["corr"] is None
    # Constant only where both sides have a value.
    some = rows.withColumn("x", F.when(F.col("y") > 1, 1.0).otherwise(2.0)).withColumn("y", F.when(F.col("y") > 1, F.col("y")))
    assert some.agg(pearson("x", "y")).first()[0] is None


def bars(spark, rows):
    full = [(1, "SPX", "1", "2", "3", "0.5", "2", "9", time, datetime(2001, 2, 1)) for time in rows]
    names = ["scrape_id", "symbol", "Open", "Close", "High", "Low", "Adj_Close", "Volume", "Time", "scraped_at"]
    return spark.createDataFrame([tuple(dict(zip(names, r))[f.name] for f in PRICE_BARS) for r in full], PRICE_BARS)


def test_stream_survives_a_batch_of_junk(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    bars(spark, ["footer", ""]).coalesce(1).write.parquet(source)
    run_bar_stream(spark, source, out)
    assert read_stream_bars(spark, out).count() == 0 and read_stream_quarters(spark, out).count() == 0
    bars(spark, ["Jan 5, 2001", "junk"]).coalesce(1).write.mode("append").parquet(source)
    run_bar_stream(spark, source, out)
    assert [r.trade_date for r in read_stream_bars(spark, out).collect()] == [date(2001, 1, 5)]
    assert [(r.yr, r.period, r.n_days) for r in read_stream_quarters(spark, out).collect()] == [(2001, 1, 1)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 3


def test_stream_reads_a_folder_of_parts(spark, tmp_path):
    bars(spark, ["Jan 5, 2001", "Jan 8, 2001"]).repartition(2).write.parquet(str(tmp_path / "price_bars.parquet"))
    assert stream_daily_bars(spark, str(tmp_path)).count() == 2


PANEL_ROW = "hpi_type string, hpi_flavor string, frequency string, level string, place_name string, place_id string, yr int, period int, index_nsa double"


def panel(spark, series):
    return spark.createDataFrame([("traditional", "purchase-only", "quarterly", "State", p, p, yr, period, v)
                                  for p, points in series.items() for yr, period, v in points], PANEL_ROW)


def test_largest_falls(spark):
    rows = panel(spark, {"A": [(2000, 1, 100.0), (2000, 2, 90.0), (2000, 3, 100.0), (2001, 1, 80.0), (2001, 2, 80.0), (2002, 1, 120.0), (2002, 2, None)],
                         "B": [(2000, 1, 1.0), (2000, 3, 2.0), (2000, 4, 0.0)], "C": [(2000, 1, 50.0), (2000, 2, 25.0)]})
    found = {r.place_id: (r.max_fall_pct, r.peak_date, r.trough_date, r.recovery_date) for r in largest_falls(rows).collect()}
    assert found == {"A": (-20.0, date(2000, 7, 1), date(2001, 1, 1), date(2002, 1, 1)), "B": (0.0, None, None, None),
                     "C": (-50.0, date(2000, 1, 1), date(2000, 4, 1), None)}


def test_falling_states_report(spark):
    register_panel(panel(spark, {"A": [(2005, 4, 100.0), (2006, 4, 90.0), (2008, 4, 99.0)], "B": [(2005, 4, 50.0), (2006, 4, 55.0), (2007, 3, 1.0)],
                                 "C": [(2006, 4, 0.0), (2007, 4, 5.0)]}))
    found = run_sql(spark, FALLING_STATES_REPORT, start_year=2005, end_year=2013, period=4).collect()
    assert [(r.yr, r.n_series, r.n_falling, round(r.avg_change, 9), round(r.min_change, 9)) for r in found] == [(2006, 2, 1, 0.0, -10.0), (2008, 1, 0, 10.0, 10.0)]
