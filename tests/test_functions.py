"""Column expressions on hand-sized rows, odd values included."""

from __future__ import annotations

import datetime as dt
import math


from hearth.functions import scalars
from hearth.functions.stats import pearson


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_clean_number_and_whole_number(spark):
    df = one_col(spark, ["1,234.56", " 12 ", "-", "null", "", None, "NaN", "4,000,000,001"])
    rows = df.select(scalars.clean_number("v").alias("d"),
                     scalars.clean_whole_number("v").alias("n")).collect()
    assert [r.d for r in rows] == [1234.56, 12.0, None, None, None, None, None, 4000000001.0]
    assert [r.n for r in rows] == [None, 12, None, None, None, None, None, 4000000001]


def test_parse_trade_date_accepts_one_or_two_digit_days(spark):
    df = one_col(spark, ["Jan 05, 2001", "Jan 5, 2001", "Feb 30, 2001", "Dividend", "", None,
                         "*Close price adjusted for splits."])
    got = [r[0] for r in df.select(scalars.parse_trade_date("v")).collect()]
    assert got == [dt.date(2001, 1, 5), dt.date(2001, 1, 5), None, None, None, None, None]


def test_parse_iso_date_rejects_other_shapes(spark):
    df = one_col(spark, ["2019-03-31", "N/A", "", "03/31/2019", "2019-02-30", None])
    got = [r[0] for r in df.select(scalars.parse_iso_date("v")).collect()]
    assert got == [dt.date(2019, 3, 31), None, None, None, None, None]


def test_quarter_dates(spark):
    df = spark.createDataFrame([(2018, 1), (2018, 4), (2020, 1)], "yr int, period int")
    rows = df.select(scalars.quarter_start().alias("qs"),
                     scalars.business_quarter_date().alias("bq")).collect()
    assert [r.qs for r in rows] == [dt.date(2018, 1, 1), dt.date(2018, 10, 1), dt.date(2020, 1, 1)]
    assert [r.bq for r in rows] == [dt.date(2018, 3, 1), dt.date(2018, 12, 3), dt.date(2020, 3, 2)]


def test_quarter_ends_after(spark):
    df = spark.createDataFrame([(dt.date(2018, 12, 3),), (dt.date(2019, 3, 31),)], "d date")
    ends = [r[0] for r in df.select(scalars.quarter_ends_after("d", 12)).collect()]
    assert ends[0][0] == dt.date(2018, 12, 31) and ends[0][-1] == dt.date(2021, 9, 30)
    assert len(ends[0]) == 12 and ends[1][0] == dt.date(2019, 6, 30)


def test_pct_change_and_rounding(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (None, 1.0), (0.125, 0.0)],
                               "new double, old double")
    rows = df.select(scalars.pct_change("new", "old").alias("p"),
                     scalars.round_half_even("new", 2).alias("r")).collect()
    assert math.isclose(rows[0].p, 10.0) and rows[1].p is None and rows[2].p is None
    assert rows[3].r == 0.12


def test_pearson_matches_pairwise_rules(spark):
    # National 1..5 against places with a perfect line, a mix, gaps and a constant.
    nation = [1.0, 2.0, 3.0, 4.0, 5.0]
    places = {"A": [2, 4, 6, 8, 10], "B": [5, 3, 4, 1, 2], "C": [None, None, 1, 3, 2],
              "D": [7, 7, 7, 7, 7]}
    rows = [(p, float(v) if v is not None else None, n)
            for p, vals in places.items() for v, n in zip(vals, nation)]
    df = spark.createDataFrame(rows, "p string, x double, y double")
    got = {r.p: r.c for r in df.groupBy("p").agg(pearson("x", "y").alias("c")).collect()}
    assert math.isclose(got["A"], 1.0) and math.isclose(got["B"], -0.8)
    assert math.isclose(got["C"], 0.5) and got["D"] is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert single.select(pearson("x", "y")).first()[0] is None
