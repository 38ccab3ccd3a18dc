"""How series move: planted leads, peers, breaks and holes are found.  All values are made up for the test."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from hearth.operators.clusters import group_profiles
from hearth.operators.forecast import fit_predict, past_misses, quarter_ends_after_date
from hearth.operators.peers import closest_series, pair_correlation
from hearth.operators.segments import PRICE, SHORTEST, best_split
from hearth.plans import cycles, models

SERIES = {"hpi_type": "traditional", "hpi_flavor": "purchase-only", "frequency": "quarterly", "level": "MSA"}


def index_rows(place, values, first=4 * 2000 + 1, **other):
    """Index rows of one place from a quarter number on; a missing value is None, a missing row ``...``."""
    return [SERIES | {"place_name": place, "place_id": place[:2], "yr": (first + i - 1) // 4, "period": (first + i - 1) % 4 + 1, "index_nsa": v}
            | other for i, v in enumerate(values) if v is not ...]


def test_planted_lead_is_found(spark):
    rng = np.random.default_rng(5)
    close, rate = rng.uniform(50, 150, 60), rng.uniform(0, 5, 60)
    follower = [100.0] * 3 + [float(v) for v in close[:-3]]  # three quarters behind the market
    hpi = index_rows("follows", follower) + index_rows("holes", [*follower[:30], ..., 0.0, None, *follower[33:]]) + index_rows("short", [1.0])
    columns = list(hpi[0])
    quarters = [(2000 + i // 4, i % 4 + 1, float(c), float(r)) for i, (c, r) in enumerate(zip(close, rate))]
    found = cycles.lagged_correlations(spark.createDataFrame([tuple(r[c] for c in columns) for r in hpi], columns),
                                       spark.createDataFrame(quarters, "yr int, period int, avg_close double, fed_interest_rate double"), 8)
    by = {(r.place_name, r.lag): r for r in found.collect()}
    assert len(by) == 27
    assert max(range(9), key=lambda lag: by["follows", lag].corr_market) == 3
    assert by["follows", 3].corr_market == pytest.approx(1) and by["follows", 3].n_market == 60 - 4 - 3
    assert by["follows", 0].n_rate == 56
    # Three unusable quarters take away their own change and the one a year later.
    assert by["holes", 3].n_market == 53 - 6 and by["holes", 3].corr_market == pytest.approx(1)
    assert (by["short", 0].n_market, by["short", 0].corr_market) == (0, None)


@pytest.mark.parametrize("blocks", [1, 4])
def test_peers_equal_all_pairs(spark, blocks):
    rng = np.random.default_rng(2)
    series = {}
    for i in range(40):
        values = rng.normal(size=60).cumsum() + 1000.0 * (i % 3)
        values[rng.random(60) < 0.2] = np.nan
        series[f"m{i:02}"] = values
    series["copy"] = series["m05"].copy()
    series["flat"] = np.where(np.arange(60) < 50, 7.0, np.nan)
    series["flat then not"] = np.where(np.arange(60) < 50, 0.1, rng.normal(size=60) * 1e6)
    series["short"] = np.where(np.arange(60) < 19, rng.normal(size=60), np.nan)
    rows = [(name[:3], name, [(i, float(v)) for i, v in enumerate(values) if v == v]) for name, values in series.items()]
    frame = spark.createDataFrame(rows, "place_id string, place_name string, points array<struct<at: int, value: double>>")
    want = {}
    for a, b in combinations(sorted(series), 2):
        n = int((~np.isnan(series[a]) & ~np.isnan(series[b])).sum())
        corr = pair_correlation(series[a], series[b])
        if n >= 20 and corr is not None:
            want.setdefault(a, []).append((-round(corr, 9), b, n))
            want.setdefault(b, []).append((-round(corr, 9), a, n))
    got = {}
    for r in closest_series(frame, 5, blocks).orderBy("place_name", "rank").collect():
        got.setdefault(r.place_name, []).append((-round(r["corr"], 9), r.peer_name, r.n))
    assert got == {name: sorted(found)[:5] for name, found in want.items()}
    assert got["copy"][0][1] == "m05" and "short" not in got and "flat" not in got


def plain_split(x, y):
    """The best of all splits, tried one by one."""
    def cost(a, b):
        return np.polyfit(x[a:b], y[a:b], 1, full=True)[1].sum()

    best = []
    for more in range(len(x) // SHORTEST):
        for inner in combinations(range(SHORTEST, len(x) - SHORTEST + 1), more):
            edges = [0, *inner, len(x)]
            if min(np.diff(edges)) >= SHORTEST:
                best.append((round(sum(map(cost, edges, edges[1:])) + PRICE * (more + 1), 9), more, inner))
    return list(min(best)[2])


def test_best_split_equals_all_splits():
    rng = np.random.default_rng(4)
    for size in (8, 15, 16, 23, 30):
        x = np.sort(rng.choice(60, size, replace=False)).astype(float)
        for y in (rng.normal(size=size) * 0.2, np.zeros(size), np.where(np.arange(size) < 9, 0.02 * x, 3 - 0.01 * x)):
            assert [first for first, _, _ in best_split(x, y)][1:] == plain_split(x, y)


def test_planted_breaks_are_found(spark, landed):
    pace = [0.01] * 20 + [-0.03] * 12 + [0.02] * 16
    grown = [float(v) for v in 100 * np.exp(np.cumsum(pace))]
    rows = index_rows("grows", grown) + index_rows("times ten", [10 * v for v in grown]) + index_rows("short", [1.0] * 7)
    source = landed(hpi_master=[*rows, rows[0], *index_rows("bad", [0.0, None, -1.0] * 9)])
    found = cycles.series_breakpoints(spark, source).orderBy("place_name", "segment").collect()
    parts = [(r.segment, r.first_quarter, r.last_quarter, r.n_quarters, round(r.yearly_growth_pct, 6)) for r in found]
    growth = [round(100 * (np.exp(4 * step) - 1), 6) for step in (0.01, -0.03, 0.02)]
    assert parts[:3] == parts[3:] and len(parts) == 6  # a constant factor changes nothing
    assert [p[4] for p in parts[:3]] == growth
    # The peak lies on both lines; the earlier start wins.
    assert parts[0][:4] == (1, date(2000, 1, 1), date(2004, 7, 1), 19) and parts[2][2] == date(2011, 10, 1)


def test_series_are_shuffled_once(spark, landed):
    rows = index_rows("no id", [1.0] * 8, place_id=None) + index_rows("id", [2.0] * 8)
    source = landed(hpi_master=[*rows, *rows, *[r | {"level": None} for r in rows]])
    for job, n_rows in ((cycles.series_breakpoints, 1), (cycles.seasonally_adjust_index, 8)):
        found = job(spark, source)
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
        assert sorted(r.place_name for r in found.collect()) == ["id"] * n_rows + ["no id"] * n_rows


def test_gaps(spark, landed):
    monthly = [r | {"yr": 2001, "period": p, "frequency": "monthly"} for p, r in zip((1, 2, 12), index_rows("months", [5.0, 6.0, 7.0]))]
    rows = index_rows("two gaps", [None, 1.0, ..., 0.0, 2.0, 3.0, None, 4.0, ...]) + index_rows("whole", [1.0, 2.0]) + monthly
    source = landed(hpi_master=[*rows, rows[2], rows[0] | {"period": 7}])
    found = [tuple(r)[4:5] + tuple(r)[6:] for r in cycles.series_gaps(spark, source).orderBy("place_name", "first_missing").collect()]
    assert found == [("months", date(2001, 3, 1), date(2001, 11, 1), 9, 0, 6.0, 7.0),
                     ("two gaps", date(2000, 7, 1), date(2000, 10, 1), 2, 1, 1.0, 2.0),
                     ("two gaps", date(2001, 7, 1), date(2001, 7, 1), 1, 1, 3.0, 4.0)]


def test_season_is_taken_out(spark, landed):
    season = [0.9, 1.0, 1.2, 0.9]
    source = landed(hpi_master=index_rows("seasonal", [100 * season[i % 4] for i in range(24)]) + index_rows("short", [1.0] * 6))
    rows = cycles.seasonally_adjust_index(spark, source).collect()
    assert {r.seasonal_factor for r in rows if r.place_name == "short"} == {None}
    assert {round(r.index_adjusted, 6) for r in rows if r.place_name == "seasonal"} == {100.0}


def test_forecast_scores(spark, landed):
    quarters = [(y, q) for y in range(2010, 2022) for q in (1, 2, 3, 4)]
    market = [{"scrape_id": 1, "symbol": "SPX", "Open": "1", "Close": "1", "High": "1", "Low": "1", "Time": f"{m} 3, {y}",
               "scraped_at": pd.Timestamp("2023-01-01").to_pydatetime()} for y, q in quarters for m in [["Jan", "Apr", "Jul", "Oct"][q - 1]]]
    rates = [{"series_id": "FEDFUNDS", "DATE": f"{y}-{3 * q:02}-01", "value": "1"} for y, q in quarters]
    known = [100.0 + i for i in range(36)]

    def scores(after):
        hpi = (index_rows("grows", known + after, 4 * 2010 + 1) + index_rows("new", [5.0] * 9, 4 * 2017 + 1)
               + index_rows("later", [5.0] * 4, 4 * 2019 + 1) + index_rows("ended", known, 4 * 2010 + 1))
        found = models.forecast_accuracy(spark, landed(hpi_master=hpi, price_bars=market, rate_observations=rates)).collect()
        return {r.place_name: tuple(r)[6:] for r in found}

    after = [200.0, 0.0, None] + [150.0] * 9
    got = scores(after)
    assert set(got) == {"grows", "new"}  # the others have no history or no outcome
    counted = [200.0] + [150.0] * 8  # the horizon ends with the third quarter of 2021
    history = pd.DataFrame({"ds": [date(2010 + i // 4, 3 * (i % 4) + 3, 3) for i in range(36)], "y": known})
    assert got["grows"][:2] == pytest.approx((9, np.mean([100 * (v - 135) / v for v in counted])))
    doubled = scores([v and 2 * v for v in after])["grows"]
    # The same forecast is measured against other outcomes: the errors tell its mean value in both cases.
    ahead = fit_predict(history, pd.DataFrame({"ds": quarter_ends_after_date(date(2018, 12, 3), 12)}))["predicted_index"]
    assert ahead.between(135, 150).all()
    for factor, found in ((1, got["grows"]), (2, doubled)):
        used = ahead.to_numpy()[[1, *range(4, 12)]]
        assert found[2] == pytest.approx(np.mean([100 * abs(factor * v - p) / (factor * v) for v, p in zip(counted, used)]), abs=0.2)
    assert got["new"][0] == 1 and got["new"][1] == 0.0


def test_places_with_like_cycles_share_a_cluster(spark):
    """Three planted histories with a little noise, one metro without a usable change, and missing values."""
    rng = np.random.default_rng(8)
    shapes = {"bust": [-9, -12, 3], "calm": [1, 1, 1], "boom": [8, 9, 12]}
    rows = []
    for name, changes in shapes.items():
        for i in range(7):
            level = 100.0
            for yr, change in zip(range(2005, 2009), [0, *changes]):
                level *= 1 + (change + rng.normal(0, 0.2)) / 100
                rows.append((name, f"{name}{i}", yr, None if (name, i, yr) == ("calm", 0, 2008) else level))
    rows += [("none", "none", 2005, 100.0), ("none", "none", 2006, 0.0), ("none", "none", 2008, 50.0)]
    table = spark.createDataFrame(rows, "place_id string, place_name string, yr int, index_nsa double")
    profiles, years = cycles.yearly_profiles(table, 2006, 2008)
    found = group_profiles(profiles, years, 3).toPandas().set_index("place_name")
    assert len(found) == 21
    assert found.groupby("place_id")["cluster"].agg(set).to_dict() == {"bust": {1}, "calm": {2}, "boom": {3}}
    values = found.loc[found["place_id"] != "calm", "change_2008"].tolist() + found.loc[[f"calm{i}" for i in range(1, 7)], "change_2008"].tolist()
    assert found.loc["calm0", "change_2008"] == pytest.approx(np.mean(values))
    for _, group in found.groupby("cluster"):
        assert group["distance"].to_numpy() == pytest.approx(np.linalg.norm(group[years] - group[years].mean(), axis=1), abs=1e-8)


def test_clusters_of_few_and_equal_profiles(spark):
    table = spark.createDataFrame([(1.0, 0.0)] * 30 + [(1.0, 1.0), (9.0, 1.0)], "a double, b double")
    found = group_profiles(table, ["a", "b"], 5).collect()
    assert {(r.a, r.b): r.cluster for r in found} == {(1.0, 0.0): 1, (1.0, 1.0): 2, (9.0, 1.0): 3}
    assert all(r.distance == 0 for r in found) and len(found) == 32
    assert group_profiles(table.limit(0), ["a", "b"]).columns == ["a", "b", "cluster", "distance"]


def test_forecast_bounds_follow_past_misses():
    values = np.random.default_rng(4).uniform(50, 150, 30)
    values[[7, 20]] = np.nan
    valued = ~np.isnan(values)
    found = past_misses(np.arange(8000, 8030)[valued], values[valued], 40)
    widest = 0.0
    for ahead in range(1, 41):
        misses = [(values[i + ahead] - values[i] - ahead * (values[i] - values[i - 4]) / 4) / values[i] for i in range(4, 30 - ahead)]
        misses = [m for m in misses if m == m]
        widest = max(widest, np.mean(np.square(misses)) if misses else 0.0)
        assert found[ahead] == pytest.approx(widest * values[-1] ** 2)
    # A series that turned sharply before may do so again: its bounds are wider than a steady one's.
    dates, steady = quarter_ends_after_date(date(1979, 12, 31), 80), 100 + np.arange(80.0)
    turning = 100 + np.abs((np.arange(80.0) + 20) % 40 - 20) * 3
    width = [fit_predict(pd.DataFrame({"ds": dates, "y": y}), pd.DataFrame({"ds": quarter_ends_after_date(dates[-1], 12)}))
             .eval("predicted_upper_bounds - predicted_lower_bounds").iloc[-1] for y in (steady, turning)]
    assert width[0] < 1 and width[1] > 40
