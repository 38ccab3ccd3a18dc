"""Reports, correlations and profiles over a few source rows, with results worked out by hand.

The prices, rates, responses and pages are made up for the test.
"""

from collections import Counter
from datetime import date, datetime
from statistics import correlation

import pytest

from hearth.plans import analysis, models, panels, reports
from hearth.schemas import SOURCE_SCHEMAS

NATION, STATE, METRO = "USA or Census Division", "State", "MSA"
BOUGHT, ALL = "purchase-only", "all-transactions"
CLOSES = {2008: 1000.0, 2010: 1200.0, 2019: 3000.0, 2020: 3500.0, 2021: 4500.0}
RATES = {2008: 1.5, 2010: 0.5, 2019: 2.0, 2020: 0.25, 2021: 0.25}

#: Fourth quarters: level, flavor, place, and by year the plain and the seasonally adjusted index.
SERIES = [
    (STATE, BOUGHT, "Kestrel", {2008: (100.0, 101.0), 2010: (110.0, 111.0), 2012: (1.0, 1.0), 2019: (200.0, 201.0),
                                2020: (220.0, 221.0), 2021: (231.0, None)}),  # 2012 has no prices
    (STATE, BOUGHT, "Northfield", {2008: (50.0, None), 2010: (40.0, 41.0), 2021: (60.0, 61.0)}),
    (STATE, BOUGHT, "Upland", {2010: (10.0, 12.0)}),
    (STATE, ALL, "Kestrel", {2019: (300.0, 301.0)}),
    (NATION, BOUGHT, "United States", {y: (v, v + 1) for y, v in zip(CLOSES, (10.0, 20.0, 30.0, 40.0, 50.0))}),
    (NATION, ALL, "United States", {2008: (7.0, None)}),
    (METRO, ALL, "Alpha City", {2008: (80.0, None), 2010: (100.0, None)}),
    (METRO, BOUGHT, "Alpha City", {2008: (5.0, None), 2010: (10.0, None), 2019: (None, None)}),
    ("Puerto Rico", BOUGHT, "Puerto Rico", {2010: (9.0, 9.0)}),
]

RECORDS = ('{"data": [{"record_date": "2008-10-31", "security_desc": "Bills", "avg_interest_rate_amt": "2.0"},'
           ' {"record_date": "2008-11-30", "security_desc": "Bills", "avg_interest_rate_amt": "4.0"}]}')
CANDLE = '{"s": "ok", "t": [1225497600], "o": [1], "h": [5], "l": [1], "c": [%d]}'
PAGE = "<table><tr>%s</tr><tr><td>Dividend</td></tr></table>" % "".join(
    f"<td>{c}</td>" for c in ["Oct 3, 2008", "1,000", "1,300", "900", "1,100", "1,100", "5"])


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    index = [{"hpi_type": "traditional", "hpi_flavor": flavor, "frequency": "quarterly", "level": level, "place_name": place,
              "place_id": place[:2], "yr": year, "period": 4, "index_nsa": plain, "index_sa": adjusted}
             for level, flavor, place, years in SERIES for year, (plain, adjusted) in years.items()]
    bars = [{"scrape_id": 1, "symbol": "SPX", "Open": "1,000", "Close": str(close + step), "High": str(close + 200), "Low": "900",
             "Adj_Close": "1", "Volume": "5", "Time": f"Oct {day}, {year}", "scraped_at": datetime(2022, 1, 1)}
            for year, close in CLOSES.items() for day, step in ((3, -100), (4, 100))]
    tables = {
        "hpi_master": [*index, index[0], index[0] | {"frequency": "monthly"}],
        "price_bars": bars,
        "rate_observations": [{"series_id": "FEDFUNDS", "DATE": f"{year}-{month}-01", "value": str(rate + step)}
                              for year, rate in RATES.items() for month, step in ((10, -0.25), (11, 0.25))],
        "monthly_values": [{"dataset_code": "SP500_REAL_PRICE_MONTH", "Date": day, "Value": value}
                           for day, value in (("2008-10-31", 900.0), ("2008-11-30", 1000.0))],
        "api_payloads": [
            *({"payload_id": i, "endpoint": "avg_interest_rates", "status": 200, "body": RECORDS} for i in (1, 2)),
            *({"payload_id": close, "endpoint": "indices/candles", "symbol": "X", "requested_at": datetime(2022, 1, close),
               "status": 200, "body": CANDLE % close} for close in (4, 3))],
        "price_pages": [{"page_id": 1, "symbol": "SPX", "fetched_at": datetime(2022, 1, 1), "html": PAGE}],
    }
    folder = str(tmp_path_factory.mktemp("sources"))
    for name, rows in tables.items():
        schema = SOURCE_SCHEMAS[name]
        (spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)
         .coalesce(1).write.parquet(f"{folder}/{name}.parquet"))
    return folder


def values(frame, *columns):
    """Rows of the named columns (all, if none), in the order given by the job."""
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in frame.select(*columns or ["*"]).collect()]


def test_state_reports(spark, source):
    assert values(reports.state_snapshot(spark, source)) == [(2008, 4, "Northfield", 50.0), (2008, 4, "Kestrel", 100.0)]
    assert values(reports.state_years_nsa(spark, source)) == [
        (2008, 4, "Kestrel", 100.0), (2010, 4, "Kestrel", 110.0), (2008, 4, "Northfield", 50.0), (2010, 4, "Northfield", 40.0),
        (2010, 4, "Upland", 10.0)]
    assert values(reports.state_years_sa(spark, source)) == [
        (2008, 4, "Kestrel", 101.0), (2010, 4, "Kestrel", 111.0), (2010, 4, "Northfield", 41.0), (2010, 4, "Upland", 12.0)]
    compared = {(2008, 4, "Kestrel", 101.0), (2010, 4, "Kestrel", 111.0), (2019, 4, "Kestrel", 201.0), (2020, 4, "Kestrel", 221.0),
                (2010, 4, "Northfield", 41.0), (2021, 4, "Northfield", 61.0)}
    assert set(values(reports.compare_places_history(spark, source))) == compared
    assert set(values(reports.state_history_sa(spark, source))) == compared | {(2010, 4, "Upland", 12.0)}
    assert Counter(values(reports.rate_history_by_state(spark, source))) == {
        (2008, 1.5): 2, (2010, 0.5): 3, (2019, 2.0): 1, (2020, 0.25): 1, (2021, 0.25): 2}
    flavors = values(reports.state_years_all_flavors(spark, source), "yr", "place_name", "index_sa")
    assert flavors[0] == (2021, "Northfield", 61.0)
    assert set(flavors[1:]) == {(2019, "Kestrel", 201.0), (2019, "Kestrel", 301.0)}


def test_changes(spark, source):
    assert set(values(reports.state_two_year_change(spark, source))) == {("Kestrel", 10.0), ("Northfield", -20.0)}
    assert values(reports.metro_two_year_change(spark, source)) == [("Al", "Alpha City", 25.0)]
    assert set(values(reports.watchlist_changes(spark, source))) == {
        ("Kestrel", 2019, None), ("Kestrel", 2020, 10.0), ("Kestrel", 2021, 5.0)}
    assert set(values(reports.state_forward_change(spark, source))) == {
        (2020, "Kestrel", 5.0), (2021, "Kestrel", None), (2021, "Northfield", None)}
    beside_rate = values(reports.state_change_vs_rate_change(spark, source))
    assert {("Kestrel", 2008, None, None), ("Kestrel", 2010, 10.0, -1.0), ("Northfield", 2010, -20.0, -1.0),
            ("Northfield", 2021, 50.0, -0.25)} < set(beside_rate)
    assert len(beside_rate) == 9
    assert set(values(reports.metro_yearly_change_leaders(spark, source))) == {
        (2010, "largest", 1, "Al", "Alpha City", 25.0), (2010, "smallest", 1, "Al", "Alpha City", 25.0)}


def test_national_and_market_series(spark, source):
    trends = values(reports.national_trends(spark, source))
    assert len(trends) == 6
    assert ("traditional", ALL, date(2008, 10, 1), 7.0, None, 1000.0, 1200.0, 900.0, 1.5) in trends
    assert set(values(reports.macro_series(spark, source))) == {
        (date(year, 10, 1), year, 4, close, close + 200, 900.0, RATES[year]) for year, close in CLOSES.items()}
    beside = set(values(reports.states_with_national_benchmark(spark, source)))
    assert {("Kestrel", 2008, 4, 100.0, 10.0), ("Upland", 2010, 4, 10.0, 20.0)} < beside and len(beside) == 9
    quarters = [(year, 4, 1000.0, close, close + 200, 900.0) for year, close in CLOSES.items()]
    columns = ["yr", "period", "avg_open", "avg_close", "max_high", "min_low"]
    assert values(panels.latest_quarterly_market(spark, source), *columns) == quarters
    assert sorted(values(panels.quarterly_market_all_symbols(spark, source), *columns)) == quarters
    assert values(panels.quarterly_monthly_means(spark, source), "yr", "period", "mean_value") == [(2008, 4, 950.0)]
    assert sorted(values(panels.quarterly_rates_all_series(spark, source), "yr", "rate")) == sorted(RATES.items())
    local = values(panels.build_local_panel(spark, source), "level")
    assert Counter(local) == {(STATE,): 10, (METRO,): 5}


def test_correlations(spark, source):
    nation = [10.0, 20.0, 30.0, 40.0, 50.0]
    kestrel = round(correlation([100, 110, 200, 220, 231], nation), 6)
    northfield = round(correlation([50, 40, 60], [10, 20, 50]), 6)
    by_state = {row[0]: row[1:] for row in values(analysis.corr_states_vs_nation(spark, source), "place_name", "n", "corr")}
    assert by_state == {"Kestrel": (5, kestrel), "Northfield": (3, northfield), "Upland": (1, None)}
    assert values(analysis.most_correlated_states(spark, source)) == [(1, "Kestrel", kestrel), (2, "Northfield", northfield)]
    assert values(analysis.least_correlated_states(spark, source)) == [(2, "Kestrel", kestrel), (1, "Northfield", northfield)]

    close, rate = (round(correlation(nation, list(side.values())), 6) for side in (CLOSES, RATES))
    assert set(values(analysis.corr_national_market_rate(spark, source))) == {(BOUGHT, 5, close, rate), (ALL, 1, None, None)}
    macro = {row[:3]: row[3] for row in values(analysis.corr_matrix_macro(spark, source))}
    assert macro[BOUGHT, "index_nsa", "avg_close"] == macro[BOUGHT, "avg_close", "index_nsa"] == close
    assert macro[BOUGHT, "min_low", "min_low"] is None and macro[BOUGHT, "index_sa", "index_nsa"] == 1.0
    since = {row[:3]: row[3] for row in values(analysis.corr_matrix_since(spark, source))}
    assert since[date(2009, 1, 1), "index_nsa", "avg_close"] == round(correlation(nation[1:], list(CLOSES.values())[1:]), 6)

    states = {row[:2]: row[2:] for row in values(analysis.corr_states_matrix(spark, source))}
    assert len(states) == 16 and states["Kestrel", "USA"] == states["USA", "Kestrel"] == (5, kestrel)
    assert states["Upland", "Upland"] == (1, None) and states["Northfield", "Northfield"] == (3, 1.0)
    regions = {row[:2]: row[2:] for row in values(analysis.corr_regions_market(spark, source))}
    assert regions["United States", "avg_close"] == (5, close) and regions["min_low", "avg_close"] == (5, None)
    assert set(values(analysis.corr_regions_rate(spark, source))) == {("United States", 5, rate), ("fed_interest_rate", 5, 1.0)}
    assert sorted(values(analysis.complete_metro_quarters(spark, source), "yr", "period", "n_series")) == [(2008, 4, 2), (2010, 4, 2)]
    assert values(analysis.corr_metros_vs_nation_complete(spark, source)) == [("Al", "Alpha City", 2, 1.0)]


def test_profiles(spark, source):
    assert values(analysis.panel_shape(spark, source)) == [(21, 15)]
    assert (STATE, BOUGHT, 3, 9) in values(analysis.count_places(spark, source))
    assert {("level", "Puerto Rico", 1), ("frequency", "monthly", 1), ("level", STATE, 13)} < set(
        values(analysis.distinct_dimension_values(spark, source)))
    assert (STATE, BOUGHT, 2021, 4, 3, 1) in values(analysis.series_freshness(spark, source))
    described = {row[0]: row[1:] for row in values(analysis.describe_quarterly_rate(spark, source), "column_name", "n", "mean", "min", "q50", "max")}
    assert described["fed_interest_rate"] == (5, 0.9, 0.25, 0.5, 2.0)


def test_model_inputs(spark, source):
    features = values(models.regression_features(spark, source), "place_name", "yr", "avg_close", "fed_interest_rate", "label")
    assert set(features) == {("Kestrel", 2019, 3000.0, 2.0, 300.0), ("United States", 2008, 1000.0, 1.5, 7.0),
                             ("Alpha City", 2008, 1000.0, 1.5, 80.0), ("Alpha City", 2010, 1200.0, 0.5, 100.0)}
    assert values(models.forecast_history(spark, source)) == [("United States", date(2008, 12, 1), 7.0)]
