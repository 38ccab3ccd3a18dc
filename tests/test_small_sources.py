"""Whole jobs over a few source rows, with results written by hand."""

from datetime import date, datetime

import pytest

from hearth.plans import panels, reports
from hearth.schemas import HPI_MASTER, MONTHLY_VALUES, PRICE_BARS, RATE_OBSERVATIONS, API_PAYLOADS

NATION, STATE = "USA or Census Division", "State"


def table(spark, folder, name, schema, rows):
    full = [tuple(row.get(field.name) for field in schema) for row in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Index rows of three quarters (2005 Q4 to 2006 Q4), one repeated, one without a level."""
    folder = str(tmp_path_factory.mktemp("sources"))

    def index(level, place, yr, period, value):
        return {"hpi_type": "traditional", "hpi_flavor": "purchase-only", "frequency": "quarterly", "level": level,
                "place_name": place, "place_id": place[:2], "yr": yr, "period": period, "index_nsa": value, "index_sa": value}

    table(spark, folder, "hpi_master", HPI_MASTER, [
        index(NATION, "United States", 2005, 4, 100.0), index(NATION, "United States", 2006, 4, 110.0),
        index(STATE, "Ohio", 2005, 4, 200.0), index(STATE, "Ohio", 2005, 4, 200.0), index(STATE, "Ohio", 2006, 4, 150.0),
        index(STATE, "Ohio", 2006, 1, 170.0), index(None, "Lost", 2006, 4, 1.0)])

    def bar(number, symbol, close, time, day):
        return {"scrape_id": number, "symbol": symbol, "Open": "1", "Close": close, "High": "1,300.5", "Low": "900",
                "Adj_Close": close, "Volume": "5", "Time": time, "scraped_at": datetime(2007, 1, day)}

    table(spark, folder, "price_bars", PRICE_BARS, [
        bar(1, " spx", "1,000", "Oct 3, 2005", 1), bar(2, "SPX", "1,200", "Oct 3, 2005", 2),  # the later scrape wins
        bar(3, "SPX", "1,300", "Nov 3, 2006", 1), bar(4, "SPX", "7", "footer", 1)])
    rate = lambda day, value: {"series_id": "FEDFUNDS", "DATE": day, "value": value}
    table(spark, folder, "rate_observations", RATE_OBSERVATIONS, [
        rate("2005-10-01", "4"), rate("2005-11-01", "5"), rate("2006-10-01", "6"), rate("2006-11-01", ".")])
    table(spark, folder, "monthly_values", MONTHLY_VALUES, [])
    table(spark, folder, "api_payloads", API_PAYLOADS, [])
    return folder


def test_panel(spark, small):
    rows = panels.build_quarterly_panel(spark, small).orderBy("place_name", "yr").collect()
    assert [(r.place_name, r.yr, r.index_nsa, r.avg_close, r.fed_interest_rate) for r in rows] == [
        ("Ohio", 2005, 200.0, 1200.0, 4.5), ("Ohio", 2006, 150.0, 1300.0, 6.0),
        ("United States", 2005, 100.0, 1200.0, 4.5), ("United States", 2006, 110.0, 1300.0, 6.0)]


def test_reports(spark, small):
    changes = reports.state_yearly_change(spark, small).collect()
    assert [r.place_name for r in changes if -25.0 in r[:]] == ["Ohio"]
    assert [r[:] for r in reports.regions_beside_market(spark, small).collect()] == [
        (date(2005, 10, 1), 100.0, 1200.0, 1300.5, 900.0, 4.5), (date(2006, 10, 1), 110.0, 1300.0, 1300.5, 900.0, 6.0)]
