"""Panels as once known, their upkeep, and prices from several sources.  All values are made up for the test."""

from datetime import date, datetime
from pathlib import Path

from hearth.plans import names, panels, prices, upkeep
from hearth.schemas import PANEL_COLUMNS


def bar(day, close, scraped, scrape_id=1, **other):
    return {"scrape_id": scrape_id, "symbol": "SPX", "Open": "1,000", "High": "2,000", "Low": "900", "Close": close, "Adj_Close": close,
            "Volume": "5", "Time": day, "scraped_at": scraped} | other


def index(yr, period, value=1.0, **other):
    return {"hpi_type": "traditional", "hpi_flavor": "purchase-only", "frequency": "quarterly", "level": "State", "place_name": "Kestrel",
            "place_id": "KE", "yr": yr, "period": period, "index_nsa": value} | other


BARS = [bar("Nov 3, 2009", "1,100", datetime(2009, 12, 1)), bar("Nov 3, 2009", "1,500", datetime(2010, 1, 16), 2),  # corrected too late
        bar("Nov 4, 2009", "1,300", datetime(2010, 1, 15, 23, 59)), bar("Nov 5, 2009", "9,999", datetime(2011, 1, 1)),
        bar("Jan 4, 2010", "1,400", datetime(2010, 1, 5)), bar("Aug 4, 2009", "1,000", datetime(2009, 9, 1)), bar("Feb 2, 2009", "1", datetime(2009, 9, 1))]
RATES = [{"series_id": "FEDFUNDS", "DATE": day, "value": "2"} for day in ("2009-08-01", "2009-11-01", "2010-02-01")]
INDEX = [index(2009, 3), index(2009, 4), index(2010, 1)]


def test_panel_as_of_hides_later_scrapes(spark, landed):
    source = landed(hpi_master=INDEX, price_bars=BARS, rate_observations=RATES)
    early = {(r.yr, r.period): r.avg_close for r in panels.panel_as_of(spark, source, "2010-01-15").collect()}
    assert early == {(2009, 3): 1000.0, (2009, 4): 1200.0}
    today = sorted(panels.build_quarterly_panel(spark, source).collect())
    assert sorted(panels.panel_as_of(spark, source, "2030-01-01").collect()) == today and len(today) == 3


def test_every_row_is_accounted_for(spark, landed):
    rows = [*INDEX, INDEX[0], INDEX[0], index(2009, 3, float("nan")), index(2009, 3, None), index(2009, 2), index(2009, 1),
            index(2009, 3, frequency="monthly", level=None), index(2009, 3, level=None), index(2009, 3, level="Puerto Rico")]
    source = landed(hpi_master=rows, price_bars=BARS, rate_observations=RATES)
    found = {(r.yr, r.outcome): r.n_rows for r in panels.panel_row_accounting(spark, source).collect()}
    # The first quarter has prices but no rate, the second neither.
    assert found == {(2009, "kept"): 3, (2009, "repeat"): 3, (2009, "no market"): 1, (2009, "no rate"): 1, (2009, "not quarterly"): 1,
                     (2009, "no level"): 1, (2009, "excluded level"): 1, (2010, "kept"): 1}
    assert panels.build_quarterly_panel(spark, source).count() == 4


def test_refresh_rewrites_changed_quarters_only(spark, landed, tmp_path):
    source = landed(hpi_master=[*INDEX, index(2009, 3, place_name="Upland", index_sa=5.0)], price_bars=BARS, rate_observations=RATES)
    out = tmp_path / "published"
    upkeep.publish_by_quarter(panels.panel_as_of(spark, source, "2010-01-15"), str(out))

    def files():
        return {p.parent.name: (p.name, p.stat().st_mtime_ns) for p in Path(out).rglob("part-*") if "_retired" not in str(p)}

    before = files()
    assert upkeep.refresh_quarters(panels.build_quarterly_panel(spark, source), str(out)) == [
        (2009, 3, "unchanged", 2), (2009, 4, "changed", 1), (2010, 1, "added", 1)]
    after = files()
    assert after["quarter=2009-3"] == before["quarter=2009-3"] and after["quarter=2009-4"] != before["quarter=2009-4"]

    def published():
        return sorted(map(str, spark.read.parquet(str(out / upkeep.NAME)).select(*PANEL_COLUMNS).collect()))

    panel = panels.build_quarterly_panel(spark, source)
    assert published() == sorted(map(str, panel.collect()))
    assert {r[2] for r in upkeep.refresh_quarters(panel, str(out))} == {"unchanged"} and files() == after
    # Noise in the last digits is no change; a value that moves to the other column is; a quarter can go.
    noisy = panel.where("yr < 2010").selectExpr(*[f"{c} * (1 + 1e-12) AS {c}" if c in ("index_nsa", "avg_close") else c for c in PANEL_COLUMNS])
    assert [r[2] for r in upkeep.refresh_quarters(noisy, str(out))] == ["unchanged"] * 2
    assert len(published()) == 3
    moved = panel.where("yr < 2010").selectExpr(*["index_nsa AS index_sa" if c == "index_sa" else "index_sa AS index_nsa" if c == "index_nsa" else c
                                                 for c in PANEL_COLUMNS])
    assert [r[2] for r in upkeep.refresh_quarters(moved, str(out))] == ["changed"] * 2


def candles(symbol, day, close, requested, payload_id):
    seconds = int(datetime.fromisoformat(day + "T00:00:00+00:00").timestamp())
    body = '{"s": "ok", "t": [%d], "o": [1000], "h": [2000], "l": [900], "c": [%s]}' % (seconds, close)
    return {"payload_id": payload_id, "endpoint": "indices/candles", "symbol": symbol, "requested_at": requested, "status": 200, "body": body}


def test_three_sources(spark, landed):
    page = "<table><tr>%s</tr></table>" % "".join(f"<td>{c}</td>" for c in ["Nov 6, 2009", "1", "2", "1", "1.50", "1.5", "7"])
    source = landed(
        price_bars=[bar("Nov 3, 2009", "1,100.00", datetime(2009, 12, 1), symbol=" spx"), bar("Nov 4, 2009", "-", datetime(2009, 12, 1)),
                    bar("Nov 5, 2009", "1,200", datetime(2009, 11, 5, 23)), bar("Nov 9, 2009", "1", datetime(2009, 12, 1), symbol="OTHER")],
        api_payloads=[candles("SPX", "2009-11-03", "1100.004", datetime(2010, 1, 1), 1), candles("spx ", "2009-11-03", "7", datetime(2009, 12, 1), 9),
                      candles("SPX", "2009-11-05", "1250", datetime(2010, 1, 1), 2), candles(None, "2009-11-05", "1", datetime(2010, 1, 1), 3)],
        price_pages=[{"page_id": 1, "symbol": "SPX", "fetched_at": datetime(2010, 1, 1), "html": page}])
    found = {(r.symbol, r.trade_date.day): r for r in prices.reconcile_daily_bars(spark, source).collect()}
    assert len(found) == 5
    both, alone, differ, saved = (found["SPX", day] for day in (3, 4, 5, 6))
    assert (both.in_scraped, both.in_candles, both.in_pages, both.agrees) == (True, True, False, True) and 0.003 < both.max_diff < 0.005
    assert (alone.in_scraped, alone.scraped_close, alone.max_diff, alone.agrees) == (True, None, None, None)
    assert (differ.max_diff, differ.agrees) == (50.0, False)
    assert (saved.in_scraped, saved.in_pages, saved.pages_close) == (False, True, 1.5)

    best = {(r.symbol, r.trade_date.day): (r.close, r.source, r.settled) for r in prices.consolidate_daily_bars(spark, source).collect()}
    # The scraped bar of the 5th was fetched that day, and that of the 4th lacks a price.
    assert best == {("SPX", 3): (1100.0, "scraped", True), ("SPX", 4): (None, "scraped", False), ("SPX", 5): (1250.0, "candles", True),
                    ("SPX", 6): (1.5, "pages", True), ("OTHER", 9): (1.0, "scraped", True)}
    missing = [tuple(r) for r in prices.plan_price_backfill(spark, source).collect()]
    assert missing == [("SPX", date(2009, 11, 9), date(2009, 11, 9), 1)]


def test_versions_of_a_day(spark, landed):
    times = [datetime(2010, 1, n) for n in range(1, 6)]
    rows = [bar("Nov 3, 2009", close, when, n) for n, (close, when) in enumerate(zip(["1", "1.0", "2", "-", "1"], times))]
    source = landed(price_bars=[*rows, rows[1], rows[3], bar("total", "1", times[0])])
    versions = prices.daily_bar_versions(spark, source)
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    found = versions.orderBy("version").collect()
    assert [(r.close, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_scrapes) for r in found] == [
        (1.0, 1, 3, 2), (2.0, 3, 4, 1), (None, 4, 5, 1), (1.0, 5, None, 1)]


def test_suggested_names(spark):
    places = spark.createDataFrame([(n,) for n in ["São Verde", "Sao  Verdes", "Lowmoor", "Lowmore", "Upland", "  ", None, "́"]], "place_name string")
    found = names.suggest_names(places, ["SAO VERDE", "Lowmor", "upland ", "", "Lowmor"], 2).orderBy("asked_name", "rank").collect()
    assert [tuple(r) for r in found if r.asked_name != "upland "] == [
        ("Lowmor", 1, "Lowmoor", 1), ("Lowmor", 2, "Lowmore", 1), ("SAO VERDE", 1, "São Verde", 0), ("SAO VERDE", 2, "Sao  Verdes", 1)]
    assert [tuple(r) for r in found if r.asked_name == "upland "][0] == ("upland ", 1, "Upland", 0)
    assert names.suggest_names(places, [""], 2).count() == 0
