"""Profiles: approximate quartile rank error, exact description, the wide regional table."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from conftest import source_dir
from hearth.operators.ingest import ingest_hpi
from hearth.operators.profile import describe_numeric
from hearth.plans import analysis, reports
from hearth.sources.tables import read_hpi_master


def test_approx_quartiles_within_rank_error(spark):
    d = source_dir("sf0.01")
    got = analysis.approx_index_quartiles(spark, d).collect()
    hpi = ingest_hpi(read_hpi_master(spark, d)).rows.where(
        "frequency = 'quarterly' AND index_nsa IS NOT NULL").select(
        "level", "hpi_flavor", "index_nsa").toPandas()
    for r in got:
        values = np.sort(hpi[(hpi.level == r.level) & (hpi.hpi_flavor == r.hpi_flavor)]
                         .index_nsa.to_numpy())
        assert r.n == len(values)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = np.searchsorted(values, q, side="left") + 1
            hi = np.searchsorted(values, q, side="right")
            assert hi >= lo, "quartile must be one of the group's values"
            target = p * r.n
            assert min(abs(k - target) for k in (lo, hi)) <= 0.01 * r.n + 1 or lo <= target <= hi


def test_describe_numeric_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = describe_numeric(df, ["v"]).first()
    assert (r.n, r.mean, r.min, r.max) == (4, 2.5, 1.0, 4.0)
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)
    assert math.isclose(r.std, np.std([1, 2, 3, 4], ddof=1))
    one = describe_numeric(spark.createDataFrame([(1.0,)], "v double"), ["v"]).first()
    assert one.std is None


def test_regional_trends_is_one_row_per_quarter(spark):
    df = reports.regional_trends(spark, source_dir("sf0.001"))
    assert df.columns[0] == "date" and "United States" in df.columns
    dates = [r.date for r in df.select("date").collect()]
    assert dates == sorted(set(dates)) and str(dates[0]) >= "1991-01-01"


def test_regional_trends_matches_a_pandas_pivot(spark):
    from hearth.plans import panels
    d = source_dir("sf0.01")
    got = reports.regional_trends(spark, d).toPandas().set_index("date").sort_index()
    p = panels.build_quarterly_panel(spark, d).where(
        "level = 'USA or Census Division' AND hpi_flavor = 'purchase-only' "
        "AND hpi_type = 'traditional'").toPandas()
    p["date"] = [dt.date(y, 3 * q - 2, 1) for y, q in zip(p.yr, p.period)]
    p = p[p.date >= dt.date(1991, 1, 1)]
    want = p.pivot(index="date", columns="place_name", values="index_nsa").sort_index()
    assert sorted(got.columns) == sorted(want.columns)
    assert list(got.index) == list(want.index)
    for c in want.columns:
        a, b = got[c].to_numpy(dtype=float), want[c].to_numpy(dtype=float)
        assert np.allclose(a, b, equal_nan=True)


def test_panel_schema_lists_panel_columns_in_order(spark):
    from hearth.schemas import PANEL
    rows = analysis.panel_schema(spark, source_dir("sf0.001")).orderBy("position").collect()
    assert [(r.position, r.col_name, r.data_type) for r in rows] == [
        (i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(PANEL.fields)]
    assert {r.data_type for r in rows} == {"string", "int", "double"}
