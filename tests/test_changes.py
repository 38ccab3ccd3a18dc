"""Percentage changes on the hand-sized state table, gaps and zero bases included."""

from __future__ import annotations

import math

from hearth.operators.changes import pct_change_between, pct_change_forward, pct_change_prior

KEY = ["place_name"]
# Fourth-quarter values of four invented places; missing years are missing rows.
ROWS = [("Alpha", 2007, 200.0), ("Alpha", 2008, 180.0), ("Alpha", 2009, 171.0),
        ("Alpha", 2010, 189.0), ("Beta", 2008, 100.0), ("Beta", 2010, 125.0),
        ("Gamma", 2008, 150.0), ("Delta", 2008, 0.0), ("Delta", 2010, 10.0)]


def frame(spark):
    return spark.createDataFrame([(p, y, 4, v) for p, y, v in ROWS],
                                 "place_name string, yr int, period int, index_nsa double")


def test_between_years_in_either_order(spark):
    for a, b in ((2008, 2010), (2010, 2008)):
        got = {r.place_name: r.pct_diff_2008_2010_4
               for r in pct_change_between(frame(spark), a, b, key=KEY).collect()}
        assert set(got) == {"Alpha", "Beta"}
        assert math.isclose(got["Alpha"], 5.0) and math.isclose(got["Beta"], 25.0)


def test_prior_year_spans_gaps(spark):
    got = {(r.place_name, r.yr): r.pct_diff_to_prior_year
           for r in pct_change_prior(frame(spark), 2007, 2010, key=KEY).collect()}
    assert got[("Alpha", 2007)] is None
    assert math.isclose(got[("Alpha", 2008)], -10.0)
    assert math.isclose(got[("Alpha", 2009)], -5.0)
    assert math.isclose(got[("Alpha", 2010)], 100 * (189 - 171) / 171)
    assert math.isclose(got[("Beta", 2010)], 25.0) and got[("Gamma", 2008)] is None
    assert got[("Delta", 2010)] is None


def test_forward_change_on_the_earlier_year(spark):
    got = {(r.place_name, r.yr): r.pct_diff
           for r in pct_change_forward(frame(spark), [2009, 2010], key=KEY).collect()}
    assert math.isclose(got[("Alpha", 2009)], 100 * (189 - 171) / 171)
    assert got[("Alpha", 2010)] is None and got[("Beta", 2010)] is None
