"""Named reports over the quarterly panel: state snapshots, histories and changes.

Each job takes ``(spark, source_dir)`` plus keyword parameters with the
defaults of the standing reports, builds the panel and slices it.  Filters on
level, flavor, quarter and year are plain predicates ahead of any window or
aggregate, so Catalyst keeps them below the joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.scalars import quarter_start
from hearth.operators.changes import (
    pct_change_between, pct_change_forward, pct_change_prior, with_prior_change,
)
from hearth.operators.filters import filter_periods, filter_places, select_series
from hearth.operators.joins import align_series, attach_benchmark, checked_broadcast, pivot_places
from hearth.operators.ranking import top_k_per_group
from hearth.plans.panels import QUARTERLY_PANEL_SQL, build_quarterly_panel
from hearth.schemas import (
    METRO_LEVEL, NATION, NATION_LEVEL, PURCHASE_ONLY, SERIES_KEY, STATE_LEVEL, TRADITIONAL,
    ALL_TRANSACTIONS,
)

# States of the standing watch list, as the analysts typed it: the misspelt
# 'Lowmor' and the empty name are kept and simply match nothing.
WATCHLIST = ["Alderra", "Brisca", "Kestrel", "Marisol", "Upland", "District of Avalon",
             "Lowmor", "Tidewater", "Juniper", "Zephyr Coast", ""]
COMPARED_PLACES = ["Kestrel", "Northfield"]


def state_slice(panel: DataFrame, flavor: str | None = PURCHASE_ONLY, period: int = 4) -> DataFrame:
    """Fourth-quarter state rows of one flavor (all flavors when ``flavor`` is None)."""
    return select_series(panel, level=STATE_LEVEL, flavor=flavor, period=period)


def state_snapshot(spark: SparkSession, source_dir: str, year: int = 2008) -> DataFrame:
    """Every state's fourth-quarter purchase-only index of one year, lowest first."""
    rows = filter_periods(state_slice(build_quarterly_panel(spark, source_dir)), years=[year])
    return (rows.select("yr", "period", "place_name", "index_nsa").distinct()
            .orderBy(F.asc_nulls_first("index_nsa"), "place_name"))


def state_years_nsa(spark: SparkSession, source_dir: str,
                    years: Sequence[int] = (2008, 2010)) -> DataFrame:
    """Fourth-quarter purchase-only unadjusted index of every state, by place and year."""
    rows = filter_periods(state_slice(build_quarterly_panel(spark, source_dir)), years=years)
    return (rows.select("yr", "period", "place_name", "index_nsa").distinct()
            .orderBy("place_name", "yr"))


def state_years_sa(spark: SparkSession, source_dir: str,
                   years: Sequence[int] = (2008, 2010)) -> DataFrame:
    """Distinct non-NULL seasonally adjusted fourth-quarter state index, by place and year."""
    rows = filter_periods(state_slice(build_quarterly_panel(spark, source_dir)), years=years)
    return (rows.where(F.col("index_sa").isNotNull())
            .select("yr", "period", "place_name", "index_sa").distinct()
            .orderBy("place_name", "yr"))


def state_history_sa(spark: SparkSession, source_dir: str, start: int = 2000,
                     end: int = 2022) -> DataFrame:
    """Seasonally adjusted fourth-quarter purchase-only state index over a year range."""
    rows = filter_periods(state_slice(build_quarterly_panel(spark, source_dir)), start=start, end=end)
    return rows.where(F.col("index_sa").isNotNull()).select("yr", "period", "place_name", "index_sa")


def compare_places_history(spark: SparkSession, source_dir: str,
                           places: Sequence[str] = tuple(COMPARED_PLACES),
                           start: int = 2000, end: int = 2022) -> DataFrame:
    """The seasonally adjusted history of chosen states side by side, in long form."""
    rows = filter_places(state_slice(build_quarterly_panel(spark, source_dir)), list(places))
    rows = filter_periods(rows, start=start, end=end)
    return rows.where(F.col("index_sa").isNotNull()).select("yr", "period", "place_name", "index_sa")


def rate_history_by_state(spark: SparkSession, source_dir: str, start: int = 2000,
                          end: int = 2022) -> DataFrame:
    """Fourth-quarter policy rate by year, repeated once per state row (not made distinct)."""
    rows = filter_periods(state_slice(build_quarterly_panel(spark, source_dir)), start=start, end=end)
    return rows.select("yr", "fed_interest_rate")


def state_years_all_flavors(spark: SparkSession, source_dir: str,
                            years: Sequence[int] = (2019, 2021)) -> DataFrame:
    """Non-NULL seasonally adjusted fourth-quarter state index of any flavor, newest first."""
    rows = filter_periods(state_slice(build_quarterly_panel(spark, source_dir), flavor=None),
                          years=years)
    return (rows.where(F.col("index_sa").isNotNull())
            .select("index_sa", "place_name", "yr", "period")
            .orderBy(F.desc("yr")))


def state_two_year_change(spark: SparkSession, source_dir: str, start_year: int = 2008,
                          end_year: int = 2010) -> DataFrame:
    """Each state's fourth-quarter purchase-only index change between two years."""
    rows = state_slice(build_quarterly_panel(spark, source_dir))
    change = pct_change_between(rows, start_year, end_year)
    return change.drop(*[c for c in SERIES_KEY if c != "place_name"])


def state_yearly_change(spark: SparkSession, source_dir: str, start_year: int = 2005,
                        end_year: int = 2008) -> DataFrame:
    """Each state's fourth-quarter purchase-only change on its previous year within a range."""
    rows = state_slice(build_quarterly_panel(spark, source_dir))
    return (pct_change_prior(rows, start_year, end_year)
            .select("place_name", "yr", "pct_diff_to_prior_year"))


def watchlist_changes(spark: SparkSession, source_dir: str,
                      places: Sequence[str] = tuple(WATCHLIST), start_year: int = 2017,
                      end_year: int = 2022) -> DataFrame:
    """Year-on-year fourth-quarter change for a watch list of states."""
    rows = filter_places(state_slice(build_quarterly_panel(spark, source_dir)), list(places))
    return (pct_change_prior(rows, start_year, end_year)
            .select("place_name", "yr", "pct_diff_to_prior_year"))


def state_forward_change(spark: SparkSession, source_dir: str,
                         years: Sequence[int] = (2020, 2021)) -> DataFrame:
    """Each state's forward fourth-quarter change, reported on the earlier year."""
    rows = state_slice(build_quarterly_panel(spark, source_dir))
    return pct_change_forward(rows, years).select("yr", "place_name", "pct_diff")


def metro_two_year_change(spark: SparkSession, source_dir: str, start_year: int = 2008,
                          end_year: int = 2010) -> DataFrame:
    """Every metro area's fourth-quarter all-transactions index change between two years."""
    rows = select_series(build_quarterly_panel(spark, source_dir), level=METRO_LEVEL,
                         flavor=ALL_TRANSACTIONS, hpi_type=TRADITIONAL)
    change = pct_change_between(rows, start_year, end_year)
    return change.select("place_id", "place_name", f"pct_diff_{min(start_year, end_year)}_"
                         f"{max(start_year, end_year)}_4")


def series_yearly_change(spark: SparkSession, source_dir: str, period: int = 4) -> DataFrame:
    """Fourth-quarter change on the previous year for every series and every year."""
    rows = build_quarterly_panel(spark, source_dir).where(F.col("period") == period)
    return (with_prior_change(rows)
            .select(*SERIES_KEY, "yr", "pct_diff_to_prior_year"))


def national_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The national series of every flavor by quarter date, with market and policy rate."""
    rows = select_series(build_quarterly_panel(spark, source_dir), level=NATION_LEVEL, place=NATION)
    return rows.select("hpi_type", "hpi_flavor", quarter_start().alias("date"), "index_nsa",
                       "index_sa", "avg_close", "max_high", "min_low", "fed_interest_rate")


def macro_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of market close, high, low and policy rate per quarter of the panel."""
    return _macro_series(build_quarterly_panel(spark, source_dir))


def _macro_series(panel: DataFrame) -> DataFrame:
    rows = panel.select("yr", "period", "avg_close", "max_high", "min_low", "fed_interest_rate").distinct()
    return rows.select(quarter_start().alias("date"), "yr", "period", "avg_close", "max_high",
                       "min_low", "fed_interest_rate")


def states_with_national_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's purchase-only index beside the national index of the same quarter."""
    panel = build_quarterly_panel(spark, source_dir)
    states = select_series(panel, level=STATE_LEVEL, flavor=PURCHASE_ONLY, hpi_type=TRADITIONAL)
    nation = select_series(panel, level=NATION_LEVEL, flavor=PURCHASE_ONLY, hpi_type=TRADITIONAL,
                           place=NATION)
    joined = attach_benchmark(states, nation, "index_nsa", "usa_index_nsa")
    return joined.select("place_name", "yr", "period", "index_nsa", "usa_index_nsa")


def state_change_vs_rate_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's fourth-quarter purchase-only change on its previous year beside the
    policy rate's change over the same years, in percentage points, to study rate sensitivity.

    The rate of a year is its fourth-quarter rate; its change is taken between
    the same two years as the state's (the state's previous row, even across
    a gap).  The rate table has one row per year, so it is broadcast after a
    size check.
    """
    rows = state_slice(build_quarterly_panel(spark, source_dir))
    changes = with_prior_change(rows).withColumn(
        "prev_yr", F.lag("yr").over(Window.partitionBy(*SERIES_KEY).orderBy("yr")))
    rate = (rows.select("yr", "fed_interest_rate").distinct()
            .select(F.col("yr").alias("r_yr"), F.col("fed_interest_rate").alias("r")))
    rate = checked_broadcast(rate)
    now = rate.select(F.col("r_yr").alias("yr"), F.col("r").alias("rate"))
    before = rate.select(F.col("r_yr").alias("prev_yr"), F.col("r").alias("prev_rate"))
    joined = changes.join(now, "yr", "left").join(before, "prev_yr", "left")
    return joined.select("place_name", "yr", "pct_diff_to_prior_year",
                         (F.col("rate") - F.col("prev_rate")).alias("rate_change"))


def metro_growth_vs_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each metro area's prices grow faster than those of the state or states in its name.

    Compares fourth-quarter all-transactions changes on the year before, over the years that have both.
    """
    panel = build_quarterly_panel(spark, source_dir)
    rows = select_series(panel, flavor=ALL_TRANSACTIONS, hpi_type=TRADITIONAL, period=4)

    def changes(level: str) -> DataFrame:
        return with_prior_change(rows.where(F.col("level") == level)).where("pct_diff_to_prior_year IS NOT NULL")

    # 'Calford-Norville, AB-CD (part)': the codes stand after the last comma, up to a parenthesis.
    codes = F.split(F.trim(F.substring_index(F.substring_index("place_name", ",", -1), "(", 1)), "-")
    metros = changes(METRO_LEVEL).where(F.col("place_name").contains(",")).select(
        "place_id", "place_name", "yr", F.col("pct_diff_to_prior_year").alias("own"), F.explode(F.array_distinct(codes)).alias("state_id"))
    states = changes(STATE_LEVEL).select(
        F.col("place_id").alias("state_id"), F.col("place_name").alias("state_name"), "yr", F.col("pct_diff_to_prior_year").alias("of_state"))
    return metros.join(states, ["state_id", "yr"]).groupBy("place_id", "place_name", "state_id", "state_name").agg(
        F.count("*").alias("n_years"), F.avg(F.col("own") - F.col("of_state")).alias("avg_gap"),
        F.count_if(F.col("own") > F.col("of_state")).alias("years_ahead"))


METRO_GROWTH_VS_STATE_SQL = f"""
WITH c AS (SELECT *, 100 * (index_nsa - before) / before AS change FROM (
             SELECT *, lag(index_nsa) OVER (PARTITION BY level, place_name, place_id ORDER BY yr) AS before
             FROM ({QUARTERLY_PANEL_SQL}) WHERE period = 4 AND hpi_flavor = 'all-transactions' AND hpi_type = 'traditional')
           WHERE before <> 0 AND index_nsa IS NOT NULL),
m AS (SELECT DISTINCT place_id, place_name, yr, change,
             unnest(string_split(trim(string_split(string_split(place_name, ',')[-1], '(')[1]), '-')) AS state_id
      FROM c WHERE level = 'MSA' AND contains(place_name, ','))
SELECT m.place_id, m.place_name, m.state_id, s.place_name AS state_name, count(*) AS n_years, avg(m.change - s.change) AS avg_gap,
       count(*) FILTER (m.change > s.change) AS years_ahead
FROM m JOIN c s ON s.level = 'State' AND s.place_id = m.state_id AND s.yr = m.yr GROUP BY ALL
"""


def metro_yearly_change_leaders(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Per year, the ``k`` metro areas with the largest and the ``k`` with the smallest
    fourth-quarter all-transactions change on their previous year (a top-k report)."""
    rows = select_series(build_quarterly_panel(spark, source_dir), level=METRO_LEVEL,
                         flavor=ALL_TRANSACTIONS, hpi_type=TRADITIONAL, period=4)
    changes = with_prior_change(rows).select("place_id", "place_name", "yr",
                                             "pct_diff_to_prior_year")
    change = F.col("pct_diff_to_prior_year")
    # Both sides are ranked in one pass, lowest order first.
    sides = changes.select("*", F.inline(F.array(
        F.struct(F.lit("largest").alias("side"), (-change).alias("_order")),
        F.struct(F.lit("smallest").alias("side"), change.alias("_order")))))
    return (top_k_per_group(sides, ["yr", "side"], k, "_order", "place_id", highest=False)
            .select("yr", "side", "rank", "place_id", "place_name", "pct_diff_to_prior_year"))


# --------------------------------------------- the same results in DuckDB SQL

_PANEL_CTE = f"WITH panel AS ({QUARTERLY_PANEL_SQL})\n"
_STATE_PO4 = "level = 'State' AND hpi_flavor = 'purchase-only' AND period = 4"

STATE_SNAPSHOT_SQL = _PANEL_CTE + f"""
SELECT DISTINCT yr, period, place_name, index_nsa FROM panel WHERE {_STATE_PO4} AND yr = 2008
ORDER BY index_nsa NULLS FIRST, place_name"""

STATE_YEARS_NSA_SQL = _PANEL_CTE + f"""
SELECT DISTINCT yr, period, place_name, index_nsa FROM panel WHERE {_STATE_PO4} AND yr IN (2008, 2010)
ORDER BY place_name, yr"""

STATE_YEARS_SA_SQL = _PANEL_CTE + f"""
SELECT DISTINCT yr, period, place_name, index_sa FROM panel
WHERE {_STATE_PO4} AND yr IN (2008, 2010) AND index_sa IS NOT NULL ORDER BY place_name, yr"""

STATE_HISTORY_SA_SQL = _PANEL_CTE + f"""
SELECT yr, period, place_name, index_sa FROM panel
WHERE {_STATE_PO4} AND yr BETWEEN 2000 AND 2022 AND index_sa IS NOT NULL"""

COMPARE_PLACES_HISTORY_SQL = _PANEL_CTE + f"""
SELECT yr, period, place_name, index_sa FROM panel
WHERE {_STATE_PO4} AND yr BETWEEN 2000 AND 2022 AND index_sa IS NOT NULL
  AND place_name IN ('Kestrel', 'Northfield')"""

RATE_HISTORY_BY_STATE_SQL = _PANEL_CTE + f"""
SELECT yr, fed_interest_rate FROM panel WHERE {_STATE_PO4} AND yr BETWEEN 2000 AND 2022"""

STATE_YEARS_ALL_FLAVORS_SQL = _PANEL_CTE + """
SELECT index_sa, place_name, yr, period FROM panel
WHERE level = 'State' AND period = 4 AND yr IN (2019, 2021) AND index_sa IS NOT NULL
ORDER BY yr DESC"""

STATE_TWO_YEAR_CHANGE_SQL = _PANEL_CTE + f"""
SELECT place_name, 100.0 * (v2010 - v2008) / NULLIF(v2008, 0) AS pct_diff_2008_2010_4 FROM (
  SELECT place_name, max(CASE WHEN yr = 2008 THEN index_nsa END) AS v2008,
         max(CASE WHEN yr = 2010 THEN index_nsa END) AS v2010
  FROM panel WHERE {_STATE_PO4} AND yr IN (2008, 2010) GROUP BY place_name)
WHERE 100.0 * (v2010 - v2008) / NULLIF(v2008, 0) IS NOT NULL"""

_PRIOR_CHANGE = ("100.0 * (index_nsa - lag(index_nsa) OVER (PARTITION BY place_name ORDER BY yr))"
                 " / NULLIF(lag(index_nsa) OVER (PARTITION BY place_name ORDER BY yr), 0)")

STATE_YEARLY_CHANGE_SQL = _PANEL_CTE + f"""
SELECT place_name, yr, {_PRIOR_CHANGE} AS pct_diff_to_prior_year
FROM panel WHERE {_STATE_PO4} AND yr BETWEEN 2005 AND 2008"""

WATCHLIST_CHANGES_SQL = _PANEL_CTE + f"""
SELECT place_name, yr, {_PRIOR_CHANGE} AS pct_diff_to_prior_year
FROM panel WHERE {_STATE_PO4} AND yr BETWEEN 2017 AND 2022
  AND place_name IN ('Alderra', 'Brisca', 'Kestrel', 'Marisol', 'Upland', 'District of Avalon',
                     'Lowmor', 'Tidewater', 'Juniper', 'Zephyr Coast', '')"""

STATE_FORWARD_CHANGE_SQL = _PANEL_CTE + f"""
SELECT yr, place_name,
       100.0 * (lead(index_nsa) OVER (PARTITION BY place_name ORDER BY yr) - index_nsa)
       / NULLIF(index_nsa, 0) AS pct_diff
FROM panel WHERE {_STATE_PO4} AND yr IN (2020, 2021)"""

METRO_TWO_YEAR_CHANGE_SQL = _PANEL_CTE + """
SELECT place_id, place_name, 100.0 * (v2010 - v2008) / NULLIF(v2008, 0) AS pct_diff_2008_2010_4 FROM (
  SELECT place_id, place_name, max(CASE WHEN yr = 2008 THEN index_nsa END) AS v2008,
         max(CASE WHEN yr = 2010 THEN index_nsa END) AS v2010
  FROM panel WHERE level = 'MSA' AND hpi_flavor = 'all-transactions' AND hpi_type = 'traditional'
    AND period = 4 AND yr IN (2008, 2010) GROUP BY place_id, place_name)
WHERE 100.0 * (v2010 - v2008) / NULLIF(v2008, 0) IS NOT NULL"""

SERIES_YEARLY_CHANGE_SQL = _PANEL_CTE + """
SELECT hpi_type, hpi_flavor, frequency, level, place_name, place_id, yr,
       100.0 * (index_nsa - lag(index_nsa) OVER w) / NULLIF(lag(index_nsa) OVER w, 0)
         AS pct_diff_to_prior_year
FROM panel WHERE period = 4
WINDOW w AS (PARTITION BY hpi_type, hpi_flavor, frequency, level, place_name, place_id ORDER BY yr)"""

NATIONAL_TRENDS_SQL = _PANEL_CTE + """
SELECT hpi_type, hpi_flavor, make_date(yr, 3 * period - 2, 1) AS date, index_nsa, index_sa,
       avg_close, max_high, min_low, fed_interest_rate
FROM panel WHERE level = 'USA or Census Division' AND place_name = 'United States'"""

MACRO_SERIES_SQL = _PANEL_CTE + """
SELECT make_date(yr, 3 * period - 2, 1) AS date, yr, period, avg_close, max_high, min_low,
       fed_interest_rate
FROM (SELECT DISTINCT yr, period, avg_close, max_high, min_low, fed_interest_rate FROM panel)"""

STATES_WITH_NATIONAL_BENCHMARK_SQL = _PANEL_CTE + """
SELECT s.place_name, s.yr, s.period, s.index_nsa, n.index_nsa AS usa_index_nsa
FROM (SELECT * FROM panel WHERE level = 'State' AND hpi_flavor = 'purchase-only'
        AND hpi_type = 'traditional') s
LEFT JOIN (SELECT yr, period, index_nsa FROM panel
           WHERE level = 'USA or Census Division' AND hpi_flavor = 'purchase-only'
             AND hpi_type = 'traditional' AND place_name = 'United States') n
USING (yr, period)"""


def regional_trends(spark: SparkSession, source_dir: str, start: str = "1991-01-01") -> DataFrame:
    """Purchase-only index of the nation and each census division from ``start``, one column per place.

    The wide table (one row per quarter date) is the data behind a regional
    trend chart; the places are the fixed set of divisions and the nation.
    """
    return _regional_trends(build_quarterly_panel(spark, source_dir), start)


def _regional_trends(panel: DataFrame, start: str) -> DataFrame:
    rows = select_series(panel, level=NATION_LEVEL, flavor=PURCHASE_ONLY, hpi_type=TRADITIONAL)
    rows = rows.withColumn("date", quarter_start()).where(F.col("date") >= F.lit(start).cast("date"))
    return pivot_places(rows, "index_nsa", index=("date",)).orderBy("date")


def regions_beside_market(spark: SparkSession, source_dir: str, start: str = "1991-01-01") -> DataFrame:
    """The regional trends beside market close, high, low and the policy rate, by quarter date.

    A quarter that only one side has keeps its row, with NULL for the other.
    """
    panel = build_quarterly_panel(spark, source_dir)
    market = (_macro_series(panel)
              .select("date", "avg_close", "max_high", "min_low", "fed_interest_rate")
              .where(F.col("date") >= F.lit(start).cast("date")))
    return align_series([_regional_trends(panel, start), market]).orderBy("date")


STATE_CHANGE_VS_RATE_CHANGE_SQL = _PANEL_CTE + f"""
, s AS (SELECT * FROM panel WHERE {_STATE_PO4}),
c AS (SELECT place_name, yr, {_PRIOR_CHANGE} AS pct_diff_to_prior_year,
             lag(yr) OVER (PARTITION BY place_name ORDER BY yr) AS prev_yr FROM s),
r AS (SELECT DISTINCT yr, fed_interest_rate FROM s)
SELECT c.place_name, c.yr, c.pct_diff_to_prior_year, r1.fed_interest_rate - r0.fed_interest_rate AS rate_change
FROM c LEFT JOIN r r1 ON r1.yr = c.yr LEFT JOIN r r0 ON r0.yr = c.prev_yr"""

METRO_YEARLY_CHANGE_LEADERS_SQL = _PANEL_CTE + """
, c AS (SELECT place_id, place_name, yr,
               100.0 * (index_nsa - lag(index_nsa) OVER w) / NULLIF(lag(index_nsa) OVER w, 0) AS pct
        FROM panel WHERE level = 'MSA' AND hpi_flavor = 'all-transactions' AND hpi_type = 'traditional'
          AND period = 4
        WINDOW w AS (PARTITION BY place_id, place_name ORDER BY yr))
SELECT yr, side, CAST(rk AS INTEGER) AS rank, place_id, place_name, pct AS pct_diff_to_prior_year FROM (
  SELECT *, 'largest' AS side, row_number() OVER (PARTITION BY yr ORDER BY pct DESC, place_id) AS rk
  FROM c WHERE pct IS NOT NULL
  UNION ALL
  SELECT *, 'smallest' AS side, row_number() OVER (PARTITION BY yr ORDER BY pct ASC, place_id) AS rk
  FROM c WHERE pct IS NOT NULL)
WHERE rk <= 5"""
