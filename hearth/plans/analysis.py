"""Named analyses of the panel: correlations, rankings, completeness and profiles.

Correlations are of index levels.  Series slices are small fixed sets (the
nation, the census divisions, the states) or are compared with one benchmark
series, so every job is a few grouped aggregates over the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.scalars import quarter_start, round_half_even
from hearth.functions.stats import pearson, varies
from hearth.operators.correlation import (
    corr_benchmark_complete, corr_matrix, corr_matrix_by_quarter, corr_series_matrix, corr_since, corr_with_benchmark,
)
from hearth.operators.filters import complete_periods, filter_since, select_series
from hearth.operators.ingest import ingest_hpi
from hearth.operators.joins import attach_benchmark, checked_broadcast
from hearth.operators.profile import (
    approx_quartiles, count_places as count_places_by, describe_numeric, describe_schema,
    distinct_values, table_shape,
)
from hearth.operators.ranking import first_rows, top_k
from hearth.plans.panels import (
    HPI_TYPED_SQL, QUARTERLY_PANEL_SQL, build_quarterly_panel, quarterly_rates_all_series,
)
from hearth.schemas import (
    ALL_TRANSACTIONS, METRO_LEVEL, NATION, NATION_LEVEL, POLICY_RATE_SERIES, PURCHASE_ONLY,
    STATE_LEVEL, TRADITIONAL,
)
from hearth.sources.tables import read_hpi_master

MACRO_COLUMNS = ["avg_close", "max_high", "min_low", "fed_interest_rate"]
NUMERIC_PANEL_COLUMNS = ["yr", "period", "index_nsa", "index_sa", "avg_open", "avg_close",
                         "max_high", "min_low", "fed_interest_rate"]
REGIONS_START = "1991-01-01"
SINCE_DATES = ["2000-01-01", "2009-01-01"]


def national_rows(panel: DataFrame, flavor: str | None = None) -> DataFrame:
    """The national traditional series, of one flavor or all."""
    return select_series(panel, level=NATION_LEVEL, place=NATION, hpi_type=TRADITIONAL,
                         flavor=flavor)


def corr_national_market_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """National index against market close and policy rate, for two flavors."""
    rows = national_rows(build_quarterly_panel(spark, source_dir)).where(
        F.col("hpi_flavor").isin(ALL_TRANSACTIONS, PURCHASE_ONLY))
    return rows.groupBy("hpi_flavor").agg(
        F.count(F.lit(1)).alias("n_rows"),
        pearson("index_nsa", "avg_close").alias("corr_close"),
        pearson("index_nsa", "fed_interest_rate").alias("corr_rate"))


def corr_matrix_macro(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flavor, the matrix of national index, close, high, low and rate.

    Purchase-only adds the seasonally adjusted index; all-transactions has none.
    """
    rows = national_rows(build_quarterly_panel(spark, source_dir)).where(
        F.col("hpi_flavor").isin(ALL_TRANSACTIONS, PURCHASE_ONLY))
    m = corr_matrix(rows, ["index_nsa", "index_sa"] + MACRO_COLUMNS, by=["hpi_flavor"],
                    with_count=False)
    keep = (F.col("hpi_flavor") != ALL_TRANSACTIONS) | (
        (F.col("left_name") != "index_sa") & (F.col("right_name") != "index_sa"))
    return m.where(keep)


def corr_numeric_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matrix of every numeric panel column, year and quarter included, over all rows."""
    fixed = [c for c in NUMERIC_PANEL_COLUMNS if not c.startswith("index_")]
    return corr_matrix_by_quarter(build_quarterly_panel(spark, source_dir), ["index_nsa", "index_sa"], fixed, NUMERIC_PANEL_COLUMNS)


def corr_matrix_since(spark: SparkSession, source_dir: str,
                      starts: Sequence[str] = tuple(SINCE_DATES)) -> DataFrame:
    """The national purchase-only matrix repeated from each start date on."""
    rows = national_rows(build_quarterly_panel(spark, source_dir), PURCHASE_ONLY)
    return corr_since(rows.withColumn("quarter_date", quarter_start()),
                      ["index_sa", "index_nsa"] + MACRO_COLUMNS, starts, "quarter_date")


def _series_names(df: DataFrame, col: str) -> list[str]:
    # The distinct names of a fixed set of places (states or divisions).
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def corr_states_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-by-state matrix of purchase-only levels, the nation included as 'USA'."""
    panel = build_quarterly_panel(spark, source_dir)
    states = select_series(panel, level=STATE_LEVEL, flavor=PURCHASE_ONLY, hpi_type=TRADITIONAL)
    nation = national_rows(panel, PURCHASE_ONLY)
    long = (states.select("place_name", "yr", "period", "index_nsa")
            .unionByName(nation.select(F.lit("USA").alias("place_name"), "yr", "period",
                                       "index_nsa")))
    names = _series_names(long, "place_name")
    return corr_series_matrix(long, names, "index_nsa", left="left_place", right="right_place")


def _macro_quarters(panel: DataFrame) -> DataFrame:
    return panel.select("yr", "period", *MACRO_COLUMNS).distinct()


def corr_regions_market(spark: SparkSession, source_dir: str,
                        start: str = REGIONS_START) -> DataFrame:
    """Matrix of the nation, the divisions and market close, high and low, from ``start``."""
    panel = build_quarterly_panel(spark, source_dir)
    regions = select_series(panel, level=NATION_LEVEL, flavor=PURCHASE_ONLY, hpi_type=TRADITIONAL)
    macro = filter_since(_macro_quarters(panel), quarter_start(), start)
    market = ["avg_close", "max_high", "min_low"]
    # The market columns join the places as series of their own, one value per panel quarter;
    # the places are aligned to the panel quarters from ``start`` on.
    market_long = macro.select("yr", "period", F.inline(F.array(*[
        F.struct(F.lit(c).alias("place_name"), F.col(c).alias("index_nsa")) for c in market])))
    places_long = regions.select("place_name", "yr", "period", "index_nsa").join(
        macro.select("yr", "period"), ["yr", "period"], "left_semi")
    long = places_long.unionByName(market_long.select("place_name", "yr", "period", "index_nsa"))
    names = _series_names(regions, "place_name") + market
    return corr_series_matrix(long, names, "index_nsa")


def corr_regions_rate(spark: SparkSession, source_dir: str, start: str = REGIONS_START) -> DataFrame:
    """Each division's and the nation's purchase-only index against the rate, from ``start``.

    One extra row, 'fed_interest_rate', is the rate against itself over the
    distinct quarters of those rows.
    """
    panel = build_quarterly_panel(spark, source_dir)
    regions = filter_since(select_series(panel, level=NATION_LEVEL, flavor=PURCHASE_ONLY,
                                         hpi_type=TRADITIONAL), quarter_start(), start)
    places = corr_with_benchmark(regions, "index_nsa", "fed_interest_rate", ["place_name"])
    rate = (regions.select("yr", "period", "fed_interest_rate").distinct()
            .agg(F.count("fed_interest_rate").alias("n"),
                 F.when(varies("fed_interest_rate"), F.lit(1.0))
                 .alias("corr"))
            .select(F.lit("fed_interest_rate").alias("place_name"), "n", "corr"))
    return places.unionByName(rate)


def corr_states_vs_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's purchase-only index against the nation's, pair by pair."""
    panel = build_quarterly_panel(spark, source_dir)
    states = select_series(panel, level=STATE_LEVEL, flavor=PURCHASE_ONLY, hpi_type=TRADITIONAL)
    nation = national_rows(panel, PURCHASE_ONLY)
    aligned = attach_benchmark(states, nation, "index_nsa", "usa_index_nsa")
    return corr_with_benchmark(aligned, "index_nsa", "usa_index_nsa", ["place_name"])


def most_correlated_states(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` states following the national index most closely (a top-k report)."""
    corrs = corr_states_vs_nation(spark, source_dir)
    return (top_k(corrs, k, "corr", "place_name", highest=True)
            .select("rank", "place_name", "corr").orderBy("rank"))


def least_correlated_states(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` states with the lowest signed correlation, listed highest first."""
    corrs = corr_states_vs_nation(spark, source_dir)
    return (top_k(corrs, k, "corr", "place_name", highest=False)
            .select("rank", "place_name", "corr").orderBy(F.desc("rank")))


def _metros_and_nation(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    metros = select_series(panel, level=METRO_LEVEL, flavor=PURCHASE_ONLY, hpi_type=TRADITIONAL)
    nation = national_rows(panel, PURCHASE_ONLY)
    return metros, nation


def _complete_quarters(metros: DataFrame, nation: DataFrame) -> DataFrame:
    long = (metros.select("level", "place_id", "place_name", "yr", "period", "index_nsa")
            .unionByName(nation.select("level", "place_id", "place_name", "yr", "period",
                                       "index_nsa")))
    n_metros = metros.select(F.count_distinct("place_id", "place_name").alias("n")).first()["n"]
    return complete_periods(long, ["level", "place_id", "place_name"], "index_nsa",
                            n_series=n_metros + 1)


def metro_correlation_extremes(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` metro areas that follow the national index most closely and the ``k`` that do least."""
    corrs = corr_metros_vs_nation_complete(spark, source_dir).where(F.col("corr").isNotNull())
    columns = ["place_id", "place_name", "n", "corr"]
    level = F.round("corr", 9)

    def side(name: str, order: Column) -> DataFrame:
        best = first_rows(corrs, k, [order, "place_name", "place_id"])
        place = F.row_number().over(Window.orderBy(order, "place_name", "place_id"))
        return best.select(F.lit(name).alias("side"), place.alias("rank"), *columns)

    return side("most", level.desc()).unionByName(side("least", level.asc()))


def correlation_spread(spark: SparkSession, source_dir: str, digits: int = 3) -> DataFrame:
    """How closely places follow the nation: the number of states and of metro areas at each rounded correlation.

    Purchase-only indexes over the quarters that a place shares with the nation.  Places without a
    coefficient are counted under NULL.
    """
    panel = build_quarterly_panel(spark, source_dir)
    places = panel.where(F.col("level").isin(STATE_LEVEL, METRO_LEVEL) & (F.col("hpi_flavor") == PURCHASE_ONLY)
                         & (F.col("hpi_type") == TRADITIONAL))
    aligned = attach_benchmark(places, national_rows(panel, PURCHASE_ONLY), "index_nsa", "usa_index_nsa")
    corrs = corr_with_benchmark(aligned, "index_nsa", "usa_index_nsa", ["level", "place_id", "place_name"])
    return corrs.groupBy("level", round_half_even("corr", digits).alias("corr")).agg(F.count("*").alias("n_places"))


def series_drawdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each series' largest fall from an earlier peak, with the dates of peak, trough and recovery."""
    return largest_falls(build_quarterly_panel(spark, source_dir))


def largest_falls(panel: DataFrame) -> DataFrame:
    """One row per series with a positive index; dates are NULL for a series that never fell."""
    series = ["hpi_type", "hpi_flavor", "frequency", "level", "place_name", "place_id"]
    whole = Window.partitionBy(*series)
    rows = (panel.where("index_nsa > 0 AND NOT isnan(index_nsa)")
            .select(*series, "index_nsa", F.make_date("yr", F.col("period") * 3 - 2, F.lit(1)).alias("date"))
            .withColumn("top", F.max("index_nsa").over(whole.orderBy("date")))
            .withColumn("fall", 100 * (F.col("index_nsa") - F.col("top")) / F.col("top"))
            .withColumn("trough", F.min(F.struct(F.round("fall", 9).alias("fall"), "date", "top")).over(whole)))
    before = (F.col("date") < F.col("trough.date")) & (F.col("index_nsa") == F.col("trough.top"))
    after = (F.col("date") > F.col("trough.date")) & (F.col("index_nsa") >= F.col("trough.top"))
    found = rows.groupBy(*series).agg(F.min("fall").alias("max_fall_pct"), F.max(F.when(before, F.col("date"))).alias("peak_date"),
                                      F.min("trough.date").alias("trough_date"), F.min(F.when(after, F.col("date"))).alias("recovery_date"))
    fell = F.col("max_fall_pct") < 0
    return found.withColumns({c: F.when(fell, F.col(c)) for c in ("peak_date", "trough_date", "recovery_date")})


def complete_metro_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarters on which the nation and every purchase-only metro series have a value."""
    metros, nation = _metros_and_nation(build_quarterly_panel(spark, source_dir))
    return _complete_quarters(metros, nation)


def corr_metros_vs_nation_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metro area against the nation over the quarters where every series has a value."""
    metros, nation = _metros_and_nation(build_quarterly_panel(spark, source_dir))
    return corr_benchmark_complete(metros, nation, ["place_id", "place_name"])


# ------------------------------------------------------------------ profiles

def panel_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the panel."""
    return table_shape(build_quarterly_panel(spark, source_dir))


def panel_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column positions, names and SQL type names of the panel."""
    return describe_schema(spark, build_quarterly_panel(spark, source_dir))


def describe_quarterly_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of the quarterly policy-rate table (year, quarter and rate)."""
    rate = quarterly_rates_all_series(spark, source_dir).where(
        F.col("series_id") == POLICY_RATE_SERIES)
    return describe_numeric(rate, {"yr": "yr", "period": "period", "fed_interest_rate": "rate"})


def distinct_dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of each dimension of the raw index table, with raw row counts."""
    return distinct_values(read_hpi_master(spark, source_dir),
                           ["level", "hpi_flavor", "hpi_type", "frequency"])


def count_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct places and rows per level and flavor of the panel."""
    return count_places_by(build_quarterly_panel(spark, source_dir))


def approx_index_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of the unadjusted index per level and flavor of the index table."""
    hpi = ingest_hpi(read_hpi_master(spark, source_dir)).rows.where(
        F.col("frequency") == "quarterly")
    return approx_quartiles(hpi, "index_nsa", ["level", "hpi_flavor"])


# --------------------------------------------- the same results in DuckDB SQL

_PANEL_CTE = f"WITH panel AS MATERIALIZED ({QUARTERLY_PANEL_SQL})\n"


def _duck_pearson(x: str, y: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN greatest(-1.0, least(1.0, "
            f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")


def _duck_matrix(source: str, names: Sequence[str], by: Sequence[str] = (),
                 left: str = "left_name", right: str = "right_name", with_n: bool = True,
                 skip: str = "") -> str:
    parts = []
    for a in names:
        for b in names:
            if skip and skip in (a, b):
                continue
            corr = (f"CASE WHEN regr_sxx({a}, {a}) > 0 THEN 1.0 END" if a == b
                    else _duck_pearson(a, b))
            sel = [*by, f"'{a}' AS {left}", f"'{b}' AS {right}"]
            if with_n:
                sel.append(f"regr_count({b}, {a}) AS n")
            sel.append(f"{corr} AS corr")
            group = f" GROUP BY {', '.join(by)}" if by else ""
            parts.append(f"SELECT {', '.join(sel)} FROM {source}{group}")
    return "\nUNION ALL\n".join(parts)


_NATION = ("level = 'USA or Census Division' AND place_name = 'United States' "
           "AND hpi_type = 'traditional'")

CORR_NATIONAL_MARKET_RATE_SQL = _PANEL_CTE + f"""
SELECT hpi_flavor, count(*) AS n_rows, {_duck_pearson('index_nsa', 'avg_close')} AS corr_close,
       {_duck_pearson('index_nsa', 'fed_interest_rate')} AS corr_rate
FROM panel WHERE {_NATION} AND hpi_flavor IN ('all-transactions', 'purchase-only')
GROUP BY hpi_flavor"""

CORR_MATRIX_MACRO_SQL = (
    _PANEL_CTE + f", nat AS (SELECT * FROM panel WHERE {_NATION} AND hpi_flavor = 'purchase-only'),"
    f" nat_all AS (SELECT * FROM panel WHERE {_NATION} AND hpi_flavor = 'all-transactions')\n"
    + _duck_matrix("nat", ["index_nsa", "index_sa"] + MACRO_COLUMNS, by=["hpi_flavor"],
                   with_n=False)
    + "\nUNION ALL\n"
    + _duck_matrix("nat_all", ["index_nsa", "index_sa"] + MACRO_COLUMNS, by=["hpi_flavor"],
                   with_n=False, skip="index_sa"))

CORR_NUMERIC_PANEL_SQL = (
    _PANEL_CTE + ", numeric AS (SELECT " + ", ".join(
        f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_PANEL_COLUMNS) + " FROM panel)\n"
    + _duck_matrix("numeric", NUMERIC_PANEL_COLUMNS))

CORR_MATRIX_SINCE_SQL = (
    _PANEL_CTE + ", since AS (SELECT s.since_date, p.* FROM panel p, "
    "(VALUES (DATE '2000-01-01'), (DATE '2009-01-01')) s(since_date) "
    f"WHERE {_NATION} AND hpi_flavor = 'purchase-only' "
    "AND make_date(yr, 3 * period - 2, 1) >= s.since_date)\n"
    + _duck_matrix("since", ["index_sa", "index_nsa"] + MACRO_COLUMNS, by=["since_date"],
                   with_n=False))

CORR_STATES_MATRIX_SQL = _PANEL_CTE + f"""
, s AS (SELECT CASE WHEN level = 'State' THEN place_name ELSE 'USA' END AS name, yr, period, index_nsa
        FROM panel WHERE hpi_flavor = 'purchase-only' AND hpi_type = 'traditional'
          AND (level = 'State' OR (level = 'USA or Census Division' AND place_name = 'United States'))),
names AS (SELECT DISTINCT name FROM s),
j AS (SELECT a.name AS l, b.name AS r, a.index_nsa AS x, b.index_nsa AS y
      FROM s a JOIN s b USING (yr, period)),
st AS (SELECT l, r, regr_count(y, x) AS n,
              CASE WHEN l = r THEN (CASE WHEN regr_sxx(x, x) > 0 THEN 1.0 END)
                   ELSE {_duck_pearson('x', 'y')} END AS corr
       FROM j GROUP BY l, r)
SELECT a.name AS left_place, b.name AS right_place, coalesce(st.n, 0) AS n, st.corr
FROM names a CROSS JOIN names b LEFT JOIN st ON st.l = a.name AND st.r = b.name"""

CORR_STATES_VS_NATION_SQL = _PANEL_CTE + f"""
SELECT s.place_name, regr_count(n.v, s.index_nsa) AS n, {_duck_pearson('s.index_nsa', 'n.v')} AS corr
FROM (SELECT * FROM panel WHERE level = 'State' AND hpi_flavor = 'purchase-only'
        AND hpi_type = 'traditional') s
LEFT JOIN (SELECT yr, period, index_nsa AS v FROM panel
           WHERE {_NATION} AND hpi_flavor = 'purchase-only') n USING (yr, period)
GROUP BY s.place_name"""

MOST_CORRELATED_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY corr DESC, place_name) AS INTEGER) AS rank, place_name, corr
FROM ({CORR_STATES_VS_NATION_SQL}) WHERE corr IS NOT NULL ORDER BY corr DESC, place_name LIMIT 10"""

LEAST_CORRELATED_STATES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY corr, place_name) AS INTEGER) AS rank, place_name, corr
  FROM ({CORR_STATES_VS_NATION_SQL}) WHERE corr IS NOT NULL ORDER BY corr, place_name LIMIT 10)
ORDER BY rank DESC"""

_METRO_SERIES = f"""
, s AS (SELECT level, place_id, place_name, yr, period, index_nsa FROM panel
        WHERE hpi_flavor = 'purchase-only' AND hpi_type = 'traditional'
          AND (level = 'MSA' OR ({_NATION}))),
tot AS (SELECT count(DISTINCT (place_id, place_name)) + 1 AS n FROM s WHERE level = 'MSA'),
complete AS (SELECT yr, period, count(DISTINCT (level, place_id, place_name)) AS n_series
             FROM s WHERE index_nsa IS NOT NULL GROUP BY yr, period
             HAVING count(DISTINCT (level, place_id, place_name)) = (SELECT n FROM tot))
"""

COMPLETE_METRO_QUARTERS_SQL = _PANEL_CTE + _METRO_SERIES + "SELECT yr, period, n_series FROM complete"

CORR_METROS_VS_NATION_COMPLETE_SQL = _PANEL_CTE + _METRO_SERIES + f"""
SELECT m.place_id, m.place_name,
       regr_count(CASE WHEN c.yr IS NOT NULL THEN n.v END, CASE WHEN c.yr IS NOT NULL THEN m.index_nsa END) AS n,
       {_duck_pearson('CASE WHEN c.yr IS NOT NULL THEN m.index_nsa END', 'CASE WHEN c.yr IS NOT NULL THEN n.v END')} AS corr
FROM (SELECT * FROM s WHERE level = 'MSA') m
LEFT JOIN (SELECT yr, period, index_nsa AS v FROM s WHERE level <> 'MSA') n USING (yr, period)
LEFT JOIN complete c USING (yr, period)
GROUP BY m.place_id, m.place_name"""

CORR_REGIONS_RATE_SQL = _PANEL_CTE + f"""
, r AS (SELECT * FROM panel WHERE level = 'USA or Census Division' AND hpi_flavor = 'purchase-only'
          AND hpi_type = 'traditional' AND make_date(yr, 3 * period - 2, 1) >= DATE '1991-01-01')
SELECT place_name, regr_count(fed_interest_rate, index_nsa) AS n,
       {_duck_pearson('index_nsa', 'fed_interest_rate')} AS corr FROM r GROUP BY place_name
UNION ALL
SELECT 'fed_interest_rate', count(fed_interest_rate),
       CASE WHEN regr_sxx(fed_interest_rate, fed_interest_rate) > 0 THEN 1.0 END
FROM (SELECT DISTINCT yr, period, fed_interest_rate FROM r)"""

PANEL_SHAPE_SQL = _PANEL_CTE + "SELECT count(*) AS n_rows, CAST(15 AS INTEGER) AS n_columns FROM panel"

DESCRIBE_QUARTERLY_RATE_SQL = """
WITH q AS (
  SELECT CAST(year(obs_date) AS DOUBLE) AS yr, CAST(quarter(obs_date) AS DOUBLE) AS period,
         avg(value) AS rate FROM (
    SELECT obs_date, avg(DISTINCT num) AS value FROM (
      SELECT CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(DATE AS DATE) END AS obs_date,
             CASE WHEN NOT isnan(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS num
      FROM rate_observations WHERE series_id = 'FEDFUNDS')
    WHERE obs_date IS NOT NULL AND num IS NOT NULL
      AND obs_date BETWEEN DATE '1975-01-01' AND DATE '2025-01-01'
    GROUP BY obs_date)
  GROUP BY ALL)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count({col}) AS n, avg({col}) AS mean, stddev_samp({col}) AS std, "
    f"min({col}) AS min, quantile_cont({col}, 0.25) AS q25, quantile_cont({col}, 0.5) AS q50, "
    f"quantile_cont({col}, 0.75) AS q75, max({col}) AS max FROM q"
    for name, col in [("yr", "yr"), ("period", "period"), ("fed_interest_rate", "rate")])

DISTINCT_DIMENSION_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_rows FROM hpi_master GROUP BY {c}"
    for c in ["level", "hpi_flavor", "hpi_type", "frequency"])

COUNT_PLACES_SQL = _PANEL_CTE + """
SELECT level, hpi_flavor, count(DISTINCT place_name) AS n_places, count(*) AS n_rows
FROM panel GROUP BY level, hpi_flavor"""

CORR_REGIONS_MARKET_SQL = _PANEL_CTE + f"""
, macro AS (SELECT DISTINCT yr, period, avg_close, max_high, min_low FROM panel
            WHERE make_date(yr, 3 * period - 2, 1) >= DATE '1991-01-01'),
s AS (SELECT p.place_name AS name, p.yr, p.period, p.index_nsa AS v FROM panel p
      SEMI JOIN macro m ON p.yr = m.yr AND p.period = m.period
      WHERE p.level = 'USA or Census Division' AND p.hpi_flavor = 'purchase-only'
        AND p.hpi_type = 'traditional'
      UNION ALL SELECT 'avg_close', yr, period, avg_close FROM macro
      UNION ALL SELECT 'max_high', yr, period, max_high FROM macro
      UNION ALL SELECT 'min_low', yr, period, min_low FROM macro),
names AS (SELECT DISTINCT name FROM s),
j AS (SELECT a.name AS l, b.name AS r, a.v AS x, b.v AS y FROM s a JOIN s b USING (yr, period)),
st AS (SELECT l, r, regr_count(y, x) AS n,
              CASE WHEN l = r THEN (CASE WHEN regr_sxx(x, x) > 0 THEN 1.0 END)
                   ELSE {_duck_pearson('x', 'y')} END AS corr
       FROM j GROUP BY l, r)
SELECT a.name AS left_name, b.name AS right_name, coalesce(st.n, 0) AS n, st.corr
FROM names a CROSS JOIN names b LEFT JOIN st ON st.l = a.name AND st.r = b.name"""


def series_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per level and flavor of the typed index table: the latest quarter present and how many
    quarterly series end before it, to flag stale series before publishing.

    Each series' last (yr, period) is a grouped aggregate; the per-slice latest
    is joined back and the series behind it are counted in a second aggregate.
    """
    hpi = ingest_hpi(read_hpi_master(spark, source_dir)).rows.where(
        F.col("frequency") == "quarterly")
    last = (hpi.groupBy("hpi_type", "hpi_flavor", "level", "place_name", "place_id")
            .agg(F.max(F.col("yr") * 10 + F.col("period")).alias("last_q")))
    latest = last.groupBy("level", "hpi_flavor").agg(F.max("last_q").alias("latest_q"))
    # One row per level and flavor: a small side, broadcast after a size check.
    joined = last.join(checked_broadcast(latest), ["level", "hpi_flavor"])
    per_slice = joined.groupBy("level", "hpi_flavor", "latest_q").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count_if(F.col("last_q") < F.col("latest_q")).alias("n_behind"))
    return per_slice.select(
        "level", "hpi_flavor", (F.col("latest_q") / 10).cast("int").alias("latest_yr"),
        (F.col("latest_q") % 10).cast("int").alias("latest_period"), "n_series", "n_behind")


SERIES_FRESHNESS_SQL = f"""
WITH h AS (SELECT * FROM ({HPI_TYPED_SQL}) WHERE frequency = 'quarterly'),
last AS (SELECT hpi_type, hpi_flavor, level, place_name, place_id, max(yr * 10 + period) AS last_q
         FROM h GROUP BY ALL),
lat AS (SELECT level, hpi_flavor, max(last_q) AS latest_q FROM last GROUP BY ALL)
SELECT l.level, l.hpi_flavor, CAST(lat.latest_q // 10 AS INTEGER) AS latest_yr,
       CAST(lat.latest_q % 10 AS INTEGER) AS latest_period, count(*) AS n_series,
       count(*) FILTER (WHERE l.last_q < lat.latest_q) AS n_behind
FROM last l JOIN lat USING (level, hpi_flavor)
GROUP BY l.level, l.hpi_flavor, lat.latest_q
"""
