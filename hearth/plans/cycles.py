"""Studies of how index series move: with the market, with each other, and over time."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.scalars import pct_change
from hearth.functions.stats import pair_count, pearson
from hearth.operators.clusters import EXACT, group_profiles
from hearth.operators.ingest import ingest_hpi, typed_hpi
from hearth.operators.joins import checked_broadcast, gathered, join_quarterly
from hearth.operators.filters import select_series
from hearth.operators.peers import closest_series
from hearth.operators.segments import steady_stretches
from hearth.plans.panels import (
    HPI_TYPED_SQL, QUARTERLY_PANEL_SQL, benchmark_quarters, build_quarterly_panel, panel_hpi, panel_rows,
    policy_rate_quarters,
)
from hearth.schemas import ALL_TRANSACTIONS, METRO_LEVEL, PURCHASE_ONLY, SERIES_KEY, TRADITIONAL
from hearth.sources.sinks import stored
from hearth.sources.tables import read_hpi_master


def _quarter() -> Column:
    """Consecutive numbers for consecutive quarters."""
    return F.col("yr") * 4 + F.col("period")


def _year_earlier(value: str, keys: Sequence[str] = ()) -> Column:
    """The value of the same quarter one year before, NULL if that quarter has no row."""
    return F.max(value).over(Window.partitionBy(*keys).orderBy("quarter").rangeBetween(-4, -4))


def _pct(value: str, keys: Sequence[str] = ()) -> Column:
    """Percentage change on the year before; a zero on either side counts as missing."""
    return F.when(F.col(value) != 0, pct_change(F.col(value), _year_earlier(value, keys)))


def corr_changes_by_lag(spark: SparkSession, source_dir: str, max_lag: int = 8) -> DataFrame:
    """Whether the market or the policy rate leads house prices, for every series of the panel.

    A series' yearly change is correlated with the yearly change of the market's close and of the rate
    ``lag`` calendar quarters earlier, for lags of 0 to ``max_lag``.
    """
    macro = join_quarterly(benchmark_quarters(spark, source_dir), policy_rate_quarters(spark, source_dir))
    landed = panel_rows(typed_hpi(read_hpi_master(spark, source_dir))).select("yr", "period").distinct()
    quarters = checked_broadcast(macro.join(landed, ["yr", "period"], "left_semi"))
    return lagged_correlations(panel_hpi(spark, source_dir), quarters, max_lag)


def lagged_correlations(hpi: DataFrame, quarters: DataFrame, max_lag: int) -> DataFrame:
    """One row per series and lag, from index rows and a table of ``avg_close`` and ``fed_interest_rate``
    by quarter; index rows of other quarters are left out.

    The macro changes have one row per quarter and are broadcast after a size check.  Each index row meets
    all its lags in one pass, and one aggregate gives every coefficient; it reuses the series' partitioning.
    """
    quarters = quarters.withColumn("quarter", _quarter())
    rows = (hpi.select(*SERIES_KEY, _quarter().alias("quarter"), "index_nsa")
            .join(checked_broadcast(quarters.select("quarter")), "quarter", "left_semi"))
    macro = quarters.select(
        F.col("quarter").alias("macro_quarter"), _pct("avg_close").alias("market"),
        (F.col("fed_interest_rate") - _year_earlier("fed_interest_rate")).alias("rate"))
    changes = rows.select(*SERIES_KEY, "quarter", _pct("index_nsa", SERIES_KEY).alias("change"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    paired = changes.select("*", lags).join(checked_broadcast(macro), F.col("quarter") - F.col("lag") == F.col("macro_quarter"), "left")
    return paired.groupBy(*SERIES_KEY, "lag").agg(
        pair_count("change", "market").alias("n_market"), pearson("change", "market").alias("corr_market"),
        pair_count("change", "rate").alias("n_rate"), pearson("change", "rate").alias("corr_rate"))


def metro_peers(spark: SparkSession, source_dir: str, k: int = 10, block_series: int = 1000) -> DataFrame:
    """For every metro area, the ``k`` others whose purchase-only index moves most like its own."""
    metros = select_series(build_quarterly_panel(spark, source_dir), level=METRO_LEVEL, flavor=PURCHASE_ONLY, hpi_type=TRADITIONAL)
    series = stored(metros.where("index_nsa IS NOT NULL").groupBy("place_id", "place_name").agg(
        F.sort_array(F.collect_list(F.struct(_quarter().alias("at"), F.col("index_nsa").alias("value")))).alias("points")), "metro-series")
    return closest_series(series, k, blocks=math.ceil(series.count() / block_series) or 1)


def _growing_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly index rows with a finite index above zero, numbered by quarter.

    Landed rows are brought together by series once; dropping repeats and all work on single series need
    no other shuffle.
    """
    landed = gathered(read_hpi_master(spark, source_dir), *[c for c in SERIES_KEY if c != "frequency"])
    hpi = ingest_hpi(landed).rows
    return (hpi.where((F.col("frequency") == "quarterly") & F.col("period").between(1, 4)
                      & (F.col("index_nsa") > 0) & (F.col("index_nsa") < float("inf")))
            .withColumn("quarter", _quarter()))


def series_breakpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each quarterly index series changed its pace: its history as stretches of steady growth."""
    found = steady_stretches(_growing_series(spark, source_dir), [c for c in SERIES_KEY if c != "frequency"])

    def first_day(quarter: str) -> Column:
        before = F.col(quarter) - 1
        return F.make_date(F.floor(before / 4).cast("int"), (before % 4 * 3 + 1).cast("int"), F.lit(1))

    return found.select(*[c for c in SERIES_KEY if c != "frequency"], "segment", first_day("first").alias("first_quarter"),
                        first_day("last").alias("last_quarter"), "n_quarters", "yearly_growth_pct")


def series_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The holes in every quarterly and monthly index series, with their length and the values around them."""
    return holes(ingest_hpi(read_hpi_master(spark, source_dir)).rows)


def holes(hpi: DataFrame) -> DataFrame:
    """One row per run of periods without a usable index between two that have one.

    A series' rows are sorted once.  A running count of its unusable rows and the filled row before tell
    each hole's size and contents, so missing periods are never written out.
    """
    a_year = F.when(F.col("frequency") == "quarterly", 4).when(F.col("frequency") == "monthly", 12)
    filled = F.coalesce(F.col("index_nsa") != 0, F.lit(False))
    order = Window.partitionBy(*SERIES_KEY).orderBy("number")
    rows = (hpi.select(*SERIES_KEY, "period", "index_nsa", a_year.alias("a_year"), filled.alias("filled"),
                       (F.col("yr") * a_year + F.col("period") - 1).alias("number"))
            .where(F.col("period").between(1, F.col("a_year")))
            .withColumn("empty", F.count_if(~F.col("filled")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    steps = rows.where("filled").select("*", *[F.lag(c).over(order).alias(f"{c}_before") for c in ("number", "empty", "index_nsa")])

    def first_day(number: Column) -> Column:
        return F.make_date(F.floor(number / F.col("a_year")).cast("int"),
                           (number % F.col("a_year") * 12 / F.col("a_year") + 1).cast("int"), F.lit(1))

    return steps.where("number > number_before + 1").select(
        *SERIES_KEY, first_day(F.col("number_before") + 1).alias("first_missing"), first_day(F.col("number") - 1).alias("last_missing"),
        (F.col("number") - F.col("number_before") - 1).cast("long").alias("n_periods"), (F.col("empty") - F.col("empty_before")).alias("n_empty"),
        F.col("index_nsa_before").alias("index_before"), F.col("index_nsa").alias("index_after"))


def seasonally_adjust_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quarterly index series without its yearly pattern."""
    return seasonally_adjusted(_growing_series(spark, source_dir), [c for c in SERIES_KEY if c != "frequency"])


def seasonally_adjusted(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Index rows with their quarter's seasonal factor and the index divided by it.

    A quarter's trend is the centred mean over five quarters, the outer two at half weight, and exists if
    none is missing.  A period's factor is its mean ratio of index to trend, scaled so that the four average
    1.  Both columns are NULL for a series that lacks one of them.
    """
    near = Window.partitionBy(*keys).orderBy("quarter").rangeBetween(-2, 2)
    outer = F.when(F.count("*").over(near) == 5, (F.min_by("index_nsa", "quarter").over(near) + F.max_by("index_nsa", "quarter").over(near)) / 8)
    trend = outer + (F.sum("index_nsa").over(near) - outer * 8) / 4
    ratios = rows.withColumn("ratio", F.col("index_nsa") / trend)
    series = Window.partitionBy(*keys)  # one series is its history: a few hundred rows
    means = {f"_mean{p}": F.avg(F.when(F.col("period") == p, F.col("ratio"))).over(series) for p in (1, 2, 3, 4)}
    factor = F.element_at(F.array(*means), F.col("period")) * 4 / sum((F.col(c) for c in means), F.lit(0.0))
    return (ratios.withColumns(means).withColumn("seasonal_factor", factor)
            .select(*keys, "yr", "period", "index_nsa", "index_sa", "seasonal_factor",
                    (F.col("index_nsa") / F.col("seasonal_factor")).alias("index_adjusted")))


# --------------------------------------------- the same results in DuckDB SQL

_KEYS = ", ".join(SERIES_KEY)


def _corr_sql(x: str, y: str) -> str:
    # The least and greatest value tell a constant side; squared deviations can leave a residue.
    return (f"CASE WHEN min({x}) FILTER ({y} IS NOT NULL) < max({x}) FILTER ({y} IS NOT NULL) "
            f"AND min({y}) FILTER ({x} IS NOT NULL) < max({y}) FILTER ({x} IS NOT NULL) "
            f"THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")


CORR_CHANGES_BY_LAG_SQL = f"""
WITH s AS MATERIALIZED (SELECT *, yr * 4 + period AS t FROM ({QUARTERLY_PANEL_SQL})),
m AS (SELECT t, max(avg_close) AS c, max(fed_interest_rate) AS r FROM s GROUP BY t),
macro AS (SELECT a.t, CASE WHEN a.c <> 0 AND b.c <> 0 THEN 100 * (a.c - b.c) / b.c END AS market, a.r - b.r AS rate
          FROM m a JOIN m b ON b.t = a.t - 4),
changes AS (SELECT {", ".join("a." + c for c in SERIES_KEY)}, a.t,
                   CASE WHEN a.index_nsa <> 0 AND b.index_nsa <> 0 THEN 100 * (a.index_nsa - b.index_nsa) / b.index_nsa END AS change
            FROM s a LEFT JOIN s b ON b.t = a.t - 4 AND {" AND ".join(f"a.{c} = b.{c}" for c in SERIES_KEY)})
SELECT {_KEYS}, CAST(lag AS INTEGER) AS lag, regr_count(market, change) AS n_market, {_corr_sql("change", "market")} AS corr_market,
       regr_count(rate, change) AS n_rate, {_corr_sql("change", "rate")} AS corr_rate
FROM changes CROSS JOIN range(9) l(lag) LEFT JOIN macro ON macro.t = changes.t - lag
GROUP BY {_KEYS}, lag
"""

SERIES_GAPS_SQL = f"""
WITH h AS (SELECT *, CASE frequency WHEN 'quarterly' THEN 4 WHEN 'monthly' THEN 12 END AS a_year FROM ({HPI_TYPED_SQL})),
r AS (SELECT *, make_date(yr, (period - 1) * 12 // a_year + 1, 1) AS day, coalesce(index_nsa <> 0, false) AS filled
      FROM h WHERE period BETWEEN 1 AND a_year),
f AS (SELECT *, lag(day) OVER w AS before, lag(index_nsa) OVER w AS index_before FROM r WHERE filled
      WINDOW w AS (PARTITION BY {_KEYS} ORDER BY day)),
g AS (SELECT *, CAST(before + to_months(12 // a_year) AS DATE) AS first_missing, CAST(day - to_months(12 // a_year) AS DATE) AS last_missing
      FROM f WHERE before IS NOT NULL)
SELECT {", ".join("g." + c for c in SERIES_KEY)}, first_missing, last_missing,
       CAST(date_diff('month', before, g.day) * a_year // 12 - 1 AS BIGINT) AS n_periods,
       (SELECT count(*) FROM r WHERE {" AND ".join(f"r.{c} = g.{c}" for c in SERIES_KEY)} AND r.day > g.before AND r.day < g.day) AS n_empty,
       index_before, g.index_nsa AS index_after
FROM g WHERE first_missing <= last_missing
"""

_SERIES = ", ".join(c for c in SERIES_KEY if c != "frequency")

SEASONALLY_ADJUST_INDEX_SQL = f"""
WITH r AS (SELECT * FROM ({HPI_TYPED_SQL}) WHERE frequency = 'quarterly' AND period BETWEEN 1 AND 4 AND index_nsa > 0 AND isfinite(index_nsa)),
t AS (SELECT *, [lag(q, 2) OVER w, lag(q) OVER w, q, lead(q) OVER w, lead(q, 2) OVER w] AS qs,
             (lag(index_nsa, 2) OVER w + lead(index_nsa, 2) OVER w) / 8 + (lag(index_nsa) OVER w + index_nsa + lead(index_nsa) OVER w) / 4 AS trend
      FROM (SELECT *, yr * 4 + period AS q FROM r) WINDOW w AS (PARTITION BY {_SERIES} ORDER BY q)),
m AS (SELECT {_SERIES}, period, avg(CASE WHEN qs[1] = q - 2 AND qs[5] = q + 2 THEN index_nsa / trend END) AS mean FROM t GROUP BY ALL),
f AS (SELECT *, mean / (sum(mean) OVER s / 4) AS factor, count(mean) OVER s AS n FROM m WINDOW s AS (PARTITION BY {_SERIES}))
SELECT {_SERIES}, yr, period, index_nsa, index_sa, CASE WHEN n = 4 THEN factor END AS seasonal_factor,
       CASE WHEN n = 4 THEN index_nsa / factor END AS index_adjusted
FROM r JOIN f USING ({_SERIES}, period)
"""


def cluster_metro_cycles(spark: SparkSession, source_dir: str, first: int = 2006, last: int = 2013, groups: int = 5) -> DataFrame:
    """Metro areas grouped by how their prices went through boom, crash and recovery.

    A metro area's profile is its fourth-quarter change on the year before, in each year from ``first`` to
    ``last``.  Cluster 1 fell most (or grew least) on average.
    """
    hpi = ingest_hpi(read_hpi_master(spark, source_dir)).rows
    rows = select_series(hpi, flavor=ALL_TRANSACTIONS, hpi_type=TRADITIONAL, period=4).where(
        (F.col("level") == METRO_LEVEL) & (F.col("frequency") == "quarterly"))
    profiles, years = yearly_profiles(rows, first, last)
    return group_profiles(profiles, years, groups).select("place_id", "place_name", "cluster", "distance")


def yearly_profiles(rows: DataFrame, first: int, last: int) -> tuple[DataFrame, list[str]]:
    """One row per place with its percentage change in each year, and the names of these columns.

    ``rows`` hold one index value per place and ``yr``.  A change is missing if either value is, or is zero;
    it then is the year's mean over the other places, or 0 if none has one.  Places without any change are
    left out.
    """
    levels = {y: f"level_{y}" for y in range(first - 1, last + 1)}
    wide = rows.groupBy("place_id", "place_name").agg(
        *[F.max(F.when((F.col("yr") == y) & (F.col("index_nsa") != 0), F.col("index_nsa"))).alias(c) for y, c in levels.items()])
    years = [f"change_{y}" for y in range(first, last + 1)]
    changes = wide.select("place_id", "place_name", *[pct_change(F.col(levels[y]), F.col(levels[y - 1])).alias(f"change_{y}") for y in range(first, last + 1)])
    changes = stored(changes.where(F.coalesce(*years).isNotNull()), "profiles")
    means = changes.agg(*[F.avg(F.col(c).cast(EXACT)).cast("double").alias(c) for c in years]).first()
    return changes.select("place_id", "place_name", *[F.coalesce(c, F.lit(means[c] or 0.0)).alias(c) for c in years]), years
