"""Named jobs that ingest the landed tables and build the quarterly panels.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet file per landed table, and returns a DataFrame.  Of a panel's sources, only
the tables with one row per quarter are fetched while the job is built.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the landed tables; the test suite compares each job with its SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.columns import project_columns, rename_columns
from hearth.operators.filters import drop_missing, filter_levels, filter_quarterly
from hearth.operators.ingest import (
    CURATED_BAR_COLUMNS, curate_bars, ingest_hpi, ingest_monthly, ingest_rates, typed_hpi,
)
from hearth.operators.joins import join_quarterly
from hearth.operators.market import quarterly_market, quarterly_mean, quarterly_rates
from hearth.operators.ranking import last_rows
from hearth.schemas import (
    BENCHMARK_SYMBOL, HPI_COLUMNS, MARKET_COLUMNS, MARKET_DATASET, METRO_LEVEL,
    MONTHLY_PANEL_COLUMNS, PANEL_COLUMNS, POLICY_RATE_SERIES, PUERTO_RICO_LEVEL, STATE_LEVEL,
)
from hearth.sources.csv_files import read_hpi_csv, read_market_daily_csv, read_rate_series_csv
from hearth.sources.tables import (
    read_hpi_master, read_monthly_values, read_price_bars, read_rate_observations,
)

# Date range of the rate extract: from 1975 to the first day of the run month.
RATE_RANGE_START = "1975-01-01"
RATE_RANGE_END = "2025-01-01"
MONTHLY_MARKET_START = "1975-01-01"


# ---------------------------------------------------------------- ingest jobs

def ingest_hpi_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed index table: exact repeats once, NaN as NULL, NULL-level rows set aside."""
    return ingest_hpi(read_hpi_master(spark, source_dir)).rows


def curate_daily_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """One bar per normalised symbol and trading day, the latest scrape winning."""
    return curate_bars(read_price_bars(spark, source_dir)).rows.select(*CURATED_BAR_COLUMNS)


def ingest_rate_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed long rate table without missing values, one row per series and date."""
    return ingest_rates(read_rate_observations(spark, source_dir)).rows


def ingest_monthly_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed long table of monthly market datasets without missing values."""
    return ingest_monthly(read_monthly_values(spark, source_dir)).rows


# ------------------------------------------------------- quarterly aggregates

def quarterly_market_all_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly mean open/close, highest high, lowest low and day count per symbol."""
    days = curate_bars(read_price_bars(spark, source_dir),
                       values=["open", "high", "low", "close"]).rows
    return quarterly_market(days)


def latest_quarterly_market(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The benchmark's last ``n`` quarters, oldest of them first (a top-n report)."""
    days = curate_bars(read_price_bars(spark, source_dir), symbols=[BENCHMARK_SYMBOL],
                       values=["open", "high", "low", "close"]).rows
    q = quarterly_market(days).select("yr", "period", *MARKET_COLUMNS)
    return last_rows(q, n, ["yr", "period"])


def quarterly_monthly_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted quarterly means of every monthly dataset from 1975 on."""
    rows = ingest_monthly(read_monthly_values(spark, source_dir)).rows
    return quarterly_mean(rows, start=MONTHLY_MARKET_START)


def quarterly_rates_all_series(spark: SparkSession, source_dir: str,
                               start: str = RATE_RANGE_START,
                               end: str = RATE_RANGE_END) -> DataFrame:
    """Mean of every rate series per calendar quarter within [start, end]."""
    rows = ingest_rates(read_rate_observations(spark, source_dir)).rows
    return quarterly_rates(rows, start, end)


# ---------------------------------------------------------------- the panels

def panel_rows(hpi_typed: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Quarterly index rows for a panel from typed index rows.

    By default every level except Puerto Rico (NULL levels were set aside by
    ingest); with ``levels`` only those levels, matched exactly.
    """
    return filter_quarterly(hpi_typed, [PUERTO_RICO_LEVEL]) if levels is None else filter_levels(hpi_typed, levels)


def market_quarters(days: DataFrame, symbol: str = BENCHMARK_SYMBOL) -> DataFrame:
    """One symbol's quarterly market columns from curated daily bars, one row per quarter."""
    return (quarterly_market(days.where(F.col("symbol") == symbol))
            .select("yr", "period", *MARKET_COLUMNS))


def rate_quarters(rates_typed: DataFrame, series_id: str = POLICY_RATE_SERIES,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """One rate series' quarterly mean as ``fed_interest_rate``, one row per quarter."""
    rates = rates_typed.where(F.col("series_id") == series_id)
    return (quarterly_rates(rates, start, end)
            .select("yr", "period", F.col("rate").alias("fed_interest_rate")))


def assemble_panel(hpi_rows: DataFrame, market: DataFrame, rates: DataFrame,
                   columns: list[str] = PANEL_COLUMNS) -> DataFrame:
    """Index rows joined to quarterly market and rate tables on (yr, period), inner join.

    A quarter without market or rate data drops out; index columns pass unchanged.
    """
    return project_columns(join_quarterly(hpi_rows, market, rates), columns)


def panel_hpi(spark: SparkSession, source_dir: str, levels: list[str] | None = None) -> DataFrame:
    """Quarterly index rows for the panel, read from the landed index table."""
    return panel_rows(ingest_hpi(read_hpi_master(spark, source_dir)).rows, levels)


def benchmark_quarters(spark: SparkSession, source_dir: str,
                       scraped_before: dt.datetime | None = None) -> DataFrame:
    """The benchmark symbol's quarterly market columns, from the landed bars.

    With ``scraped_before``, as they were known then: later scrapes do not exist.
    """
    bars = read_price_bars(spark, source_dir)
    if scraped_before is not None:
        bars = bars.where(F.col("scraped_at") < F.lit(scraped_before))
    days = curate_bars(bars, symbols=[BENCHMARK_SYMBOL],
                       values=["open", "high", "low", "close"]).rows
    return market_quarters(days)


def policy_rate_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The policy rate's quarterly mean as ``fed_interest_rate``, from the landed rates."""
    rates = read_rate_observations(spark, source_dir).where(
        F.col("series_id") == POLICY_RATE_SERIES)
    return rate_quarters(ingest_rates(rates).rows)


def monthly_market_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly market dataset's unweighted quarterly mean as ``snp500_value``."""
    monthly = read_monthly_values(spark, source_dir).where(
        F.col("dataset_code") == MARKET_DATASET)
    return monthly_quarters(ingest_monthly(monthly).rows)


def monthly_quarters(monthly_typed: DataFrame, dataset: str = MARKET_DATASET) -> DataFrame:
    """One monthly dataset's unweighted quarterly mean from 1975 on, as ``snp500_value``."""
    rows = monthly_typed.where(F.col("dataset_code") == dataset)
    return (quarterly_mean(rows, start=MONTHLY_MARKET_START)
            .select("yr", "period", F.col("mean_value").alias("snp500_value")))


def build_quarterly_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly index rows joined to the benchmark's quarterly prices and the policy rate.

    Inner join on (yr, period): a quarter without market or rate data drops out.
    """
    return assemble_panel(panel_hpi(spark, source_dir), benchmark_quarters(spark, source_dir),
                          policy_rate_quarters(spark, source_dir))


def panel_as_of(spark: SparkSession, source_dir: str, as_of: str = "2010-01-15") -> DataFrame:
    """The quarterly panel as it was known at the end of a past day (UTC).

    Each scrape of a trading day holds until the next one, so the latest up to then gives the day's
    prices, and days first scraped later are missing.  Only quarters that had ended count.  Index and rate
    rows do not say when they arrived; they count from the end of their quarter.
    """
    day = dt.date.fromisoformat(as_of)
    next_day = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    over = F.last_day(F.make_date("yr", F.col("period") * 3, F.lit(1))) <= F.lit(day)
    return assemble_panel(panel_hpi(spark, source_dir),
                          benchmark_quarters(spark, source_dir, next_day).where(over),
                          policy_rate_quarters(spark, source_dir).where(over))


def panel_row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the quarterly panel does with every landed index row: rows per year and outcome.

    Of equal rows one is judged and the others are repeats.  Copies are counted first, then everything is
    summed per quarter, so only sums meet the market and rate quarters.
    """
    once = typed_hpi(read_hpi_master(spark, source_dir)).groupBy(*HPI_COLUMNS).agg(F.count("*").alias("copies"))
    unfit = (F.when(~F.col("frequency").eqNullSafe("quarterly"), "not quarterly")
             .when(F.col("level").isNull(), "no level")
             .when(F.col("level") == PUERTO_RICO_LEVEL, "excluded level"))
    sums = once.groupBy("yr", "period", unfit.alias("unfit")).agg(
        F.count("*").alias("judged"), F.sum(F.col("copies") - 1).alias("repeats"))
    market = benchmark_quarters(spark, source_dir).select("yr", "period", F.lit(True).alias("has_market"))
    rate = policy_rate_quarters(spark, source_dir).select("yr", "period", F.lit(True).alias("has_rate"))
    outcome = F.coalesce("unfit", F.when(F.col("has_market").isNull(), "no market")
                         .when(F.col("has_rate").isNull(), "no rate").otherwise("kept"))
    judged = F.struct(outcome.alias("outcome"), F.col("judged").alias("n"))
    repeats = F.struct(F.lit("repeat").alias("outcome"), F.col("repeats").alias("n"))
    return (join_quarterly(sums, market, rate, how="left")
            .select("yr", F.inline(F.array(judged, repeats))).where("n > 0")
            .groupBy("yr", "outcome").agg(F.sum("n").alias("n_rows")))


def build_local_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarterly panel for states and metro areas only."""
    return assemble_panel(panel_hpi(spark, source_dir, levels=[STATE_LEVEL, METRO_LEVEL]),
                          benchmark_quarters(spark, source_dir),
                          policy_rate_quarters(spark, source_dir))


def build_quarterly_panel_monthly_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarterly panel with the monthly market dataset's mean as its one market column."""
    return assemble_panel(panel_hpi(spark, source_dir), monthly_market_quarters(spark, source_dir),
                          policy_rate_quarters(spark, source_dir), MONTHLY_PANEL_COLUMNS)


# --------------------------------------------- the same results in DuckDB SQL

# Reused building blocks (DuckDB).  Text rules match the Spark expressions:
# dates must look like 'MMM d, yyyy' or 'yyyy-MM-dd' exactly, numbers drop
# thousands commas, NaN counts as missing.
HPI_TYPED_SQL = """
SELECT DISTINCT hpi_type, hpi_flavor, frequency, level, place_name, place_id, yr, period,
       CASE WHEN NOT isnan(index_nsa) THEN index_nsa END AS index_nsa,
       CASE WHEN NOT isnan(index_sa) THEN index_sa END AS index_sa
FROM hpi_master WHERE level IS NOT NULL
"""

CURATED_BARS_SQL = """
SELECT symbol, trade_date,
       CASE WHEN NOT isnan(TRY_CAST(replace(Open, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(Open, ',', '') AS DOUBLE) END AS open,
       CASE WHEN NOT isnan(TRY_CAST(replace(High, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(High, ',', '') AS DOUBLE) END AS high,
       CASE WHEN NOT isnan(TRY_CAST(replace(Low, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(Low, ',', '') AS DOUBLE) END AS low,
       CASE WHEN NOT isnan(TRY_CAST(replace(Close, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(Close, ',', '') AS DOUBLE) END AS close,
       CASE WHEN NOT isnan(TRY_CAST(replace(Adj_Close, ',', '') AS DOUBLE)) THEN TRY_CAST(replace(Adj_Close, ',', '') AS DOUBLE) END AS adj_close,
       CASE WHEN regexp_full_match(trim(replace(Volume, ',', '')), '[+-]?[0-9]+')
            THEN TRY_CAST(replace(Volume, ',', '') AS BIGINT) END AS volume,
       scrape_id, scraped_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, trade_date
           ORDER BY scraped_at DESC, scrape_id DESC, Open DESC NULLS LAST, High DESC NULLS LAST,
                    Low DESC NULLS LAST, Close DESC NULLS LAST, Adj_Close DESC NULLS LAST,
                    Volume DESC NULLS LAST) AS rn
  FROM (
    SELECT upper(trim(symbol)) AS symbol,
           CASE WHEN regexp_full_match(Time, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                THEN CAST(try_strptime(Time, '%b %d, %Y') AS DATE) END AS trade_date,
           Open, High, Low, Close, Adj_Close, Volume, scrape_id, scraped_at
    FROM price_bars) WHERE trade_date IS NOT NULL)
WHERE rn = 1
"""

RATES_TYPED_SQL = """
SELECT series_id, obs_date, avg(DISTINCT num) AS value FROM (
  SELECT series_id,
         CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(DATE AS DATE) END AS obs_date,
         CASE WHEN NOT isnan(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS num
  FROM rate_observations)
WHERE obs_date IS NOT NULL AND num IS NOT NULL
GROUP BY series_id, obs_date
"""

MONTHLY_TYPED_SQL = """
SELECT dataset_code, obs_date, value FROM (
  SELECT dataset_code,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS obs_date,
         CASE WHEN NOT isnan(Value) THEN Value END AS value
  FROM monthly_values)
WHERE obs_date IS NOT NULL AND value IS NOT NULL
"""

QUARTERLY_MARKET_SQL = f"""
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS yr, CAST(quarter(trade_date) AS INTEGER) AS period,
       avg(open) AS avg_open, avg(close) AS avg_close, max(high) AS max_high, min(low) AS min_low,
       count(*) AS n_days
FROM ({CURATED_BARS_SQL}) GROUP BY ALL
"""

QUARTERLY_RATES_SQL = f"""
SELECT series_id, CAST(year(obs_date) AS INTEGER) AS yr, CAST(quarter(obs_date) AS INTEGER) AS period,
       avg(value) AS rate, count(*) AS n_obs
FROM ({RATES_TYPED_SQL})
WHERE obs_date BETWEEN DATE '{RATE_RANGE_START}' AND DATE '{RATE_RANGE_END}'
GROUP BY ALL
"""

QUARTERLY_MONTHLY_MEANS_SQL = f"""
SELECT dataset_code, CAST(year(obs_date) AS INTEGER) AS yr, CAST(quarter(obs_date) AS INTEGER) AS period,
       avg(value) AS mean_value, count(*) AS n_rows
FROM ({MONTHLY_TYPED_SQL}) WHERE obs_date >= DATE '{MONTHLY_MARKET_START}'
GROUP BY ALL
"""

LATEST_QUARTERLY_MARKET_SQL = f"""
SELECT yr, period, avg_open, avg_close, max_high, min_low FROM (
  SELECT * FROM ({QUARTERLY_MARKET_SQL}) WHERE symbol = 'SPX' ORDER BY yr DESC, period DESC LIMIT 10)
ORDER BY yr, period
"""

_PANEL_FROM_SQL = f"""
FROM (SELECT * FROM ({HPI_TYPED_SQL}) WHERE frequency = 'quarterly' AND {{level_rule}}) h
JOIN (SELECT yr, period, avg_open, avg_close, max_high, min_low
      FROM ({QUARTERLY_MARKET_SQL}) WHERE symbol = 'SPX') m USING (yr, period)
JOIN (SELECT CAST(year(obs_date) AS INTEGER) AS yr, CAST(quarter(obs_date) AS INTEGER) AS period,
             avg(value) AS fed_interest_rate
      FROM ({RATES_TYPED_SQL}) WHERE series_id = 'FEDFUNDS' GROUP BY ALL) r USING (yr, period)
"""

_PANEL_SELECT = ("SELECT h.hpi_type, h.hpi_flavor, h.frequency, h.level, h.place_name, h.place_id, "
                 "h.yr, h.period, h.index_nsa, h.index_sa, m.avg_open, m.avg_close, m.max_high, "
                 "m.min_low, r.fed_interest_rate ")

QUARTERLY_PANEL_SQL = _PANEL_SELECT + _PANEL_FROM_SQL.replace(
    "{level_rule}", "level <> 'Puerto Rico'")

LOCAL_PANEL_SQL = _PANEL_SELECT + _PANEL_FROM_SQL.replace(
    "{level_rule}", "level IN ('State', 'MSA')")

MONTHLY_MARKET_PANEL_SQL = f"""
SELECT h.hpi_type, h.hpi_flavor, h.frequency, h.level, h.place_name, h.place_id, h.yr, h.period,
       h.index_nsa, h.index_sa, m.snp500_value, r.fed_interest_rate
FROM (SELECT * FROM ({HPI_TYPED_SQL}) WHERE frequency = 'quarterly' AND level <> 'Puerto Rico') h
JOIN (SELECT yr, period, mean_value AS snp500_value FROM ({QUARTERLY_MONTHLY_MEANS_SQL})
      WHERE dataset_code = 'SP500_REAL_PRICE_MONTH') m USING (yr, period)
JOIN (SELECT CAST(year(obs_date) AS INTEGER) AS yr, CAST(quarter(obs_date) AS INTEGER) AS period,
             avg(value) AS fed_interest_rate
      FROM ({RATES_TYPED_SQL}) WHERE series_id = 'FEDFUNDS' GROUP BY ALL) r USING (yr, period)
"""

PANEL_AS_OF_SQL = f"""
SELECT * FROM ({QUARTERLY_PANEL_SQL.replace("FROM price_bars", "FROM price_bars WHERE scraped_at < TIMESTAMP '2010-01-16'")})
WHERE last_day(make_date(yr, 3 * period, 1)) <= DATE '2010-01-15'
"""

PANEL_ROW_ACCOUNTING_SQL = f"""
WITH once AS (
  SELECT hpi_type, hpi_flavor, frequency, level, place_name, place_id, yr, period, count(*) AS copies
  FROM (SELECT * REPLACE (CASE WHEN NOT isnan(index_nsa) THEN index_nsa END AS index_nsa,
                          CASE WHEN NOT isnan(index_sa) THEN index_sa END AS index_sa) FROM hpi_master)
  GROUP BY hpi_type, hpi_flavor, frequency, level, place_name, place_id, yr, period, index_nsa, index_sa),
judged AS (
  SELECT yr, copies,
         CASE WHEN frequency <> 'quarterly' THEN 'not quarterly' WHEN level IS NULL THEN 'no level'
              WHEN level = 'Puerto Rico' THEN 'excluded level'
              WHEN (yr, period) NOT IN (SELECT (yr, period) FROM ({QUARTERLY_MARKET_SQL}) WHERE symbol = 'SPX') THEN 'no market'
              WHEN (yr, period) NOT IN (SELECT (year(obs_date), quarter(obs_date)) FROM ({RATES_TYPED_SQL})
                                        WHERE series_id = 'FEDFUNDS') THEN 'no rate'
              ELSE 'kept' END AS outcome
  FROM once)
SELECT yr, outcome, count(*) AS n_rows FROM judged GROUP BY ALL
UNION ALL
SELECT yr, 'repeat', CAST(sum(copies - 1) AS BIGINT) FROM judged GROUP BY yr HAVING sum(copies) > count(*)
"""

INGEST_HPI_MASTER_SQL = HPI_TYPED_SQL
CURATE_DAILY_BARS_SQL = CURATED_BARS_SQL
INGEST_RATE_OBSERVATIONS_SQL = RATES_TYPED_SQL
INGEST_MONTHLY_VALUES_SQL = MONTHLY_TYPED_SQL


def build_panel_from_csv(spark: SparkSession, hpi_path: str, daily_path: str, rate_path: str,
                         levels: list[str] | None = None, rate_column: str = "FEDFUNDS") -> DataFrame:
    """The quarterly panel from landed CSV files with headers.

    ``hpi_path``: index rows; ``daily_path``: the benchmark's daily prices
    (text numbers with thousands commas, 'MMM d, yyyy' dates; one row per
    day, repeats counted once); ``rate_path``: ``DATE`` and the rate column,
    '.' meaning missing.  Columns are bound by header name.
    """
    hpi = ingest_hpi(read_hpi_csv(spark, hpi_path).select(*HPI_COLUMNS)).rows
    daily = (rename_columns(read_market_daily_csv(spark, daily_path),
                            {"Time": "trade_date", "Open": "open", "High": "high", "Low": "low", "Close": "close"})
             .where(F.col("trade_date").isNotNull()).dropDuplicates(["trade_date"])
             .withColumn("symbol", F.lit(BENCHMARK_SYMBOL)))
    rates = (drop_missing(read_rate_series_csv(spark, rate_path, value_col=rate_column), rate_column)
             .where(F.col("DATE").isNotNull())
             .groupBy(F.lit(POLICY_RATE_SERIES).alias("series_id"), F.col("DATE").alias("obs_date"))
             .agg(F.expr(f"avg(DISTINCT `{rate_column}`)").alias("value")))
    return assemble_panel(panel_rows(hpi, levels), market_quarters(days=daily), rate_quarters(rates))
