"""Daily prices across their three sources: scraped rows, candle responses and saved pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.scalars import clean_number, clean_whole_number
from hearth.operators.ingest import BAR_VALUE_COLUMNS, parse_bars
from hearth.operators.joins import checked_broadcast, gathered
from hearth.operators.sources_of_bars import PRICES, SOURCES, bars_by_source, widest_difference
from hearth.plans.documents import CANDLE_ROWS_SQL, PAGE_ROW_BARS_SQL
from hearth.plans.panels import CURATED_BARS_SQL
from hearth.session import run_folder
from hearth.sources.sinks import publish_table, stored
from hearth.sources.tables import read_api_payloads, read_price_bars, read_price_pages

AGREEMENT = 0.005  # prices are printed with two decimals


def _by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return bars_by_source(read_price_bars(spark, source_dir), read_api_payloads(spark, source_dir),
                          read_price_pages(spark, source_dir))


def reconcile_daily_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sources hold each symbol's trading day, and whether their prices agree."""
    return _by_source(spark, source_dir).select(
        "symbol", "trade_date", *[F.col(s).isNotNull().alias(f"in_{s}") for s in SOURCES],
        *[F.col(f"{s}.close").alias(f"{s}_close") for s in SOURCES],
        widest_difference().alias("max_diff"), (widest_difference() < AGREEMENT).alias("agrees"))


def best_bars(by_source: DataFrame) -> DataFrame:
    """One source's bar per symbol and day, taken whole.

    A bar is settled if its four prices are there and it was fetched on a later UTC day than its own, as
    one of the same day may be unfinished.  Settled bars come first, then the order of the sources.
    """
    def candidate(place: int, source: str):
        complete = F.forall(F.array(*[F.col(f"{source}.{p}") for p in PRICES]), lambda v: v.isNotNull())
        day = F.date_from_unix_date(F.floor(F.unix_micros(f"{source}.fetched_at") / 86_400_000_000).cast("int"))
        settled = complete & F.coalesce(day > F.col("trade_date"), F.lit(False))
        return F.when(F.col(source).isNotNull(), F.struct(
            (~settled).alias("unsettled"), F.lit(place).alias("place"), F.lit(source).alias("source"), F.col(source).alias("bar")))

    best = F.array_min(F.array(*[candidate(place, source) for place, source in enumerate(SOURCES)]))
    return (by_source.select("symbol", "trade_date", best.alias("best"))
            .select("symbol", "trade_date", *[F.col(f"best.bar.{v}").alias(v) for v in BAR_VALUE_COLUMNS],
                    "best.source", (~F.col("best.unsettled")).alias("settled")))


def publish_consolidated_bars(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Write the best bar of every symbol and day as table ``consolidated_bars``, replacing it as a whole."""
    path = publish_table(best_bars(_by_source(spark, source_dir)), out_dir, "consolidated_bars").paths[0]
    return spark.read.parquet(path)


def consolidate_daily_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """The consolidated table, written to a fresh folder and read back."""
    return publish_consolidated_bars(spark, source_dir, run_folder(spark, "consolidated"))


def missing_days(held: DataFrame) -> DataFrame:
    """Runs of trading days that a symbol misses, from ``symbol, trade_date`` rows (one per day held).

    Trading days are those that any symbol holds; they are numbered once and, being bounded by the
    calendar, broadcast after a size check.  A run is then a jump in a symbol's numbers, so days that are
    missing are never written out one by one.
    """
    days = held.select("trade_date").distinct()
    numbered = days.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("number"))
    calendar = checked_broadcast(numbered, max_rows=366 * 9999)
    last = calendar.agg(F.max("number")).first()[0] or 0
    order = Window.partitionBy("symbol").orderBy("number")
    jumps = (held.join(calendar, "trade_date")
             .select("symbol", (F.col("number") + 1).alias("first"), (F.lead("number", 1, last + 1).over(order) - 1).alias("last"))
             .where(F.col("first") <= F.col("last")))
    first = calendar.select(F.col("number").alias("first"), F.col("trade_date").alias("from_date"))
    end = calendar.select(F.col("number").alias("last"), F.col("trade_date").alias("to_date"))
    return jumps.join(first, "first").join(end, "last").select(
        "symbol", "from_date", "to_date", (F.col("last") - F.col("first") + 1).cast("long").alias("n_days"))


def plan_price_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date ranges to fetch for each symbol: trading days after its first that no source holds."""
    return missing_days(stored(_by_source(spark, source_dir).select("symbol", "trade_date"), "held-days"))


def daily_bar_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which values each trading day had from which scrape on, so that corrections can be traced.

    A scrape's repeated rows become one first; a version starts wherever a value differs from the scrape
    before.  Rows are brought together by symbol and day once, for all steps; this is the largest group, so a
    symbol with many days spreads over tasks.
    """
    texts = dict(zip(BAR_VALUE_COLUMNS, ["Open", "High", "Low", "Close", "Adj_Close", "Volume"]))
    typed = parse_bars(read_price_bars(spark, source_dir)).where(F.col("trade_date").isNotNull()).select(
        "symbol", "trade_date", "scraped_at", "scrape_id",
        *[(clean_whole_number if v == "volume" else clean_number)(text).alias(v) for v, text in texts.items()])
    scrapes = gathered(typed, "symbol", "trade_date").groupBy("symbol", "trade_date", "scraped_at", "scrape_id").agg(
        *[F.max(v).alias(v) for v in BAR_VALUE_COLUMNS])
    order = Window.partitionBy("symbol", "trade_date").orderBy("scraped_at", "scrape_id")
    values = F.struct(*BAR_VALUE_COLUMNS)
    starts = (F.row_number().over(order) == 1) | ~values.eqNullSafe(F.lag(values).over(order))
    version = F.sum(F.col("starts").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    versions = (scrapes.withColumn("starts", starts).withColumn("version", version)
                .groupBy("symbol", "trade_date", "version")
                .agg(*[F.max(v).alias(v) for v in BAR_VALUE_COLUMNS], F.min("scraped_at").alias("valid_from"),
                     F.count("*").alias("n_scrapes")))
    after = F.lead("valid_from").over(Window.partitionBy("symbol", "trade_date").orderBy("version"))
    return versions.withColumn("valid_to", after).select(
        "symbol", "trade_date", "version", *BAR_VALUE_COLUMNS, "valid_from", "valid_to", "n_scrapes")


# --------------------------------------------- the same results in DuckDB SQL

_SOURCES_SQL = f"""
WITH scraped AS (SELECT symbol, trade_date, open, high, low, close, adj_close, volume, scraped_at AS fetched_at
                 FROM ({CURATED_BARS_SQL}) WHERE symbol IS NOT NULL),
candles AS (SELECT upper(trim(symbol)) AS symbol, trade_date, open, high, low, close, NULL::DOUBLE AS adj_close, volume,
                   requested_at AS fetched_at
            FROM ({CANDLE_ROWS_SQL}) WHERE symbol IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)), trade_date ORDER BY requested_at DESC, payload_id DESC) = 1),
pages AS (SELECT upper(trim(symbol)) AS symbol, trade_date, open, high, low, close, adj_close, volume, fetched_at
          FROM ({PAGE_ROW_BARS_SQL}) WHERE symbol IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)), trade_date ORDER BY fetched_at DESC, page_id DESC) = 1),
keys AS MATERIALIZED (SELECT symbol, trade_date FROM scraped UNION SELECT symbol, trade_date FROM candles
                      UNION SELECT symbol, trade_date FROM pages)
"""


def _spread_sql(value: str) -> str:
    held = ", ".join(f"{s}.{value}" for s in SOURCES)
    return f"CASE WHEN len(list_filter([{held}], lambda x: x IS NOT NULL)) > 1 THEN greatest({held}) - least({held}) END"


RECONCILE_DAILY_BARS_SQL = _SOURCES_SQL + f"""
SELECT *, max_diff < 0.005 AS agrees FROM (
  SELECT k.symbol, k.trade_date, scraped.symbol IS NOT NULL AS in_scraped, candles.symbol IS NOT NULL AS in_candles,
         pages.symbol IS NOT NULL AS in_pages, scraped.close AS scraped_close, candles.close AS candles_close,
         pages.close AS pages_close, greatest({", ".join(map(_spread_sql, PRICES))}) AS max_diff
  FROM keys k LEFT JOIN scraped USING (symbol, trade_date) LEFT JOIN candles USING (symbol, trade_date)
  LEFT JOIN pages USING (symbol, trade_date))
"""

CONSOLIDATE_DAILY_BARS_SQL = _SOURCES_SQL + """
SELECT symbol, trade_date, open, high, low, close, adj_close, volume, source, settled FROM (
  SELECT *, coalesce(open + high + low + close IS NOT NULL AND CAST(fetched_at AS DATE) > trade_date, false) AS settled
  FROM (SELECT *, 'scraped' AS source, 1 AS place FROM scraped UNION ALL SELECT *, 'candles', 2 FROM candles
        UNION ALL SELECT *, 'pages', 3 FROM pages))
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY settled DESC, place) = 1
"""

PLAN_PRICE_BACKFILL_SQL = _SOURCES_SQL + """
, days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM (SELECT DISTINCT trade_date FROM keys)),
missing AS (
  SELECT f.symbol, d.trade_date, d.n FROM (SELECT symbol, min(trade_date) AS first_day FROM keys GROUP BY symbol) f
  JOIN days d ON d.trade_date > f.first_day ANTI JOIN keys k ON k.symbol = f.symbol AND k.trade_date = d.trade_date)
SELECT symbol, min(trade_date) AS from_date, max(trade_date) AS to_date, count(*) AS n_days
FROM (SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS island FROM missing) GROUP BY symbol, island
"""

DAILY_BAR_VERSIONS_SQL = """
WITH typed AS (
  SELECT upper(trim(symbol)) AS symbol, scraped_at, scrape_id,
         CASE WHEN regexp_full_match(Time, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
              THEN CAST(try_strptime(Time, '%b %d, %Y') AS DATE) END AS trade_date,
""" + "".join(f"TRY_CAST(replace({c}, ',', '') AS DOUBLE) AS {c.lower()}_n, "
              for c in ("Open", "High", "Low", "Close", "Adj_Close")) + """
         CASE WHEN regexp_full_match(trim(replace(Volume, ',', '')), '[+-]?[0-9]+')
              THEN TRY_CAST(replace(Volume, ',', '') AS BIGINT) END AS volume_n
  FROM price_bars),
scrapes AS (
  SELECT symbol, trade_date, scraped_at, scrape_id, {'o': max(open_n), 'h': max(high_n), 'l': max(low_n), 'c': max(close_n),
         'a': max(adj_close_n), 'v': max(volume_n)} AS bar
  FROM typed WHERE trade_date IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR bar::VARCHAR IS DISTINCT FROM (lag(bar) OVER w)::VARCHAR AS starts
  FROM scrapes WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY scraped_at, scrape_id)),
versions AS (
  SELECT symbol, trade_date, version, any_value(bar) AS bar, min(scraped_at) AS valid_from, count(*) AS n_scrapes
  FROM (SELECT *, CAST(count(*) FILTER (starts) OVER (PARTITION BY symbol, trade_date ORDER BY scraped_at, scrape_id
                       ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM marked) GROUP BY ALL)
SELECT symbol, trade_date, version, bar.o, bar.h, bar.l, bar.c, bar.a, bar.v, valid_from,
       lead(valid_from) OVER (PARTITION BY symbol, trade_date ORDER BY version) AS valid_to, n_scrapes
FROM versions
"""
