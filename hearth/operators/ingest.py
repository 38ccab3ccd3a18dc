"""Typing and de-duplication of landed rows.

Each function returns the clean rows and, where rows are set aside, a
quarantine frame with a ``reason`` column so nothing is dropped silently.
De-duplication is a hash aggregate: copies collapse on the map side before
the shuffle, so a key that holds a large share of the rows does not
overload one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.scalars import (
    clean_number, clean_whole_number, nan_to_null, normalized_symbol, parse_iso_date,
    parse_trade_date,
)
from hearth.schemas import HPI_COLUMNS

BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
CURATED_BAR_COLUMNS = (["symbol", "trade_date"] + BAR_VALUE_COLUMNS
                       + ["scrape_id", "scraped_at"])


class Split(NamedTuple):
    """Rows that pass, and rows set aside with a reason."""
    rows: DataFrame
    quarantine: DataFrame


def typed_hpi(hpi: DataFrame) -> DataFrame:
    """Landed index rows, one for one, with NaN index values as NULL; text is kept exactly as landed."""
    return hpi.select(
        *[c for c in HPI_COLUMNS if c not in ("index_nsa", "index_sa")],
        nan_to_null("index_nsa").alias("index_nsa"),
        nan_to_null("index_sa").alias("index_sa"),
    )


def ingest_hpi(hpi: DataFrame) -> Split:
    """Typed index rows: exact repeats once, NaN index values as NULL.

    Rows without a level cannot be placed in any slice and are set aside.
    """
    typed = typed_hpi(hpi)
    rows = typed.where(F.col("level").isNotNull()).distinct()
    quarantine = (typed.where(F.col("level").isNull())
                  .withColumn("reason", F.lit("level is NULL")))
    return Split(rows.select(*HPI_COLUMNS), quarantine)


def parse_bars(bars: DataFrame) -> DataFrame:
    """Scraped bar rows with a normalised symbol and a parsed trade date (NULL if junk)."""
    return bars.select(
        normalized_symbol("symbol").alias("symbol"),
        parse_trade_date("Time").alias("trade_date"),
        "Open", "High", "Low", "Close", "Adj_Close", "Volume", "Time",
        "scrape_id", "scraped_at",
    )


_BAR_TEXT = {"open": "Open", "high": "High", "low": "Low", "close": "Close",
             "adj_close": "Adj_Close", "volume": "Volume"}


def latest_bar_per_day(parsed: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One row per (symbol, trade_date): the latest scrape wins, ties to the larger scrape_id.

    ``max`` over a struct led by (scraped_at, scrape_id) is an ordinary
    aggregate, so Spark combines it partially before the shuffle; the text
    values are cleaned only for the winners.  ``values`` limits the bar
    fields carried (default all six), which lets the scan skip the others.
    """
    values = values or BAR_VALUE_COLUMNS
    winner = F.max(F.struct("scraped_at", "scrape_id", *[_BAR_TEXT[v] for v in values])).alias("w")

    def cleaned(v: str):
        src = F.col(f"w.{_BAR_TEXT[v]}")
        return (clean_whole_number(src) if v == "volume" else clean_number(src)).alias(v)

    return (parsed.groupBy("symbol", "trade_date").agg(winner)
            .select("symbol", "trade_date", *[cleaned(v) for v in values],
                    F.col("w.scrape_id").alias("scrape_id"),
                    F.col("w.scraped_at").alias("scraped_at")))


def curate_bars(bars: DataFrame, symbols: list[str] | None = None,
                values: list[str] | None = None) -> Split:
    """Curated daily bars from scraped rows, plus rows whose Time does not parse.

    ``symbols`` restricts the result to normalised symbols before any shuffle;
    ``values`` limits the bar fields kept.
    """
    parsed = parse_bars(bars)
    if symbols is not None:
        parsed = parsed.where(F.col("symbol").isin(symbols))
    good = parsed.where(F.col("trade_date").isNotNull())
    quarantine = (parsed.where(F.col("trade_date").isNull())
                  .drop("trade_date")
                  .withColumn("reason", F.lit("Time is not a 'MMM d, yyyy' date")))
    return Split(latest_bar_per_day(good, values), quarantine)


def ingest_rates(rates: DataFrame) -> Split:
    """Typed long rate table: one row per (series_id, obs_date).

    The value text is read as a number; '.', NULL and other text count as
    missing and are set aside, as are dates that are not ISO.  Repeats of a
    date give the mean of their distinct values (copies give the value itself).
    """
    typed = rates.select(
        "series_id",
        parse_iso_date("DATE").alias("obs_date"),
        nan_to_null(F.col("value").try_cast("double")).alias("num"),
        "DATE", "value",
    )
    ok = F.col("obs_date").isNotNull() & F.col("num").isNotNull()
    rows = (typed.where(ok)
            .groupBy("series_id", "obs_date")
            .agg(F.expr("avg(DISTINCT num)").alias("value")))
    quarantine = (typed.where(~ok)
                  .select("series_id", "DATE", "value",
                          F.when(F.col("obs_date").isNull(), F.lit("DATE is not an ISO date"))
                          .otherwise(F.lit("value is missing or not numeric")).alias("reason")))
    return Split(rows, quarantine)


def ingest_monthly(monthly: DataFrame) -> Split:
    """Typed long table of monthly datasets; rows without a value or an ISO date are set aside."""
    typed = monthly.select(
        "dataset_code",
        parse_iso_date("Date").alias("obs_date"),
        nan_to_null("Value").alias("value"),
        "Date",
    )
    ok = F.col("obs_date").isNotNull() & F.col("value").isNotNull()
    rows = typed.where(ok).select("dataset_code", "obs_date", "value")
    quarantine = (typed.where(~ok)
                  .select("dataset_code", "Date", "value",
                          F.when(F.col("obs_date").isNull(), F.lit("Date is not an ISO date"))
                          .otherwise(F.lit("Value is NULL")).alias("reason")))
    return Split(rows, quarantine)
