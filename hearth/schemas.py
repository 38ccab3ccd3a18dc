"""Column names and declared types of the landed tables and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# A house price index series is identified by these six columns.
SERIES_KEY = ["hpi_type", "hpi_flavor", "frequency", "level", "place_name", "place_id"]
PERIOD_KEY = ["yr", "period"]
HPI_COLUMNS = SERIES_KEY + PERIOD_KEY + ["index_nsa", "index_sa"]
MARKET_COLUMNS = ["avg_open", "avg_close", "max_high", "min_low"]
PANEL_COLUMNS = HPI_COLUMNS + MARKET_COLUMNS + ["fed_interest_rate"]
MONTHLY_PANEL_COLUMNS = HPI_COLUMNS + ["snp500_value", "fed_interest_rate"]

# Domain values used by the named jobs.
NATION = "United States"
NATION_LEVEL = "USA or Census Division"
STATE_LEVEL = "State"
METRO_LEVEL = "MSA"
PUERTO_RICO_LEVEL = "Puerto Rico"
TRADITIONAL = "traditional"
PURCHASE_ONLY = "purchase-only"
ALL_TRANSACTIONS = "all-transactions"
BENCHMARK_SYMBOL = "SPX"
POLICY_RATE_SERIES = "FEDFUNDS"
MARKET_DATASET = "SP500_REAL_PRICE_MONTH"

HPI_MASTER = T.StructType([
    T.StructField("hpi_type", T.StringType()),
    T.StructField("hpi_flavor", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("yr", T.IntegerType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("index_nsa", T.DoubleType()),
    T.StructField("index_sa", T.DoubleType()),
])

PRICE_BARS = T.StructType([
    T.StructField("scrape_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("Open", T.StringType()),
    T.StructField("Close", T.StringType()),
    T.StructField("High", T.StringType()),
    T.StructField("Low", T.StringType()),
    T.StructField("Adj_Close", T.StringType()),
    T.StructField("Volume", T.StringType()),
    T.StructField("Time", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

RATE_OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("DATE", T.StringType()),
    T.StructField("value", T.StringType()),
])

MONTHLY_VALUES = T.StructType([
    T.StructField("dataset_code", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Value", T.DoubleType()),
])

API_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

PRICE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SOURCE_SCHEMAS = {
    "hpi_master": HPI_MASTER,
    "price_bars": PRICE_BARS,
    "rate_observations": RATE_OBSERVATIONS,
    "monthly_values": MONTHLY_VALUES,
    "api_payloads": API_PAYLOADS,
    "price_pages": PRICE_PAGES,
}

PANEL = T.StructType(
    HPI_MASTER.fields
    + [T.StructField(c, T.DoubleType()) for c in MARKET_COLUMNS + ["fed_interest_rate"]]
)
