"""Daily bars of one symbol and day as several sources hold them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.scalars import clean_number, clean_whole_number, normalized_symbol
from hearth.operators.ingest import parse_bars
from hearth.sources.pages import page_rows_to_bars
from hearth.sources.payloads import parse_json_candles

SOURCES = ["scraped", "candles", "pages"]  # the most trusted first
PRICES = ["open", "high", "low", "close"]


def bars_by_source(price_bars: DataFrame, payloads: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per symbol and trading day that any source holds, with one struct per source.

    ``scraped``, ``candles`` and ``pages`` hold the source's latest row of the day (``fetched_at`` and the
    bar's values), or NULL.  Symbols are trimmed and upper-cased first; rows without a symbol or day are
    left out.  Rows of all sources are tagged, put together and settled by one aggregate, which combines
    before the shuffle, so no source waits for a join with another.
    """
    texts = ["Open", "High", "Low", "Close", "Adj_Close", "Volume"]
    scraped = parse_bars(price_bars).select(
        "symbol", "trade_date", F.struct("scraped_at", "scrape_id", *texts).alias("scraped"))
    candles = parse_json_candles(payloads).rows.select(
        normalized_symbol("symbol").alias("symbol"), "trade_date",
        F.struct("requested_at", "payload_id", *PRICES, "volume").alias("candles"))
    page_bars = page_rows_to_bars(pages).rows.select(
        normalized_symbol("symbol").alias("symbol"), "trade_date",
        F.struct("fetched_at", "page_id", *PRICES, "adj_close", "volume").alias("pages"))
    tagged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [scraped, candles, page_bars])
    latest = (tagged.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
              .groupBy("symbol", "trade_date").agg(*[F.max(s).alias(s) for s in SOURCES]))

    def bar(source: str, fetched_at: str, values: dict[str, Column]) -> Column:
        fields = [F.col(f"{source}.{fetched_at}").alias("fetched_at"), *[v.alias(k) for k, v in values.items()]]
        return F.when(F.col(source).isNotNull(), F.struct(*fields)).alias(source)

    numbers = {name: clean_number(F.col(f"scraped.{text}")) for name, text in zip([*PRICES, "adj_close"], texts)}
    return latest.select(
        "symbol", "trade_date",
        bar("scraped", "scraped_at", numbers | {"volume": clean_whole_number(F.col("scraped.Volume"))}),
        bar("candles", "requested_at", {c: F.col(f"candles.{c}") for c in PRICES}
            | {"adj_close": F.lit(None).cast("double"), "volume": F.col("candles.volume")}),
        bar("pages", "fetched_at", {c: F.col(f"pages.{c}") for c in [*PRICES, "adj_close", "volume"]}))


def widest_difference(sources: list[str] = SOURCES, values: list[str] = PRICES) -> Column:
    """Largest absolute difference between two sources' values of the same price; NULL if none has two."""
    def spread(value: str) -> Column:
        held = [F.col(f"{s}.{value}") for s in sources]
        several = sum((v.isNotNull().cast("int") for v in held), F.lit(0)) > 1
        return F.when(several, F.greatest(*held) - F.least(*held))
    return F.greatest(*[spread(v) for v in values])
