"""Row filters on panels and series: slices, period sets, place lists, patterns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.scalars import nan_to_null


def filter_quarterly(hpi: DataFrame, exclude_levels: Sequence[str] = ("Puerto Rico",)) -> DataFrame:
    """Quarterly rows whose level is set and not excluded (NULL levels are dropped)."""
    return hpi.where((F.col("frequency") == "quarterly") & F.col("level").isNotNull()
                     & ~F.col("level").isin(list(exclude_levels)))


def filter_levels(hpi: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Quarterly rows of the given levels only, matched exactly."""
    return hpi.where((F.col("frequency") == "quarterly") & F.col("level").isin(list(levels)))


def drop_missing(df: DataFrame, col: str, sentinel: str | None = None) -> DataFrame:
    """Drop rows whose value is NULL, NaN, non-numeric text or ``sentinel``."""
    c = F.col(col)
    if sentinel is not None:
        c = F.when(c.cast("string") != sentinel, c)
    return df.where(nan_to_null(c.try_cast("double")).isNotNull())


def select_series(panel: DataFrame, level: str | None = None, flavor: str | None = None,
                  hpi_type: str | None = None, place: str | None = None,
                  period: int | None = None) -> DataFrame:
    """Slice on any subset of the series key (ANDed equalities)."""
    cond = F.lit(True)
    for col, value in (("level", level), ("hpi_flavor", flavor), ("hpi_type", hpi_type),
                       ("place_name", place), ("period", period)):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    return panel.where(cond)


def filter_periods(panel: DataFrame, years: Iterable[int] | None = None,
                   start: int | None = None, end: int | None = None,
                   period: int | None = None) -> DataFrame:
    """Keep a year set and/or an inclusive year range, optionally one quarter."""
    cond = F.lit(True)
    if years is not None:
        cond = cond & F.col("yr").isin([int(y) for y in years])
    if start is not None:
        cond = cond & (F.col("yr") >= int(start))
    if end is not None:
        cond = cond & (F.col("yr") <= int(end))
    if period is not None:
        cond = cond & (F.col("period") == int(period))
    return panel.where(cond)


def filter_places(panel: DataFrame, names: Sequence[str], col: str = "place_name") -> DataFrame:
    """Keep the listed places, matched exactly (a misspelt or empty name matches nothing)."""
    return panel.where(F.col(col).isin(list(names)))


def filter_since(df: DataFrame, date: str | Column, start: str) -> DataFrame:
    """Inclusive lower date bound."""
    date = F.col(date) if isinstance(date, str) else date
    return df.where(date >= F.lit(start).cast("date"))


def filter_matches(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Unanchored, case-sensitive regular-expression search, e.g. 'tates$'."""
    return df.where(F.col(col).rlike(pattern))


def complete_periods(long: DataFrame, series: Sequence[str], value: str,
                     periods: Sequence[str] = ("yr", "period"),
                     n_series: int | None = None) -> DataFrame:
    """Periods on which every series of ``long`` has a non-NULL value.

    Returns ``periods`` plus ``n_series``.  The number of series is one
    scalar (counted here unless given); each period's count of series with a
    value is a grouped aggregate, so no pairs of series are ever formed.
    """
    series_cols = [F.col(c) for c in series]
    if n_series is None:
        n_series = long.select(F.count_distinct(*series_cols).alias("n")).first()["n"]
    present = (long.where(F.col(value).isNotNull())
               .groupBy(*periods)
               .agg(F.count_distinct(*series_cols).alias("n_series")))
    return present.where(F.col("n_series") == F.lit(n_series).cast("bigint"))
