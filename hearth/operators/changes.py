"""Percentage changes of index series between years.

Year filters apply before the change is computed, so "previous" means the
previous surviving row of the series, even across a gap.  Series are always
told apart by their full key, so two series of one place never mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.scalars import pct_change
from hearth.schemas import SERIES_KEY


def pct_change_between(panel: DataFrame, start_year: int, end_year: int, value: str = "index_nsa",
                       period: int = 4, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Change from the earlier of two years to the later, whatever the argument order.

    One row per series with both years present, a non-NULL value in both and
    a non-zero base; the column is ``pct_diff_{early}_{late}_{period}``.
    A grouped aggregate (two conditional maxima per series) replaces a
    window, so Spark combines it partially and never sorts.
    """
    early, late = sorted((int(start_year), int(end_year)))
    rows = panel.where((F.col("period") == period) & F.col("yr").isin(early, late))
    out_col = f"pct_diff_{early}_{late}_{period}"
    both = rows.groupBy(*key).agg(
        F.max(F.when(F.col("yr") == early, F.col(value))).alias("_early"),
        F.max(F.when(F.col("yr") == late, F.col(value))).alias("_late"),
        F.count_if(F.col("yr") == early).alias("_n_early"),
        F.count_if(F.col("yr") == late).alias("_n_late"),
    )
    change = pct_change("_late", "_early")
    return (both.where((F.col("_n_early") > 0) & (F.col("_n_late") > 0) & change.isNotNull())
            .select(*key, change.alias(out_col)))


def pct_change_prior(panel: DataFrame, start_year: int, end_year: int, value: str = "index_nsa",
                     period: int = 4, key: Sequence[str] = SERIES_KEY,
                     out_col: str = "pct_diff_to_prior_year") -> DataFrame:
    """Change on the series' previous row within [start_year, end_year].

    NULL on each series' first row, when either value is NULL and when the
    previous value is zero.
    """
    rows = panel.where((F.col("period") == period)
                       & F.col("yr").between(int(start_year), int(end_year)))
    return with_prior_change(rows, value, key, out_col)


def with_prior_change(rows: DataFrame, value: str = "index_nsa", key: Sequence[str] = SERIES_KEY,
                      out_col: str = "pct_diff_to_prior_year") -> DataFrame:
    """Add the change on the previous row by year of the same series."""
    w = Window.partitionBy(*key).orderBy("yr")
    return rows.withColumn(out_col, pct_change(F.col(value), F.lag(value).over(w)))


def pct_change_forward(panel: DataFrame, years: Sequence[int], value: str = "index_nsa",
                       period: int = 4, key: Sequence[str] = SERIES_KEY,
                       out_col: str = "pct_diff") -> DataFrame:
    """Change to the series' next row, reported on the earlier year.

    NULL on each series' last row, when either value is NULL and when the
    base is zero.  Rows are not filtered on the result.
    """
    rows = panel.where((F.col("period") == period) & F.col("yr").isin([int(y) for y in years]))
    w = Window.partitionBy(*key).orderBy("yr")
    return rows.withColumn(out_col, pct_change(F.lead(value).over(w), F.col(value)))
