"""Joins and reshaping: the quarterly panel join, benchmarks, alignment, pivots."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# A table keyed by calendar quarter has at most four rows per year; Spark dates
# span years 1 to 9999, so such a table can never exceed this many rows.
QUARTER_TABLE_BOUND = 4 * 9999


def checked_broadcast(small: DataFrame, max_rows: int = QUARTER_TABLE_BOUND) -> DataFrame:
    """Mark ``small`` for broadcast only after checking its size.

    At most ``max_rows + 1`` rows are fetched (one job computes the side);
    if they fit, the side continues as a local relation of those rows, so the
    join neither recomputes it nor depends on cached blocks, and it is
    broadcast as any broadcast relation would be.  A side over the bound
    comes back as it was and Spark plans a shuffle join instead.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        local = small.sparkSession.createDataFrame(rows, small.schema)
        return F.broadcast(local)
    log.warning("not broadcasting a side of more than %d rows; using a shuffle join", max_rows)
    return small


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """The same rows with those of equal ``keys`` in one partition, for several steps that group by at least these keys.

    Each such step then works where the rows are, without a shuffle of its own.  As one task then holds what
    several of these steps keep in memory, there are twice as many partitions as the session's shuffles have.
    The number is given because Spark would merge them by their compressed size, which says little about
    their rows.
    """
    return df.repartition(2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_quarterly(base: DataFrame, *quarterly: DataFrame,
                   on: Sequence[str] = ("yr", "period"), how: str = "inner") -> DataFrame:
    """Join ``base`` to tables with one row per quarter, on year and quarter.

    The quarter tables are bounded by the calendar, so each is broadcast after
    a size check; the large side is never shuffled.  With ``how='inner'`` a
    quarter missing from any table drops out.
    """
    out = base
    for q in quarterly:
        out = out.join(checked_broadcast(q), list(on), how)
    return out


def attach_benchmark(df: DataFrame, benchmark: DataFrame, value_col: str,
                     name: str, on: Sequence[str] = ("yr", "period")) -> DataFrame:
    """Add the benchmark series' value of the same period as column ``name`` (left join).

    ``benchmark`` must hold one row per period (for example the national
    series), which bounds it by the calendar.
    """
    bench = benchmark.select(*on, F.col(value_col).alias(name))
    return df.join(checked_broadcast(bench), list(on), "left")


def align_series(frames: Sequence[DataFrame], on: Sequence[str] = ("date",)) -> DataFrame:
    """Put tables side by side on the union of their keys (full outer joins)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(on), "full_outer")
    return out


def pivot_places(panel: DataFrame, value_col: str, places: Sequence[str] | None = None,
                 index: Sequence[str] = ("yr", "period"), place_col: str = "place_name") -> DataFrame:
    """Long to wide: one row per period, one column per place.

    Each (period, place) must be unique; duplicates raise instead of mixing
    series.  Wide output is for presentation of a bounded set of places; the
    computations in this library stay in long form.
    """
    dupes = (panel.groupBy(*index, place_col).count().where(F.col("count") > 1).limit(1).count())
    if dupes:
        raise ValueError(f"pivot_places: more than one {value_col} per period and {place_col}")
    grouped = panel.groupBy(*index)
    pivoted = grouped.pivot(place_col, list(places)) if places is not None else grouped.pivot(place_col)
    return pivoted.agg(F.first(value_col))
