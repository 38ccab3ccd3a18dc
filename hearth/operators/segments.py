"""Splits series into stretches of steady growth."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SHORTEST = 8  # points in a stretch
PRICE = 0.02  # what another stretch must save in squared residuals


def _sums(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each first and last point, the centred sums of squares of x, of y, and of products between them."""
    def between(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(values)])
        return total[None, 1:] - total[:-1, None]

    x, y = x - x.mean(), y - y.mean()
    n = np.maximum(between(np.ones(len(x))), 1.0)
    sum_x, sum_y = between(x), between(y)
    return between(x * x) - sum_x ** 2 / n, between(y * y) - sum_y ** 2 / n, between(x * y) - sum_x * sum_y / n


def best_split(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, float]]:
    """The stretches ``(first, last, slope)`` with the least squared residuals plus ``PRICE`` for each.

    Works from the end: the best rest of each length follows from the best rest with one stretch less.
    Totals equal to nine decimals are ties: fewer stretches win, then the earliest second start, and so on.
    """
    size = len(x)
    xx, yy, xy = _sums(x, y)
    long_enough = np.arange(size)[None, :] - np.arange(size)[:, None] >= SHORTEST - 1
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = np.where(long_enough, np.maximum(yy - xy ** 2 / xx, 0.0), np.inf)
        slope = xy / xx
    rest = [cost[:, -1]]  # rest[m][i]: points from i on, in m + 1 stretches
    least = rest[0][0] + PRICE
    while PRICE * (len(rest) + 1) <= least + 1e-9 and SHORTEST * (len(rest) + 1) <= size:
        rest.append((cost[:, :-1] + rest[-1][None, 1:]).min(axis=1))
        least = min(least, rest[-1][0] + PRICE * len(rest))
    goal = round(least, 9)
    more = next(m for m, found in enumerate(rest) if round(found[0] + PRICE * (m + 1), 9) <= goal)
    total, start, found = PRICE * (more + 1), 0, []
    while more:
        ends = total + cost[start, :-1] + rest[more - 1][1:]
        end = int(np.flatnonzero(np.round(ends, 9) <= max(goal, round(float(ends.min()), 9)))[0])
        found.append((start, end, float(slope[start, end])))
        total, start, more = total + cost[start, end], end + 1, more - 1
    return [*found, (start, size - 1, float(slope[start, -1]))]


def steady_stretches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each series' stretches of steady growth, oldest first, from ``keys, quarter, index_nsa`` with a positive index.

    ``quarter`` numbers calendar quarters; missing ones are skipped.  Series with fewer than ``SHORTEST`` points
    are left out.  Returns ``keys, segment, first, last, n_quarters, yearly_growth_pct``.
    """
    keys = list(keys)
    types = {f.name: f.dataType for f in rows.schema.fields}
    schema = T.StructType([T.StructField(k, types[k]) for k in keys]
                          + [T.StructField(c, T.IntegerType()) for c in ("segment", "first", "last")]
                          + [T.StructField("n_quarters", T.LongType()), T.StructField("yearly_growth_pct", T.DoubleType())])
    columns = schema.fieldNames()
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need NumPy and pandas only

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < SHORTEST:
            return pd.DataFrame(columns=columns)
        pdf = pdf.sort_values("quarter")
        quarters, key = pdf["quarter"].to_numpy(), pdf[keys].iloc[0].tolist()
        found = best_split(quarters.astype(float), np.log(pdf["index_nsa"].to_numpy()))
        return pd.DataFrame([[*key, number, quarters[first], quarters[last], last - first + 1, 100 * (np.exp(4 * slope) - 1)]
                             for number, (first, last, slope) in enumerate(found, 1)], columns=columns)

    return rows.select(*keys, "quarter", "index_nsa").groupBy(*keys).applyInPandas(split, schema)
