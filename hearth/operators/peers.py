"""The most alike of many series, without a matrix of all of them.

Series are dealt into blocks, and every pair of blocks is one task's work: a few matrix products give all
its correlations, of which only each series' best are kept.  What is passed on grows with the number of
series, not of pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLACK = 1e-6  # correlations from matrix products are this exact at least; those that matter are worked out again


def _filled(points: pd.Series, first: int, width: int) -> np.ndarray:
    """One row per series, NaN where it has no value."""
    rows = np.full((len(points), width), np.nan)
    for row, found in enumerate(points):
        for point in found:
            rows[row, point["at"] - first] = point["value"]
    return rows


def pair_correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    """Pearson coefficient where both have a value; None if either is constant there."""
    both = ~(np.isnan(x) | np.isnan(y))
    x, y = x[both], y[both]
    if not len(x) or x.min() == x.max() or y.min() == y.max():
        return None
    x, y = x - x.mean(), y - y.mean()
    return float(np.clip((x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum()), -1.0, 1.0))


def _candidates(left: np.ndarray, right: np.ndarray, least: int, keep: int, same: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row of ``left``, the rows of ``right`` that may be among its best, and the number of common values."""
    (a, here), (b, there) = [(np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True)), (~np.isnan(m)).astype(float)) for m in (left, right)]
    common = here @ there.T
    n = np.maximum(common, 1)
    sum_a, sum_b, squares_a, squares_b = a @ there.T, here @ b.T, (a * a) @ there.T, here @ (b * b).T
    var_a, var_b = squares_a - sum_a ** 2 / n, squares_b - sum_b ** 2 / n
    # Where little is left of the squares, rounding may hide a constant side: such pairs are always looked at.
    unsure = (var_a <= SLACK * squares_a) | (var_b <= SLACK * squares_b)
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = (a @ b.T - sum_a * sum_b / n) / np.sqrt(var_a * var_b)
    allowed = common >= least
    if same:
        np.fill_diagonal(allowed, False)
    corr = np.where(allowed & ~unsure, corr, -2.0)
    bound = np.partition(corr, -keep, axis=1)[:, -keep] if corr.shape[1] > keep else np.full(len(corr), -2.0)
    for row in range(len(corr)):
        yield row, np.flatnonzero(allowed[row] & (unsure[row] | (corr[row] >= bound[row] - 2 * SLACK))), common[row]


def closest_series(series: DataFrame, k: int, blocks: int, least: int = 20) -> DataFrame:
    """The ``k`` other series with the highest correlation to each, over the periods both have.

    ``series`` holds ``place_id, place_name, points``, where ``points`` are ``(at, value)`` by period number.  A pair
    counts with ``least`` common periods or more and no constant side.  Coefficients rank by nine decimals,
    ties by the peer's name and id.  Returns ``place_id, place_name, rank, peer_id, peer_name, n, corr``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need NumPy and pandas only

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ends = [point["at"] for points in rows["points"] for point in points]
        first, width = min(ends), max(ends) - min(ends) + 1
        low, high = int(rows["low"].iloc[0]), int(rows["high"].iloc[0])
        sides = [rows[rows["block"] == block].reset_index(drop=True) for block in dict.fromkeys((low, high))]
        filled = [_filled(side["points"], first, width) for side in sides]
        turns = [(0, 0)] if len(sides) == 1 else [(0, 1), (1, 0)]
        found = []
        for own, other in turns:
            if not len(sides[own]) or not len(sides[other]):
                continue
            names = list(zip(sides[other]["place_name"], sides[other]["place_id"]))
            for row, places, common in _candidates(filled[own], filled[other], least, k, own == other):
                scored = [(pair_correlation(filled[own][row], filled[other][p]), p) for p in places.tolist()]
                best = sorted((-round(corr, 9), *names[p], int(common[p]), corr) for corr, p in scored if corr is not None)[:k]
                mine = sides[own].iloc[row]
                found += [(mine["place_id"], mine["place_name"], peer_id, peer_name, n, corr) for _, peer_name, peer_id, n, corr in best]
        return pd.DataFrame(found, columns=["place_id", "place_name", "peer_id", "peer_name", "n", "corr"])

    block = F.pmod(F.xxhash64("place_id", "place_name"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("with")
    pairs = (series.select("*", block.alias("block")).select("*", every)
             .select("*", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")))
    best = pairs.groupBy("low", "high").applyInPandas(
        compare, "place_id string, place_name string, peer_id string, peer_name string, n long, corr double")
    order = Window.partitionBy("place_id", "place_name").orderBy(F.round("corr", 9).desc(), "peer_name", "peer_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("place_id", "place_name", "rank", "peer_id", "peer_name", "n", "corr"))
