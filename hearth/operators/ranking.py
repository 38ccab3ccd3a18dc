"""Sorted slices: first and last rows, top and bottom k by a score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (Spark plans a distributed top-n)."""
    return df.orderBy(*order).limit(n)


def last_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The last ``n`` rows in ``order``, listed in that order."""
    reverse = [F.col(c).desc() for c in order]
    return df.orderBy(*reverse).limit(n).orderBy(*order)


def top_k(df: DataFrame, k: int, score: str, tie: str, highest: bool = True,
          rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``score``, ties broken by ``tie`` ascending.

    Rows with a NULL score are left out.  ``rank`` is 1 for the best row.  The
    limit runs as a distributed top-n; only the ``k`` survivors are ranked.
    """
    order = [F.col(score).desc() if highest else F.col(score).asc(), F.col(tie).asc()]
    best = df.where(F.col(score).isNotNull()).orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, score: str, tie: str,
                    highest: bool = True, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The ``k`` best rows of every group, ties broken by ``tie`` ascending; exact.

    Two stages keep any group from landing whole on one task: rows are first
    ranked within (group, hash bucket of ``tie``) and only each bucket's best
    ``k`` survive; the final ranking then sees at most ``k * buckets`` rows per
    group.  Rows with a NULL score are left out.
    """
    order = [F.col(score).desc() if highest else F.col(score).asc(), F.col(tie).asc()]
    rows = df.where(F.col(score).isNotNull()).withColumn(
        "_bucket", F.pmod(F.xxhash64(F.col(tie)), F.lit(buckets)))
    first = rows.withColumn("_r", F.row_number().over(
        Window.partitionBy(*group, "_bucket").orderBy(*order))).where(F.col("_r") <= k)
    final = first.withColumn(rank_col, F.row_number().over(
        Window.partitionBy(*group).orderBy(*order)).cast("int"))
    return final.where(F.col(rank_col) <= k).drop("_bucket", "_r")
