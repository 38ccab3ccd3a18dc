"""Exact search for the largest inner products, with vectors grouped by length.

No product exceeds the product of both lengths, so a query with enough good partners need not look at
buckets of short vectors.  In each bucket that is left, its bound becomes a bound on the angle.  A loose one
rules out the bucket's shorter vectors only; a tight one also bounds every coordinate of a partner, and
vectors outside a few of these ranges are skipped.  Whatever remains is multiplied out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import stored

TIGHT = 0.8  # from this cosine on, coordinates rule out more than lengths do
FOCUS = 4  # coordinates looked at, those where the query is largest
SLACK = 1e-9  # bounds give way by this share, so that rounding rules out nothing


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


class Bucket:
    """Vectors of similar length, longest first; each stands for a list of ids."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("length", ascending=False, kind="stable")
        self.vectors, self.lengths, self.ids = _matrix(rows["vector"]), rows["length"].to_numpy(), rows["ids"].tolist()
        self.unit: np.ndarray | None = None

    def within_ranges(self, query: np.ndarray, length: float, cosine: float) -> np.ndarray:
        """Places of the vectors whose coordinates fit an angle of at most ``cosine`` to the query."""
        if self.unit is None:
            self.unit = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        direction, widest = query / length, math.acos(min(1.0, cosine))
        left = np.arange(len(self.ids))
        for axis in np.argsort(-np.abs(direction))[:FOCUS]:
            angle = math.acos(max(-1.0, min(1.0, direction[axis])))
            low, high = math.cos(min(math.pi, angle + widest)), math.cos(max(0.0, angle - widest))
            part = self.unit[left, axis]
            left = left[(part >= low - SLACK) & (part <= high + SLACK)]
        return left

    def best(self, query: np.ndarray, places: np.ndarray, scores: np.ndarray, least: float, keep: int) -> tuple[list, list]:
        """The ``keep`` largest products of at least ``least`` among ``places``, by id, ties to the smaller one."""
        if len(scores) > keep:
            least = max(least, np.partition(scores, len(scores) - keep)[len(scores) - keep])
        places = places[scores >= least - SLACK * (1 + abs(least))]
        exact = (self.vectors[places] * query).sum(axis=1)  # the same for a pair whatever its block
        found = sorted((-s, i) for s, at in zip(exact.tolist(), places.tolist()) for i in self.ids[at])[:keep]
        return [i for _, i in found], [-s for s, _ in found]

    def search(self, queries: pd.DataFrame, keep: int) -> Iterator[tuple[int, list, list]]:
        """For each query (``rep, vector, length, least``) its best partners here that reach its ``least``."""
        queries = queries.sort_values("least")
        longest = self.lengths[0]
        for at in range(0, len(queries), 256):
            some = queries.iloc[at:at + 256]
            vectors, lengths, least = _matrix(some["vector"]), some["length"].to_numpy(), some["least"].to_numpy()
            cosine = least / np.maximum(lengths * longest, 1e-300) * (1 - SLACK * np.sign(least))
            tight = (cosine >= TIGHT) & (lengths > 0)
            for row in np.flatnonzero(tight & (cosine <= 1)).tolist():
                places = self.within_ranges(vectors[row], lengths[row], cosine[row])
                if len(places):
                    yield int(some["rep"].iloc[row]), *self.best(vectors[row], places, self.vectors[places] @ vectors[row], least[row], keep)
            loose = np.flatnonzero(~tight)
            if len(loose):
                # Vectors shorter than this reach no query's bound.
                needed = np.where(least[loose] > 0, cosine[loose] * longest, -1.0).min()
                reach = int(np.searchsorted(-self.lengths, -needed, side="right"))
                products = vectors[loose] @ self.vectors[:reach].T
                places = np.arange(reach)
                for row, scores in zip(loose.tolist(), products):
                    yield int(some["rep"].iloc[row]), *self.best(vectors[row], places, scores, least[row], keep)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                     bucket_rows: int = 16384, block_rows: int = 32768) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, exactly.

    Returns ``query_id, rank, vec_id, score``: ranks from 1, ties to the smaller id, the query's own id left
    out, fewer than ``k`` rows if there are fewer candidates.  Rows with a null id, a null vector, or a null
    or non-finite component take no part; zero vectors do.  A repeated id counts once, with its smallest
    vector; other columns are ignored.  Vectors must all have the same length.

    Equal vectors are searched once and stand for their ``k + 1`` smallest ids, which is all that a result can
    name.  The ``bucket_rows`` longest vectors give each query a first bound; blocks of up to about ``block_rows``
    queries then visit the buckets that can still reach it.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double") + 0.0).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & _usable(F.col("vector")))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    rows = stored(rows, "top-products")
    same = Window.partitionBy("vector").orderBy("id")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    distinct = stored(rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("length", length), "top-products")
    count, longest = distinct.agg(F.count("*"), F.max("length")).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    buckets = math.ceil(count / bucket_rows)
    shares = [i / buckets for i in range(1, buckets)]
    # The greatest length of each bucket; one number for every ``bucket_rows`` vectors.
    tops = np.array((distinct.agg(F.percentile_approx("length", shares, 100 * buckets)).first()[0] if shares else []) + [longest])

    @F.pandas_udf("int")
    def bucket_of(lengths: pd.Series, spread: pd.Series) -> pd.Series:
        # Where one length fills several buckets, its vectors are dealt over them.
        low = np.searchsorted(tops, lengths, side="left")
        high = np.minimum(np.searchsorted(tops, lengths, side="right"), buckets - 1)
        return pd.Series(low + spread % (high - low + 1)).astype("int32")

    placed = distinct.withColumn("bucket", bucket_of("length", F.pmod(F.xxhash64("ids"), F.lit(1 << 20))))
    asked = rows.where("asks").groupBy("vector").agg(F.min("id").alias("rep"))
    # Without a bound as yet, every query starts with the longest vectors.
    asked = stored(asked.withColumns({"length": length, "least": F.lit(float("-inf")), "bucket": F.lit(buckets - 1)}), "top-products")
    blocks = math.ceil(asked.count() / block_rows) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("rep"), F.lit(blocks)).cast("int"))

    def search(queries: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        found = list(Bucket(bucket).search(queries, k + 1)) if len(queries) and len(bucket) else []
        return pd.DataFrame(found, columns=["rep", "ids", "scores"])

    def searched(visits: DataFrame) -> DataFrame:
        """Every visit's best partners; a bucket's vectors go to the blocks that visit it."""
        pairs = visits.select(F.col("block").alias("visitor"), "bucket").distinct()
        return (visits.groupBy("block", "bucket").cogroup(placed.join(pairs, "bucket").groupBy("visitor", "bucket"))
                .applyInPandas(search, "rep long, ids array<long>, scores array<double>"))

    first = stored(searched(asked), "top-products")
    bounds = first.select("rep", F.when(F.size("scores") > k, F.array_min("scores")).otherwise(float("-inf")).alias("least"))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bucket in range(buckets - 1):
                reached = batch["length"] * tops[bucket] >= batch["least"] - SLACK * (1 + batch["least"].abs())
                yield batch[reached | (batch["least"] == -np.inf)].assign(bucket=bucket)

    found = first
    if buckets > 1:
        bounded = asked.drop("least").join(bounds, "rep").select("vector", "rep", "length", "block", "least")
        found = first.unionByName(searched(bounded.mapInPandas(
            visits, "vector array<double>, rep long, length double, block int, least double, bucket int")))
    best = Window.partitionBy("rep").orderBy(F.desc("score"), "vec_id")
    merged = (found.select("rep", F.explode(F.arrays_zip("ids", "scores")).alias("hit")).select("rep", F.col("hit.ids").alias("vec_id"), F.col("hit.scores").alias("score"))
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
              .groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("hits")))
    others = F.slice(F.filter("hits", lambda hit: hit["vec_id"] != F.col("id")), 1, k)
    return (rows.where("asks").join(asked.select("vector", "rep"), "vector").join(merged, "rep")
            .select(F.col("id").alias("query_id"), F.posexplode(others).alias("pos", "hit"))
            .select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"))
