"""Approximate nearest neighbours by shifted space-filling curves.

Every vector is projected onto a few random directions, shifted, and given its position on a
Hilbert curve; several such curves differ in directions and shift.  Each curve is cut into ranges of
about ``range_rows`` vectors.  A query is compared with all vectors in the ranges around its own
position on every curve, and the best partners of all curves are merged.

``reach`` is the share of each curve a query looks at.  Clustered vectors need little; vectors that
fill their space evenly have no small neighbourhood, and the default keeps recall above 0.9 there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import checkpointed

CURVE_DIMS = 3
CURVE_BITS = 16


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (integers below ``2**bits``).

    The coordinates are untangled from the highest bit down (swap or flip of the lower bits), Gray
    decoded, and their bits interleaved; neighbouring positions differ by one step in one dimension.
    """
    axes = cells.astype(np.uint64).T.copy()
    dims, one = len(axes), np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        high = np.uint64(1 << bit)
        low = high - one
        for axis in range(dims):
            is_set = (axes[axis] & high) != 0
            swap = np.where(is_set, np.uint64(0), (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(is_set, low, swap)
            axes[axis] ^= swap
    for axis in range(1, dims):
        axes[axis] ^= axes[axis - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        high = np.uint64(1 << bit)
        flips ^= np.where((axes[-1] & high) != 0, high - one, np.uint64(0))
    axes ^= flips
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(dims):
            key = (key << one) | ((axes[axis] >> np.uint64(bit)) & one)
    return key.astype(np.int64)


class Curves:
    """Random directions, scale and shift of each curve, fitted on a bounded sample of vectors.

    Inner products are turned into distances by one more coordinate: what a vector lacks in length to
    the longest one.  Queries have none of it.
    """

    def __init__(self, sample: np.ndarray, longest: float, count: int, seed: int):
        rng = np.random.default_rng(seed)
        self.longest = longest or 1.0
        size = sample.shape[1] + 1
        dims = min(CURVE_DIMS, size)
        lifted = self._lift(sample)
        self.curves = []
        for _ in range(count):
            directions = np.linalg.qr(rng.normal(size=(size, dims)))[0]
            places = lifted @ directions
            self.curves.append((directions, places.mean(axis=0), places.std(axis=0) + 1e-12, rng.random(dims)))

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0.0, 1.0 - np.einsum("ij,ij->i", scaled, scaled)))
        return np.column_stack([scaled, rest])

    def keys(self, vectors: np.ndarray, as_query: bool) -> np.ndarray:
        """One row per vector, one curve position per column."""
        if as_query:
            length = np.linalg.norm(vectors, axis=1, keepdims=True)
            lifted = np.column_stack([vectors / length, np.zeros(len(vectors))])
        else:
            lifted = self._lift(vectors)
        top = 2 ** CURVE_BITS - 1
        columns = []
        for directions, mean, spread, shift in self.curves:
            places = ((lifted @ directions - mean) / spread + 4.0) / 8.0  # four deviations each way
            cells = np.clip((places * 0.75 + shift * 0.25) * top, 0, top)
            columns.append(hilbert_key(cells.astype(np.int64), CURVE_BITS))
        return np.column_stack(columns)


def _usable(vector: Column) -> Column:
    """Not null, no null or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best(query: np.ndarray, vectors: np.ndarray, ids: list, scores: np.ndarray, keep: int) -> tuple[list, list]:
    """The ``keep`` best (id, score) of one query; every vector stands for its list of ids."""
    if len(scores) > keep:
        bound = np.partition(scores, len(scores) - keep)[len(scores) - keep]
        near = np.flatnonzero(scores >= bound - 1e-9 * (1 + abs(bound)))
    else:
        near = np.arange(len(scores))
    exact = (vectors[near] * query).sum(axis=1)
    found = sorted((-s, i) for s, row in zip(exact.tolist(), near) for i in ids[row])[:keep]
    return [i for _, i in found], [-s for s, _ in found]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", curves: int = 4, reach: float = 0.44,
                       range_rows: int = 8192, sample_rows: int = 4096, seed: int = 7) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    Returns ``query_id, rank, vec_id, score``: ranks from 1, ties to the smaller id, the query's own id
    left out, fewer than ``k`` rows if there are fewer candidates.  Scores are double-precision inner
    products of the original vectors.  Rows whose vector is null, all zero, or holds a null or
    non-finite component, and rows with a null id, take no part; a repeated id counts once, with
    its smallest vector.  Other columns are ignored.  Equal vectors are searched once and stand for their ``k + 1`` smallest ids,
    which is all that any result can name.  The curves' scale is fitted on ``sample_rows`` vectors;
    vectors must all have the same length.
    """
    spark = vectors.sparkSession
    given = vectors.schema[vector_col].dataType.elementType.simpleString()
    kind = "float" if given == "float" else "double"  # floats stay floats until they are multiplied: half the bytes
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.transform(vector_col, lambda x: x.cast(kind) + F.lit(0.0).cast(kind)).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & _usable(F.col("vector")))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    by_vector = Window.partitionBy("vector").orderBy("id")
    texts = checkpointed(rows.withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
                         .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asking = checkpointed(rows.where("asks").select("id", "vector"))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    count, longest = texts.agg(F.count("*"), F.max(length)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], schema)
    sample = texts.orderBy(F.xxhash64("ids")).limit(sample_rows).select("vector").toPandas()
    ranges = max(1, math.ceil(count / range_rows))
    fitted = Curves(_matrix(sample["vector"]), longest, curves if ranges > 1 else 1, seed)

    def keyed(as_query: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield batch.assign(keys=list(fitted.keys(_matrix(batch["vector"]), as_query)))
        return run

    stored = texts.mapInPandas(keyed(False), f"vector array<{kind}>, ids array<long>, keys array<long>")
    cuts = [np.zeros(0, dtype=np.int64)] * len(fitted.curves)
    if ranges > 1:
        shares = [i / ranges for i in range(1, ranges)]
        found = stored.agg(*[F.percentile_approx(F.col("keys")[c], shares, 100 * ranges).alias(f"c{c}")
                             for c in range(len(cuts))]).first()
        cuts = [np.array(column, dtype=np.int64) for column in found]

    width = min(ranges, math.ceil(reach * ranges))
    asked = asking.groupBy("vector").agg(F.min("id").alias("id"))
    blocks = max(1, math.ceil(asked.count() * width / ranges / range_rows))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every range it looks at; the ranges of a curve form a ring."""
        for batch in batches:
            if not len(batch):
                continue
            keys = fitted.keys(_matrix(batch["vector"]), True)
            for curve, cut in enumerate(cuts):
                own = np.searchsorted(cut, keys[:, curve], side="right")
                for step in range(width):
                    yield batch.assign(curve=curve, range=(own + step - width // 2) % ranges, block=batch["id"] // 20 % blocks)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack(batch["keys"].to_numpy())
            for curve, cut in enumerate(cuts):
                own = np.searchsorted(cut, keys[:, curve], side="right")
                for block in range(blocks):
                    yield batch[["vector", "ids"]].assign(curve=curve, range=own, block=block)

    def compare(queries: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(near):
            matrix, ids = _matrix(near["vector"]), near["ids"].tolist()
            for at in range(0, len(queries), 256):
                part = queries.iloc[at:at + 256]
                asked_for = _matrix(part["vector"])
                scores = asked_for @ matrix.T
                out += [(q, *_best(v, matrix, ids, s, k + 1)) for q, v, s in zip(part["id"], asked_for, scores)]
        return pd.DataFrame(out, columns=["rep", "ids", "scores"])

    keys = ["curve", "range", "block"]
    left = asked.mapInPandas(visits, f"vector array<{kind}>, id long, curve int, range int, block long")
    right = stored.mapInPandas(placed, f"vector array<{kind}>, ids array<long>, curve int, range int, block long")
    partial = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
               .applyInPandas(compare, "rep long, ids array<long>, scores array<double>"))
    best = Window.partitionBy("rep").orderBy(F.desc("score"), "vec_id")
    merged = (partial.select("rep", F.explode(F.arrays_zip("ids", "scores")).alias("hit"))
              .groupBy("rep", F.col("hit.ids").alias("vec_id")).agg(F.max("hit.scores").alias("score"))
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
              .groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("hits")))
    named = asking.join(asked.select("vector", F.col("id").alias("rep")), "vector").select("id", "rep")
    others = F.slice(F.filter("hits", lambda hit: hit["vec_id"] != F.col("id")), 1, k)
    return (named.join(merged, "rep")
            .select(F.col("id").alias("query_id"), F.posexplode(others).alias("pos", "hit"))
            .select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"))


def embedding_neighbours(spark, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th embedding, by inner product."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
