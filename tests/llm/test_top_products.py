"""Exact search against all products, over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm.top_products import largest_products


def plain_search(vectors, queries, k):
    return {q: sorted(((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q))[:k] for q in queries}


def searched(spark, rows, k=3, **sizes):
    frame = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in rows],
                                  "vec_id long, embedding array<double>, rank string, ids int")
    found = {}
    for r in sorted(largest_products(frame, F.col("vec_id") % 5 == 0, k, **sizes).collect()):
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("shape", ["even", "lengths", "clusters", "copies"])
def test_equals_all_products(spark, shape):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 10, (400, 6))
    if shape == "lengths":  # short vectors are never looked at
        vectors *= rng.integers(1, 60, (400, 1)) ** 2
    if shape == "clusters":  # partners at small angles, found by their coordinates
        vectors = np.eye(6, dtype=int)[np.arange(400) % 6] * 500 + vectors
    if shape == "copies":
        vectors[100:] = vectors[5]
    rows = dict(enumerate(vectors))
    want = plain_search(rows, range(0, 400, 5), 3)
    assert searched(spark, rows.items(), bucket_rows=50, block_rows=30) == want
    assert searched(spark, rows.items()) == want


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (5, [0, 0]), (1, [3, 0]), (1, [3, 0]), (2, None), (3, [None, 1]), (4, [float("nan"), 1]), (6, [float("inf"), 1]),
            (None, [9, 9]), (10, None), (7, [-1, -1])]
    assert searched(spark, rows) == {0: [(-3.0, 1), (0.0, 5), (3.0, 7)], 5: [(0.0, 0), (0.0, 1), (0.0, 7)]}
    assert searched(spark, [(0, [1, 2])]) == {}
    assert searched(spark, []) == {}
