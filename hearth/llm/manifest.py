"""Merkle manifest of a dataset, with a proof for every record or for chosen ones.

Records are the leaves of one hash tree per group, and the groups' roots are the leaves of a last tree
above them.  A node is the SHA-256 of up to eight consecutive children's hexadecimal digests.

Proofs are made for many leaves at once: each run of neighbouring leaves (4,096 unless told otherwise) works out
which nodes its leaves lack together, fetches each of those once, derives the nodes in between by itself, and
unfolds one proof per leaf from them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import stored

ARITY = 8
TOP = -1  # number of the tree over the groups' roots
NODE = "tree long, level int, place long, size long, digest string"


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of fields in order: each as its number of UTF-8 bytes, a colon and its text; null as a dash."""
    def part(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(field) for field in fields]), 256)


def folded_root(digest: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf's digest leads to along a proof."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


@dataclass
class Manifest:
    """``leaves``: ``record, digest, tree, place, size``; ``nodes``: every node of every tree, leaves included."""
    leaves: DataFrame
    nodes: DataFrame
    trees: int
    run_levels: int


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Rows with their ``place`` in their group (from 0) and the group's ``size``.

    Rows are range-sorted, and only the number of rows of each group and partition is summed up, so a
    group of any size spreads over many tasks.
    """
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("at", F.monotonically_increasing_id()), "manifest")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    whole = Window.partitionBy("of")
    counts = (placed.groupBy(F.col(group).alias("of"), F.col("part").alias("in_part"))
              .agg(F.min("at").alias("first"), F.count("*").alias("rows"))
              .withColumn("size", F.sum("rows").over(whole))
              .withColumn("before", F.sum("rows").over(whole.orderBy("in_part")) - F.col("rows")))
    return (placed.join(counts, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
            .withColumn("place", F.col("at") - F.col("first") + F.col("before"))
            .drop("at", "part", "of", "in_part", "first", "before", "rows"))


def _digests(joined: list[str]) -> list[str]:
    return [sha256(text.encode()).hexdigest() for text in joined]


def _climb(rows: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The nodes above one run of neighbours, up to so many levels or the root."""
    rows = rows.sort_values("place")
    tree, level, place, size = (int(rows[c].iloc[0]) for c in ("tree", "level", "place", "size"))
    digests, found = rows["digest"].tolist(), []
    for _ in range(levels):
        if size == 1:
            break
        digests = _digests(["".join(digests[i:i + ARITY]) for i in range(0, len(digests), ARITY)])
        level, place, size = level + 1, place // ARITY, -(-size // ARITY)
        found.append(pd.DataFrame({"tree": tree, "level": level, "place": np.arange(place, place + len(digests)),
                                   "size": size, "digest": digests}))
    return pd.concat(found) if found else pd.DataFrame(columns=["tree", "level", "place", "size", "digest"])


def _nodes(leaves: DataFrame, largest: int, run_levels: int) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree, place, size, digest``); ``largest`` is the largest size."""
    base = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "digest")
    found, level, run = [base], 0, ARITY ** run_levels
    while largest > 1:
        runs = base.where("size > 1").groupBy("tree", F.floor(F.col("place") / run).alias("run"))
        found.append(stored(runs.applyInPandas(lambda rows: _climb(rows, run_levels), NODE), "manifest"))
        level, largest = level + run_levels, -(-largest // run)
        base = found[-1].where(F.col("level") == level)
    return reduce(DataFrame.unionByName, found)


def build_manifest(records: DataFrame, digest: str, group: str, order: str, run_levels: int = 4) -> Manifest:
    """Hash trees over ``records``: one per value of ``group`` (null is a group too), leaves by ``order``.

    Nulls come first in either order, text goes by its UTF-8 bytes, and rows equal in ``order`` go by digest.
    A null digest counts as that of a null field.  All columns of the records are kept, whatever their
    names.  Without records there is no tree.  One task hashes a run of leaves at a time: a subtree of
    ``run_levels`` levels.
    """
    rows = stored(records.select(F.struct("*").alias("record"), F.coalesce(digest, record_digest(F.lit(None))).alias("digest"),
                                 F.col(group).alias("group"), F.col(order).alias("key")), "manifest")
    leaves = _numbered(rows, "group", ["key", "digest"])
    groups = leaves.groupBy("group").agg(F.max("size").alias("leaves")).withColumn("top", F.lit(TOP))
    numbered = _numbered(groups, "top", ["group"]).select(
        F.col("group").alias("of"), F.col("place").alias("tree"), F.col("size").alias("trees"))
    trees, largest = numbered.agg(F.max("trees")).first()[0], leaves.agg(F.max("size")).first()[0]
    leaves = leaves.join(numbered.drop("trees"), F.col("group").eqNullSafe(F.col("of"))).select("record", "digest", "tree", "place", "size")
    if not trees:
        return Manifest(leaves, records.sparkSession.createDataFrame([], NODE), 0, run_levels)
    leaves = stored(leaves, "manifest")
    inner = _nodes(leaves, largest, run_levels)
    roots = inner.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                                           F.lit(trees).alias("size"), "digest")
    return Manifest(leaves, inner.unionByName(_nodes(roots, trees, run_levels)), trees, run_levels)


def _way_up(tree: int, places: np.ndarray, size: int, trees: int):
    """For each level from the leaves to the root: its tree, level, size and the places that are known there."""
    for number, known, width in ((tree, places, size), (TOP, np.array([tree]), trees)):
        level = 0
        while width > 1:
            yield number, level, width, known
            known, level, width = np.unique(known // ARITY), level + 1, -(-width // ARITY)


def _children(known: np.ndarray, width: int) -> np.ndarray:
    """All children of the parents of ``known`` nodes, on a level of ``width`` nodes."""
    all_of = (np.unique(known // ARITY)[:, None] * ARITY + np.arange(ARITY)).ravel()
    return all_of[all_of < width]


def prove(manifest: Manifest, chosen: Column | None = None) -> DataFrame:
    """``record, digest, subroot, root, proof`` of every leaf, or of those where ``chosen`` (on ``record``) is true.

    A proof has one step for each level: the siblings' digests ``before`` and ``after`` the node, joined as
    text, from the leaf to its group's root and on to the root of all.
    """
    trees = manifest.trees
    leaves = manifest.leaves if chosen is None else manifest.leaves.where(chosen)
    leaves = leaves.withColumn("run", F.floor(F.col("place") / ARITY ** manifest.run_levels))

    def lacking(rows: pd.DataFrame) -> pd.DataFrame:
        tree, run, size = (int(rows[c].iloc[0]) for c in ("tree", "run", "size"))
        found = []
        for number, level, width, known in _way_up(tree, np.sort(rows["place"].to_numpy()), size, trees):
            places = np.setdiff1d(_children(known, width), known)
            found.append(pd.DataFrame({"for_tree": tree, "run": run, "tree": number, "level": level, "place": places}))
        return pd.concat(found) if found else pd.DataFrame(columns=["for_tree", "run", "tree", "level", "place"])

    def unfold(own: pa.Table, fetched: pa.Table) -> pa.Table:
        if not own.num_rows:
            return pa.table({"record": own["record"], "digest": own["digest"], "subroot": own["digest"], "root": own["digest"],
                             "proof": pa.array([], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})
        own = own.sort_by("place")
        places, tree, size = own["place"].to_numpy(), own["tree"][0].as_py(), own["size"][0].as_py()
        given = {(t, l, p): d for t, l, p, d in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "node", "digest")))}
        digests = own["digest"].to_pylist()
        subroot, before, after, steps = digests[0], [], [], []
        at = np.arange(len(places))  # of each leaf, its ancestor among the nodes known on this level
        for number, level, width, known in _way_up(tree, places, size, trees):
            nodes = dict(zip(known.tolist(), digests))
            steps.append(at + len(before))
            joined = []
            for parent in np.unique(known // ARITY).tolist():
                children = range(parent * ARITY, min(parent * ARITY + ARITY, width))
                joined.append("".join(nodes.get(c) or given[number, level, c] for c in children))
                for c in children:
                    if c in nodes:
                        cut = 64 * (c - parent * ARITY)
                        before.append(joined[-1][:cut])
                        after.append(joined[-1][cut + 64:])
            digests = _digests(joined)
            at = np.searchsorted(np.unique(known // ARITY), known // ARITY)[at]
            subroot = digests[0] if number == tree else subroot
        order = np.column_stack(steps).ravel() if steps else np.zeros(0, dtype=np.int64)
        pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        ends = pa.array(np.arange(len(places) + 1) * len(steps), pa.int32())
        return pa.table({"record": own["record"], "digest": own["digest"], "subroot": pa.array([subroot] * len(places)),
                         "root": pa.array([digests[0]] * len(places)),
                         "proof": pa.ListArray.from_arrays(ends, pairs.take(pa.array(order)))})

    wanted = (leaves.select("tree", "run", "place", "size").groupBy("tree", "run")
              .applyInPandas(lacking, "for_tree long, run long, tree long, level int, place long"))
    fetched = (wanted.join(manifest.nodes.drop("size"), ["tree", "level", "place"])
               .select("for_tree", "run", "tree", "level", F.col("place").alias("node"), "digest"))
    record = manifest.leaves.schema["record"].dataType.simpleString()
    return (leaves.groupBy("tree", "run").cogroup(fetched.groupBy("for_tree", "run"))
            .applyInArrow(unfold, f"record {record}, digest string, subroot string, root string, "
                                  "proof array<struct<before: string, after: string>>"))
