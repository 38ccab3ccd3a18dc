"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``radius`` bits are linked.  The 64 bits are cut into
``radius + 3`` bands; two linked fingerprints agree on at least three of them, so each choice of three
bands deals fingerprints into small shards that keep every link.  Each shard builds a BK-tree (children
keyed by their distance to the parent) and follows only the edges that can lead inside the radius.
Trees are built where their shard lies: together they hold every fingerprint, which no single machine
should.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearth.llm.common import checkpointed
from hearth.llm.components import connected_components

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if it is set in over half of the text's shingle hashes."""
    words = text.lower().split()  # for bytes, both mean ASCII only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[at:at + HASHES_AT_ONCE].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.encode() if text else b"", shingle_words) for text in (t.as_py() for t in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "bits"])

    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(run, "id long, bits long")


class BKTree:
    """Values kept by their Hamming distance to the parent."""

    def __init__(self, value: int):
        self.root = (value, {})

    def near(self, value: int, radius: int) -> list[int]:
        found, open_ = [], [self.root]
        while open_:
            own, children = open_.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                found.append(own)
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    open_.append(children[edge])
        return found

    def add(self, value: int) -> None:
        own, children = self.root
        while distance := (own ^ value).bit_count():
            if distance not in children:
                children[distance] = (value, {})
                return
            own, children = children[distance]


def _shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Enough links among the values to connect all that are linked in any way."""
    parent = {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    tree = BKTree(values[0])
    for value in values[1:]:
        for other in tree.near(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                yield value, other
        tree.add(value)


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """``node, root`` of all fingerprints (column ``bits``) that have a link."""
    bands = radius + 3
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen) for chosen in combinations(range(bands), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m).cast("long")).alias("shared"))
                               for i, m in enumerate(signed)]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.concatenate([held, np.column_stack([c.to_numpy() for c in batch.columns]).astype(np.int64)])
            if not len(held):
                continue
            first = np.flatnonzero(np.append(True, (held[1:, :2] != held[:-1, :2]).any(axis=1)))
            ends = np.append(first[1:], len(held))
            if batch is not None:  # the last shard may go on
                first, ends, rest = first[:-1], ends[:-1], held[first[-1]:]
            else:
                rest = held[:0]
            several = np.flatnonzero(ends - first > 1)
            links = [link for s in several for link in _shard_links(
                [v & (2**64 - 1) for v in held[first[s]:ends[s], 2].tolist()], radius)]
            held = rest
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    shards = (distinct.select("bits", keys.alias("key")).select("key.choice", "key.shared", "bits")
              .repartition("choice", "shared").sortWithinPartitions("choice", "shared", "bits"))
    return connected_components(shards.mapInArrow(search, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Texts are lower-cased (A-Z), split on ASCII white space and cut into runs of ``shingle_words`` words;
    shorter texts are one run, and texts without words, null ones included, have fingerprint zero.
    Documents are linked if their fingerprints differ in at most ``radius`` bits, directly or through
    others; ``component_id`` is the smallest id among those linked.  Rows with a null id get a component
    id but never lend theirs; repeated rows stay; other columns are ignored.
    """
    prints = checkpointed(fingerprints(documents, shingle_words, id_col, text_col))
    distinct = prints.groupBy("bits").agg(F.min("id").alias("first"))
    roots = link_fingerprints(distinct, radius)
    grouped = distinct.join(roots, distinct.bits == roots.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(grouped.join(smallest, "root").select("bits", "component_id"), "bits")
            .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-equal documents: three-word shingles, at most two differing bits."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
