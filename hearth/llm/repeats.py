"""Removal of long repeated passages with suffix arrays and longest-previous-factor arrays.

A passage of ``length`` bytes that starts at two places is found in three steps:

1. The smallest 16-byte hash inside a passage is its anchor.  Equal passages have equal anchors, so only
   stretches of text whose anchor occurs twice can repeat, and only within the same anchor.
2. Equal stretches are counted, not gathered: however many copies there are, one stands for all.
3. The different stretches of an anchor are sorted as suffixes.  In suffix order, the nearest entries
   with a smaller text position give each place its longest earlier match.

An anchor with more than ``most_variants`` different stretches (a passage quoted in very many contexts)
is not sorted in one task; its passages are counted one by one across the cluster instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import checkpointed, text_pieces

GRAM = 16
LONGEST_STRETCH = 1024
PIECE_BYTES = 1 << 18

_random = np.random.default_rng(20)
_BYTE_CODES = _random.integers(1, 2**63, size=(2, 256), dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` bytes (a power of two) from each position."""
    h, step, factor = _BYTE_CODES[0][data], 1, int(_BASE)
    while step < gram:
        h = h[:-step] * np.uint64(factor) + h[step:]
        step, factor = 2 * step, factor * factor % 2**64
    return _mixed(h)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return pick(values[:-rest], values[rest:]) if rest else values


def _range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
    """Hash of each ``data[start:end]``, whatever its position."""
    powers = np.full(len(data) + 1, _BASE)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[which][data] * np.cumprod(powers)[:-1])])
    powers[1:] = _BASE_INVERSE
    return _mixed((sums[ends] - sums[starts]) * np.cumprod(powers)[starts])


class Stretches:
    """The passages of some texts, cut into stretches of neighbouring starts with the same anchor."""

    def __init__(self, texts: list[bytes], length: int, gram: int):
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.anchors = np.zeros(0, np.uint64)
        self.first = self.count = self.text = np.zeros(0, np.int64)
        long = np.flatnonzero(sizes >= length)
        if not len(long):
            return
        width = length - gram + 1
        hashes = _gram_hashes(self.data, gram)
        least = _sliding(hashes, width, np.minimum)
        inside = np.zeros(len(least) + 1, np.int8)
        np.add.at(inside, (ends - sizes)[long], 1)
        np.add.at(inside, np.minimum(ends[long] - length + 1, len(least)), -1)
        inside = np.cumsum(inside[:-1]).astype(bool)
        least = np.where(inside, least, np.uint64(0))
        around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        #: The hash at every position that is the anchor of some passage.
        self.occurrences = hashes[hashes == _sliding(around, width, np.maximum)]
        starts = np.flatnonzero(inside)
        text = np.searchsorted(ends, starts, side="right")
        new = np.ones(len(starts), bool)
        new[1:] = (least[starts[1:]] != least[starts[:-1]]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        runs = np.diff(np.append(at, len(starts)))
        parts = -(-runs // LONGEST_STRETCH)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        self.first = np.repeat(starts[at], parts) + step * LONGEST_STRETCH
        self.count = np.minimum(np.repeat(runs, parts) - step * LONGEST_STRETCH, LONGEST_STRETCH)
        self.text = np.repeat(text[at], parts)
        self.anchors = np.repeat(least[starts[at]], parts)
        self.covers = _range_hashes(self.data, self.first, self.first + self.count + length - 1, 1)
        self.place = self.first - (ends - sizes)[self.text]


INDEX_BITS = 21


def _ranked(keys: np.ndarray) -> np.ndarray:
    """Dense ranks of keys below 2**42."""
    if len(keys) >> INDEX_BITS:
        return np.unique(keys, return_inverse=True)[1].astype(np.uint64)
    # Sorting key and index as one number is several times faster than sorting indices.
    packed = np.sort((keys << np.uint64(INDEX_BITS)) | np.arange(len(keys), dtype=np.uint64))
    high = packed >> np.uint64(INDEX_BITS)
    ranks = np.empty(len(keys), np.uint64)
    ranks[packed & np.uint64((1 << INDEX_BITS) - 1)] = np.cumsum(np.append(False, high[1:] != high[:-1]))
    return ranks


def _paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _ranked((first << np.uint64(INDEX_BITS)) | second) if not len(first) >> INDEX_BITS else _ranked(
        first * np.uint64(len(first) + 1) + second)


def longest_previous_factors(data: np.ndarray, starts: np.ndarray, limit: int, only_full: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For each start (ascending), the length of its longest match with an earlier start, and that start.

    Matches are measured up to ``limit`` (4 or more) bytes, which must be inside ``data`` from every start.
    Suffixes are ranked by their first 4, 8, 16 ... bytes; the ranks also give the common prefix of any
    two.  With ``only_full``, matches shorter than ``limit`` are not measured and count as 0.
    """
    padded = np.concatenate([data, np.zeros(limit, np.uint8)]).astype(np.uint64)
    word, span = padded, 1
    while span < 4:
        word = (word[:-span] << np.uint64(8 * span)) | word[span:]
        span *= 2
    ranks = [(span, _ranked(word))]
    while 2 * span <= limit:
        rank = ranks[-1][1]
        ranks.append((2 * span, _paired(rank[:-span], rank[span:])))
        span *= 2
    rank = ranks[-1][1]
    full = _paired(rank[starts], rank[starts + limit - span])
    order = np.argsort(full, kind="stable")
    full, position, size = full[order], starts[order], len(order)

    def nearest_smaller(direction: int) -> np.ndarray:
        """Index in suffix order of the nearest entry on one side with a smaller text position."""
        held = np.append(position, -1)  # the end of the list is smaller than all
        near = np.arange(size) + direction
        near[near == size] = -1
        near = np.append(near, -1)
        open_ = np.flatnonzero(held[near[:-1]] > position)
        while len(open_):
            near[open_] = near[near[open_]]
            open_ = open_[held[near[open_]] > position[open_]]
        return near[:-1]

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at two positions."""
        same = np.zeros(len(a), np.int64)
        for step, level in [*reversed(ranks), *[(1, padded)] * 3]:
            at = np.flatnonzero(same + step <= limit)
            at = at[level[a[at] + same[at]] == level[b[at] + same[at]]]
            same[at] += step
        return same

    best, source = np.zeros(size, np.int64), np.full(size, -1)
    for direction in (-1, 1):
        near = nearest_smaller(direction)
        has = np.flatnonzero((near >= 0) & (best < limit))
        equal = full[has] == full[near[has]]
        found = np.where(equal, limit, 0)
        if not only_full:
            found[~equal] = common(position[has[~equal]], position[near[has[~equal]]])
        longer = found > best[has]
        best[has[longer]] = found[longer]
        source[has[longer]] = position[near[has[longer]]]
    back = np.empty(size, np.int64)
    back[order] = np.arange(size)
    return best[back], source[back]


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes covered by passages at the given ascending starts."""
    new = np.ones(len(starts), bool)
    new[1:] = np.diff(starts) > length
    first = np.flatnonzero(new)
    return starts[first], starts[np.append(first[1:], len(starts)) - 1] + length


_SPAN = "doc long, key long, start int, stop int"


def _span_batch(doc: np.ndarray, key: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(key, pa.int64()), pa.array(start, pa.int32()),
                                       pa.array(stop, pa.int32())], ["doc", "key", "start", "stop"])


def _sorted_matches(batches: Iterator[pa.RecordBatch], length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Repeated spans among stretches that arrive sorted by anchor and, within it, by document and place."""
    def search(rows: pa.Table) -> pa.RecordBatch:
        # Rows equal in id and text bring the same stretch twice; it must not match itself.
        names = np.column_stack([rows[c].to_numpy() for c in ("anchor", "doc", "key", "place")])
        rows = rows.filter(pa.array(np.append(True, (names[1:] != names[:-1]).any(axis=1))))
        texts = rows["body"].to_pylist()
        sizes = np.array([len(t) for t in texts])
        begins = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(texts)), counts)
        starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
        matched, source = longest_previous_factors(np.frombuffer(b"".join(texts), np.uint8), starts, length, only_full=True)
        repeated = matched >= length
        if not keep_first:
            repeated[np.searchsorted(starts, source[repeated])] = True
        hit = starts[repeated]
        first, last = _spans(hit, length) if len(hit) else (hit, hit)
        # A run may go on from one stretch into the next one here; cut it where the text changes.
        pieces = [(o, max(a, begins[o]), min(b, begins[o] + sizes[o])) for a, b in zip(first, last)
                  for o in range(np.searchsorted(begins, a, side="right") - 1, np.searchsorted(begins, b, side="left"))]
        own, a, b = np.array(pieces, np.int64).reshape(-1, 3).T
        place = rows["place"].to_numpy()[own] - begins[own]
        return _span_batch(rows["doc"].to_numpy()[own], rows["key"].to_numpy()[own], a + place, b + place)

    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            held.append(pa.Table.from_batches([batch.slice(at, 512)]))
            size += held[-1].nbytes
            if size >= PIECE_BYTES:
                rows = pa.concat_tables(held)
                anchors = rows["anchor"].to_numpy()
                whole = int(np.flatnonzero(anchors == anchors[-1])[0])
                if whole:
                    yield search(rows.slice(0, whole))
                held = [rows.slice(whole)]
                size = held[0].nbytes if whole else 0
    if held and (rows := pa.concat_tables(held)).num_rows:
        yield search(rows)


def repeated_spans(documents: DataFrame, length: int = 200, keep_first: bool = True, most_variants: int = 4096) -> DataFrame:
    """``doc, key, start, stop`` byte spans covered by repeated passages; ``documents`` has ``doc, key, text``."""
    gram = min(GRAM, 1 << (length.bit_length() - 1))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_pieces(batch.column(0), PIECE_BYTES):
                found = Stretches(texts, length, gram)
                if len(found.anchors):
                    anchors, n = np.unique(found.occurrences, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, texts in text_pieces(batch.column(2), PIECE_BYTES):
                found = Stretches(texts, length, gram)
                if len(found.anchors):
                    own = found.text + row
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (found.anchors.view(np.int64), found.covers.view(np.int64), docs[own], keys[own],
                                               (found.place << 11) | found.count)], ["anchor", "cover", "doc", "key", "span"])

    again = (documents.select("text").mapInArrow(occurrences, "anchor long, n long")
             .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    rows = checkpointed(documents.select("doc", "key", "text")
                        .mapInArrow(stretches, "anchor long, cover long, doc long, key long, span long").join(again, "anchor"))
    count, place = F.col("span").bitwiseAND(2047).cast("int"), F.shiftright("span", 11).cast("int")
    rows = rows.select("anchor", "cover", "doc", "key", place.alias("place"), count.alias("count"))

    variants = (rows.groupBy("anchor", "cover", "count")
                .agg(F.count("*").alias("copies"), F.min(F.struct("doc", "key", "place")).alias("first")))
    crowds = variants.groupBy("anchor").agg(F.count("*").alias("variants"))
    known = variants.join(crowds, "anchor")
    wanted = known.where((F.col("variants") > 1) | (F.col("copies") == 1) | F.lit(keep_first))
    bodies = (wanted.select("anchor", "variants", "copies", "count", "first.*").join(documents, ["doc", "key"])
              .select("anchor", "variants", "copies", "doc", "key", "place",
                      F.substring(F.encode("text", "UTF-8"), F.col("place") + 1, F.col("count") + length - 1).alias("body")))
    sorted_ = (bodies.where(F.col("variants") <= most_variants).drop("variants", "copies").repartition("anchor")
               .sortWithinPartitions("anchor", "doc", "key", "place")
               .mapInArrow(lambda batches: _sorted_matches(batches, length, keep_first), _SPAN))

    whole = rows.join(variants.where("copies > 1"), ["anchor", "cover", "count"])
    if keep_first:
        whole = whole.where(F.struct("doc", "key", "place") != F.col("first"))
    whole = whole.select("doc", "key", F.col("place").alias("start"), (F.col("place") + F.col("count") + length - 1).alias("stop"))
    return sorted_.unionByName(whole).unionByName(
        _counted_matches(bodies.where(F.col("variants") > most_variants).dropDuplicates(["anchor", "doc", "key", "place"]),
                         length, keep_first))


def _counted_matches(bodies: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated spans of crowded anchors: every passage is a row, and equal ones are counted."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_pieces(batch.column("body"), PIECE_BYTES // 4):
                sizes = np.array([len(t) for t in texts])
                counts = sizes - length + 1
                own = np.repeat(np.arange(len(texts)), counts)
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = within + (np.cumsum(sizes) - sizes)[own]
                data = np.frombuffer(b"".join(texts), np.uint8)
                a, b = (_range_hashes(data, starts, starts + length, which).view(np.int64) for which in (0, 1))
                rest = [batch.column(c).to_numpy()[own + row] for c in ("copies", "doc", "key", "place")]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, *rest[:3], (rest[3] + within).astype(np.int32))],
                                                 ["a", "b", "copies", "doc", "key", "start"])

    single = bodies.mapInArrow(passages, "a long, b long, copies long, doc long, key long, start int")
    classes = (single.groupBy("a", "b").agg(F.sum("copies").alias("copies"), F.count("*").alias("places"),
                                            F.min(F.struct("doc", "key", "start")).alias("first")).where("copies > 1"))
    found = single.drop("copies").join(classes.select("a", "b", "first"), ["a", "b"])
    if keep_first:
        found = found.where(F.struct("doc", "key", "start") != F.col("first"))
    return found.select("doc", "key", "start", (F.col("start") + length).alias("stop"))


def remove_repeats(documents: DataFrame, length: int = 200, keep_first: bool = True, most_variants: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take passages of ``length`` bytes or more that occur more than once out of every text.

    With ``keep_first`` the earliest occurrence (smallest id, then place) stays; otherwise all go.
    Passages are compared on the texts as given, as UTF-8 bytes, within and across documents, and may
    overlap themselves.  Returns one row per input row: the id, ``n_bytes``, ``spans`` (removed runs as
    ``start, stop``) and ``kept`` (the remaining bytes; binary, as a passage may end inside a character).
    Null texts count as empty; a null id is a document like any other; rows equal in id and text are
    repeats of each other and get the same result (``keep_first`` keeps both); other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col), F.lit(-1)).cast("long").alias("doc"),
                             F.xxhash64(id_col, text_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = (repeated_spans(texts.select("doc", "key", "text"), length, keep_first, most_variants)
             .groupBy("doc", "key").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sizes, runs, kept = [], [], []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    data, merged = text.encode(), []
                    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                        if merged and start <= merged[-1]["stop"]:
                            merged[-1]["stop"] = max(merged[-1]["stop"], stop)
                        else:
                            merged.append({"start": start, "stop": stop})
                    edges = [0, *(e for run in merged for e in (run["start"], run["stop"])), len(data)]
                    sizes.append(len(data))
                    runs.append(merged)
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                     pa.array(kept, pa.binary())], [id_col, "n_bytes", "spans", "kept"])

    return (texts.join(spans, ["doc", "key"], "left").select("id", "text", "spans")
            .mapInArrow(cut, f"`{id_col}` {dict(documents.dtypes)[id_col]}, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once all passages of 200 bytes found twice are gone."""
    kept = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"), keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
