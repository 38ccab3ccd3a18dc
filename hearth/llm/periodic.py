"""Finds stretches of words that repeat themselves periodically, and takes the repeats out.

Every run has a Lyndon word as its root, in one of two opposite orders of the words.  For either order,
the first phase of a grouping suffix sorter yields the longest Lyndon word at each position; each such
word is then extended to both sides as far as the text keeps its period.

Most words cannot belong to a run, as no equal word stands near enough.  Only the stretches between them
are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import text_pieces

PIECE_BYTES = 1 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def longest_lyndon_words(codes: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each position of ``codes``.

    Positions are grouped by their code.  From the highest group down, every member looks for the nearest
    earlier position of a lower group; those found move up into groups of their own, just above their
    old ones, and their word grows by the member's.  When a group's turn comes, its word is final.
    """
    order = np.argsort(codes, kind="stable").tolist()
    values = codes.tolist()
    members = [list(same) for _, same in groupby(order, key=values.__getitem__)]
    lengths = [1] * len(members)
    above = list(range(1, len(members))) + [-1]
    below = list(range(-1, len(members) - 1))
    group = [0] * len(values)
    for number, same in enumerate(members):
        for i in same:
            group[i] = number
    earlier = [-2] * len(values)  # -2: not looked for yet, -1: none
    longest = np.zeros(len(values), dtype=np.int64)
    turn = len(members) - 1
    while turn >= 0:
        word, hits = lengths[turn], {}
        same = sorted(i for i in members[turn] if group[i] == turn)
        for i in same:
            j = i - 1
            while j >= 0 and earlier[j] != -2:
                j = earlier[j]
            earlier[i] = j
            if j >= 0:
                hits[j] = hits.get(j, 0) + 1
        longest[same] = word
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in hits.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for times, old in sorted(moves):  # those that grow most go in first and stay highest
            new, moved = len(members), moves[times, old]
            members.append(moved)
            lengths.append(lengths[old] - times * word)
            above.append(above[old])
            below.append(old)
            below[above[old]] = new
            above[old] = new
            for j in moved:
                group[j] = new
        members[turn] = []
        turn = below[turn]
    return longest


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    size, at, step = min(len(left), len(right)), 0, 32
    left, right = left[:size], right[:size]
    while at < size:
        differ = left[at:at + step] != right[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + len(differ), step * 4
    return size


def _stretches(codes: np.ndarray, least: int, times: int) -> Iterator[tuple[int, int]]:
    """Stretches outside of which no run can lie.

    A few words in a row that lie in a run with period q recur q words away, and the run is ``times`` as
    long.  So a stretch falls apart wherever they recur only farther away than the stretch's share.
    """
    width = min(max(least, times * q) - 2 * q + 1 for q in range(1, least + 1))  # any so many words of a run recur in it
    size = len(codes) - width + 1
    if size < 1:
        return
    rows = codes[:size].copy()
    for step in range(1, width):
        rows *= 1_000_003  # equal words give equal numbers, which is all that counts here
        rows += codes[step:step + size]
    order = np.argsort(rows, kind="stable")
    equal = rows[order[1:]] == rows[order[:-1]]
    gap = np.where(equal, order[1:] - order[:-1], len(codes) + 1)
    near = np.full(size, len(codes) + 1)
    near[order[:-1]] = gap
    near[order[1:]] = np.minimum(near[order[1:]], gap)
    open_ones = [(0, size)]
    while open_ones:
        start, end = open_ones.pop()
        words = end - start + width - 1
        if words < least:
            continue
        breaks = np.flatnonzero(near[start:end] > words // times) + start
        if not len(breaks):
            yield start, end + width - 1
            continue
        edges = np.concatenate([[start - 1], breaks, [end]])
        wide = np.flatnonzero(np.diff(edges) > max(1, least - width + 1))
        open_ones += zip((edges[wide] + 1).tolist(), edges[wide + 1].tolist())


def find_runs(codes: np.ndarray, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """Every run of ``codes`` as ``(start, length, period)``, in order.

    A run is a stretch that keeps its smallest period and cannot be longer; it counts from ``least`` elements and
    ``times`` its period on (``times`` at least 3).
    """
    found = set()
    for start, end in _stretches(codes, least, times):
        part = np.unique(codes[start:end], return_inverse=True)[1]
        for ranks in (part, part.max() - part):
            longest = longest_lyndon_words(ranks)
            at = np.arange(len(part))
            next_one = at + longest
            # A run this long holds its Lyndon root at least twice in a row.
            roots = next_one < len(part)
            roots[roots] = longest[next_one[roots]] == longest[roots]
            covered: dict[int, int] = {}
            for i in np.flatnonzero(roots).tolist():
                period = int(longest[i])
                if i + period < covered.get(period, 0):
                    continue
                right = i + period + _agreement(part[i:], part[i + period:])
                left = i - _agreement(part[:i][::-1], part[:i + period][::-1])
                if right - left >= 2 * period:
                    covered[period] = right
                if right - left >= max(least, times * period):
                    found.add((start + left, right - left, period))
    return sorted(found)


def _coded(text: bytes, exact: bool) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Codes of a text's words, where each word ends, and the words joined by single spaces."""
    codes, sizes, joined, at, table = [], [], [], 0, {}
    while at < len(text):
        end = at + PIECE_BYTES
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        words = text[at:end].split()
        at = end
        if words:
            name = (lambda word: table.setdefault(word, len(table))) if exact else hash
            codes.append(np.fromiter(map(name, words), np.int64, len(words)))
            sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
            joined.append(b" ".join(words))
    if not codes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), b""
    return np.concatenate(codes), np.cumsum(np.concatenate(sizes) + 1) - 1, b" ".join(joined)


def collapse_text(text: bytes, least: int = 6, times: int = 4) -> tuple[list[tuple[int, int, int]], bytes]:
    """Runs of a text's words, and the text without a run's words after its first period."""
    for exact in (False, True):
        codes, ends, joined = _coded(text, exact)
        runs = find_runs(codes, least, times) if len(codes) >= least else []
        starts = np.concatenate([[0], ends[:-1] + 1]) if runs else ends

        def words(first: int, count: int) -> bytes:
            return joined[starts[first]:ends[first + count - 1]]

        # Words go by hash; should two different ones share theirs, a run's words do not repeat, and all are numbered.
        if all(words(s, size - q) == words(s + q, size - q) for s, size, q in runs):
            break
    if not runs:
        return runs, joined
    kept, at = [], 0
    for first, end in sorted((s + q, s + size) for s, size, q in runs):
        if first > at:
            kept.append(words(at, first - at))
        at = max(at, end)
    if at < len(codes):
        kept.append(words(at, len(codes) - at))
    return runs, b" ".join(kept)


def collapse_repeats(docs: DataFrame, text_col: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """``record, runs, collapsed`` of every document, where ``record`` holds the columns but the text.

    Words are separated by ASCII white space.  ``runs`` lists stretches of words that repeat with a smallest
    period, at least ``times`` over and ``least`` words long, by start and period.  ``collapsed`` is the
    text without the repeats, its words joined by single spaces; a null or empty text gives an empty one.
    Rows stand for themselves, so repeated rows and null ids need no care.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select((F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(None).cast("int").alias("none"))).alias("record"),
                       F.col(text_col).alias("text"))
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_pieces(batch.column("text"), 32 * PIECE_BYTES):
                runs, kept = zip(*(collapse_text(text, least, times) for text in texts))
                counts = np.cumsum([0] + [len(found) for found in runs])
                flat = np.array([r for found in runs for r in found], dtype=np.int64).reshape(-1, 3)
                listed = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("record").slice(first, len(texts)), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), listed),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["record", "runs", "collapsed"])

    return rows.mapInArrow(run, f"record {rows.schema['record'].dataType.simpleString()}, runs {RUNS}, collapsed string")
