"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

Features are whole words and all runs of four and of six characters, hashed to a fixed number of places,
so that inflected words and scripts without spaces count as well.  One weight per feature serves all grades;
the grades differ in their thresholds only: ``P(grade > k) = logistic(weights . features - threshold_k)``.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import stored, text_pieces

PLACE_BITS = 20
RUNS = (4, 6)
PIECE_BYTES = 1 << 18
#: Characters that are hashed at once.
BLOCK = 1 << 20
#: Features of fewer labelled texts say nothing about others.
MIN_TEXTS = 3

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@cache
def _kinds() -> np.ndarray:
    """0 for white space, 1 for punctuation and symbols, 2 for what words are made of, by code point."""
    return np.array([0 if c.isspace() else 1 if unicodedata.category(c)[0] in "PS" else 2 for c in map(chr, range(0x110000))], np.uint8)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of the hash base and of its inverse."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        found.append(np.cumprod(powers))
    return found[0], found[1]


@dataclass
class Features:
    """Entries of a sparse matrix with a row for each text, in the order of the rows."""

    n_texts: int
    text: np.ndarray
    place: np.ndarray
    value: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, self.value * weights[self.place], minlength=self.n_texts)

    def by_place(self, amounts: np.ndarray, width: int) -> np.ndarray:
        """The sum of the values of each of ``width`` features, every text's times its amount."""
        return np.bincount(self.place, self.value * amounts[self.text], minlength=width)


def _blocks(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of stretches of at most ``BLOCK`` characters, cut behind white space where there is any."""
    first = 0
    while first < len(codes):
        last = min(first + BLOCK, len(codes))
        if last < len(codes):
            spaces = np.flatnonzero(codes[first:last] <= 32)
            last = first + int(spaces[-1]) + 1 if len(spaces) else last
        yield first, last
        first = last


def text_features(texts: list[bytes]) -> Features:
    """Logarithm of how often each word (without punctuation at its ends) and run of characters occurs in 5,000 characters.

    Texts are worked through in blocks, so a long one needs little more memory than its characters.  Runs
    reach over the blocks' ends; a word longer than a block counts as several.
    """
    clean = [re.sub(r"\s+", " ", t.decode("utf-8", "replace").lower()).strip() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(clean) + "\n").encode("utf-32-le"), np.uint32)
    sizes = np.array([len(t) for t in clean])
    del clean
    keys, counts, before = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for first, last in _blocks(codes):
        found, times = np.unique(_places(codes[first:last + max(RUNS)], last - first, before), return_counts=True)
        before += int((codes[first:last] == 10).sum())
        keys, where = np.unique(np.concatenate([keys, found]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, times]), minlength=len(keys)).astype(np.int64)
    text = keys >> PLACE_BITS
    return Features(len(texts), text, keys & (1 << PLACE_BITS) - 1, np.log1p(5000 * counts / sizes[text]).astype(np.float32))


def _places(codes: np.ndarray, n_own: int, n_before: int) -> np.ndarray:
    """Text and hashed place of every run and word that starts in the first ``n_own`` characters.

    Line feeds stand around each text; ``n_before`` of them came before these characters.
    """
    owner = np.cumsum(codes == 10) + (n_before - 1)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    up, down = _powers(len(codes).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((mixed ^ mixed >> np.uint64(32)) * up[:len(codes)])])

    def keys(first: np.ndarray, last: np.ndarray, salt: int) -> np.ndarray:
        hashes = ((sums[last] - sums[first]) * down[first] + np.uint64(salt)) * _MIX
        return owner[first] << PLACE_BITS | (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)

    found = []
    for length in RUNS:
        runs = np.arange(min(n_own, max(0, len(codes) - length)))
        runs = runs[(owner[runs] == owner[runs + length - 1]) & (codes[runs] != 10)]
        found.append(keys(runs, runs + length, length))
    kinds = _kinds()[codes[:n_own]]
    solid = np.flatnonzero(kinds == 2)
    word = np.cumsum(kinds == 0)[solid]
    first, last = solid[np.diff(word, prepend=-1) != 0], solid[np.diff(word, append=-1) != 0]
    return np.concatenate([*found, keys(first, last + 1, 1)])


@dataclass
class OrdinalModel:
    """The weight of each feature, and ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, rows: Features) -> np.ndarray:
        """P(grade > k) for each text and each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - rows.scores(self.weights)[:, None], -40, 40)))


def fit_ordinal(rows: Features, width: int, grades: np.ndarray, penalty: float = 1e-4, steps: int = 80, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``width`` features and thresholds of greatest penalised likelihood, by Adam steps on the whole sample.

    Thresholds are held as the first one and the logarithms of the gaps, which keeps them ascending.
    """
    top = int(grades.max())
    values = np.concatenate([np.zeros(width), [1.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    n, at = len(grades), np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, first, gaps = values[:width], values[width], np.exp(values[width + 1:])
        thresholds = first + np.concatenate([[0.0], np.cumsum(gaps)])
        over = 1 / (1 + np.exp(np.clip(thresholds - rows.scores(weights)[:, None], -40, 40)))
        ends = np.column_stack([np.ones(n), over, np.zeros(n)])
        slope = ends * (1 - ends)
        chance = np.maximum(ends[at, grades] - ends[at, grades + 1], 1e-12)
        by_score = (slope[at, grades] - slope[at, grades + 1]) / chance
        by_threshold = np.zeros((n, top + 2))
        by_threshold[at, grades] -= slope[at, grades] / chance
        by_threshold[at, grades + 1] += slope[at, grades + 1] / chance
        by_threshold = by_threshold[:, 1:-1].mean(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        slopes = np.concatenate([rows.by_place(by_score, width) / n - penalty * weights, later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(values[width + 1:])
    return values[:width], values[width] + np.concatenate([[0.0], np.cumsum(gaps)])


def toxic_evidence(seen: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    """How surely a feature's share of toxic texts differs from ``share``, that of all texts; negative if it is lower.

    ``seen`` texts hold the feature and ``bad`` of them are toxic.  This is the likelihood ratio statistic
    over 100, and 0 for features of fewer than ``MIN_TEXTS`` texts.
    """
    part = lambda n, expected: n * np.log(np.maximum(n, 1) / np.maximum(expected, 1e-12))
    ratio = np.maximum(part(bad, seen * share) + part(seen - bad, seen * (1 - share)), 0) / 50
    return np.where(seen >= MIN_TEXTS, np.where(bad >= seen * share, ratio, -ratio), 0)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_docs: int = 4000, max_features: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel | None:
    """Learn grades from ``labels`` (``id``, ``toxic`` 0 or 1): 0 for clean texts, 1 to 3 for toxic ones.

    The ``max_features`` features with the most evidence take part, of those that a few labelled texts
    hold; the less its evidence, the more a weight is penalised.  Labels only say whether a text is toxic.
    How severely is taken from how much of it is typical of toxic texts: the toxic texts' lower, middle
    and upper third.  At most ``max_docs`` texts of each label are used, chosen by a hash of the id.
    The cluster counts features; only the chosen ones reach the driver, however long the texts.
    None without both labels.
    """
    known = labels.where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(f"toxic = {t}").orderBy(F.xxhash64("id"), "id").limit(max_docs) for t in (0, 1)]
    sample = stored(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("id", F.col("toxic").cast("int").alias("toxic"), "text"), "toxicity")
    n_texts, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n_texts):
        return None

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's features, with the text's label."""
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for row, texts in text_pieces(batch.column(2), PIECE_BYTES):
                found = text_features(texts)
                yield pa.RecordBatch.from_arrays([pa.array(toxic[row + found.text], pa.int32()), pa.array(found.place, pa.int32())], ["toxic", "place"])

    share = n_toxic / n_texts
    seen, bad = F.col("seen"), F.col("bad")
    part = lambda n, expected: F.when(n > 0, n * F.ln(n / expected)).otherwise(0.0)
    best = (sample.mapInArrow(held, "toxic int, place int").groupBy("place").agg(F.count("*").alias("seen"), F.sum("toxic").alias("bad"))
            .where(seen >= MIN_TEXTS).orderBy(F.round(part(bad, seen * share) + part(seen - bad, seen * (1 - share)), 6).desc(), "place")
            .limit(max_features).toPandas().sort_values("place"))
    places = best["place"].to_numpy()
    evidence = toxic_evidence(best["seen"].to_numpy(), best["bad"].to_numpy(), share)

    def chosen_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The chosen features of each text, numbered in the order of their places."""
        number = np.full(1 << PLACE_BITS, -1, np.int32)
        number[places] = np.arange(len(places))
        for batch in batches:
            for row, texts in text_pieces(batch.column(2), PIECE_BYTES):
                found = text_features(texts)
                taken = number[found.place] >= 0
                ends = pa.array(np.searchsorted(found.text[taken], np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, len(texts)) for c in (0, 1)),
                     *(pa.ListArray.from_arrays(ends, pa.array(part)) for part in (number[found.place[taken]], found.value[taken]))],
                    ["id", "toxic", "places", "values"])

    table = (sample.mapInArrow(chosen_values, f"id {dict(sample.dtypes)['id']}, toxic int, places array<int>, values array<float>")
             .toArrow().sort_by("id").combine_chunks())
    toxic = table["toxic"].to_numpy() == 1
    sizes = table["places"].combine_chunks().value_lengths().to_numpy()
    flat = [table[name].combine_chunks().flatten().to_numpy() for name in ("places", "values")]
    rows = Features(len(toxic), np.repeat(np.arange(len(toxic)), sizes), *flat)
    # Larger values need smaller weights, which cost less.
    rows.value = rows.value * np.abs(evidence).astype(np.float32)[rows.place]
    typical = rows.scores((evidence > 0).astype(np.float32))
    grades = np.where(toxic, 1 + np.searchsorted(np.quantile(typical[toxic], [1 / 3, 2 / 3]), typical, side="right"), 0)
    grades = np.unique(grades, return_inverse=True)[1]  # no empty grade in small samples
    fitted, thresholds = fit_ordinal(rows, len(places), grades)
    weights = np.zeros(1 << PLACE_BITS, np.float32)
    weights[places] = fitted * np.abs(evidence)
    return OrdinalModel(weights, thresholds)


def score_toxicity(documents: DataFrame, model: OrdinalModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, expected ``severity`` (0 to the highest grade), ``chance`` of any toxicity, and ``toxic``.

    One row per input row.  Null and empty texts have no features and score as such; without a model
    everything is 0 and not toxic.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for row, texts in text_pieces(batch.column(1), PIECE_BYTES):
                chances = own.chances(text_features(texts)) if own else np.zeros((len(texts), 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), *map(pa.array, (chances.sum(axis=1), chances[:, 0], chances[:, 0] >= 0.5))],
                    ["id", "severity", "chance", "toxic"])

    kind = dict(documents.dtypes)[id_col]
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, severity double, chance double, toxic boolean").withColumnRenamed("id", id_col))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select(F.col("doc_id").alias("id"), "toxic")
    return score_toxicity(documents, fit_toxicity(documents, labels))
