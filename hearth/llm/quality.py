"""Quality rules whose cutoffs come from labelled documents, with a bound on good documents lost.

Every stratum gets one strictness out of a fixed ladder.  A strictness sets the cutoffs of all measures
at once, from the good documents of one half of the labels.  On the other half, the share of good
documents that it would reject is bounded exactly (Clopper-Pearson), at an error divided by the
number of strata.  Strictnesses are tried from lax to strict up to the first whose bound is above
``max_loss``; this fixed order keeps the error without dividing it by their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import checkpointed, text_pieces

PIECE_BYTES = 1 << 20
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]

#: Quantile of the good documents, and a factor on top of it, from strict to lax.
LADDER = [(0.98, 1.0), (0.99, 1.0), (0.995, 1.0), (0.999, 1.0), (1.0, 1.0), (1.0, 1.25), (1.0, 2.0)]


def _class(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SPACE, _SYMBOL, _MARK = _class(b" \t\n\r\x0b\x0c"), _class(SYMBOLS), _class(b"!?")
_UPPER = _class(bytes(range(65, 91)))
_CODES = np.random.default_rng(9).integers(1, 2**63, size=256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_counts(texts: list[bytes]) -> list[np.ndarray]:
    """The figures of ``COUNTS`` for each text."""
    sizes = np.array([len(t) for t in texts]) + 1
    ends = np.cumsum(sizes)
    begins = ends - sizes
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    in_word = ~_SPACE[data]
    edges = np.diff(np.concatenate([[0], in_word.view(np.int8), [0]]))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(ends, first, side="right")
    count = lambda mask: np.add.reduceat(mask, begins, dtype=np.int64)

    lengths = last - first
    repeated = np.zeros(len(first), bool)
    if len(first) > 2:
        powers = np.full(int(lengths.max()), _BASE)
        powers[0] = 1
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        words = np.add.reduceat(_CODES[data[in_word]] * np.cumprod(powers)[place], np.cumsum(lengths) - lengths)
        words ^= words >> np.uint64(32)
        h = owner[:-2].astype(np.uint64)
        for i in range(3):
            h = (h ^ words[i:len(words) - 2 + i]) * np.uint64(0xBF58476D1CE4E5B9)
            h ^= h >> np.uint64(29)
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        order = whole[np.argsort(h[whole])]
        same = h[order[1:]] == h[order[:-1]]
        twice = np.concatenate([order[1:][same], order[:-1][same]])
        for i in range(3):
            repeated[twice + i] = True
    dup_lines = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.strip()]
        dup_lines.append(len(lines) - len(set(lines)))
    per_text = lambda weights: np.bincount(owner, weights, minlength=len(texts)).astype(np.int64)
    return [per_text(None), count(in_word & ((data & 0xC0) != 0x80)), count(_SYMBOL[data]), np.array(dup_lines, np.int64),
            per_text(repeated), count(_UPPER[data]), count(_MARK[data])]


def quality_measures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """``id``, ``stratum`` and the figures of ``COUNTS`` for every document (null texts as empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_pieces(batch.column(2), PIECE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), batch.column(1).slice(row, len(texts)), *map(pa.array, text_counts(texts))],
                    ["id", "stratum", *COUNTS])

    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), text_col)
    return rows.mapInArrow(run, f"id {dict(documents.dtypes)[id_col]}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


def loss_bound(rejected: int, total: int, error: float) -> float:
    """Exact upper bound on a share of which ``rejected`` of ``total`` were seen, wrong with chance ``error``."""
    if rejected >= total:
        return 1.0
    logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) for k in range(rejected + 1)]
    low, high = rejected / total, 1.0
    for _ in range(60):
        share = (low + high) / 2
        tail = sum(math.exp(c + k * math.log(share) + (total - k) * math.log1p(-share)) for k, c in enumerate(logs))
        low, high = (share, high) if tail > error else (low, share)
    return high


def _ratios() -> dict[str, Column]:
    """What the rules look at; high values are suspect."""
    words = F.greatest("n_words", F.lit(1))
    return {"long_words": F.col("word_chars") / words, "short_words": words / F.greatest("word_chars", F.lit(1)),
            "symbols": F.col("n_symbols") / words, "dup_lines": F.col("n_dup_lines") / words,
            "repeats": F.col("n_repeat_words") / words, "upper": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
            "marks": F.col("n_marks") / words}


def controlled_cutoffs(measures: DataFrame, labels: DataFrame, max_loss: float = 0.02, error: float = 0.05,
                       cost_of_loss: float = 10.0) -> dict[str, list[float]]:
    """For each stratum that has a usable strictness, the cutoff of every ratio.

    ``labels`` has ``id`` and ``good`` (1 or 0).  Among the strictnesses before the first whose loss
    is not bounded by ``max_loss``, the one that rejects most bad documents wins, each good one lost counting as
    ``cost_of_loss`` bad ones; ties go to the laxer.  Strata with too few labels get no cutoffs.
    """
    ratios = _ratios()
    labels = labels.where("id is not null and good is not null").groupBy("id").agg(F.min("good").alias("good"))
    labelled = checkpointed(measures.join(labels, "id").select(
        "stratum", "good", (F.pmod(F.xxhash64("id"), F.lit(2)) == 0).alias("fits"), *[c.alias(n) for n, c in ratios.items()]))
    shares = sorted({q for q, _ in LADDER})
    found = (labelled.where("fits and good = 1").groupBy("stratum")
             .agg(*[F.percentile_approx(n, shares, 10000).alias(n) for n in ratios]).collect())
    if not found:
        return {}
    cutoffs = {(row.stratum, step): [row[n][shares.index(q)] * factor for n in ratios]
               for row in found for step, (q, factor) in enumerate(LADDER)}
    steps = measures.sparkSession.createDataFrame([(s, step, c) for (s, step), c in cutoffs.items()],
                                                  "stratum string, step int, cutoffs array<double>")
    over = F.exists(F.arrays_zip(F.array(*ratios).alias("value"), F.col("cutoffs")), lambda x: x["value"] > x["cutoffs"])
    tried = (labelled.where("not fits").join(F.broadcast(steps), "stratum").groupBy("stratum", "step")
             .agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if((F.col("good") == 1) & over).alias("lost"),
                  F.count_if((F.col("good") == 0) & over).alias("caught")).collect())
    share = error / max(1, len({row.stratum for row in tried}))
    chosen: dict[str, tuple] = {}
    failed = set()
    for row in sorted(tried, key=lambda r: -r.step):
        if row.stratum in failed or not row.good or loss_bound(row.lost, row.good, share) > max_loss:
            failed.add(row.stratum)
            continue
        merit = (row.caught - cost_of_loss * row.lost, row.step)
        if merit > chosen.get(row.stratum, (-math.inf,)):
            chosen[row.stratum] = merit
    return {stratum: cutoffs[stratum, step] for stratum, (_, step) in chosen.items()}


def judge_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
                  min_words: int = 50, max_repeat_share: float = 0.5, **risk: float) -> DataFrame:
    """The measures of every document, ``base_failed`` and ``kept``.

    Fixed rules come first: fewer than ``min_words`` words, or more than ``max_repeat_share`` of the words
    in three-word runs that occur twice in the text.  Documents that pass are kept unless a ratio is over
    its stratum's controlled cutoff; strata without cutoffs (too few labels, none in the table) lose
    nothing.  Null texts have no words; a null stratum is one of its own; repeated rows stay.
    """
    measures = checkpointed(quality_measures(documents, id_col, text_col, stratum_col))
    cutoffs = controlled_cutoffs(measures, labels, **risk)
    fits = F.lit(True)
    for stratum, limits in cutoffs.items():
        over = F.lit(False)
        for value, limit in zip(_ratios().values(), limits):
            over = over | (value > limit)
        fits = fits & ~((F.col("stratum") == stratum) & over)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    return measures.select(F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"), (~failed & fits).alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are good enough to train on."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet"), labels)
