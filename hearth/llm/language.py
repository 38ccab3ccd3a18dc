"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import text_pieces
from hearth.operators.joins import checked_broadcast

ORDERS = (2, 3)
BUCKETS = 1 << 15
PIECE_BYTES = 1 << 18
SLOT_BITS = 12
UNKNOWN = "und"

#: ASCII letters stand for themselves (lower-cased before), everything else in ASCII for a space.
_PLAIN = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, and where each text's begin.

    Each text has a space before and after it, so texts have at least one n-gram of each order.
    """
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 128, _PLAIN[np.minimum(codes, 127)], codes)
    sizes = np.array([len(t) for t in lowered])
    ends = np.cumsum(sizes)
    buckets = np.full((len(codes), len(ORDERS)), BUCKETS, np.int32)  # the last bucket counts for nothing
    for column, order in enumerate(ORDERS):
        h = np.full(len(codes) - order + 1, order, np.uint32)
        for i in range(order):
            h = (h ^ codes[i:len(codes) - order + 1 + i]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        buckets[:len(h), column] = h % np.uint32(BUCKETS)
        for back in range(1, order):
            buckets[np.maximum(ends - back, 0), column] = BUCKETS  # would run into the next text
    return buckets, ends - sizes


def fit_language_model(documents: DataFrame, max_docs: int = 2000, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of every n-gram bucket in each.

    Learns from ``max_docs`` documents of each language, chosen by a hash of their id, whole texts each.
    Rows with a null language are passed over, null texts teach nothing.  All languages are taken as equally likely.
    """
    labelled = documents.where(F.col(lang_col).isNotNull())
    ids = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("turn"))
    ids = ids.withColumn("slot", F.shiftright("turn", 64 - SLOT_BITS))
    # Counts by slot tell where a language's first ``max_docs`` end, so that only about so many are ranked in one task.
    ahead = F.sum("count").over(Window.partitionBy("lang").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    first_slots = ids.groupBy("lang", "slot").count().withColumn("ahead", F.coalesce(ahead, F.lit(0))).where(F.col("ahead") < max_docs)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("turn", "id"))
    chosen = (ids.join(first_slots.select("lang", "slot"), ["lang", "slot"], "left_semi")
              .withColumn("place", place).where(F.col("place") <= max_docs))
    # ``max_docs`` ids a language: sent to the texts, which then need no shuffle.
    chosen = checked_broadcast(chosen.select("id").distinct())
    rows = (labelled.where(F.col(text_col).isNotNull()).join(chosen, F.col(id_col) == F.col("id"), "left_semi")
            .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                own = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                for text in texts:
                    own += np.bincount(_grams([text])[0].ravel(), minlength=BUCKETS + 1)
        for lang, own in totals.items():
            seen = np.flatnonzero(own[:BUCKETS])
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen]})

    counts = (rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), smoothing)
    for column, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[own["bucket"], column] += own["n"]
    return languages, np.vstack([np.log(table / table.sum(axis=0)), np.zeros(len(languages))]).astype(np.float32)


def identify_language(documents: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text",
                      with_text: bool = True) -> DataFrame:
    """All columns of ``documents`` plus ``lang_pred`` and ``score``, the posterior probability.

    The text itself is left out unless ``with_text``.

    Null texts, texts without a letter, and all texts if the model knows no language, are ``und`` with
    score 0.  Ties go to the language first in the alphabet.  Columns of those two names are replaced.
    """
    languages, table = model
    shared = documents.sparkSession.sparkContext.broadcast(table)
    columns = [c for c in documents.columns if c not in ("lang_pred", "score")]
    source = documents.select(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = shared.value
        for batch in batches:
            names, scores = [], []
            for _, held in text_pieces(batch.column(columns.index(text_col)), PIECE_BYTES):
                texts = [t.decode() for t in held]
                known = [bool(languages) and any(map(str.isalpha, t)) for t in texts]
                if not any(known):
                    names += [UNKNOWN] * len(texts)
                    scores += [0.0] * len(texts)
                    continue
                buckets, begins = _grams(texts)
                # Summed in double, so that a text's result does not depend on its neighbours.
                sums = np.add.reduceat(chances[buckets].sum(axis=1), begins, axis=0, dtype=np.float64)
                sums -= sums.max(axis=1, keepdims=True)
                best, score = sums.argmax(axis=1), 1 / np.exp(sums).sum(axis=1)
                names += [languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores += [float(s) if k else 0.0 for s, k in zip(score, known)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in given), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*given, "lang_pred", "score"])

    given = [c for c in columns if with_text or c != text_col]
    schema = source.select(*given, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return source.mapInArrow(run, schema)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of their id, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"))
    model = fit_language_model(documents.where(~held_out))
    return (identify_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model, with_text=False)
            .select("doc_id", "held_out", "lang_pred", "score"))
