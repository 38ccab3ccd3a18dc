"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.session import checkpoint_root, run_folder


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Two never-null hashes that stand for a document's id and text.

    Results that follow from the text are joined back on them, so null ids, repeated rows and one id on
    different texts need no special care, and copies of one text do not meet on one key.
    """
    return [F.xxhash64(id_col, text_col).alias("__key_a"), F.hash(text_col, id_col).alias("__key_b")]


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame written to the cluster's shared checkpoint folder and read from there on."""
    context = frame.sparkSession.sparkContext
    root = checkpoint_root(frame.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return frame.checkpoint(eager=True)


def text_pieces(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts of a batch (null as empty) in runs of about ``most_bytes``, each with its first row."""
    held, size, first = [], 0, 0
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        held.append(text or b"")
        size += len(held[-1])
        if size >= most_bytes:
            yield first, held
            held, size, first = [], 0, row + 1
    if held:
        yield first, held


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written once as Parquet to a fresh shared folder, and read from there on.

    Unlike a checkpoint it computes the frame a single time; partitions and row order are not kept.
    """
    path = run_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
