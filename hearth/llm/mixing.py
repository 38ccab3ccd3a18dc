"""Mixing sources to target weights by weighted fair queueing.

The documents of each source queue in shuffled order, up to ``max_repeats`` times over.  A document's
virtual finish time is the words its source has sent once it is through, divided by the source's target:
all sources advance in step with their targets, and at time 1 the whole budget is spent.  Sorting by
finish time gives the order of the mix, and what finishes later is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators.joins import checked_broadcast

WORD = r"[^\x20\x09-\x0D]+"
SHUFFLE_SLOTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source").distinct().select("source", ((place - 1) % cycle + 1).cast("double").alias("weight"))


def source_targets(totals: DataFrame, max_repeats: int) -> DataFrame:
    """Share all words by weight, no source above ``max_repeats`` times its size.

    ``totals`` has one row per source: ``source, source_size, weight``.  In order of the level at which a
    source reaches its limit, the first one that need not be cut fixes the words per unit of weight.
    """
    limit = F.col("source_size") * max_repeats
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / open_weight
    fits = totals.withColumn("level", level).withColumn(
        "level", F.when(F.col("level") <= limit / F.col("weight"), F.col("level")))
    return (fits.withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit))
                    .alias("target"), F.row_number().over(by_level).alias("queue")))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 11) -> DataFrame:
    """How often the mix takes each document, in the order of the mix.

    ``weights`` has ``source`` and a positive ``weight`` for every source; by default they are 1, 2, 3,
    repeating.  Returns ``doc_id, size, source_size, target, repeats, taken, finish``, one row per input
    row: its words, those of its source, the source's target, how often it is taken (0 to
    ``max_repeats``), the words that makes, and the finish time of its first turn.  Null texts and texts
    without a word have size 0 and take nothing; a null source is a source; repeated rows queue one by
    one; other columns are ignored.  A document at the cut is taken if at least half of it lies before.
    The shuffle depends on the id and seed only, so reruns agree.
    """
    sized = documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                             F.xxhash64(F.lit(seed), F.col(id_col)).alias("turn"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights if weights is not None else cyclic_weights(totals)
    weighted = (totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")))
                .select("t.source", "source_size", "weight"))
    targets = checked_broadcast(source_targets(weighted, max_repeats)).alias("t")
    queued = (sized.alias("d").join(targets, F.col("d.source").eqNullSafe(F.col("t.source")))
              .select("doc_id", "size", "turn", "source_size", "target", "queue",
                      F.pmod("turn", F.lit(SHUFFLE_SLOTS)).cast("int").alias("slot")))

    # Running words of a source in two steps, so that a large source is summed by many tasks.
    ahead = Window.partitionBy("queue").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (queued.groupBy("queue", "slot").agg(F.sum("size").alias("words"))
             .select("queue", "slot", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead")))
    within = Window.partitionBy("queue", "slot").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = (queued.withColumn("within", F.sum("size").over(within)).join(slots, ["queue", "slot"])
            .withColumn("sent", F.col("ahead") + F.col("within")))
    turns = F.filter(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda n: F.col("sent") + n * F.col("source_size")
                     - F.col("size") / 2 <= F.col("target"))
    return (sent.withColumn("repeats", F.when(F.col("size") > 0, F.size(turns)).otherwise(0))
            .select("doc_id", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken"),
                    F.coalesce(F.try_divide("sent", "target"), F.lit(0.0)).alias("finish"))
            .orderBy("finish", "doc_id"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to weights 1, 2, 3, repeating."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
