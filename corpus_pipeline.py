"""From raw documents to encoded training text, in stages that each work on what the last one kept.

``STAGES`` lists the stages in order.  Each is a function of ``(spark, docs, source_dir)``; what it
returns is written as Parquet and read again as the next one's documents.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import row_key
from hearth.llm.language import UNKNOWN, fit_language_model, identify_language
from hearth.llm.lines import remove_shared_lines
from hearth.llm.mixing import mix_sources
from hearth.llm.pieces import MODEL_FILE, encode_pieces, load_transducer
from hearth.llm.simhash import near_duplicates
from hearth.session import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that fit no language better than the rest together."""
    found = identify_language(docs, fit_language_model(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select(docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take out lines that ten or more sources share in ten or more different texts.

    Shared lines of fewer texts belong to copies of one document, which the next stage handles.
    """
    cleaned = remove_shared_lines(docs, min_contexts=10)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group.

    Documents go by a hash of id and text, and the smallest one stays, so null ids and one id on several
    texts lose nothing.  Of repeated rows one stays.
    """
    keyed = docs.select("*", *row_key("doc_id", "text"))
    kept = near_duplicates(keyed, id_col="__key_a").where("doc_id = component_id").select(F.col("doc_id").alias("__key_a")).distinct()
    return keyed.join(kept, "__key_a", "left_semi").dropDuplicates(["__key_a", "__key_b"]).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources stand in their target proportions.

    Repeated rows share their turns; documents without a word take none and go.
    """
    keyed = docs.withColumn("__key", F.struct(*row_key("doc_id", "text"), F.xxhash64("source").alias("source")))
    turns = (mix_sources(keyed, id_col="__key").groupBy(F.col("doc_id").alias("__key"))
             .agg(F.sum("repeats").cast("int").alias("__turns")).where("__turns > 0"))
    return (keyed.dropDuplicates(["__key"]).join(turns, "__key")
            .withColumn("__turn", F.explode(F.sequence(F.lit(1), "__turns"))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encode_pieces(docs, load_transducer(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", remove_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixture", mix_to_weights),
    ("pieces", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; intermediate results go to the shared checkpoint folder."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, source_dir)
