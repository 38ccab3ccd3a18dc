"""Finds the places that a misspelt name on a watch list probably means."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.sources.tables import read_hpi_master

WATCHED_NAMES = ["Lowmor", "Distrct of Avalon", "SAO VERDE", "Tide water", "Kestral", "Upland", ""]


def plain_text(text: str | None) -> str:
    """Text without accents, in lower case, with single spaces between words."""
    letters = [c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.category(c).startswith("M")]
    return " ".join("".join(letters).lower().split())


def suggest_place_names(spark: SparkSession, source_dir: str, names: Sequence[str] = tuple(WATCHED_NAMES), k: int = 3) -> DataFrame:
    """The ``k`` places of the index table spelt most like each asked name."""
    return suggest_names(read_hpi_master(spark, source_dir).select("place_name").distinct(), names, k)


def suggest_names(places: DataFrame, names: Sequence[str], k: int) -> DataFrame:
    """``asked_name, rank, suggestion, distance`` from one-column ``places`` of distinct names.

    Distance is the number of characters to insert, delete or replace; accents, case and extra spaces do
    not count.  Ties go by the suggestion.  Names without a letter or sign are ignored on both sides.  The
    list asked for goes along with the job, so each place is compared where it lies, and only the best of
    each task are passed on.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need pandas only

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(plain_text)

    asked = [(name, plain_text(name)) for name in dict.fromkeys(names) if plain_text(name)]
    if not asked:
        return places.sparkSession.createDataFrame([], "asked_name string, rank int, suggestion string, distance int")
    listed = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(text).alias("text")) for name, text in asked])
    order = Window.partitionBy("asked_name").orderBy("distance", "suggestion")
    return (places.toDF("suggestion").withColumn("text", plain("suggestion")).where("text <> ''")
            .select("suggestion", "text", F.explode(listed).alias("asked"))
            .select(F.col("asked.name").alias("asked_name"), "suggestion", F.levenshtein("asked.text", "text").alias("distance"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("asked_name", "rank", "suggestion", "distance"))
