"""Readers for the landed source tables.

Each landed table is read by column name with its declared types, so a file
whose columns come in another order, or carry extra columns, reads the same.
The scan keeps Parquet's column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.schemas import SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed table of ``source_dir`` with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_hpi_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "hpi_master")


def read_price_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "price_bars")


def read_rate_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "rate_observations")


def read_monthly_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "monthly_values")


def read_api_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "api_payloads")


def read_price_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "price_pages")
