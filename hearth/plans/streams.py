"""Named streaming jobs: the landed bar table replayed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.session import run_folder
from hearth.sources.tables import table_path
from hearth.streaming.bars import read_stream_bars, read_stream_quarters, run_bar_stream


def _run(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Stream the bar table, be it one file among others or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, "price_bars"))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        run_bar_stream(spark, str(path), out_dir)
    else:
        run_bar_stream(spark, source_dir, out_dir, file_glob=path.getName())


def stream_daily_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the scraped bar rows into a curated table and return that table."""
    out_dir = run_folder(spark, "stream_daily_bars")
    _run(spark, source_dir, out_dir)
    return read_stream_bars(spark, out_dir)


def stream_quarterly_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the scraped bar rows and return the quarterly aggregates kept from them."""
    out_dir = run_folder(spark, "stream_quarterly_market")
    _run(spark, source_dir, out_dir)
    return read_stream_quarters(spark, out_dir)
