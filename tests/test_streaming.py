"""The bar stream equals the batch curation, whatever the batches and across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, source_dir
from hearth.operators.ingest import curate_bars
from hearth.operators.market import quarterly_market
from hearth.sources.tables import read_price_bars
from hearth.streaming.bars import read_stream_bars, read_stream_quarters, run_bar_stream


def write_batches(spark, bars, folder, n):
    # Newest scrapes land first so that older scrapes arrive late.
    ordered = bars.withColumn("_b", F.ntile(n).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.desc("scraped_at"),
                                                                     F.desc("scrape_id"))))
    for b in range(1, n + 1):
        (ordered.where(F.col("_b") == b).drop("_b").coalesce(1)
         .write.parquet(os.path.join(folder, f"batch{b}")))
        # Flatten into the stream folder as one file per batch.
        part = [p for p in os.listdir(os.path.join(folder, f"batch{b}")) if p.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"batch{b}", part), os.path.join(folder, f"bars-{b}.parquet"))


def test_stream_matches_batch_with_late_rows_and_restart(spark):
    bars = read_price_bars(spark, source_dir("sf0.001"))
    land = tempfile.mkdtemp(prefix="land-")
    write_batches(spark, bars, land, 3)
    out = tempfile.mkdtemp(prefix="stream-")
    # First run sees two files, one per micro-batch; the third lands before the restart.
    staged = os.path.join(land, "bars-3.parquet")
    held = staged + ".held"
    os.rename(staged, held)
    run_bar_stream(spark, land, out, max_files_per_trigger=1, file_glob="bars-*.parquet")
    os.rename(held, staged)
    run_bar_stream(spark, land, out, max_files_per_trigger=1, file_glob="bars-*.parquet")
    # A rerun with nothing new changes nothing.
    run_bar_stream(spark, land, out, max_files_per_trigger=1, file_glob="bars-*.parquet")
    expected = curate_bars(bars).rows
    assert_same_rows(read_stream_bars(spark, out).collect(),
                     expected.select(read_stream_bars(spark, out).columns).collect())
    assert_same_rows(read_stream_quarters(spark, out).collect(),
                     quarterly_market(expected).collect())


def test_snapshots_leave_the_result_unchanged(spark):
    bars = read_price_bars(spark, source_dir("sf0.001"))
    land = tempfile.mkdtemp(prefix="land-")
    write_batches(spark, bars, land, 4)
    out = tempfile.mkdtemp(prefix="stream-")
    run_bar_stream(spark, land, out, max_files_per_trigger=1, file_glob="bars-*.parquet",
                   snapshot_every=2)
    assert sorted(os.listdir(os.path.join(out, "snapshots"))) == ["upto=1", "upto=3"]
    expected = curate_bars(bars).rows
    got = read_stream_bars(spark, out)
    assert_same_rows(got.collect(), expected.select(got.columns).collect())
    assert_same_rows(read_stream_quarters(spark, out).collect(),
                     quarterly_market(expected).collect())
