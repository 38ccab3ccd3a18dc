"""Structured Streaming jobs that keep curated bars and quarterly aggregates current.

Scraped bar rows arrive as files.  Each micro-batch is handled by
``foreachBatch``:

1. rows whose Time does not parse go to ``quarantine/epoch=N``;
2. the batch's latest row per (symbol, day) goes to ``bar_updates/epoch=N``;
3. every quarter the batch touched is re-aggregated from the resolved days
   and written to ``quarter_updates/epoch=N``.

Writes overwrite their own epoch folder, so a batch replayed after a restart
(Spark replays the same files under the same epoch) rewrites identical
output instead of adding to it.  Every few batches the resolved bars are
written as a snapshot (under a temporary name, then renamed), and readers
read the newest snapshot plus the batches after it, so their cost does not
grow with the number of batches.  Readers resolve the tables exactly: the
curated bar of a day is the update with the latest scrape, and a quarter's
figures are those of its latest epoch.  A row that arrives late with an
older scrape never wins.  The stream's checkpoint lives beside the output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hearth.operators.ingest import CURATED_BAR_COLUMNS, latest_bar_per_day, parse_bars
from hearth.operators.market import quarterly_market
from hearth.schemas import PRICE_BARS

TASKS_PER_YEAR = 8

_WINNER = ["scraped_at", "scrape_id", "open", "high", "low", "close", "adj_close", "volume"]


def resolve_bars(updates: DataFrame) -> DataFrame:
    """One curated row per (symbol, trade_date) from any number of update batches."""
    w = F.max(F.struct(*_WINNER)).alias("w")
    return (updates.groupBy("symbol", "trade_date").agg(w)
            .select("symbol", "trade_date", *[F.col(f"w.{c}").alias(c) for c in _WINNER])
            .select(*CURATED_BAR_COLUMNS))


def _latest_snapshot(spark: SparkSession, out_dir: str) -> tuple[int, str] | None:
    """(epoch, path) of the newest complete bar snapshot, if any."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/snapshots")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{out_dir}/snapshots/upto=*")) or []
    done = [(int(st.getPath().getName().split("=", 1)[1]), str(st.getPath())) for st in found]
    return max(done) if done else None


def _update_schema(spark: SparkSession) -> StructType:
    """Columns of the update files, named so that a folder without any row can be read."""
    return latest_bar_per_day(parse_bars(spark.createDataFrame([], PRICE_BARS))).withColumn("yr", F.year("trade_date")).schema


def _by_year(bars: DataFrame) -> DataFrame:
    """Cluster rows by year before a partitioned write, each year over several tasks."""
    part = F.pmod(F.hash("symbol", "trade_date"), F.lit(TASKS_PER_YEAR))
    return bars.withColumn("yr", F.year("trade_date")).repartition("yr", part)


def _bar_history(spark: SparkSession, out_dir: str, years: list[int] | None = None) -> DataFrame:
    """Every update row still needed: the newest snapshot plus the batches after it.

    With ``years`` only those year partitions are read.
    """
    out_dir = out_dir.rstrip("/")
    updates = spark.read.schema(_update_schema(spark).add("epoch", "long")).parquet(f"{out_dir}/bar_updates")
    snap = _latest_snapshot(spark, out_dir)
    if snap is not None:
        epoch, path = snap
        updates = updates.where(F.col("epoch") > epoch).drop("epoch").unionByName(
            spark.read.parquet(path))
    else:
        updates = updates.drop("epoch")
    return updates.where(F.col("yr").isin(years)) if years is not None else updates


def read_stream_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """The curated daily bar table kept by ``start_bar_stream``."""
    return resolve_bars(_bar_history(spark, out_dir))


def read_stream_quarters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarterly market table kept by ``start_bar_stream``: each quarter's latest epoch."""
    q = spark.read.parquet(f"{out_dir.rstrip('/')}/quarter_updates")
    cols = ["avg_open", "avg_close", "max_high", "min_low", "n_days"]
    w = F.max(F.struct("epoch", *cols)).alias("w")
    return (q.groupBy("symbol", "yr", "period").agg(w)
            .select("symbol", "yr", "period", *[F.col(f"w.{c}").alias(c) for c in cols]))


def _write_snapshot(spark: SparkSession, out_dir: str, epoch_id: int) -> None:
    """Write the resolved bars up to ``epoch_id`` as ``snapshots/upto={epoch_id}``.

    The snapshot is written under a temporary name and renamed when complete,
    so readers only ever see whole snapshots; a replayed batch whose snapshot
    already exists leaves it as it is.
    """
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    final = Path(f"{out_dir}/snapshots/upto={epoch_id}")
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        return
    tmp = f"{out_dir}/snapshots/_tmp-upto-{epoch_id}-{uuid.uuid4().hex[:12]}"
    (_by_year(resolve_bars(_bar_history(spark, out_dir))).write.partitionBy("yr").parquet(tmp))
    if not fs.rename(Path(tmp), final):
        raise IOError(f"could not publish snapshot {final}")


def _process_batch(out_dir: str, snapshot_every: int):
    out_dir = out_dir.rstrip("/")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_bars(batch)
        (parsed.where(F.col("trade_date").isNull()).drop("trade_date")
         .withColumn("reason", F.lit("Time is not a 'MMM d, yyyy' date"))
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/epoch={epoch_id}"))
        updates = latest_bar_per_day(parsed.where(F.col("trade_date").isNotNull()))
        # Updates are partitioned by year, so re-aggregating the touched
        # quarters reads only those years; clustering by year first writes a few
        # files per year rather than one per task and year.
        (_by_year(updates).write.mode("overwrite").partitionBy("yr")
         .parquet(f"{out_dir}/bar_updates/epoch={epoch_id}"))
        written = spark.read.schema(_update_schema(spark)).parquet(f"{out_dir}/bar_updates/epoch={epoch_id}")
        touched = written.select("symbol", "yr", F.quarter("trade_date").alias("period")).distinct()
        years = [r.yr for r in written.select("yr").distinct().collect()]  # at most one per year
        days = resolve_bars(_bar_history(spark, out_dir, years))
        days = days.join(touched, (days.symbol == touched.symbol)
                         & (F.year(days.trade_date) == touched.yr)
                         & (F.quarter(days.trade_date) == touched.period), "left_semi")
        (quarterly_market(days).withColumn("epoch", F.lit(epoch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{out_dir}/quarter_updates/epoch={epoch_id}"))
        if snapshot_every and (epoch_id + 1) % snapshot_every == 0 and years:
            _write_snapshot(spark, out_dir, epoch_id)

    return handle


def start_bar_stream(spark: SparkSession, source: str, out_dir: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True, file_glob: str | None = None,
                     snapshot_every: int = 20) -> StreamingQuery:
    """Start the stream from the scraped-bar Parquet files in folder ``source`` into ``out_dir``.

    ``file_glob`` limits the files read (for example one table's file in a
    folder of several).  With ``available_now`` the query processes every
    file present and stops; otherwise it keeps running and picks up new files
    as they land.  Every ``snapshot_every`` batches the resolved bars are
    written as a snapshot, after which readers skip the earlier batches.
    """
    reader = spark.readStream.schema(PRICE_BARS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = (stream.writeStream.foreachBatch(_process_batch(out_dir, snapshot_every))
              .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def run_bar_stream(spark: SparkSession, source: str, out_dir: str,
                   max_files_per_trigger: int | None = None, file_glob: str | None = None,
                   snapshot_every: int = 20) -> None:
    """Process every file now present in ``source`` and wait for the stream to finish."""
    query = start_bar_stream(spark, source, out_dir, max_files_per_trigger, available_now=True,
                             file_glob=file_glob, snapshot_every=snapshot_every)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"bar stream failed: {query.exception()}")
