"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so dates never shift, adaptive execution so
# shuffle partition counts follow the data, and Arrow for the few pandas steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "hearth", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  With neither set, a single-machine session uses a folder under
    its SQL warehouse; on a cluster that could be one machine's own disk, so
    the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_hearth_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
