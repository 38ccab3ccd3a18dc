"""Shared fixtures: one local Spark session, DuckDB views over the source tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from hearth.schemas import SOURCE_SCHEMAS

SOURCE_TABLES = ["hpi_master", "price_bars", "rate_observations", "monthly_values",
                 "api_payloads", "price_pages"]


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment only.
    return os.environ["TEST_DATA_DIR"]


def source_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hearth-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("hearth-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def landed(spark, tmp_path):
    """Writes rows, given as dicts by table, as landed tables and returns their folder; other tables are empty."""
    def write(**tables) -> str:
        for name, schema in SOURCE_SCHEMAS.items():
            rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def duck_for(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir(scale), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def _sort_key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def assert_same_rows(spark_rows, duck_rows, columns=None):
    """Compare two result sets as multisets, doubles to 1e-9 relative."""
    left = sorted([tuple(r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(r) for r in duck_rows], key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b), f"column counts differ: {a} vs {b}"
        for x, y in zip(a, b):
            assert (x is None and y is None) or (x is not None and y is not None and _close(x, y)), \
                f"rows differ{' in ' + str(columns) if columns else ''}: {a} vs {b}"


def compare_with_sql(spark_df, sql: str, scale: str):
    con = duck_for(scale)
    duck_rows = con.execute(sql).fetchall()
    assert_same_rows(spark_df.collect(), duck_rows, spark_df.columns)
    return len(duck_rows)
