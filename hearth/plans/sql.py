"""Ad hoc SQL over the panel: register it as a view and run parameterised statements."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hearth.plans.panels import build_quarterly_panel

# The panel's columns under the names SQL users know; all names are lower case.
PANEL_VIEW = "housing"


def register_panel(df: DataFrame, name: str = PANEL_VIEW) -> str:
    """Expose ``df`` to SQL as a temporary view; returns the view name."""
    df.createOrReplaceTempView(name)
    return name


def register_panel_from(spark: SparkSession, source_dir: str, name: str = PANEL_VIEW) -> str:
    """Build the quarterly panel from ``source_dir`` and register it as ``name``."""
    return register_panel(build_quarterly_panel(spark, source_dir), name)


FALLING_STATES_REPORT = """
WITH slice AS (
  SELECT yr, index_nsa, lag(index_nsa) OVER (PARTITION BY hpi_type, place_id, place_name ORDER BY yr) AS prev
  FROM housing
  WHERE level = 'State' AND hpi_flavor = 'purchase-only' AND period = :period AND yr BETWEEN :start_year AND :end_year),
changes AS (SELECT yr, 100 * try_divide(index_nsa - prev, prev) AS change FROM slice)
SELECT yr, count(change) AS n_series, count_if(change < 0) AS n_falling,
       avg(change) AS avg_change, min(change) AS min_change, max(change) AS max_change
FROM changes WHERE change IS NOT NULL GROUP BY yr ORDER BY yr
"""


def panel_sql_report(spark: SparkSession, source_dir: str, text: str = FALLING_STATES_REPORT, **args: Any) -> DataFrame:
    """Run SQL text on the panel as ``housing``; by default, in how many states prices fell each year."""
    register_panel_from(spark, source_dir)
    if text == FALLING_STATES_REPORT:
        args = {"start_year": 2005, "end_year": 2013, "period": 4, **args}
    return run_sql(spark, text, **args)


def run_sql(spark: SparkSession, text: str, **args: Any) -> DataFrame:
    """Run a statement with named parameters (``:name`` markers) bound as typed literals."""
    return spark.sql(text, args=args or None)
