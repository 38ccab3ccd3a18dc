"""Keeps a published panel up to date by rewriting only the quarters that changed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.panels import QUARTERLY_PANEL_SQL, build_quarterly_panel, panel_as_of
from hearth.schemas import HPI_COLUMNS, MARKET_COLUMNS, PANEL_COLUMNS, PERIOD_KEY, SERIES_KEY
from hearth.session import run_folder
from hearth.sources.sinks import current_table, publish_table, replace_partitions, retire_partitions

NAME = "quarterly_panel"
MACRO = MARKET_COLUMNS + ["fed_interest_rate"]
TOLERANCE = 1e-9  # means summed in another order may differ by less


def _quarter() -> Column:
    """Name of a quarter's partition."""
    return F.concat_ws("-", "yr", "period")


def publish_by_quarter(panel: DataFrame, out_dir: str) -> None:
    """Write the panel with one partition folder per quarter, replacing the earlier table as a whole."""
    # Rebalancing gives a small quarter one file and a large one several tasks.
    by_quarter = panel.withColumn("quarter", _quarter()).hint("rebalance", "quarter")
    publish_table(by_quarter, out_dir, NAME, partition_by=["quarter"])


def quarter_marks(panel: DataFrame) -> DataFrame:
    """One row per quarter: its number of rows, a sum over hashes of its index rows, and its macro values."""
    nulls = [F.col(c).isNull() for c in ("index_nsa", "index_sa")]  # a hash skips nulls, wherever they stand
    row = F.xxhash64(*HPI_COLUMNS, *nulls).cast("decimal(20,0)")
    return panel.groupBy(*PERIOD_KEY).agg(F.count("*").alias("n_rows"), F.sum(row).alias("mark"), *[F.max(c).alias(c) for c in MACRO])


def _same(a: float | None, b: float | None) -> bool:
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=TOLERANCE))


def _differ(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b) & F.coalesce(F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(True))


def quarters_with_other_rows(old: DataFrame, new: DataFrame) -> set[tuple[int, int]]:
    """Quarters in which an index row is new, gone, or differs by more than rounding."""
    key = SERIES_KEY + PERIOD_KEY
    sides = [df.select(*key, F.struct("index_nsa", "index_sa").alias(name)) for df, name in ((old, "old"), (new, "new"))]
    values = [_differ(F.col(f"old.{c}"), F.col(f"new.{c}")) for c in ("index_nsa", "index_sa")]
    other = F.col("old").isNull() | F.col("new").isNull() | values[0] | values[1]
    return {tuple(r) for r in sides[0].join(sides[1], key, "full_outer").where(other).select(*PERIOD_KEY).distinct().collect()}


def refresh_quarters(panel: DataFrame, out_dir: str) -> list[tuple[int, int, str, int]]:
    """Bring the published panel to the state of ``panel``; one ``(yr, period, status, n_rows)`` per quarter.

    Quarters are compared by their marks, of which there is one per calendar quarter, and only those whose
    index rows hash differently are compared row by row.  Added and changed quarters are then built and
    swapped in one by one, and quarters that are gone are taken out; all other files stay untouched.  After a
    stop, a rerun finds what is left to do.
    """
    spark = panel.sparkSession
    table = current_table(spark, out_dir, NAME)
    published = spark.read.parquet(table).select(*PANEL_COLUMNS)
    old, new = ({(r.yr, r.period): r for r in quarter_marks(p).collect()} for p in (published, panel))

    def some(rows: DataFrame, quarters: list[tuple[int, int]]) -> DataFrame:
        # Plain conditions on year and quarter reach the scan.
        return rows.where(F.col("yr").isin(sorted({y for y, _ in quarters})) & _quarter().isin([f"{y}-{p}" for y, p in quarters]))

    common = [q for q in new if q in old]
    changed = {q for q in common if old[q].n_rows != new[q].n_rows or not all(_same(old[q][c], new[q][c]) for c in MACRO)}
    unsure = [q for q in common if q not in changed and old[q].mark != new[q].mark]
    if unsure:
        changed |= quarters_with_other_rows(some(published, unsure), some(panel, unsure))
    todo = sorted(q for q in new if q not in old or q in changed)
    if todo:
        replace_partitions(some(panel, todo).withColumn("quarter", _quarter()), table, "quarter", [f"{y}-{p}" for y, p in todo])
    retire_partitions(spark, table, "quarter", [f"{y}-{p}" for y, p in sorted(old.keys() - new.keys())])
    return [(*q, "added" if q not in old else "changed" if q in changed else "unchanged", new[q].n_rows) for q in sorted(new)]


def refresh_changed_quarters(spark: SparkSession, source_dir: str, as_of: str = "2024-01-15") -> DataFrame:
    """Publish the panel as known on a past day, refresh it to today's, and report what happened to each quarter."""
    out_dir = run_folder(spark, "refresh-quarters")
    publish_by_quarter(panel_as_of(spark, source_dir, as_of), out_dir)
    done = refresh_quarters(build_quarterly_panel(spark, source_dir), out_dir)
    return spark.createDataFrame(done, "yr int, period int, status string, n_rows long")


# ------------------------------------------------- the same result in DuckDB SQL

_EARLIER_SQL = QUARTERLY_PANEL_SQL.replace("FROM price_bars", "FROM price_bars WHERE scraped_at < TIMESTAMP '2024-01-16'")
_MACRO_SQL = ", ".join(f"max({c}) AS {c}" for c in MACRO)
_DIFFER_SQL = " OR ".join(f"(o.{c} IS NULL) <> (n.{c} IS NULL) OR abs(o.{c} - n.{c}) > 1e-9 * greatest(abs(o.{c}), abs(n.{c}))" for c in MACRO)

REFRESH_CHANGED_QUARTERS_SQL = f"""
WITH n AS (SELECT yr, period, count(*) AS n_rows, {_MACRO_SQL} FROM ({QUARTERLY_PANEL_SQL}) GROUP BY yr, period),
o AS (SELECT yr, period, count(*) AS n_rows, {_MACRO_SQL} FROM ({_EARLIER_SQL})
      WHERE last_day(make_date(yr, 3 * period, 1)) <= DATE '2024-01-15' GROUP BY yr, period)
SELECT n.yr, n.period, CASE WHEN o.yr IS NULL THEN 'added' WHEN o.n_rows <> n.n_rows OR {_DIFFER_SQL} THEN 'changed'
                            ELSE 'unchanged' END AS status, n.n_rows
FROM n LEFT JOIN o USING (yr, period)
"""
