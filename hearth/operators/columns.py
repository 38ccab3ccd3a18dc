"""Column-level table operations: renames, projections, cleaning, dating, ordering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.scalars import clean_number


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by name; names that are absent are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def project_columns(df: DataFrame, keep: Sequence[str] | None = None,
                    drop: Sequence[str] | None = None) -> DataFrame:
    """Keep the listed columns (in that order) and/or drop others, always by name."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default); combined on the map side."""
    return (df.select(*cols) if cols else df).distinct()


def sort_rows(df: DataFrame, keys: Sequence[str | Column], descending: Sequence[bool] | None = None,
              nulls_last: bool = False) -> DataFrame:
    """Multi-key sort; ``nulls_last`` puts NULLs after values in either direction."""
    descending = descending or [False] * len(keys)
    order = []
    for k, desc in zip(keys, descending):
        c = F.col(k) if isinstance(k, str) else k
        if desc:
            order.append(c.desc_nulls_last() if nulls_last else c.desc())
        else:
            order.append(c.asc_nulls_last() if nulls_last else c.asc())
    return df.orderBy(*order)


def clean_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Read every column except ``exclude`` as a number, dropping thousands commas."""
    return df.select(*[F.col(c) if c in exclude else clean_number(c).alias(c) for c in df.columns])


def year_quarter(df: DataFrame, date_col: str) -> DataFrame:
    """Add the calendar year ``yr`` and quarter ``period`` (1-4) of ``date_col``."""
    return df.withColumns({"yr": F.year(date_col), "period": F.quarter(date_col)})
