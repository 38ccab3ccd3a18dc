"""Aggregate expressions for correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over the rows where both ``x`` and ``y`` are non-NULL.

    Unlike ``F.corr`` it never raises under ANSI mode: fewer than two complete
    rows or a constant side give NULL (told by its least and greatest value, as
    merged squared deviations can leave a residue).  It is built from the ``regr_*``
    aggregates, which skip incomplete pairs and combine partially on the map
    side, so it is safe on skewed groups.  The result is clamped to [-1, 1]
    against rounding.
    """
    x, y = _col(x), _col(y)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))  # the product of both could leave the range of doubles
    # greatest/least skip NULLs, so guard NULL before clamping.
    return F.when(r.isNotNull() & varies(F.when(y.isNotNull(), x)) & varies(F.when(x.isNotNull(), y)), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def varies(x: str | Column) -> Column:
    """Whether a column has two different non-NULL values."""
    return F.min(_col(x)) < F.max(_col(x))


def pair_count(x: str | Column, y: str | Column) -> Column:
    """Number of rows where both values are non-NULL."""
    return F.regr_count(_col(y), _col(x))
