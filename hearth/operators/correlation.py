"""Pearson correlations of index levels, in long form.

Every coefficient is the ``pearson`` aggregate (pairwise-complete, NULL for
fewer than two rows or a constant side), so a correlation is an ordinary
grouped aggregate with map-side partial combination.  Matrices are built from
one aggregate per unordered pair and mirrored; a self pair is 1.0 unless the
variable has fewer than two values or is constant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hearth.functions.stats import pair_count, pearson, varies
from hearth.operators.filters import complete_periods
from hearth.operators.joins import attach_benchmark, checked_broadcast


def corr_pair(df: DataFrame, x: str, y: str, by: Sequence[str] = (),
              name: str = "corr") -> DataFrame:
    """Correlation of two columns, per group of ``by``, with the pair count ``n``."""
    return df.groupBy(*by).agg(pair_count(x, y).alias("n"), pearson(x, y).alias(name))


def _self_corr(c: Column) -> Column:
    return F.when(varies(c), F.lit(1.0))


def corr_matrix(df: DataFrame, variables: Sequence[str] | Mapping[str, Column],
                by: Sequence[str] = (), left: str = "left_name", right: str = "right_name",
                with_count: bool = True) -> DataFrame:
    """Long correlation matrix: one row per group and ordered pair of variables.

    ``variables`` is a list of column names or a mapping from output name to
    column.  Each input row is unpivoted into one (pair, x, y) row per
    unordered pair of variables, and one grouped aggregate computes every
    pair's statistics; Spark combines it partially, so only one row per pair
    and task is shuffled.  Each unordered pair is computed once and mirrored,
    so the matrix is exactly symmetric.  The output has ``by``, ``left``,
    ``right``, optionally ``n``, and ``corr``.
    """
    if not isinstance(variables, Mapping):
        variables = {v: F.col(v) for v in variables}
    names = list(variables)
    cols = [variables[n].cast("double") for n in names]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                               cols[i].alias("x"), cols[j].alias("y")) for i, j in pairs])
    long = df.select(*by, F.inline(cells))
    same = F.col("i") == F.col("j")
    stats = (long.groupBy(*by, "i", "j")
             .agg(pair_count("x", "y").alias("n"),
                  F.when(same, F.when(varies("x"), F.lit(1.0)))
                  .otherwise(pearson("x", "y")).alias("corr")))
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1), \
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("j") + 1)
    mirrored = F.when(same, F.array(F.struct(name_of[0].alias("a"), name_of[1].alias("b"))))\
        .otherwise(F.array(F.struct(name_of[0].alias("a"), name_of[1].alias("b")),
                           F.struct(name_of[1].alias("a"), name_of[0].alias("b"))))
    out = stats.select(*by, F.explode(mirrored).alias("_p"), "n", "corr")
    fields = [*by, F.col("_p.a").alias(left), F.col("_p.b").alias(right)]
    if with_count:
        fields.append("n")
    return out.select(*fields, "corr")


def corr_matrix_by_quarter(df: DataFrame, free: Sequence[str], fixed: Sequence[str], names: Sequence[str]) -> DataFrame:
    """The matrix of ``corr_matrix`` for rows of which most columns are ``fixed`` within a quarter.

    ``fixed`` holds ``yr`` and ``period``.  Rows are summed up once per quarter: counts, means and squared
    deviations of the ``free`` columns and their products.  That table is bounded by the calendar; every
    pair's coefficient follows from it, so rows are neither repeated for each pair nor shuffled.
    """
    def sums(x: Column, y: Column) -> Column:
        x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        return F.array(F.count(x).cast("double"), F.avg(x), F.avg(y), F.regr_sxx(x, x), F.regr_sxx(y, y), F.regr_sxy(y, x),
                       F.min(x), F.max(x), F.min(y), F.max(y))

    number = {c: F.col(c).cast("double") for c in names}
    inner = [(a, b) for i, a in enumerate(free) for b in free[i:]]
    rows = df.groupBy("yr", "period").agg(
        F.count("*").alias("_n"), *[F.max(number[c]).alias(f"_{c}") for c in fixed],
        *[sums(number[a], number[b]).alias(f"{a} {b}") for a, b in inner]).collect()

    def quarter(row: Row, a: str, b: str) -> list[float | None]:
        if (a, b) in inner:
            return row[f"{a} {b}"]
        # A fixed column is its own mean and never deviates.
        (n_a, mean_a, low_a, high_a, dev_a), (n_b, mean_b, low_b, high_b, dev_b) = [
            [(s := row[f"{c} {c}"])[0], s[1], s[6], s[7], s[3]] if c in free else [row["_n"] if row[f"_{c}"] is not None else 0, *[row[f"_{c}"]] * 3, 0.0]
            for c in (a, b)]
        return [min(n_a, n_b), mean_a, mean_b, dev_a, dev_b, 0.0, low_a, high_a, low_b, high_b]

    found = []
    for i, a in enumerate(names):
        for b in names[i:]:
            n, mean_a, mean_b, xx, yy, xy, low_a, high_a, low_b, high_b = np.array(
                [s for row in rows if (s := quarter(row, a, b))[0]], dtype=float).reshape(-1, 10).T
            corr = None
            if len(n) and low_a.min() < high_a.max() and low_b.min() < high_b.max():
                x, y = (mean - np.average(mean, weights=n) for mean in (mean_a, mean_b))
                spread = np.sqrt((xx + n * x * x).sum()) * np.sqrt((yy + n * y * y).sum())
                corr = 1.0 if a == b else float(np.clip((xy + n * x * y).sum() / spread, -1.0, 1.0)) if spread else None
            found += [(*pair, int(n.sum()), corr) for pair in dict.fromkeys([(a, b), (b, a)])]
    return df.sparkSession.createDataFrame(found, "left_name string, right_name string, n long, corr double")


def wide_by_name(long: DataFrame, names: Sequence[str], value: str,
                 name_col: str = "place_name", index: Sequence[str] = ("yr", "period")
                 ) -> tuple[DataFrame, dict[str, Column]]:
    """One row per period with one column per named series, plus a name -> column map.

    A grouped aggregate with one conditional maximum per name (a pivot with
    column names of our own, so any place name is safe).  ``names`` is a
    bounded set such as the states or the census divisions.
    """
    aggs = [F.max(F.when(F.col(name_col) == F.lit(n), F.col(value))).alias(f"_s{i}")
            for i, n in enumerate(names)]
    wide = long.groupBy(*index).agg(*aggs)
    return wide, {n: F.col(f"_s{i}") for i, n in enumerate(names)}


def corr_with_benchmark(long: DataFrame, x: str, benchmark: str, by: Sequence[str]) -> DataFrame:
    """Each group's correlation of ``x`` with the aligned ``benchmark`` column (rows ``n``)."""
    return (long.groupBy(*by)
            .agg(pair_count(x, benchmark).alias("n"), pearson(x, benchmark).alias("corr")))


def corr_series_matrix(long: DataFrame, names: Sequence[str], value: str,
                       name_col: str = "place_name", index: Sequence[str] = ("yr", "period"),
                       left: str = "left_name", right: str = "right_name") -> DataFrame:
    """Long correlation matrix of a fixed set of named series aligned on ``index``.

    A grouped aggregate first puts each period's values into one row (NULL where
    a series has none), so every ordered pair of names gets a row, with ``n = 0``
    when two series never overlap.  The pairs are made within that row, without
    a join.  Each period contributes about half of len(names) squared rows, which
    the fixed set of names (states, census divisions) bounds.
    """
    wide, cols = wide_by_name(long, names, value, name_col=name_col, index=index)
    series = wide.select(F.array(*[F.struct(F.lit(n).alias("name"), c.cast("double").alias("v"))
                                   for n, c in cols.items()]).alias("_s"))
    # Each unordered pair is computed once and mirrored, so (a, b) equals (b, a) exactly.
    pairs = (series.select("_s", F.posexplode("_s").alias("_i", "_a"))
             .select("_a", F.explode(F.slice("_s", F.col("_i") + 1, F.lit(len(cols)))).alias("_b"))
             .select(F.col("_a.name").alias("_l"), F.col("_a.v").alias("_x"),
                     F.col("_b.name").alias("_r"), F.col("_b.v").alias("_y")))
    same = F.col("_l") == F.col("_r")
    stats = (pairs.groupBy("_l", "_r")
             .agg(pair_count("_x", "_y").alias("n"),
                  F.when(same, F.when(varies("_x"), F.lit(1.0)))
                  .otherwise(pearson("_x", "_y")).alias("corr")))
    mirrored = F.when(same, F.array(F.struct(F.col("_l").alias(left), F.col("_r").alias(right))))\
        .otherwise(F.array(F.struct(F.col("_l").alias(left), F.col("_r").alias(right)),
                           F.struct(F.col("_r").alias(left), F.col("_l").alias(right))))
    return stats.select(F.explode(mirrored).alias("_p"), "n", "corr").select(
        F.col(f"_p.{left}").alias(left), F.col(f"_p.{right}").alias(right), "n", "corr")


def corr_numeric(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Correlation matrix of every numeric column of ``df`` (outside ``by``), with counts."""
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in by]
    return corr_matrix(df, {c: F.col(c).cast("double") for c in cols}, by=by)


def corr_since(df: DataFrame, variables: Sequence[str], starts: Sequence[str], date_col: str,
               with_count: bool = False) -> DataFrame:
    """The matrix of ``variables`` repeated over the rows dated on or after each start.

    Rows are replicated once per start date they qualify for (a fixed, short
    list), then one grouped aggregate computes every start's matrix.
    """
    starts_col = F.array(*[F.lit(s).cast("date") for s in starts])
    rows = (df.withColumn("since_date", F.explode(starts_col))
            .where(F.col(date_col) >= F.col("since_date")))
    return corr_matrix(rows, list(variables), by=["since_date"], with_count=with_count)


def corr_benchmark_complete(series: DataFrame, benchmark: DataFrame, key: Sequence[str],
                            value: str = "index_nsa",
                            periods: Sequence[str] = ("yr", "period")) -> DataFrame:
    """Each series against the benchmark over the periods where every series and the
    benchmark have a value; ``n`` is the number of such periods (possibly 0).

    ``series`` holds many series told apart by ``key``; ``benchmark`` one
    value per period.  The complete periods are found with grouped counts (no
    pairs of series are formed) and, being bounded by the calendar, are
    broadcast after a size check; one grouped aggregate then gives every
    series' coefficient.  Every series keeps a row.
    """
    periods = list(periods)
    n_series = series.select(F.count_distinct(*[F.col(k) for k in key]).alias("n")).first()["n"]
    long = (series.select(*[F.col(k).cast("string").alias(f"_k{i}") for i, k in enumerate(key)],
                          *periods, F.col(value).alias("_v"))
            .unionByName(benchmark.select(*[F.lit("\u0000benchmark").alias(f"_k{i}")
                                            for i in range(len(key))],
                                          *periods, F.col(value).alias("_v"))))
    complete = complete_periods(long, [f"_k{i}" for i in range(len(key))], "_v", periods,
                                n_series=n_series + 1).select(*periods, F.lit(True).alias("_complete"))
    aligned = attach_benchmark(series, benchmark, value, "_bench", on=periods)
    aligned = aligned.join(checked_broadcast(complete), periods, "left")
    inside = F.coalesce(F.col("_complete"), F.lit(False))
    x, y = F.when(inside, F.col(value)), F.when(inside, F.col("_bench"))
    return aligned.groupBy(*key).agg(pair_count(x, y).alias("n"), pearson(x, y).alias("corr"))
