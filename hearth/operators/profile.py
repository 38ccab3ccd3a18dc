"""Table profiles: shape, schema, summary statistics, dimension members, quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (bigint) and ``n_columns`` (int)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.lit(len(df.columns)).cast("int").alias("n_columns"))


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based ``position``, ``col_name`` and SQL type name ``data_type``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("col_name", T.StringType()),
                           T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


def describe_numeric(df: DataFrame, columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Quartiles interpolate linearly between order statistics (position
    p * (n - 1)), as ``F.percentile`` does.  Exact percentiles hold a column's
    values in one aggregation buffer, so this is meant for bounded tables such
    as quarterly series; ``approx_quartiles`` suits large ones.
    ``columns`` may map output names to input columns.
    """
    if not isinstance(columns, dict):
        columns = {c: c for c in columns}
    stats = []
    for i, (name, col) in enumerate(columns.items()):
        c = F.col(col).cast("double")
        stats += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"),
                  F.stddev_samp(c).alias(f"std{i}"), F.min(c).alias(f"min{i}"),
                  F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
                  F.max(c).alias(f"max{i}")]
    row = df.agg(*stats)
    cells = [F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("n"),
                      F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
                      F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("q25"),
                      F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"),
                      F.col(f"max{i}").alias("max"))
             for i, name in enumerate(columns)]
    return row.select(F.inline(F.array(*cells)))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Members of each dimension with row counts: ``column_name, value, n_rows``.

    The columns are unpivoted and counted in one grouped aggregate; NULL is a
    member of its own.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("m")).select("m.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def count_places(panel: DataFrame, by: Sequence[str] = ("level", "hpi_flavor")) -> DataFrame:
    """Distinct places and rows per group."""
    return panel.groupBy(*by).agg(F.count_distinct("place_name").alias("n_places"),
                                  F.count(F.lit(1)).alias("n_rows"))


def approx_quartiles(df: DataFrame, value: str, by: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate quartiles per group.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges
    sketches across tasks, so a group holding a large share of the rows costs
    no more memory than a small one.  Each quartile is a value of the group,
    with rank error at most n / accuracy.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(value).isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*by, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))
