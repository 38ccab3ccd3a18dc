"""Groups of like profiles: k-means whose rounds are aggregates over the rows, exact and repeatable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sums of such numbers are exact, so they do not depend on the order in which tasks finish.
EXACT = "decimal(28,10)"
MOST_ROUNDS = 200


def _nearest(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Struct of the distance to the nearest centre and its number, the lower one of equals.

    The centres are one constant, not part of the expression's shape, so rounds share their compiled code.
    """
    profile = F.array(*columns)
    numbered = F.lit([[float(n), *centre] for n, centre in enumerate(centres, 1)])

    def measured(centre: Column) -> Column:
        squares = F.zip_with(profile, F.slice(centre, 2, len(columns)), lambda x, y: (x - y) * (x - y))
        return F.struct(F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance"), centre[0].cast("int").alias("cluster"))

    return F.array_min(F.transform(numbered, measured))


def group_profiles(profiles: DataFrame, columns: Sequence[str], groups: int = 5) -> DataFrame:
    """``profiles`` with the ``cluster`` (from 1) of each row and its ``distance`` to the cluster's mean.

    ``columns`` hold numbers without NULLs.  Rows start in groups of about equal size by their average;
    then every row moves to the nearest mean until none moves.  A group that runs empty starts anew at the
    row farthest from its mean, so no group is empty if enough rows differ; with fewer different rows there
    are fewer groups.  Clusters are numbered by the average of their mean, lowest first.  The driver sees
    one row per group and round.  ``profiles`` is read once a round, so it should be a stored table.
    """
    average = sum((F.col(c) for c in columns), F.lit(0.0)) / len(columns)
    cuts = profiles.agg(F.percentile_approx(average, [i / groups for i in range(1, groups)], F.lit(100_000))).first()[0]
    if cuts is None:
        return profiles.select("*", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    wanted = min(groups, profiles.select(*columns).distinct().limit(groups).count())
    means = [F.avg(F.col(c).cast(EXACT)).cast("double").alias(c) for c in columns]
    number, centres = sum((F.when(average > cut, 1).otherwise(0) for cut in cuts), F.lit(0)), []
    for _ in range(MOST_ROUNDS):
        found = [tuple(r[c] for c in columns) for r in profiles.groupBy(number.alias("cluster")).agg(*means).collect()]
        found = sorted(set(found), key=lambda centre: (sum(centre), centre))
        while len(found) < wanted:
            far = profiles.select(*columns, _nearest(columns, found)["distance"].alias("distance")).orderBy(F.desc("distance"), *columns).first()
            found.append(tuple(far[c] for c in columns))
        if found == centres:
            break
        centres, number = found, _nearest(columns, found)["cluster"]
    return (profiles.withColumn("__nearest", _nearest(columns, centres))
            .select(*profiles.columns, F.col("__nearest.cluster").alias("cluster"), F.col("__nearest.distance").alias("distance")))
