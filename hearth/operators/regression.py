"""Least-squares models of the index on market close, policy rate and year.

Models are ``pyspark.ml`` pipelines solved by the normal equations: Spark
aggregates the feature Gram matrix across tasks (its size depends only on the
number of terms) and solves it once, so fitting scales with the rows without
moving them.  Splits are hash-based, so they depend only on each row's key
and the seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["avg_close", "fed_interest_rate", "yr"]
LABEL = "label"


def regression_features(panel: DataFrame, flavor: str = "all-transactions",
                        key: Sequence[str] = ()) -> DataFrame:
    """Rows of one flavor with all features and the label (``index_nsa``) present."""
    rows = panel.where((F.col("hpi_flavor") == flavor) & F.col("avg_close").isNotNull()
                       & F.col("fed_interest_rate").isNotNull() & F.col("index_nsa").isNotNull())
    return rows.select(*key, "yr", "period", "avg_close", "fed_interest_rate",
                       F.col("index_nsa").alias(LABEL))


def split_train_test(df: DataFrame, keys: Sequence[str], test_size: float = 0.3,
                     seed: int = 0, col: str = "split") -> DataFrame:
    """Label each row 'train' or 'test' from a hash of its key and the seed.

    The hash maps to a uniform number in [0, 1); rows below ``test_size`` are
    test rows.  The split never depends on row order or partitioning.
    Passing a coarser key (for example year and quarter) keeps whole groups
    together.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])
    u = F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)
    return df.withColumn(col, F.when(u < test_size, F.lit("test")).otherwise(F.lit("train")))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features_raw", handleInvalid="error")


def linear_pipeline() -> Pipeline:
    """Ordinary least squares with an intercept on the three raw features."""
    lr = LinearRegression(featuresCol="features_raw", labelCol=LABEL, predictionCol="prediction",
                          solver="normal", regParam=0.0, elasticNetParam=0.0,
                          standardization=False, fitIntercept=True)
    return Pipeline(stages=[_assembler(), lr])


def polynomial_pipeline(degree: int = 4) -> Pipeline:
    """Least squares on all monomials up to ``degree`` of the centred, scaled features.

    Scaling before the expansion keeps the normal equations well conditioned;
    it spans the same functions, so fitted values are those of the raw terms.
    """
    scaler = StandardScaler(inputCol="features_raw", outputCol="features_scaled",
                            withMean=True, withStd=True)
    expand = PolynomialExpansion(degree=degree, inputCol="features_scaled", outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                          solver="normal", regParam=0.0, elasticNetParam=0.0,
                          standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)
    return Pipeline(stages=[_assembler(), scaler, expand, lr])


def polynomial_features(df: DataFrame, degree: int = 4, inputs: Sequence[str] = FEATURES,
                        output: str = "features") -> DataFrame:
    """Add a vector of all monomials of ``inputs`` of degree 1 to ``degree`` (no constant).

    Three inputs at degree 4 give 34 terms.  Terms are identified by their
    exponents; their order in the vector is Spark's.
    """
    assembled = VectorAssembler(inputCols=list(inputs), outputCol="_poly_in").transform(df)
    expanded = PolynomialExpansion(degree=degree, inputCol="_poly_in", outputCol=output)
    return expanded.transform(assembled).drop("_poly_in")


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit on the training rows; they are persisted for the solver's passes and released."""
    train = train.persist()
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def linear_coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """(term, coefficient) pairs of a fitted linear pipeline, intercept first."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (name, float(c)) for name, c in zip(FEATURES, lr.coefficients.toArray())]


def regression_metrics(scored: DataFrame, by: str = "split",
                       label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Per group: rows ``n``, ``rmse`` and ``r2 = 1 - MSE / population variance`` of the label."""
    e2 = (F.col(label) - F.col(prediction)) ** 2
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e2)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(e2), F.var_pop(label))).alias("r2"))
