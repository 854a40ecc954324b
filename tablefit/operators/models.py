"""Model fitting with MLlib estimators, and tables of what a model learned.

The solvers are MLlib's: least squares accumulates the normal equations
with one tree aggregation over the training rows and solves the small
system on the driver; a regression tree grows level by level from
per-task histograms. Only weights and tree nodes reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.operators.features import assemble_features


def linear_regression(
    features: str = "features", label: str = "label", prediction: str = "prediction", solver: str = "auto"
) -> LinearRegression:
    """Least squares with an intercept and no penalty."""
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        predictionCol=prediction,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        solver=solver,
    )


def tree_regression(
    features: str = "features",
    label: str = "label",
    prediction: str = "prediction",
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
) -> DecisionTreeRegressor:
    """A regression tree with variance impurity; the seed is always given."""
    return DecisionTreeRegressor(
        featuresCol=features,
        labelCol=label,
        predictionCol=prediction,
        impurity="variance",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )


def fit_linear_on(train: DataFrame, feature_cols: Sequence[str], label: str) -> PipelineModel:
    """Assemble ``feature_cols`` and fit least squares of ``label`` on them."""
    return Pipeline(
        stages=[assemble_features(feature_cols), linear_regression(label=label)]
    ).fit(train)


def linear_by_group(
    train: DataFrame, test: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Least squares with an intercept for every group, and its error on the group's test rows.

    One aggregation reduces each group to its means and covariances, with
    partial sums on every task, so neither a large group nor many small ones
    gather rows in one place. Returns the keys, ``train_rows``, ``test_rows``,
    ``intercept``, a weight per feature and ``rmse``, rounded to 6 decimals.
    Weights and error are null where the training rows do not determine all
    weights; the error also where there are no test rows.
    """
    names = [*features, label]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    columns = [*keys, *[F.col(c).cast("double").alias(c) for c in names]]
    rows = train.select(*columns, F.lit(False).alias("_test")).union(test.select(*columns, F.lit(True).alias("_test")))
    moments = F.struct(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in names]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("covariances"),
    )
    sides = rows.groupBy(*keys, "_test").agg(moments.alias("m"))
    groups = sides.groupBy(*keys).agg(
        F.max(F.when(~F.col("_test"), F.col("m"))).alias("train"), F.max(F.when(F.col("_test"), F.col("m"))).alias("test")
    )
    place = {pair: i for i, pair in enumerate(pairs)}
    order = np.array([[place.get((a, b), place.get((b, a))) for b in names] for a in names])

    def solve(train_means, train_cov, test_means, test_cov):
        mean, cov = np.array(train_means), np.array(train_cov)[order]
        spread = np.sqrt(np.diag(cov)[:-1])
        if (spread <= 1e-9 * (1 + np.abs(mean[:-1]))).any():
            return None
        # On correlations, so that the test for dependent features has no unit.
        correlation = cov[:-1, :-1] / np.outer(spread, spread)
        if np.linalg.eigvalsh(correlation)[0] < 1e-10:
            return None
        weights = np.linalg.solve(correlation, cov[:-1, -1] / spread) / spread
        intercept = mean[-1] - weights @ mean[:-1]
        error = None
        if test_means is not None:
            residual = np.append(-weights, 1.0)
            bias = residual @ np.array(test_means) - intercept
            error = float(np.sqrt(max(0.0, residual @ np.array(test_cov)[order] @ residual) + bias**2))
        return [float(intercept), *weights.tolist(), error]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def fit(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        return pd.Series([solve(*group) for group in zip(a, b, c, d)], dtype=object)

    # As many rows as weights at least: fewer cannot determine them.
    enough = F.col("train.n") > len(features)
    fitted = groups.withColumn(
        "_fit",
        F.when(
            enough,
            fit(
                F.coalesce("train.means", F.array(*[F.lit(0.0)] * len(names))),
                F.coalesce("train.covariances", F.array(*[F.lit(0.0)] * len(pairs))),
                "test.means",
                "test.covariances",
            ),
        ),
    )
    return fitted.select(
        *keys,
        F.coalesce("train.n", F.lit(0)).alias("train_rows"),
        F.coalesce("test.n", F.lit(0)).alias("test_rows"),
        *[F.round(F.col("_fit")[i], 6).alias(c) for i, c in enumerate(["intercept", *features, "rmse"])],
    )


def linear_stage(model: PipelineModel) -> LinearRegressionModel:
    """The least-squares model at the end of a pipeline."""
    for stage in reversed(model.stages):
        if isinstance(stage, LinearRegressionModel):
            return stage
    raise ValueError("pipeline has no linear regression model")


def coefficients(model: LinearRegressionModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """``(term, weight)`` for the intercept and every feature, in order."""
    weights = model.coefficients.toArray().tolist()
    if len(weights) != len(names):
        raise ValueError(f"{len(weights)} weights for {len(names)} names")
    return [("intercept", float(model.intercept))] + [(n, float(w)) for n, w in zip(names, weights)]


ITEM_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("value", T.DoubleType())])


def items_frame(spark: SparkSession, items: Sequence[tuple[str, float | int | None]]) -> DataFrame:
    """A small ``(item, value)`` report table of weights and metrics."""
    rows = [(k, None if v is None else float(v)) for k, v in items]
    return spark.createDataFrame(rows, ITEM_SCHEMA)


def predict(model, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` column."""
    return model.transform(df)
