"""Noisy curve measurements: polynomial features and a degree-2 least-squares fit."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.metrics import regression_metrics
from tablefit.operators.features import polynomial_features
from tablefit.operators.models import coefficients, items_frame, linear_regression, linear_stage
from tablefit.operators.splits import keyed_split
from tablefit.sources.tables import read_curve_points

# Names of the degree-2 expansion of one variable x, in the order the
# expansion lays them out.
POLY_TERMS = ["x", "x_sq"]


def curve_polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """x and x squared for every point; a NULL x gives NULLs. No constant term."""
    pts = read_curve_points(spark, data_dir)
    return pts.select("id", "x", (F.col("x") * F.col("x")).alias("x_sq"))


def polynomial_pipeline(degree: int = 2) -> Pipeline:
    """Expansion of x up to ``degree`` and least squares, saved as one pipeline."""
    return Pipeline(stages=[*polynomial_features(["x"], degree, "features").getStages(), linear_regression(label="y")])


def complete_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_curve_points(spark, data_dir).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def curve_polynomial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of y on x and x squared, and held-out RMSE and R² on the keyed split."""
    pts = complete_points(spark, data_dir)
    pts.persist()
    try:
        train, test = keyed_split(pts, "id", 42)
        model = polynomial_pipeline(2).fit(train)
        m = regression_metrics(model.transform(test), "y").first()
        lr = linear_stage(model)
        items = coefficients(lr, POLY_TERMS) + [
            ("rmse", m["rmse"]),
            ("r2", m["r2"]),
            ("train_rows", lr.summary.numInstances),
            ("test_rows", m["rows"]),
        ]
    finally:
        pts.unpersist()
    return items_frame(spark, items)


# Reference SQL (DuckDB dialect) stating what the expansion and the fit
# return, used to test them. The fit solves the 2 x 2 normal equations of
# the centred data by Cramer's rule.
POLYNOMIAL_FEATURES_SQL = "SELECT id, x, x * x AS x_sq FROM curve_points"

POLYNOMIAL_FIT_SQL = """
WITH pts AS (
  SELECT id, x, x * x AS x2, y,
         ('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM curve_points WHERE x IS NOT NULL AND y IS NOT NULL),
tr AS (SELECT * FROM pts WHERE u < 0.8),
m AS (SELECT covar_pop(x, x) AS sxx, covar_pop(x, x2) AS sxq, covar_pop(x2, x2) AS sqq,
             covar_pop(x, y) AS sxy, covar_pop(x2, y) AS sqy, avg(x) AS mx, avg(x2) AS mq, avg(y) AS my,
             count(*) AS n FROM tr),
w AS (SELECT (sxy * sqq - sqy * sxq) / (sxx * sqq - sxq * sxq) AS bx,
             (sqy * sxx - sxy * sxq) / (sxx * sqq - sxq * sxq) AS bq, mx, mq, my, n FROM m),
fit AS (SELECT bx, bq, my - bx * mx - bq * mq AS b0, n FROM w),
te AS (SELECT p.y, f.b0 + f.bx * p.x + f.bq * p.x2 AS pred FROM pts p, fit f WHERE p.u >= 0.8),
ev AS (SELECT sqrt(avg((y - pred) * (y - pred))) AS rmse,
              1 - avg((y - pred) * (y - pred)) / var_pop(y) AS r2, count(*) AS n FROM te)
SELECT 'intercept' AS item, b0 AS value FROM fit
UNION ALL SELECT 'x', bx FROM fit
UNION ALL SELECT 'x_sq', bq FROM fit
UNION ALL SELECT 'rmse', rmse FROM ev
UNION ALL SELECT 'r2', r2 FROM ev
UNION ALL SELECT 'train_rows', n::DOUBLE FROM fit
UNION ALL SELECT 'test_rows', n::DOUBLE FROM ev
"""
