"""Regression and classification metrics as aggregate expressions.

All metrics of one evaluation come from a single ``agg``, so scoring a
table costs one pass, with partial aggregation on every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_error(label: Column | str, prediction: Column | str) -> Column:
    e = _c(label).cast("double") - _c(prediction).cast("double")
    return e * e


def rmse_expr(label: Column | str, prediction: Column | str) -> Column:
    """Root mean squared error."""
    return F.sqrt(F.avg(squared_error(label, prediction)))


def r2_expr(label: Column | str, prediction: Column | str) -> Column:
    """1 - SSE/SST about the mean of the scored rows; NULL when all labels are equal."""
    return F.lit(1.0) - F.try_divide(
        F.avg(squared_error(label, prediction)), F.var_pop(_c(label).cast("double"))
    )


def accuracy_expr(label: Column | str, prediction: Column | str) -> Column:
    """Share of rows whose prediction equals the label."""
    return F.avg((_c(label) == _c(prediction)).cast("double"))


def regression_metrics(
    df: DataFrame, label: str, prediction: str = "prediction", group_by: list[str] | None = None
) -> DataFrame:
    """``rows``, ``rmse`` and ``r2`` of scored rows, overall or per group."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        rmse_expr(label, prediction).alias("rmse"),
        r2_expr(label, prediction).alias("r2"),
    ]
    if group_by:
        return df.groupBy(*group_by).agg(*aggs)
    return df.agg(*aggs)


def rmse(df: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    """Root mean squared error of scored rows, as a number."""
    return df.agg(rmse_expr(label, prediction)).first()[0]


def r2(df: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    """1 - SSE/SST about the scored rows' mean, as a number; None when all labels are equal."""
    return df.agg(r2_expr(label, prediction)).first()[0]


def accuracy(df: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    """Share of rows classified correctly, as a number."""
    return df.agg(accuracy_expr(label, prediction)).first()[0]
