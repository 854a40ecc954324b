"""Scoring tables with saved models on the executors.

Models are loaded on the driver (their weights and dictionaries only) and
applied with ``transform``, a projection that runs where the rows are: no
row is collected or passed through pandas on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.runs import latest_run_id, load_run_model, load_version


def score(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """``df``'s columns plus the model's prediction as ``out``.

    Intermediate columns the pipeline adds (features, label, codes) are
    dropped. Rows the model's encoders skip (unseen categories) are absent.
    """
    scored = model.transform(df)
    return scored.select(*df.columns, F.col("prediction").alias(out))


def score_side_by_side(models: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Apply several models to the same rows, one prediction column each.

    Each model is a projection over the previous one's output, so the rows
    are scored by all models in a single pass with no join.
    """
    out = df
    for name, model in models.items():
        out = score(model, out, name)
    return out


def score_with_run(spark: SparkSession, df: DataFrame, root: str, run_id: str) -> DataFrame:
    """Score ``df`` with the model the logged run ``run_id`` saved."""
    return score(load_run_model(spark, root, run_id), df)


def score_with_latest(spark: SparkSession, df: DataFrame, root: str, experiment: str) -> DataFrame:
    """Score ``df`` with the experiment's newest finished run; adds ``run_id``."""
    run_id = latest_run_id(spark, root, experiment)
    return score_with_run(spark, df, root, run_id).withColumn("run_id", F.lit(run_id))


def score_with_version(spark: SparkSession, df: DataFrame, root: str, name: str, version: int) -> DataFrame:
    """Score ``df`` with version ``version`` of the published model ``name``; adds ``version``."""
    return score(load_version(spark, root, name, version), df).withColumn("version", F.lit(int(version)).cast("bigint"))
