"""A run table and a model registry kept as plain files in a shared folder.

Layout under the folder of runs:

* ``runs/``                    - Parquet table, one row per logged run (append only)

and under the folder of models, which may be the same:

* ``models/<run_id>/``         - the run's saved ``PipelineModel``
* ``registry/``                - Parquet table, one row per published version
* ``published/<name>/<n>/``    - the model published as version n of ``name``
* ``published/<name>/<n>.claimed`` - empty; made by the publisher that took number n

A run row is appended only after its model is saved, so every listed run
loads. A version is saved under a fresh folder and never overwritten. A
publisher takes a version number by creating its marker file, which succeeds
once only, so several may publish under one name at the same time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.functions.metrics import regression_metrics
from tablefit.sources.appends import append_rows, merge_appends, read_appended
from tablefit.sources.fs import claim, copy_new

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("model_path", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def stage_params(model: PipelineModel) -> dict[str, str]:
    """Every setting of every stage, as ``<position>.<stage>.<param>: value``."""
    out: dict[str, str] = {}
    for i, stage in enumerate(model.stages):
        for param, value in stage.extractParamMap().items():
            out[f"{i}.{type(stage).__name__}.{param.name}"] = str(value)
    return out


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run table; empty when nothing was logged yet."""
    return read_appended(spark, _join(root, "runs"), RUN_SCHEMA)


def merge_runs(spark: SparkSession, root: str) -> int:
    """Fold the run table's appended rows into few files, so that listing runs stays fast."""
    return merge_appends(spark, _join(root, "runs"), RUN_SCHEMA)


def log_run(
    spark: SparkSession,
    root: str,
    model: PipelineModel,
    experiment: str,
    name: str,
    params: Mapping[str, str] | None = None,
    metrics: Mapping[str, float] | None = None,
    start_time: dt.datetime | None = None,
    models: str | None = None,
) -> str:
    """Save ``model``, then append its run row; returns the new run_id.

    The row records every stage setting plus any given ``params``, and where
    the model is: under ``models``, or ``root`` if that is not given.
    """
    run_id = uuid.uuid4().hex
    start = start_time or dt.datetime.now(dt.timezone.utc)
    model_path = _join(models or root, "models", run_id)
    model.write().save(model_path)
    all_params = stage_params(model)
    all_params.update({k: str(v) for k, v in (params or {}).items()})
    row = (
        run_id,
        experiment,
        name,
        "FINISHED",
        start,
        all_params,
        {k: (None if v is None else float(v)) for k, v in (metrics or {}).items()},
        model_path,
    )
    append_rows(spark.createDataFrame([row], RUN_SCHEMA).coalesce(1), _join(root, "runs"))
    return run_id


def fit_and_log(
    spark: SparkSession,
    train: DataFrame,
    pipeline,
    root: str,
    experiment: str,
    name: str,
    label: str,
    params: Mapping[str, str] | None = None,
    test: DataFrame | None = None,
    models: str | None = None,
) -> tuple[PipelineModel, str]:
    """Fit ``pipeline``, score ``test`` when given, save the model and append its run row.

    Returns the fitted model and its run_id. Metrics (rmse, r2) are those of
    the test rows; without test rows the run logs no metrics.
    """
    started = dt.datetime.now(dt.timezone.utc)
    model = pipeline.fit(train)
    metrics = None
    if test is not None:
        m = regression_metrics(model.transform(test), label).first()
        metrics = {"rmse": m["rmse"], "r2": m["r2"]}
    run_id = log_run(
        spark, root, model, experiment, name, params=params, metrics=metrics, start_time=started, models=models
    )
    return model, run_id


def search_runs(spark: SparkSession, root: str, experiment: str) -> DataFrame:
    """An experiment's runs, newest first."""
    return (
        read_runs(spark, root)
        .where(F.col("experiment") == experiment)
        .orderBy(F.col("start_time").desc(), F.col("run_id").asc())
    )


def run_model_path(spark: SparkSession, root: str, run_id: str) -> str:
    """Where ``run_id`` saved its model; an unknown run is an error."""
    rows = read_runs(spark, root).where(F.col("run_id") == run_id).select("model_path").limit(1).collect()
    if not rows or rows[0]["model_path"] is None:
        raise KeyError(f"no logged run {run_id!r} with a saved model under {root}")
    return rows[0]["model_path"]


def load_run_model(spark: SparkSession, root: str, run_id: str) -> PipelineModel:
    return PipelineModel.load(run_model_path(spark, root, run_id))


def latest_run_id(spark: SparkSession, root: str, experiment: str) -> str:
    """The experiment's newest finished run with a model (ties to the larger run_id)."""
    runs = read_runs(spark, root).where(
        (F.col("experiment") == experiment) & (F.col("status") == "FINISHED") & F.col("model_path").isNotNull()
    )
    best = runs.agg(F.max(F.struct("start_time", "run_id")).alias("b")).collect()[0]["b"]
    if best is None:
        raise KeyError(f"experiment {experiment!r} has no finished run with a model under {root}")
    return best["run_id"]


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_appended(spark, _join(root, "registry"), REGISTRY_SCHEMA)


def publish_version(spark: SparkSession, root: str, name: str, run_id: str, models: str | None = None) -> int:
    """Publish a run's model as the next version of ``name`` (1 for a new name).

    The saved model's files are copied to a fresh ``published/<name>/<version>``
    folder under ``models`` (``root`` if not given) and never overwrite a
    version. Of publishers at the same time each gets a number of its own; a
    number whose publisher fails stays unused.
    """
    source, models = run_model_path(spark, root, run_id), models or root
    last = read_registry(spark, models).where(F.col("name") == name).agg(F.max("version")).collect()[0][0]
    version = int(last or 0) + 1
    while not claim(spark, _join(models, "published", name, f"{version}.claimed")):
        version += 1
    path = _join(models, "published", name, str(version))
    copy_new(spark, source, path)
    row = (name, version, run_id, path, dt.datetime.now(dt.timezone.utc))
    append_rows(spark.createDataFrame([row], REGISTRY_SCHEMA).coalesce(1), _join(models, "registry"))
    return version


def version_path(spark: SparkSession, root: str, name: str, version: int) -> str:
    rows = (
        read_registry(spark, root)
        .where((F.col("name") == name) & (F.col("version") == int(version)))
        .select("model_path")
        .collect()
    )
    if not rows:
        raise KeyError(f"model {name!r} has no published version {version} under {root}")
    return rows[0]["model_path"]


def load_version(spark: SparkSession, root: str, name: str, version: int) -> PipelineModel:
    """The model published as ``version`` of ``name``; never published is an error."""
    return PipelineModel.load(version_path(spark, root, name, version))
