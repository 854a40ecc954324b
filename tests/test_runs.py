"""The run table and registry: save before append, versions never overwritten, reloads exact."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tablefit.operators.runs import (
    fit_and_log,
    latest_run_id,
    load_run_model,
    load_version,
    log_run,
    publish_version,
    read_registry,
    read_runs,
    search_runs,
)
from tablefit.operators.scoring import score_side_by_side


@pytest.fixture()
def toy(spark):
    # Made-up points on y = 1 + 2a - b.
    rows = [(float(a), float(b), 1.0 + 2 * a - b) for a in range(6) for b in range(4)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    model = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), LinearRegression(labelCol="y")]).fit(df)
    return df, model


def test_log_reload_publish(spark, scratch_dir, toy):
    df, model = toy
    run1 = log_run(spark, scratch_dir, model, "/exp/a", "first", params={"note": "x"}, metrics={"rmse": 0.0})
    run2 = log_run(spark, scratch_dir, model, "/exp/a", "second")
    runs = read_runs(spark, scratch_dir).collect()
    assert {r["run_id"] for r in runs} == {run1, run2}
    assert runs[0]["params"]["note"] == "x" or runs[1]["params"]["note"] == "x"
    assert any(k.endswith("LinearRegressionModel.regParam") for k in runs[0]["params"])
    assert latest_run_id(spark, scratch_dir, "/exp/a") == search_runs(spark, scratch_dir, "/exp/a").first()["run_id"]
    assert publish_version(spark, scratch_dir, "toy", run1) == 1
    assert publish_version(spark, scratch_dir, "toy", run2) == 2
    side = score_side_by_side(
        {"mem": model, "run": load_run_model(spark, scratch_dir, run1), "v1": load_version(spark, scratch_dir, "toy", 1)}, df
    )
    assert all(r["mem"] == r["run"] == r["v1"] for r in side.collect())


def test_unknown_run_and_version_are_errors(spark, scratch_dir, toy):
    _, model = toy
    log_run(spark, scratch_dir, model, "/exp/b", "only")
    with pytest.raises(KeyError):
        load_run_model(spark, scratch_dir, "no-such-run")
    with pytest.raises(KeyError):
        load_version(spark, scratch_dir, "toy", 3)


def test_publishers_at_the_same_time_get_versions_of_their_own(spark, scratch_dir, toy):
    _, model = toy
    runs = [log_run(spark, scratch_dir, model, "/exp/c", f"run {i}") for i in range(4)]
    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(lambda run: publish_version(spark, scratch_dir, "toy", run), runs))
    assert len(set(versions)) == 4
    listed = read_registry(spark, scratch_dir).collect()
    assert {(r["version"], r["run_id"]) for r in listed} == set(zip(versions, runs))
    assert all(load_version(spark, scratch_dir, "toy", v) for v in versions)


def test_runs_and_models_in_folders_of_their_own(spark, scratch_dir, toy):
    df, _ = toy
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), LinearRegression(labelCol="y")])
    runs, models = f"{scratch_dir}/runs of a team", f"{scratch_dir}/models"
    model, run = fit_and_log(spark, df, pipeline, runs, "/exp/d", "fit", "y", params={"note": 1}, test=df, models=models)
    assert publish_version(spark, runs, "toy", run, models) == 1
    logged = search_runs(spark, runs, "/exp/d").first()
    assert logged["params"]["note"] == "1" and logged["metrics"]["rmse"] == pytest.approx(0.0, abs=1e-6)
    assert logged["model_path"].startswith(models) and os.listdir(runs) == ["runs"]
    side = score_side_by_side({"mem": model, "run": load_run_model(spark, runs, run), "v1": load_version(spark, models, "toy", 1)}, df)
    assert all(r["mem"] == r["run"] == r["v1"] for r in side.collect())
