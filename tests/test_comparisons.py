"""Jobs that compare groups (places, months, seen and unseen answers) against plain NumPy and pandas."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tablefit.operators.models import linear_by_group
from tablefit.operators.profile import drift_from_whole
from tablefit.operators.splits import keyed_split
from tablefit.operators.udfs import score_vectors_with_udf, score_with_udf
from tablefit.plans import cars, diagnosis, hotels, salaries


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_group_fits_equal_least_squares(spark, data_dir):
    names = hotels.HOTEL_FEATURES
    rows = hotels.hotel_model_rows(spark, data_dir)
    train, test = (side.toPandas() for side in keyed_split(rows, "offer_id", seed=42))
    got = hotels.hotel_price_by_district(spark, data_dir).collect()
    assert {r["level"] for r in got} == {"city", "district"}
    for level in ("city", "district"):
        assert sum(r["train_rows"] for r in got if r["level"] == level) == len(train)
        assert sum(r["test_rows"] for r in got if r["level"] == level) == len(test)
    for r in got:
        def here(df):
            place = df.region_city if r["level"] == "district" else df.region_city.str.split(", ").str[-1]
            part = df[place == r["place"]]
            x = np.column_stack([np.ones(len(part)), part[names].to_numpy(float)])
            return x, part.price_per_night.to_numpy(float)

        x, y = here(train)
        if len(x) < 4 or np.linalg.matrix_rank(x) < 4:
            assert r["intercept"] is None and r["rmse"] is None
            continue
        weights = np.linalg.lstsq(x, y, rcond=None)[0]
        assert [r["intercept"], *[r[n] for n in names]] == pytest.approx(weights, abs=2e-6)
        x, y = here(test)
        if len(y):
            assert r["rmse"] == pytest.approx(np.sqrt(np.mean((x @ weights - y) ** 2)), abs=1e-5)
        else:
            assert r["rmse"] is None


def test_group_without_training_rows_stays(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0)], "k string, x double, y double")
    got = linear_by_group(rows.limit(0), rows, ["k"], ["x"], "y").collect()
    assert [tuple(r) for r in got] == [("a", 0, 1, None, None, None)]


def test_hotels_by_value_order_and_ratio(spark, data_dir):
    got = hotels.hotels_by_value(spark, data_dir).collect()
    assert got == sorted(got, key=lambda r: (r["value_ratio"], r["hotel_name"], r["region_city"]))
    weights = {r["item"]: r["value"] for r in hotels.hotel_price(spark, data_dir).collect()}
    offers = hotels.usable_offers(hotels.cleaned_offers(spark, data_dir)).toPandas()
    offers["expected"] = weights["intercept"] + sum(weights[c] * offers[c] for c in hotels.HOTEL_FEATURES)
    want = offers.groupby(["hotel_name", "region_city"]).agg(n=("offer_id", "size"), expected=("expected", "mean"))
    assert len(got) == len(want)
    for r in got:
        w = want.loc[(r["hotel_name"], r["region_city"])]
        assert (r["offers"], r["expected_price"]) == (w.n, pytest.approx(w.expected))
        assert r["value_ratio"] == pytest.approx(r["mean_price"] / r["expected_price"], abs=1e-6)


def test_feature_drift_equals_brute_force(spark, data_dir):
    listings = cars.read_car_listings(spark, data_dir).distinct().toPandas()
    months = listings.scraped_at.dt.strftime("%Y-%m")
    got = cars.listing_feature_drift(spark, data_dir).collect()
    assert len(got) == months.nunique() * 8
    for r in got:
        whole, part = listings[r["column"]], listings[r["column"]][months == r["month"]]
        assert (r["rows"], r["nulls"]) == (len(part), part.isna().sum())
        whole, part = whole.dropna(), part.dropna()
        if part.empty:
            assert r["distance"] is None
        elif r["column"] in ("selling_price", "km_driven", "year"):
            at = np.unique(whole)
            shares = [np.searchsorted(np.sort(v), at, "right") / len(v) for v in (whole, part)]
            assert r["distance"] == pytest.approx(np.abs(shares[0] - shares[1]).max())
        else:
            gaps = part.value_counts(normalize=True).sub(whole.value_counts(normalize=True), fill_value=0)
            assert r["distance"] == pytest.approx(gaps.abs().sum() / 2, abs=1e-12)


def test_drift_of_a_period_with_only_nulls(spark):
    rows = spark.createDataFrame([("a", None, None), ("b", 1.0, "x")], "p string, n double, t string")
    got = {(r["p"], r["column"]): r["distance"] for r in drift_from_whole(rows, "p", ["n"], ["t"]).collect()}
    assert got == {("a", "n"): None, ("a", "t"): None, ("b", "n"): 0.0, ("b", "t"): 0.0}


def test_leakage_report_splits_the_model_error(spark, data_dir):
    got = {r["seen"]: r for r in salaries.salary_holdout_leakage(spark, data_dir).collect()}
    model, train, test = salaries.fit_indexed(salaries.complete_records(spark, data_dir))
    known = {tuple(r) for r in train.select(*salaries.ANSWER).collect()}
    errors = {}
    for r in model.transform(test).select(*salaries.ANSWER, "prediction").collect():
        errors.setdefault(tuple(r)[:-1] in known, []).append((r["salary"], r["prediction"]))
    assert set(got) == set(errors)
    for seen, pairs in errors.items():
        salary, prediction = np.array(pairs).T
        squares = ((salary - prediction) ** 2).sum()
        assert got[seen]["test_rows"] == len(pairs)
        assert got[seen]["rmse"] == pytest.approx(np.sqrt(squares / len(pairs)))
        if len(set(salary)) > 1:
            assert got[seen]["r2"] == pytest.approx(1 - squares / ((salary - salary.mean()) ** 2).sum())
        else:
            assert got[seen]["r2"] is None


def test_vote_cutoffs_trade_misses_for_alarms(spark, small_dir):
    got = sorted(diagnosis.diagnosis_knn_cutoffs(spark, small_dir).collect())
    assert [r["cutoff"] for r in got] == list(range(1, 26))
    held_out = diagnosis.split_samples(spark, small_dir).where("is_test").count()
    assert all(r["found"] + r["missed"] + r["false_alarms"] + r["cleared"] == held_out for r in got)
    # A majority of 25 votes is 13: the same calls as the plain classifier.
    calls = diagnosis.diagnosis_knn_predict(spark, small_dir, 25).where("predicted = 'M'")
    counts = calls.agg(F.count_if(F.col("diagnosis") == "M"), F.count_if(F.col("diagnosis") != "M")).first()
    assert (got[12]["found"], got[12]["false_alarms"]) == tuple(counts)


def test_plain_predictors_score_columns_and_vectors(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 3.0), (1.0, 2.0, 3.0), (0.0, 0.0, 0.0)], "a double, b double, c double")
    vectors = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows)

    def by_columns():
        return lambda x: x @ np.array([1.0, 10.0, 100.0])

    def by_entries():
        return lambda row, place, value, n: np.bincount(row, np.array([1.0, 10.0, 100.0])[place] * value, n)

    want = [300.0, 321.0, 0.0]
    assert [r["prediction"] for r in score_with_udf(rows, by_columns, ["a", "b", "c"]).collect()] == want
    assert [r["prediction"] for r in score_vectors_with_udf(vectors, by_entries).collect()] == want
