"""Frame, profile, feature and metric operators on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tablefit.functions.metrics import accuracy, r2, rmse
from tablefit.operators.features import category_dictionary, feature_names, formula_features, index_column
from tablefit.operators.frames import (
    cast_by_type,
    drop_nulls,
    drop_repeats,
    exclude_values,
    filter_below,
    in_short_parts,
    preview,
    rename_by_position,
    select_by_type,
    sort_rows,
    years_since,
)
from tablefit.operators.profile import approx_distinct, summarize, table_shape


@pytest.fixture()
def people(spark):
    # Made-up rows with a repeat, NULLs, a NaN and mixed case.
    rows = [
        (1, "a", 3.0, 10),
        (2, "b", None, 20),
        (2, "b", None, 20),
        (3, "A", float("nan"), 30),
        (4, None, 1.0, None),
        (5, "a", 2.0, 5),
    ]
    return spark.createDataFrame(rows, "k bigint, cat string, x double, n bigint")


def test_frames(spark, people):
    assert rename_by_position(people, ["a", "b", "c", "d"]).columns == ["a", "b", "c", "d"]
    with pytest.raises(ValueError):
        rename_by_position(people, ["a"])
    assert drop_repeats(people).count() == 5
    assert drop_nulls(people).count() == 2  # the NaN row goes too
    assert sorted(r.k for r in filter_below(people, {"n": 20, "x": 5}).collect()) == [1, 5]
    assert sorted(r.k for r in exclude_values(people, "cat", ["b"]).collect()) == [1, 3, 5]
    assert dict(cast_by_type(people).dtypes)["n"] == "double"
    assert select_by_type(people, "string") == ["cat"]
    assert select_by_type(people, "numeric", exclude=["k"]) == ["x", "n"]
    assert years_since(people, "n", "age", 100).where("k = 1").first()["age"] == 90
    assert [r.k for r in sort_rows(people, ["n"], True).collect()][:1] == [4]  # NULL first
    assert [r.k for r in preview(people, 2, ["n"], False).collect()] == [3, 2]


def test_summary_exact_quartiles(spark):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, None]], "v double")
    row = summarize(df, ["v"]).first()
    assert (row["count"], row["min"], row["q25"], row["median"], row["q75"], row["max"]) == (8, 1, 2, 4, 6, 8)
    one = summarize(spark.createDataFrame([(1.0,)], "v double"), ["v"]).first()
    assert one["stddev"] is None


def test_dictionary_and_indexer_agree(spark):
    rows = [("x",)] * 3 + [("y",)] * 3 + [("z",)] * 5 + [(None,)]
    df = spark.createDataFrame(rows, "c string")
    codes = {r["value"]: r["code"] for r in category_dictionary(df, ["c"]).collect()}
    assert codes == {"z": 0, "x": 1, "y": 2}
    model = index_column("c", invalid="skip").fit(df)
    assert model.labels == ["z", "x", "y"]


def test_formula_feature_names(spark):
    df = spark.createDataFrame([(1.0, "p", 2.0), (2.0, "q", 3.0), (3.0, "p", 1.0)], "y double, c string, x double")
    f = formula_features("y ~ c + x").fit(df).transform(df)
    names = feature_names(f)
    assert names[-1] == "x" and any(n.startswith("c_") for n in names)


def test_metrics_and_shapes(spark, people):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 3.0)], "y double, p double")
    assert rmse(df, "y", "p") == pytest.approx((1 / 3) ** 0.5)
    assert r2(df, "y", "p") == pytest.approx(1 - (1 / 3) / (2 / 3))
    assert accuracy(df, "y", "p") == pytest.approx(2 / 3)
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "y double, p double")
    assert r2(flat, "y", "p") is None
    shape = table_shape(people, "people").first()
    assert (shape["rows"], shape["columns"]) == (6, 4)
    est = {r["column"]: r["approx_distinct"] for r in approx_distinct(people, ["cat"]).collect()}
    assert est == {"cat": 3}


def test_long_parts_are_cut_before_caching(spark):
    rows = spark.range(1000).coalesce(1)
    cut = in_short_parts(rows, "id", most=100)
    assert cut.rdd.getNumPartitions() == 10 and cut.count() == 1000
    assert in_short_parts(rows, "id", most=1000) is rows


def test_one_long_part_beside_empty_ones_is_cut(spark):
    rows = spark.range(0, 1000, numPartitions=20).where("id < 50").union(spark.range(1000, 2000, numPartitions=1))
    cut = in_short_parts(rows, "id", most=200)
    assert cut.count() == 1050
    assert max(len(part) for part in cut.rdd.glom().collect()) < 200
