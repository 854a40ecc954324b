"""Splits: repeatable, disjoint, complete and independent of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablefit.operators.splits import keyed_split, stratified_split


def _ids(df, key="id"):
    return sorted(r[0] for r in df.select(key).collect())


def test_keyed_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "id")
    train, test = keyed_split(df, "id", 42)
    tr, te = set(_ids(train)), set(_ids(test))
    assert not tr & te and len(tr | te) == 5000
    train2, test2 = keyed_split(df.repartition(7).orderBy(F.rand(3)), "id", 42)
    assert set(_ids(test2)) == te
    assert 0.17 < len(te) / 5000 < 0.23


def test_stratified_split_exact_sizes(spark):
    # Made-up classes of uneven sizes, including a class of one row.
    rows = [(i, "a") for i in range(101)] + [(1000 + i, "b") for i in range(37)] + [(5000, "c")]
    df = spark.createDataFrame(rows, "id bigint, label string")
    out = stratified_split(df, "label", "id", 3, 10, seed=21, buckets=8)
    n = len(rows)
    got = {r["label"]: r["n"] for r in out.where("is_test").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert sum(got.values()) == math.ceil(0.3 * n - 1e-12)
    sizes = {"a": 101, "b": 37, "c": 1}
    for label, size in sizes.items():
        assert abs(got.get(label, 0) - 0.3 * size) < 1
    again = stratified_split(df.repartition(5), "label", "id", 3, 10, seed=21, buckets=64)
    assert _ids(again.where("is_test")) == _ids(out.where("is_test"))
    assert out.count() == n


def test_stratified_split_takes_smallest_draws(spark):
    from tablefit.functions.hashing import unit_draw

    df = spark.range(0, 400).withColumn("label", F.when(F.col("id") % 3 == 0, "x").otherwise("y"))
    out = stratified_split(df, "label", "id", 3, 10, seed=21, buckets=4)
    scored = out.withColumn("u", unit_draw("id", 21))
    for label in ("x", "y"):
        rows = scored.where(F.col("label") == label).orderBy("u", "id").collect()
        flags = [r["is_test"] for r in rows]
        k = sum(flags)
        assert flags == [True] * k + [False] * (len(flags) - k)


def test_stratified_split_keeps_null_class(spark):
    # Made-up rows whose class is missing for some of them.
    rows = [(i, None if i % 4 == 0 else "a") for i in range(40)]
    df = spark.createDataFrame(rows, "id bigint, label string")
    out = stratified_split(df, "label", "id", 3, 10, seed=21)
    assert out.count() == 40
    assert out.where("is_test").count() == 12
    assert out.where("is_test AND label IS NULL").count() == 3
