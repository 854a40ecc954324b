"""Streams that stopped between writing a batch and recording it, and values that don't fit."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import Pipeline

from reference_sql import rows_of
from tablefit.operators.features import assemble_features, index_columns, plain_wide_codes
from tablefit.operators.models import tree_regression
from tablefit.operators.profile import approx_distinct
from tablefit.operators.udfs import map_column
from tablefit.session import table_path
from tablefit.streaming import jobs

STREAMS = {
    "car_listings": (jobs.stream_car_listings_load, jobs.streamed_clean_listings),
    "hotel_offers": (jobs.stream_hotel_offers_clean, jobs.streamed_clean_offers),
    "tracked_runs": (jobs.stream_latest_runs, jobs.streamed_latest_runs),
}


@pytest.mark.parametrize("table", STREAMS)
def test_stream_goes_on_after_a_lost_commit(spark, small_dir, scratch_dir, table):
    start, result = STREAMS[table]
    source, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("source", "out", "checkpoint"))
    rows = spark.read.parquet(table_path(small_dir, table))
    rows.write.parquet(source)
    start(spark, source, out, checkpoint)
    want = rows_of(result(spark, out))
    commits = f"{checkpoint}/commits"
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    start(spark, source, out, checkpoint)
    rows.limit(20).write.mode("append").parquet(source)
    start(spark, source, out, checkpoint)
    assert want and rows_of(result(spark, out)) == want


def test_result_that_does_not_fit_the_type_is_null(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,), (None,)], "a long")
    rule = {1: 7, 2: 2**70, 3: "abc"}
    got = map_column(rows, "a", "b", lambda a: rule[a], "bigint").collect()
    assert [r.b for r in got] == [7, None, None, None]


def test_few_distinct_values_are_counted_exactly(spark):
    rows = spark.range(5000).selectExpr(*[f"cast(id * {n + 7} % {n} as string) c{n}" for n in range(60, 100, 3)])
    got = {r["column"]: r.approx_distinct for r in approx_distinct(rows, rows.columns).collect()}
    assert got == {c: rows.select(c).distinct().count() for c in rows.columns}


def test_tree_takes_more_categories_than_bins(spark):
    rows = spark.range(600).selectExpr("cast(id % 49 as string) kind", "cast(id % 49 as double) label")
    coded = plain_wide_codes(index_columns(["kind"]).fit(rows).transform(rows), ["kind_index"])
    model = Pipeline(stages=[assemble_features(["kind_index"]), tree_regression()]).fit(coded)
    assert model.transform(coded).where("prediction IS NULL").count() == 0
