"""Appended tables: readers see every row once, whatever was merged or broken off."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import types as T

from tablefit.sources.appends import append_rows, merge_appends, read_appended

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])


def test_merges_change_nothing_for_readers(spark, scratch_dir):
    table = f"{scratch_dir}/log"

    def add(*ids):
        append_rows(spark.createDataFrame([(i, f"run {i}") for i in ids], SCHEMA).coalesce(1), table)

    def read():
        return sorted(r.id for r in read_appended(spark, table, SCHEMA).collect())

    def opened():
        return len(read_appended(spark, table, SCHEMA).inputFiles())

    assert read() == [] and merge_appends(spark, table, SCHEMA) == 0
    with ThreadPoolExecutor(4) as pool:  # writers at the same time don't disturb each other
        list(pool.map(add, range(6)))
    assert read() == list(range(6)) and opened() == 6
    assert merge_appends(spark, table, SCHEMA) == 6
    assert read() == list(range(6)) and opened() == 1
    add(6, 7)
    add(7)  # a row appended twice is two rows
    assert read() == [*range(7), 7, 7] and opened() == 3
    os.makedirs(f"{table}/merge=9999999999999-broken/rows")  # a merge that broke off
    os.makedirs(f"{table}/append=9999999999999-broken/_temporary")  # an append still being written
    assert merge_appends(spark, table, SCHEMA) == 2 and merge_appends(spark, table, SCHEMA) == 0
    assert read() == [*range(7), 7, 7] and opened() == 1
