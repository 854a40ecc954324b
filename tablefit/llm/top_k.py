"""Exact top-k search by inner product over integer vectors.

Candidates are held column by column. Scores grow one group of dimensions at a
time; after each, the dimensions still to come can add or take at most the
product of the remaining lengths, and candidates that can no longer reach the
k-th best are dropped from the columns that follow.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.llm.vectors import is_finite, matrix
from tablefit.session import table_path


def best_of_block(
    columns: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, rest: np.ndarray, step: int = 16
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best candidates of one block for one query: their places and scores.

    ``columns`` holds a row for each dimension, and ``rest[i]`` every
    candidate's length over the dimensions from ``i * step`` on.
    """
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive), columns.dtype)
    for i, start in enumerate(range(0, len(query), step)):
        part = columns[start : start + step]
        part = part if len(alive) == part.shape[1] else part[:, alive]
        scores = scores + query[start : start + step] @ part
        ahead = float(np.linalg.norm(query[start + step :].astype(float)))
        if len(alive) > k and ahead:
            reach = rest[i + 1][alive] * ahead * (1 + 1e-9) + 1e-6
            bar = np.partition(scores - reach, len(alive) - k)[len(alive) - k]
            keep = scores + reach >= bar
            alive, scores = alive[keep], scores[keep]
    if len(alive) > k:
        bar = np.partition(scores, len(alive) - k)[len(alive) - k]
        alive, scores = alive[scores >= bar], scores[scores >= bar]
    order = np.lexsort((ids[alive], -scores))[:k]
    return alive[order], scores[order]


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 32_768, block_queries: int = 4_096
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both inputs have ``vec_id`` and ``vector`` (array of bigint). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``. Rows with the query's id are not its candidates,
    vectors of another length neither, and rows with a null id or vector take
    no part. Repeated candidate rows count each, repeated queries once. Every
    block of candidates meets every block of queries in one task of bounded
    size. Scores must fit a bigint.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "vector", F.size("vector").alias("size")).where("vec_id IS NOT NULL AND size > 0")

    vectors, queries = usable(vectors), usable(queries).distinct()
    parts = max(1, math.ceil(vectors.count() / block_rows))
    query_parts = max(1, math.ceil(queries.count() / block_queries))

    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, values = table.column("vec_id").to_numpy(), matrix(table.column("vector"))
        most = float(np.abs(values.astype(float)).max())
        columns = np.ascontiguousarray(values[~asks].T)
        if most * most * values.shape[1] < 2**53:
            columns, values = columns.astype(float), values.astype(float)  # sums stay exact
        squares = columns.astype(float) ** 2
        rest = np.sqrt([squares[i:].sum(0) for i in range(0, len(columns) + 16, 16)])
        found = []
        for own, query in zip(ids[asks].tolist(), values[asks]):
            places, scores = best_of_block(columns, ids[~asks], query, own, k, rest)
            found.append((np.full(len(places), own), ids[~asks][places], scores.astype(np.int64)))
        joined = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], joined)))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int, asks: bool) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(parts)))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))
        return rows.withColumn("asks", F.lit(asks))

    both = dealt(vectors, "part", parts, "query_part", query_parts, False).unionByName(
        dealt(queries, "query_part", query_parts, "part", parts, True)
    )
    near = both.groupBy("size", "part", "query_part").applyInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others.

    Components become whole numbers, 256 to the unit, so scores are exact.
    """
    rows = spark.read.parquet(table_path(data_dir, "embeddings")).where(is_finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.select("vec_id", whole.alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
