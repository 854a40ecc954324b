"""Tumour measurements: SQL projection, a diagnosis tree and nearest-neighbour diagnosis.

The nearest-neighbour jobs use an exact stratified 70/30 split, seed 21,
and Euclidean distance over the thirty unscaled measurements; neighbours
are ranked by distance, then id, and a tied vote goes to the smaller class.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.features import assemble_features
from tablefit.operators.models import tree_regression
from tablefit.operators.neighbors import approx_neighbours, exact_neighbours, sweep_votes, vote
from tablefit.operators.profile import table_shape
from tablefit.operators.splits import keyed_split, stratified_split
from tablefit.session import output_path
from tablefit.sources.files import csv_scan, read_written, sql_select, write_table
from tablefit.sources.fs import fresh_name
from tablefit.sources.tables import DIAGNOSIS_FEATURES, DIAGNOSIS_SCHEMA, read_diagnosis

SPLIT_SEED = 21
MAX_K = 25
# Samples in a cached partition, which one task reads whole: 30 MB or so.
SAMPLES_TOGETHER = 100_000

# The projection analysts run on the samples. The table is passed to the SQL
# as a DataFrame parameter, so no session-wide view name is taken.
DIAGNOSIS_PROJECTION_SQL = "SELECT diagnosis, concave_points_mean, radius_mean FROM {diagnosis_samples}"


def diagnosis_sql_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagnosis, mean concave points and mean radius of every sample, by SQL."""
    return sql_select(spark, DIAGNOSIS_PROJECTION_SQL, diagnosis_samples=read_diagnosis(spark, data_dir))


@dataclass
class CsvLoad:
    samples: DataFrame
    shape: DataFrame


def diagnosis_csv_load(spark: SparkSession, csv_dir: str, infer: bool = True) -> CsvLoad:
    """Read a headed CSV export of the samples, keeping its column names.

    With ``infer`` the types are inferred from the text (one extra pass);
    otherwise the declared schema is imposed. Either way the result is typed
    as the samples table: id bigint, diagnosis string, thirty doubles.
    """
    raw = csv_scan(spark, csv_dir, None if infer else DIAGNOSIS_SCHEMA)
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DIAGNOSIS_SCHEMA.fields])
    return CsvLoad(samples=typed, shape=table_shape(typed, "diagnosis_samples"))


def diagnosis_tree(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """A regression tree on the coded diagnosis (B 0, M 1) over all thirty measurements.

    Fitted on the training side of the keyed split (seed 42) and saved; each
    held-out sample is scored with the malignant share of its leaf.
    """
    samples = read_diagnosis(spark, data_dir)
    train, test = keyed_split(samples, "id", 42)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="diagnosis", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
            assemble_features(DIAGNOSIS_FEATURES),
            tree_regression(label="label", prediction="score", seed=42),
        ]
    )
    model = pipeline.fit(train)
    # A fresh folder per fit: saved models are never overwritten.
    folder = model_dir or output_path(spark, "models", "diagnosis_tree", data_dir)
    model.write().save(f"{folder.rstrip('/')}/{fresh_name('fit')}")
    return model.transform(test).select("id", "diagnosis", "score")


def split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with the exact stratified 70/30 test flag (seed 21)."""
    return stratified_split(read_diagnosis(spark, data_dir), "diagnosis", "id", 3, 10, seed=SPLIT_SEED)


def diagnosis_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_samples(spark, data_dir).select("id", "diagnosis", "is_test")


def _persisted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    # The split's own partitions are a few long ones, as long as a file's part, and many that are nearly empty.
    parts = math.ceil(read_diagnosis(spark, data_dir).count() / SAMPLES_TOGETHER)
    parts = max(parts, spark.sparkContext.defaultParallelism)
    return split_samples(spark, data_dir).repartition(parts, "id").persist()


def diagnosis_knn_sweep(
    spark: SparkSession, data_dir: str, max_k: int = MAX_K, out: str | None = None
) -> DataFrame:
    """Train and test accuracy of k-NN diagnosis for every k from 1 to ``max_k``.

    One search at the largest k serves every k. Training samples are
    classified against the training set, themselves included. The accuracy
    table is written (replacing any earlier one) for the k chart.
    """
    split = _persisted_split(spark, data_dir)
    try:
        train = split.where(~F.col("is_test"))
        nb = exact_neighbours(train, split, DIAGNOSIS_FEATURES, "id", "diagnosis", "id", "diagnosis", max_k)
        votes = sweep_votes(nb, max_k)
        flags = split.select(F.col("id").alias("q_key"), "is_test")
        acc = (
            votes.join(flags, "q_key")
            .groupBy("k", "is_test")
            .agg(F.avg((F.col("predicted") == F.col("q_label")).cast("double")).alias("accuracy"))
        )
        table = acc.groupBy("k").agg(
            F.max(F.when(~F.col("is_test"), F.col("accuracy"))).alias("train_accuracy"),
            F.max(F.when(F.col("is_test"), F.col("accuracy"))).alias("test_accuracy"),
        )
        # k rows only: small enough to hold once computed.
        rows = table.select(F.col("k").cast("int").alias("k"), "train_accuracy", "test_accuracy").orderBy("k").collect()
    finally:
        split.unpersist()
    table = spark.createDataFrame(rows, "k int, train_accuracy double, test_accuracy double")
    path = out or output_path(spark, "tables", "diagnosis_knn_sweep", data_dir)
    write_table(table.coalesce(1), path)
    return read_written(spark, path)


def diagnosis_knn_best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k with the best test accuracy (ties to the smaller k)."""
    sweep = diagnosis_knn_sweep(spark, data_dir)
    return sweep.orderBy(F.col("test_accuracy").desc(), F.col("k").asc()).limit(1).select(
        "k", "test_accuracy", "train_accuracy"
    )


def held_out_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int,
    recall: float | None = None,
    summary: Callable[[DataFrame], DataFrame] = lambda found: found,
) -> DataFrame:
    """The k nearest training samples of every held-out sample, or a ``summary`` of them.

    Exact, or the share ``recall`` of them, from the nearest k-means cells. The result is
    checkpointed: the search is the expensive step, and a lost executor must
    not repeat it.
    """
    split = _persisted_split(spark, data_dir)
    try:
        sides = split.where(~F.col("is_test")), split.where(F.col("is_test"))
        names = (DIAGNOSIS_FEATURES, "id", "diagnosis", "id", "diagnosis", k)
        if recall:
            return summary(approx_neighbours(*sides, *names, recall=recall))
        return summary(exact_neighbours(*sides, *names)).checkpoint()
    finally:
        split.unpersist()


def diagnosis_knn_predict(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each held-out sample's majority diagnosis among its k nearest training samples."""
    votes = held_out_neighbours(spark, data_dir, k, summary=vote)
    return votes.select(F.col("q_key").alias("id"), F.col("q_label").alias("diagnosis"), "predicted")


def diagnosis_knn_cutoffs(spark: SparkSession, data_dir: str, k: int = MAX_K) -> DataFrame:
    """Missed tumours against false alarms for every cutoff on malignant votes.

    A held-out sample is called malignant when at least ``cutoff`` of its k
    nearest training samples are. One row per cutoff from 1 to k, all from a
    single aggregation over the samples' votes.
    """
    malignant = F.count_if(F.col("t_label") == "M").alias("votes")
    votes = held_out_neighbours(spark, data_dir, k, summary=lambda found: found.groupBy("q_key", "q_label").agg(malignant))
    ill = F.col("q_label").eqNullSafe("M")
    row = votes.agg(
        F.count_if(ill).alias("ill"),
        F.count_if(~ill).alias("well"),
        *[F.count_if(ill & (F.col("votes") >= c)).alias(f"found_{c}") for c in range(1, k + 1)],
        *[F.count_if(~ill & (F.col("votes") >= c)).alias(f"alarms_{c}") for c in range(1, k + 1)],
    )
    lines = [
        F.struct(
            F.lit(c).alias("cutoff"),
            F.col(f"found_{c}").alias("found"),
            (F.col("ill") - F.col(f"found_{c}")).alias("missed"),
            F.col(f"alarms_{c}").alias("false_alarms"),
            (F.col("well") - F.col(f"alarms_{c}")).alias("cleared"),
            F.try_divide(F.col(f"found_{c}"), F.col("ill")).alias("sensitivity"),
            F.try_divide(F.col("well") - F.col(f"alarms_{c}"), F.col("well")).alias("specificity"),
        )
        for c in range(1, k + 1)
    ]
    return row.select(F.inline(F.array(*lines)))


def diagnosis_knn_approx(spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.95) -> DataFrame:
    """Approximate k-NN diagnosis: neighbours from the nearest k-means cells only.

    Returns each held-out sample's neighbour ids, nearest first, and the
    majority diagnosis among them.
    """
    nb = held_out_neighbours(spark, data_dir, k, recall)
    ids = nb.groupBy("q_key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "t_key"))), lambda s: s["t_key"]).alias("neighbours")
    )
    return (
        vote(nb)
        .join(ids, "q_key")
        .select(F.col("q_key").alias("id"), F.col("q_label").alias("diagnosis"), "neighbours", "predicted")
    )


def embeddings_knn_predict(spark: SparkSession, data_dir: str, k: int = 5, width: int = 64) -> DataFrame:
    """Majority label of each held-out embedding's k nearest training embeddings.

    Rows with a missing or malformed vector (NULL, a NULL element, or not
    ``width`` long) or no label are left out; the split is keyed on vec_id.
    """
    from tablefit.sources.tables import read_embeddings

    emb = read_embeddings(spark, data_dir)
    valid = emb.where(
        F.col("embedding").isNotNull()
        & (F.size("embedding") == width)
        & F.forall("embedding", lambda v: v.isNotNull())
        & F.col("label").isNotNull()
    )
    train, test = keyed_split(valid, "vec_id", 42)
    nb = exact_neighbours(train, test, "embedding", "vec_id", "label", "vec_id", "label", k)
    return vote(nb).select(F.col("q_key").alias("vec_id"), F.col("q_label").alias("label"), "predicted")


# Reference SQL (DuckDB dialect) stating what the projection and the exact
# stratified split return, used to test them. Quotas use integer arithmetic:
# 3 n / 10 for a 30% test share.
DIAGNOSIS_PROJECTION_ORACLE_SQL = "SELECT diagnosis, concave_points_mean, radius_mean FROM diagnosis_samples"

STRATIFIED_SPLIT_SQL = """
WITH d AS (SELECT id, diagnosis, ('0x' || substr(md5('21:' || id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
           FROM diagnosis_samples),
c AS (SELECT diagnosis, count(*) AS n FROM d GROUP BY diagnosis),
q AS (SELECT diagnosis, n, (3 * n) // 10 AS base, (3 * n) % 10 AS rem,
             ((3 * sum(n) OVER () + 9) // 10) - sum((3 * n) // 10) OVER () AS extra,
             row_number() OVER (ORDER BY (3 * n) % 10 DESC, diagnosis COLLATE "C") AS rr FROM c),
quota AS (SELECT diagnosis, base + CASE WHEN rr <= extra THEN 1 ELSE 0 END AS quota FROM q),
r AS (SELECT d.*, row_number() OVER (PARTITION BY diagnosis ORDER BY u, id) AS pos FROM d)
SELECT r.id, r.diagnosis, r.pos <= quota.quota AS is_test FROM r JOIN quota USING (diagnosis)
"""
