"""Toxicity: a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

Whether an n-gram occurs in a text is a feature; its value is the log of how
much likelier toxic texts hold it than clean ones. A logistic regression over
these scaled features gives the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.language import training_rows
from tablefit.llm.texts import keep_rows, text_slices
from tablefit.session import table_path

LENGTHS = (4, 5, 6)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
THRESHOLD = 0.7


def gram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """64-bit hashes of all character n-grams of a text, in one array for each length."""
    padded = f" {text or ''} ".lower()
    points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    points = (points + np.uint64(1)) * MULTIPLIER
    hashes = points
    for length in range(2, max(LENGTHS) + 1):
        if len(points) < length:
            return
        hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))) * MULTIPLIER + points[length - 1 :]
        if length in LENGTHS:
            yield hashes


@dataclass
class Vocabulary:
    """Known n-grams by ascending hash; a bitmap on the hashes' top bits passes over nearly all others."""

    grams: np.ndarray
    bits: int = 20

    def __post_init__(self):
        self.shift = np.uint64(64 - self.bits)
        self.near = np.zeros(1 << self.bits, bool)
        self.near[self.grams >> self.shift] = True

    def present(self, text: str | None) -> np.ndarray:
        """Places of the known n-grams that occur in a text."""
        found = [h[self.near[h >> self.shift]] for h in gram_hashes(text)]
        hits = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        places = np.searchsorted(self.grams, hits)
        inside = places < len(self.grams)
        places, hits = places[inside], hits[inside]
        return places[self.grams[places] == hits]


@dataclass
class ToxicityModel:
    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def scorer(self):
        """A function from texts to scores between 0 and 1."""
        known = Vocabulary(self.grams)

        def score(texts: list) -> list[float]:
            sums = [self.intercept + float(self.weights[known.present(t)].sum()) for t in texts]
            return [1 / (1 + math.exp(-max(min(s, 500.0), -500.0))) for s in sums]

        return score


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Texts with their label, at most ``per_class`` documents of each, chosen by the hash of their id."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = training_rows(known).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(per_class) for t in (0, 1)]
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "text")


def fit(
    docs: DataFrame, labels: DataFrame, per_class: int = 3000, min_evidence: float = 3.0, penalty: float = 0.001
) -> ToxicityModel:
    """Learn from labelled documents outside the held-out fold.

    The sample is bounded by ``per_class`` documents of either label. Every
    n-gram that more than two of them hold is a feature if its log-count ratio
    is at least ``min_evidence`` standard errors from zero. Both classes weigh
    the same in the fit, however rare toxic documents are. With no toxic or no
    clean document, or no n-gram that tells them apart, the model scores every
    text with the share of toxic labels.
    """
    sample = labelled_sample(docs, labels, per_class).persist()
    totals = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    untaught = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), math.log(share / (1 - share)))
    if not n_toxic or not n_clean:
        sample.unpersist()
        return untaught

    def count(batches):
        for batch in text_slices(batches, 1):
            grams = {0: [], 1: []}
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams[toxic] += [np.unique(h) for h in gram_hashes(text)]
            for toxic, arrays in grams.items():
                if arrays:
                    found, n = np.unique(np.concatenate(arrays), return_counts=True)
                    columns = [found.view(np.int64), n if toxic else n * 0, n * 0 if toxic else n]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "toxic", "clean"])

    counts = sample.mapInArrow(count, "gram bigint, toxic bigint, clean bigint")
    counts = counts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((F.col("clean") + 1) / (n_clean + 2))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    telling = (F.col("toxic") + F.col("clean") > 2) & (F.abs(ratio) >= min_evidence * error)
    counts = counts.where(telling).select("gram", ratio.alias("ratio")).toArrow()
    if not counts.num_rows:
        sample.unpersist()
        return untaught
    grams = counts["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    grams, ratios = grams[order], counts["ratio"].to_numpy()[order]
    shared = docs.sparkSession.sparkContext.broadcast((grams, ratios))

    def scale(batches):
        grams, ratios = shared.value
        known = Vocabulary(grams)
        for batch in text_slices(batches, 1):
            places = [known.present(t) for t in batch.column(1).to_pylist()]
            columns = [pa.array(places, pa.list_(pa.int32())), pa.array([ratios[p] for p in places], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["toxic", "places", "ratios"])

    n_grams = len(grams)
    to_vector = F.udf(lambda places, ratios: Vectors.sparse(n_grams, places, ratios), VectorUDT())
    weight = F.when(F.col("toxic") == 1, 0.5 / n_toxic).otherwise(0.5 / n_clean) * (n_toxic + n_clean)
    examples = sample.mapInArrow(scale, "toxic int, places array<int>, ratios array<double>")
    examples = examples.select(
        F.col("toxic").cast("double").alias("label"), weight.alias("weight"), to_vector("places", "ratios").alias("features")
    ).persist()
    regression = LogisticRegression(regParam=penalty, standardization=False, maxIter=50, weightCol="weight")
    fitted = regression.fit(examples)
    examples.unpersist()
    sample.unpersist()
    return ToxicityModel(grams, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def score_texts(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) for every row.

    A null text scores as an empty one. Other columns are not read, and
    repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        score = shared.value.scorer()
        for batch in text_slices(batches, 1):
            scores = np.array(score(batch.column(1).to_pylist()))
            columns = [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decider():
        score = shared.value.scorer()
        return lambda texts: [s < threshold for s in score(texts)]

    return keep_rows(docs, "text", decider)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
