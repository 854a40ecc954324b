"""Importance resampling towards a target: draw the documents that look most like a set of texts.

Words and runs of words are hashed into buckets. A bucket's gain says how much
more common it is in the target than in the corpus, and a document's weight is
the sum of the gains of its runs. Adding noise with a Gumbel distribution and
keeping the highest sums draws documents without replacement, each with a
chance that grows with its weight.

Texts are read as Arrow batches: one call splits all texts of a batch, words
become indices into the batch's dictionary, and each distinct run is hashed
once however often it occurs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.components import saved
from tablefit.llm.texts import text_slices
from tablefit.session import table_path

# Everything in ASCII but digits and lower-case letters parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCALE = 1000  # gains and noise are whole thousandths


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The words of each text, and the runs of 1 to ``longest`` words in all of them.

    Returns the number of words per text, and for each length the text that
    each run lies in and the run's bucket: the CRC-32 of its words joined by
    one space, modulo ``buckets``. Runs never reach into the next text.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    words = pc.list_flatten(split)
    owners = pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(words, "")
    words = words.filter(real).dictionary_encode()
    owners = owners[real.to_numpy(zero_copy_only=False)]
    spelled = [w.encode() for w in words.dictionary.to_pylist()]
    ids = words.indices.to_numpy().astype(np.int64)

    def lengths():
        sums = np.array([zlib.crc32(w) for w in spelled], np.int64)
        runs = ids  # the distinct run that starts at each word
        yield owners, (sums % buckets)[runs]
        for length in range(2, longest + 1):
            count = max(len(ids) - length + 1, 0)
            inside = owners[:count] == owners[length - 1 :] if count else np.zeros(0, bool)
            pairs = runs[:count] * len(spelled) + ids[length - 1 :] if count else np.zeros(0, np.int64)
            distinct, runs = np.unique(pairs, return_inverse=True)
            heads, tails = np.divmod(distinct, max(len(spelled), 1))
            sums = np.array(
                [zlib.crc32(b" " + spelled[t], s) for s, t in zip(sums[heads].tolist(), tails.tolist())], np.int64
            )
            yield owners[:count][inside], (sums % buckets)[runs[inside]]

    return np.bincount(owners, minlength=len(texts)), lengths()


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = 10_000, text_col: str = "text") -> np.ndarray:
    """How many runs of words each bucket holds over all texts; one number per bucket reaches the driver."""

    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in text_slices(batches, 0):
            for _, found in run_buckets(batch.column(0), longest, buckets)[1]:
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    found = texts.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket: the logarithm of its share in the target over its share in the corpus, in thousandths."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    shares = [
        float((t + 1) * (all_corpus + buckets)) / float((s + 1) * (all_target + buckets))
        for s, t in zip(corpus.tolist(), target.tolist())
    ]
    return np.array([math.floor(SCALE * math.log(share)) for share in shares], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` (runs of words) and ``weight`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches):
        own = shared.value
        for batch in text_slices(batches, 1):
            n_words, lengths = run_buckets(batch.column(1), longest, len(own))
            features, weight = np.zeros(len(n_words), np.int64), np.zeros(len(n_words), np.int64)
            for owners, found in lengths:
                upto = np.searchsorted(owners, np.arange(len(n_words) + 1))
                features += np.diff(upto)
                weight += np.diff(np.concatenate([[0], np.cumsum(own[found])])[upto])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n_words, features, weight))],
                ["id", "n_words", "n_features", "weight"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {kind}, n_words bigint, n_features bigint, weight bigint"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def draw(weighed: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, id_col: str = "doc_id") -> DataFrame:
    """Add ``score`` (weight plus noise) and ``rank``, the place among the rows drawn, to the rows of ``weigh``.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, rounded down: those with the highest scores, ties to the
    smaller id. The others have a null rank. The noise comes from ``seed``
    and the id, so rows with one id share it; a null id counts as empty text
    and comes after all others.
    """
    text_id = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_id), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-SCALE * F.log(-F.log(uniform)))
    scored = saved(weighed.withColumn("score", F.col("weight") + noise))  # texts are read once, not for each sort
    fit = F.col("n_words") >= min_words

    # Sorted over all tasks; a row's place is its place in its task, after all earlier tasks.
    order = [fit.desc(), F.col("score").desc(), F.col(id_col).asc_nulls_last()]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = saved(placed.withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.select("*", F.shiftright("_at", 33).alias("_task"), F.col("_at").bitwiseAND((1 << 33) - 1).alias("_place"))
    sizes = placed.groupBy("_task").agg(F.count_if(fit).alias("n")).orderBy("_task").collect()
    before = np.cumsum([0, *[r.n for r in sizes]]).tolist()
    starts = [(r["_task"], n) for r, n in zip(sizes, before)]
    starts = weighed.sparkSession.createDataFrame(starts, "_task bigint, _before bigint")
    rank = F.col("_before") + F.col("_place") + 1
    ranked = placed.join(starts, "_task", "left")
    return ranked.withColumn("rank", F.when(fit & (rank <= before[-1] * percent // 100), rank)).drop(
        "_at", "_task", "_place", "_before"
    )


def resample(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10, min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Weigh the documents towards the texts of ``target`` and draw some of them.

    One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``. Null and
    empty texts have no words and weigh nothing. With an empty target, what is
    rare in the corpus weighs most. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    return draw(weigh(docs, gains, longest), percent, min_words, seed)


def document_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents drawn towards the benchmark's texts, with everyone's weight and score."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    drawn = resample(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
