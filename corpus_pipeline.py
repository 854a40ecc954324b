"""From raw documents to token digests: filter, deduplicate, mix and tokenise a training corpus.

``STAGES`` lists the steps in order. Each takes the session, the documents
its predecessor kept and the folder of input tables, and returns what it keeps
with the columns of ``documents``; the last returns one row of token digests
per document, with its ``slot`` and ``place`` in the mix. ``run`` writes every
step as Parquet in the shared checkpoint folder and reads it back, so a lost
executor never repeats earlier steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm import byte_bpe, language, mixing, simhash, toxicity
from tablefit.session import table_path, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.keep_clean(docs, toxicity.fit(docs, labels))


def drop_unclear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.keep_identified(docs, language.fit_dictionaries(language.training_rows(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs, words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs, mixing.tempered_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts are tokenised where they are read; only the short rows of digests are shuffled into the mix's order."""
    row = F.struct("doc_id", "source", mixing.row_hash(docs).alias("hash"))
    digests = byte_bpe.round_trip(docs.select(row.alias("row"), "text"), byte_bpe.read_ranks(), "row")
    written = workspace(spark, "corpus_digests", uuid.uuid4().hex)
    digests.select("row.*", "n_tokens", "ids_sha256", "decoded_sha256").write.parquet(written)
    digests = spark.read.parquet(written)
    placed = mixing.place_rows(digests, mixing.tempered_weights(digests), order="hash")
    ordered = placed.repartitionByRange("_slot", "_place").sortWithinPartitions("_slot", "_place")
    slot, place = F.col("_slot").alias("slot"), F.col("_place").alias("place")
    return ordered.select(slot, place, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unclear_language),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result is in the order of the mix.

    Reading files back doesn't keep their order, so the rows are sorted by their place.
    """
    folder = workspace(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs.orderBy("slot", "place")
