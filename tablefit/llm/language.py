"""Language identification by compression.

Each language gets a dictionary of raw text sampled from documents known to
be in it. A text is compressed once with every dictionary; the language whose
dictionary makes it smallest is the prediction, and a text for which two
languages come out nearly equal is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.llm.texts import keep_rows, text_slices
from tablefit.session import table_path

UNDETERMINED = "und"
# Blanks before each piece: with them even a few words come out compressed, so short texts differ in size too.
LEAD = b" " * 96


def training_rows(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Documents that models may learn from: those outside the held-out fold of their id's hash."""
    return docs.where(F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds != held_out, F.lit(True)))


def fit_dictionaries(docs: DataFrame, texts_per_language: int = 96, excerpt: int = 1000) -> dict[str, bytes]:
    """One raw-content dictionary per value of ``lang``.

    A dictionary joins excerpts of ``texts_per_language`` different texts,
    chosen by hash over all rows, so a text that repeats many times counts
    once. The sample is bounded: about ``texts_per_language * excerpt``
    characters a language. Rows with a null text or language teach nothing.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", "text", F.xxhash64("text").alias("hash"))
    # First within buckets, so that no task ranks what all of a language's tasks put forward.
    chosen = rows.select("lang", "hash").distinct().withColumn("bucket", F.pmod("hash", F.lit(64)))
    for group in (["lang", "bucket"], ["lang"]):
        order = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        chosen = chosen.withColumn("n", order).where(F.col("n") <= texts_per_language).drop("n")
    chosen = chosen.drop("bucket")
    room = F.greatest(F.length("text") - excerpt, F.lit(0)) + 1
    part = F.substring("text", (F.pmod("hash", room) + 1).cast("int"), F.lit(excerpt))
    sample = rows.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min(part).alias("part"))
    found: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "hash").collect():
        found.setdefault(row.lang, []).append(row.part.lower())
    return {lang: "\n".join(parts).encode() for lang, parts in found.items()}


@dataclass
class Guess:
    language: str
    score: float
    margin: int


class LanguageGuesser:
    """Compares compressed sizes; pieces of ``piece`` bytes keep every part of a long text near a dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], piece: int = 8192):
        self.piece = piece
        parameters = zstandard.ZstdCompressionParameters(
            window_log=18,
            hash_log=16,
            chain_log=16,
            search_log=3,
            min_match=4,
            strategy=zstandard.STRATEGY_LAZY,
            write_content_size=0,
            write_dict_id=0,
        )
        self.coders = {}
        for language, content in sorted(dictionaries.items()):
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=parameters)
            self.coders[language] = zstandard.ZstdCompressor(dict_data=raw, compression_params=parameters)

    def guess(self, text: str | None) -> Guess:
        if not text or not self.coders or not any(map(str.isalpha, text)):
            return Guess(UNDETERMINED, 0.0, 0)
        data = text.lower().encode()
        pieces = [data[i : i + self.piece] for i in range(0, len(data), self.piece)]
        sizes = sorted((sum(len(c.compress(LEAD + p)) for p in pieces), lang) for lang, c in self.coders.items())
        # Sizes in bits are negative log-likelihoods; a byte's difference counts one bit, to stay cautious.
        against = sum(2.0 ** -min(size - sizes[0][0], 60) for size, _ in sizes[1:])
        margin = sizes[1][0] - sizes[0][0] if len(sizes) > 1 else len(data)
        return Guess(sizes[0][1], 1 / (1 + against), margin)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: int = 2) -> DataFrame:
    """Predict the language of every text.

    One row per input row: ``doc_id``, ``lang_pred``, ``score`` (0 to 1),
    ``margin`` (bytes between the two best languages) and ``rejected`` (true
    when the margin is below ``min_margin``, or the text has no letter or is
    null; it is then ``und`` with score 0). Ties go to the first language by
    name, and are rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches):
        guesser = LanguageGuesser(shared.value)
        for batch in text_slices(batches, 1):
            found = [guesser.guess(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([g.language for g in found], pa.string()),
                    pa.array([g.score for g in found], pa.float64()),
                    pa.array([g.margin for g in found], pa.int64()),
                    pa.array([g.margin < min_margin for g in found], pa.bool_()),
                ],
                ["doc_id", "lang_pred", "score", "margin", "rejected"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
    schema += "lang_pred string, score double, margin bigint, rejected boolean"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: int = 2) -> DataFrame:
    """The documents whose language is clear, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def decider():
        guesser = LanguageGuesser(shared.value)
        return lambda texts: [guesser.guess(t).margin >= min_margin for t in texts]

    return keep_rows(docs, "text", decider)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents outside the held-out fold."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = identify(docs, fit_dictionaries(training_rows(docs)))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected")
