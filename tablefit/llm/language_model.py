"""Scores documents with a language model learned from the corpus.

A text is a sequence of words and an end sign. The model spells it out byte by
byte, a blank after each word, and looks each byte up in an n-gram trie after
the bytes before it. Beside that score stands a plain baseline from exact word
counts over all training documents. N-grams and words of a stretch of documents
are counted together before they are shuffled, so a frequent one costs each
stretch one entry, and the answers return to the stretch in the same form.

The trie is in parts. Each holds all n-grams whose last two context bytes lie
in one range, so any n-gram and all its shorter forms are found in one part.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.components import saved
from tablefit.llm.ngram_trie import NgramTrie
from tablefit.llm.texts import packed, text_slices
from tablefit.session import table_path

END = b""  # no word is empty
WORDS_PER_PART = 1 << 21
GRAMS_PER_PART = 1 << 20
LOOKUPS_PER_TASK = 1 << 23
STRETCH_BYTES = 4 << 20


def held_out(doc_id: Column, folds: int = 5, fold: int = 1) -> Column:
    """True for documents that the model must not learn from; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def spelled(documents: list[list[bytes]], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of some documents, and where each document's begin.

    A document is its words with blanks between them and a line end; blanks
    also stand for what comes before its first byte.
    """
    lead = b" " * (order - 1)
    lines = [b" ".join(words) + b"\n" for words in documents]
    data = np.frombuffer(lead.join([b"", *lines]), np.uint8).astype(np.uint64)
    grams = np.zeros(len(data) - order + 1, np.uint64)
    for i in range(order):
        grams = grams << np.uint64(8) | data[i : len(data) - order + 1 + i]
    sizes = np.array([len(line) for line in lines])
    starts = np.cumsum(sizes) - sizes
    own = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(lines)) * (order - 1), sizes)
    return grams[own], starts


def turned(grams: np.ndarray) -> np.ndarray:
    """N-grams with the two bytes before the last moved to the top, the order in which parts are cut."""
    last, pair, rest = grams & np.uint64(255), grams >> np.uint64(8) & np.uint64(0xFFFF), grams >> np.uint64(24)
    return pair << np.uint64(48) | rest << np.uint64(8) | last


def turned_back(keys: np.ndarray) -> np.ndarray:
    last, pair, rest = keys & np.uint64(255), keys >> np.uint64(48), keys >> np.uint64(8) & np.uint64((1 << 40) - 1)
    return rest << np.uint64(24) | pair << np.uint64(8) | last


def squeezed(numbers: np.ndarray, size: int = 4) -> bytes:
    """Compressed numbers of ``size`` bytes; equal-ranking bytes lie together, so that those of small numbers vanish."""
    return zstandard.compress(numbers.astype(f"<u{size}").view(np.uint8).reshape(-1, size).T.tobytes(), 1)


def restored(data: bytes, size: int = 4) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{size}").reshape(-1)


def squeezed_rising(numbers: np.ndarray) -> bytes:
    return squeezed(np.diff(numbers, prepend=np.uint64(0)), 8)


def restored_rising(data: bytes) -> np.ndarray:
    return np.cumsum(restored(data, 8), dtype=np.uint64)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


STRETCH = (
    "stretch bigint, doc_id array<bigint>, held_out array<boolean>, text binary, "
    "n_words bigint, words binary, counts binary, n_grams bigint, grams binary, gram_counts binary"
)


def numbered(documents: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some documents, each token's place among them, and the tokens per document."""
    places = defaultdict(count().__next__)
    tokens = [np.array([*map(places.__getitem__, words), places[END]], np.uint32) for words in documents]
    return list(places), np.concatenate(tokens), np.array([len(t) for t in tokens])


def read_stretches(docs: DataFrame, order: int) -> DataFrame:
    """Documents in stretches of about 4 MB, with their distinct words and n-grams.

    ``text`` has a line of words for each document. ``words`` are 64-bit
    hashes, ``grams`` the n-grams of ``order`` bytes, turned and rising;
    ``counts`` and ``gram_counts`` say how often each occurs in training
    documents of the stretch.
    """

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, 2, STRETCH_BYTES):
            documents = [split_words(t) for t in batch.column(2).to_pylist()]
            words, tokens, sizes = numbered(documents)
            learned = ~batch.column(1).to_numpy(zero_copy_only=False)
            counts = np.bincount(tokens[np.repeat(learned, sizes)], minlength=len(words))
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
            grams, starts = spelled(documents, order)
            grams, own = turned(grams), np.repeat(learned, np.diff(starts, append=len(grams)))
            trained, n = np.unique(grams[own], return_counts=True)
            found = np.union1d(trained, grams[~own])
            gram_counts = np.zeros(len(found), np.int64)
            gram_counts[np.searchsorted(found, trained)] = n
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]),
                    pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                    pa.array([batch.column(1).to_pylist()], pa.list_(pa.bool_())),
                    pa.array([zstandard.compress(b"\n".join(b" ".join(d) for d in documents), 1)]),
                    pa.array([len(words)]),
                    packed([hashes], "<u8"),
                    packed([counts], "<u4"),
                    pa.array([len(found)]),
                    pa.array([squeezed_rising(found)]),
                    pa.array([squeezed(gram_counts)]),
                ],
                [field.split()[0] for field in STRETCH.split(", ")],
            )
            number += 1

    rows = docs.select(
        F.col("doc_id").cast("bigint"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string")
    )
    return rows.mapInArrow(run, STRETCH)


def count_grams(stretches: DataFrame) -> DataFrame:
    """``gram`` (turned) and ``count`` of all n-grams in training documents."""

    def run(batches):
        for batch in batches:
            for grams, counts in zip(*batch.columns):
                grams, n = restored_rising(grams.as_py()), restored(counts.as_py()).astype(np.int64)
                columns = [pa.array(grams[n > 0].view(np.int64)), pa.array(n[n > 0])]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "count"])

    counted = stretches.select("grams", "gram_counts").mapInArrow(run, "gram bigint, count bigint")
    return counted.groupBy("gram").agg(F.sum("count").alias("count"))


def fit_tries(grams: DataFrame, order: int) -> tuple[DataFrame, np.ndarray]:
    """The trie in parts (``part``, ``trie``), and the first context pair of each part.

    Only what is bounded by two bytes reaches the driver: the number of
    n-grams for each pair of context bytes, and the counts of byte pairs,
    which all parts share.
    """
    spark = grams.sparkSession
    pair = F.shiftrightunsigned("gram", 48).cast("int")
    sizes = sorted(grams.groupBy(pair.alias("pair")).count().collect())
    if not sizes:  # nothing to learn from: as after one empty text
        blank = turned(spelled([[]], order)[0]).view(np.int64)
        return fit_tries(spark.createDataFrame([(int(blank[0]), 1)], "gram bigint, count bigint"), order)
    pairs, n = np.array(sizes).T
    _, first, part = np.unique((np.cumsum(n) - n) // GRAMS_PER_PART, return_index=True, return_inverse=True)
    ending = F.col("gram").bitwiseAND(255) + F.shiftleft(pair.bitwiseAND(255), 8)
    short = np.array(grams.groupBy(ending.alias("ending")).agg(F.sum("count")).collect()).T
    shared = spark.sparkContext.broadcast((short[0].astype(np.uint64), short[1]))

    def build(table: pa.Table) -> pa.Table:
        own = turned_back(table.column("gram").to_numpy().view(np.uint64))
        trie = NgramTrie(own, table.column("count").to_numpy(), order, shared.value)
        return pa.table({"part": table.column("part")[:1], "trie": pa.array([trie.to_bytes()], pa.binary())})

    parts = spark.createDataFrame(list(zip(pairs.tolist(), part.tolist())), "pair int, part int")
    dealt = grams.withColumn("pair", pair).join(F.broadcast(parts), "pair").select("part", "gram", "count")
    return dealt.groupBy("part").applyInArrow(build, "part int, trie binary"), np.array([0, *pairs[first[1:]]])


def look_up(stretches: DataFrame, tries: DataFrame, starts: np.ndarray) -> DataFrame:
    """For every stretch and part of the trie: log10 probabilities of its n-grams, in their order.

    They are ``places`` in a list of distinct ``values``. Each part of the
    trie goes to as many tasks as its lookups need, and comes before them.
    """
    lookups = stretches.agg(F.sum("n_grams")).first()[0] or 0
    copies = max(1, math.ceil(lookups / len(starts) / LOOKUPS_PER_TASK))

    def deal(batches):
        for batch in batches:
            for stretch, grams in zip(*batch.columns):
                grams = restored_rising(grams.as_py())
                pieces = np.split(grams, np.searchsorted(grams >> np.uint64(48), starts[1:].astype(np.uint64)))
                asked = [p for p, piece in enumerate(pieces) if len(piece)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(asked, pa.int32()),
                        pa.array([stretch.as_py()] * len(asked)),
                        pa.array([squeezed_rising(pieces[p]) for p in asked], pa.binary()),
                    ],
                    ["part", "stretch", "data"],
                )

    def answer(batches):
        trie = None
        for batch in batches:
            for part, stretch, data in zip(*batch.columns):
                if not stretch.is_valid:
                    trie = NgramTrie.from_bytes(data.as_py())
                    continue
                found = trie.log_probabilities(turned_back(restored_rising(data.as_py())))
                values, places = np.unique(found, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([stretch.as_py()]), pa.array([part.as_py()]), packed([values], "<f4"), pa.array([squeezed(places)])],
                    ["stretch", "part", "values", "places"],
                )

    asked = stretches.select("stretch", "grams").mapInArrow(deal, "part int, stretch bigint, data binary")
    asked = asked.withColumn("copy", F.pmod(F.xxhash64("stretch"), F.lit(copies)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    models = tries.select("part", F.lit(None).cast("bigint").alias("stretch"), F.col("trie").alias("data"), every.alias("copy"))
    rows = models.union(asked).repartition("part", "copy")
    rows = rows.sortWithinPartitions("part", "copy", F.asc_nulls_first("stretch")).select("part", "stretch", "data")
    return rows.mapInArrow(answer, "stretch bigint, part bigint, values binary, places binary")


def count_words(stretches: DataFrame, parts: int) -> DataFrame:
    """For every stretch and part of the vocabulary: the corpus counts of its words.

    ``totals`` are those counts in the order of the stretch's words;
    ``n`` and ``kinds`` sum up the part: training tokens and distinct words.
    """

    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["counts"], "<u4")
                part = words % np.uint64(parts)
                own = [np.flatnonzero(part == p) for p in range(parts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(parts)),
                        pa.array([row["stretch"]] * parts),
                        packed([words[o] for o in own], "<u8"),
                        packed([counts[o] for o in own], "<u4"),
                    ],
                    ["part", "stretch", "words", "counts"],
                )

    def add(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(w, "<u8") for w in table.column("words").to_pylist()]
        counts = np.concatenate([np.frombuffer(c, "<u4") for c in table.column("counts").to_pylist()])
        found, place = np.unique(np.concatenate(words), return_inverse=True)
        sums = np.bincount(place, counts, len(found)).astype(np.int64)
        cuts = np.cumsum([len(w) for w in words])[:-1]
        return pa.table(
            {
                "part": table.column("part"),
                "stretch": table.column("stretch"),
                "totals": packed(np.split(sums[place], cuts), "<i8"),
                "n": pa.array([int(sums.sum())] * len(words)),
                "kinds": pa.array([int((sums > 0).sum())] * len(words)),
            }
        )

    asked = stretches.select("stretch", "words", "counts")
    asked = asked.mapInArrow(deal, "part bigint, stretch bigint, words binary, counts binary")
    schema = "part bigint, stretch bigint, totals binary, n bigint, kinds bigint"
    return asked.groupBy("part").applyInArrow(add, schema)


def score_documents(docs: DataFrame, order: int = 6) -> DataFrame:
    """Learn from the documents outside the held-out fold and score all of them.

    One row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    the end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word counts) and
    ``score`` (log10 probability under the n-gram model). A null text has no
    words, only its end. Repeated rows are counted and scored each; other
    columns are not read.
    """
    stretches = saved(read_stretches(docs, order))
    tries, firsts = fit_tries(saved(count_grams(stretches)), order)
    scores = look_up(stretches, saved(tries), firsts)
    entries = stretches.agg(F.sum("n_words")).first()[0] or 0
    parts = max(1, math.ceil(entries / WORDS_PER_PART))
    answers = saved(count_words(stretches, parts))
    sums = answers.groupBy("part").agg(F.first("n").alias("n"), F.first("kinds").alias("kinds"))
    n_train, kinds = sums.agg(F.sum("n"), F.sum("kinds")).first()
    share = math.log10((n_train or 0) + 0.5 * ((kinds or 0) + 1))

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        row, answered = left.to_pylist()[0], sorted(right.to_pylist(), key=lambda r: r["part"])
        words = np.frombuffer(row["words"], "<u8")
        totals = np.zeros(len(words), np.int64)
        for r in answered:
            if r["places"] is None:
                totals[words % np.uint64(parts) == r["part"]] = np.frombuffer(r["values"], "<i8")
        documents = [line.split() for line in zstandard.decompress(row["text"]).split(b"\n")]
        _, tokens, sizes = numbered(documents)
        starts = np.cumsum(sizes) - sizes
        base = np.add.reduceat(np.log10(totals + 0.5)[tokens], starts) - sizes * share
        known = [np.frombuffer(r["values"], "<f4")[restored(r["places"])] for r in answered if r["places"] is not None]
        grams, begins = spelled(documents, order)
        _, inverse = np.unique(turned(grams), return_inverse=True)
        score = np.add.reduceat(np.concatenate(known).astype(float)[inverse], begins)
        return pa.table(
            {
                "doc_id": pa.array(row["doc_id"], pa.int64()),
                "held_out": pa.array(row["held_out"]),
                "n_tokens": pa.array(sizes),
                "n_known": pa.array(np.add.reduceat((totals > 0)[tokens].astype(np.int64), starts)),
                "train_tokens": pa.array([int(n_train or 0)] * len(sizes)),
                "base_score": pa.array(base),
                "score": pa.array(score),
            }
        )

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    totals = answers.select("stretch", "part", F.col("totals").alias("values"), F.lit(None).cast("binary").alias("places"))
    asked = stretches.select("stretch", "doc_id", "held_out", "text", "words")
    both = asked.groupBy("stretch").cogroup(totals.union(scores).groupBy("stretch"))
    return both.applyInArrow(finish, schema + "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model and baseline scores of every document."""
    return score_documents(spark.read.parquet(table_path(data_dir, "documents")))
