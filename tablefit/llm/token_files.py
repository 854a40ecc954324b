"""Token-id files: tokenised documents packed into 64-bit words, in document order.

Token ids are cut into blocks of 1,024. In each block a 64-bit word holds a
4-bit selector and as many ids as fit into the other 60 bits at one common
width, from sixty 1-bit ids to a single 60-bit one; a wider id follows its
escape word whole. Every block's first word is recorded, so blocks decode
independently and all at once.

A file folder is a Parquet table with one row per segment of up to about a
million ids: the segment's place, its documents' ids and token counts, its
packed words and block offsets. Segments in order of (``part``, ``segment``)
hold the documents in ascending id order.
"""

from __future__ import annotations

import os
import string
import unicodedata
import uuid
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.llm.texts import packed, text_slices
from tablefit.session import table_path, workspace

BLOCK = 1024
# Ids to a word; the selector is the position in this list, and 0 marks an escape.
COUNTS = [0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60]
WIDTHS = [1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60]
PAD = 60


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned integers: the 64-bit words, and each block's first word."""
    blocks = -(-len(ids) // BLOCK)
    flat = np.zeros(blocks * BLOCK, ids.dtype)
    flat[: len(ids)] = ids
    values = np.zeros((blocks, BLOCK + PAD), ids.dtype)
    values[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    top = int(ids.max()) if len(ids) else 0
    # The place, in the list of widths, of the narrowest one that each id fits into.
    widths = np.zeros(values.shape, np.uint8)
    for bits in WIDTHS:
        if top >> bits:
            widths += values >= ids.dtype.type(1 << bits)
    # widest[n][i]: the widest of the n ids from position i on.
    widest = {1: widths}
    for count, (a, b) in {
        2: (1, 1), 3: (2, 1), 4: (2, 2), 5: (4, 1), 6: (4, 2), 7: (4, 3), 8: (4, 4), 10: (8, 2),
        12: (8, 4), 15: (8, 7), 20: (12, 8), 30: (15, 15), 60: (30, 30),
    }.items():
        joined = widest[a].copy()
        joined[:, :-a] = np.maximum(joined[:, :-a], widest[b][:, a:])
        widest[count] = joined
    taken = np.zeros(values.shape, np.uint8)
    for count in COUNTS[1:]:
        np.maximum(taken, (widest[count] <= WIDTHS.index(60 // count)) * np.uint8(count), out=taken)
    # Follow the chain of words through all blocks side by side.
    at, lanes, starts = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(lanes):
        starts.append(lanes * (BLOCK + PAD) + at)
        at = at + np.maximum(taken[lanes, at], 1)
        open_ = at < BLOCK
        lanes, at = lanes[open_], at[open_]
    chain = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    values, counts = values.reshape(-1).astype(np.uint64), taken.reshape(-1)[chain]
    places = np.cumsum(np.where(counts == 0, 2, 1)) - np.where(counts == 0, 2, 1)
    words = np.zeros(int((counts == 0).sum()) + len(counts), np.uint64)
    for selector, count in enumerate(COUNTS):
        own = counts == count
        if not own.any():
            continue
        if count == 0:
            words[places[own] + 1] = values[chain[own]]
            continue
        word = np.full(int(own.sum()), selector << 60, np.uint64)
        for j in range(count):
            word |= values[chain[own] + j] << np.uint64(j * (60 // count))
        words[places[own]] = word
    first = np.searchsorted(chain, np.arange(blocks) * (BLOCK + PAD))
    return words, places[first] if blocks else np.zeros(0, np.int64)


def unpack_ids(words: np.ndarray, offsets: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` unsigned integers that ``pack_ids`` packed."""
    blocks = len(offsets)
    if not blocks:
        return np.zeros(0, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    # Only an escape is all zero: other words have a selector, and the id after an escape is too wide to be zero.
    escapes = np.flatnonzero(words == 0)
    raw = np.zeros(len(words), bool)
    raw[escapes + 1] = True
    selectors[raw] = 0
    counts = np.array(COUNTS)[selectors]
    counts[raw] = 0
    counts[escapes] = 1
    ends = np.cumsum(counts)
    before = ends - counts
    block = np.searchsorted(offsets, np.arange(len(words)), "right") - 1
    places = before - before[offsets][block] + block * (BLOCK + PAD)
    out = np.zeros(blocks * (BLOCK + PAD), np.uint64)
    plain = ~raw
    plain[escapes] = False
    for selector, count in enumerate(COUNTS):
        own = np.flatnonzero(plain & (selectors == selector))
        if not len(own) or not count:
            continue
        width = 60 // count
        for j in range(count):
            out[places[own] + j] = (words[own] >> np.uint64(j * width)) & np.uint64((1 << width) - 1)
    out[places[escapes]] = words[escapes + 1]
    return out.reshape(blocks, -1)[:, :BLOCK].reshape(-1)[:total]


class WordTokenizer:
    """A tokenizer that treats white-space separated words alone, with seen words cached.

    Plain words (letters, then maybe punctuation) go straight to the merge
    model after the normalisation the tokenizer file asks for; all others go
    through the tokenizer whole.
    """

    def __init__(self, definition: str, limit: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.limit = limit
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {}
        for byte in range(0x80, 0xC0):  # how the model spells each byte of a non-ASCII letter
            spelled = byte_level.pre_tokenize_str(chr(byte))[0][0]
            self.letters[0xC2], self.letters[byte] = spelled
        for byte in range(0xC3, 0xF5):
            point = bytes([byte, 0x90 if byte == 0xF0 else 0xA0 if byte == 0xE0 else 0x80])
            point += b"\x80" * (0 if byte < 0xE0 else 1 if byte < 0xF0 else 2)
            self.letters[byte] = byte_level.pre_tokenize_str(point.decode())[0][0][0]

    def _piece(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        found = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        if len(self.pieces) >= self.limit:
            self.pieces.clear()
        self.pieces[piece] = found
        return found

    def _word(self, word: str) -> bytes:
        core = word.rstrip(string.punctuation)
        lower = core.lower()
        if lower.isalpha() and core.isalpha() and (
            word.isascii() or ("Σ" not in core and unicodedata.is_normalized("NFC", word))
        ):
            ids = self.pieces.get(lower) or self._piece(lower)
            if len(core) < len(word):
                marks = word[len(core) :]
                ids += self.pieces.get(marks) or self._piece(marks)
            return ids
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        words = (text or "").replace("\n", " ").split(" ")
        found = list(map(self.words.get, words))
        if None in found:
            if len(self.words) > self.limit:
                self.words.clear()
            for i in [i for i, ids in enumerate(found) if ids is None]:
                found[i] = self.words[words[i]] = self._word(words[i])
        return b"".join(found)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, built once in each process."""
    if definition not in _TOKENIZERS:
        _TOKENIZERS[definition] = WordTokenizer(definition)
    return _TOKENIZERS[definition]


def read_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A public tokenizer's definition; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


SEGMENT_SCHEMA = (
    "part int, segment int, n_ids bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
    "words binary, offsets binary"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    definition: str,
    end_id: int = 1,
    segment_ids: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenise every text, append ``end_id`` and write token files into ``path``, a new folder.

    Documents are range-partitioned and sorted by id (rows that share an id by
    their text's hash; null ids first), so each task writes one run of the
    order in segments of about ``segment_ids`` ids. A null text counts as
    empty and holds only the end id; repeated rows are all written. Only the
    two named columns are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        own = tokenizer(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        part, segment, held, ids, sizes = TaskContext.get().partitionId(), 0, [], [], []

        def flush():
            values = np.frombuffer(b"".join(held), "<u4")
            words, offsets = pack_ids(values)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([segment], pa.int32()),
                    pa.array([len(values)], pa.int64()),
                    pa.array([ids], pa.list_(pa.int64())),
                    pa.array([sizes], pa.list_(pa.int64())),
                    packed([words], "<u8"),
                    packed([offsets], "<u4"),
                ],
                ["part", "segment", "n_ids", "doc_ids", "n_tokens", "words", "offsets"],
            )

        for batch in text_slices(batches, 1):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                coded = own.encode(text) + end
                held.append(coded)
                ids.append(doc_id)
                sizes.append(len(coded) // 4)
            if sum(sizes) >= segment_ids:
                yield flush()
                segment, held, ids, sizes = segment + 1, [], [], []
        if ids:
            yield flush()

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files.

    One row per document: ``part`` and ``segment`` that hold it, ``doc_id``,
    ``offset`` (ids before it in its segment), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, offsets = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["offsets"], "<u4")
                ids = unpack_ids(words, offsets.astype(np.int64), row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["n_tokens"])
                starts = ends - np.array(row["n_tokens"])
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * n, pa.int32()),
                        pa.array([row["segment"]] * n, pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array(row["n_tokens"], pa.int64()),
                        pa.array([ids[a * 4 : b * 4] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["part", "segment", "doc_id", "offset", "n_tokens", "ids"],
                )

    schema = "part int, segment int, doc_id bigint, offset bigint, n_tokens bigint, ids binary"
    return spark.read.schema(SEGMENT_SCHEMA).parquet(path).mapInArrow(run, schema)


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """Ids before each segment, in file order: ``part``, ``segment``, ``before``.

    Counts are first summed by part, so the running total over all files
    handles one short row per part.
    """
    sizes = spark.read.schema(SEGMENT_SCHEMA).parquet(path).select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    return sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "segment", (F.col("base") + F.col("inside")).alias("before")
    )


def document_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list where each one lies.

    One row per document: ``doc_id``, ``start`` (ids before it over all
    files), ``n_tokens`` with the end id, and ``ids_crc32`` over its ids.
    """
    path = workspace(spark, "token_files", uuid.uuid4().hex)
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), path, read_definition())
    found = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = found.join(segment_starts(spark, path), ["part", "segment"])
    return placed.select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
