"""Byte-level BPE: texts to token ids and back.

A text is first cut into words (letters, digits, punctuation or white space,
each with the one space before it), then every word is merged into tokens by
the ranks of a public vocabulary. The cutting works on whole arrays: each
character gets a class, the few places where a character's role depends on
what came before it (contractions such as ``'re``) are settled by composing
transition functions over the array, and comparing neighbouring classes gives
all boundaries at once. Merged words are kept in a cache, since most words of
a corpus repeat.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.texts import packed, text_slices
from tablefit.session import table_path

# Character classes.
SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3

# States of the scan after a character: FREE lets an apostrophe begin a
# contraction, SHUT joins it to the punctuation or blank before it, ONE and
# TWO count the letters of a contraction still to come.
FREE, SHUT, ONE, TWO = 0, 1, 2, 3


def _function(*after: int) -> int:
    """A transition function (the next state for each state) packed in a byte."""
    return sum(state << (2 * i) for i, state in enumerate(after))


PLAIN = _function(FREE, FREE, FREE, ONE)
CLOSING = _function(SHUT, SHUT, SHUT, SHUT)
SHORT = _function(ONE, SHUT, ONE, ONE)  # an apostrophe before s, t, m or d
LONG = _function(TWO, SHUT, TWO, TWO)  # an apostrophe before re, ve or ll


def _composition_table() -> np.ndarray:
    """For packed functions f and g at ``f << 8 | g``: g after f."""
    f, g = np.divmod(np.arange(1 << 16), 256)
    out = np.zeros(1 << 16, np.int64)
    for state in range(4):
        middle = (f >> (2 * state)) & 3
        out |= ((g >> (2 * middle)) & 3) << (2 * state)
    return out.astype(np.uint8)


COMPOSE = _composition_table()
CONSTANT = np.isin(np.arange(256), [0, 85, 170, 255])


def states(functions: np.ndarray) -> np.ndarray:
    """The state after each character, from the transition function of each.

    Functions are composed over windows that double in length until every
    window leads to one state whatever came before it.
    """
    held = functions.copy()
    held[0] = (held[0] & 3) * 85  # the text begins in FREE
    stride = 1
    while stride < len(held) and not CONSTANT[held].all():
        pairs = held[:-stride].astype(np.uint16) << 8 | held[stride:]
        held[stride:] = COMPOSE[pairs]
        stride *= 2
    return held & 3


def _contractions(points: np.ndarray, classes: np.ndarray, starts: np.ndarray) -> None:
    """Correct ``starts`` where an apostrophe begins a contraction."""
    functions = np.where((classes == OTHER) | (points == 32), np.uint8(CLOSING), np.uint8(PLAIN))
    marks = np.flatnonzero(points == 39)
    ahead = np.concatenate([points, np.zeros(2, points.dtype)])
    first, second = ahead[marks + 1], ahead[marks + 2]
    functions[marks[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    long = (np.isin(first, [ord("r"), ord("v")]) & (second == ord("e"))) | (
        (first == ord("l")) & (second == ord("l"))
    )
    functions[marks[long]] = LONG
    after = states(functions)
    starts[1:][after[:-1] >= ONE] = False
    starts[2:][after[:-2] == ONE] = True


def word_starts(text: str, table: np.ndarray) -> np.ndarray:
    """Positions at which the words of a non-empty text begin."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = table[points]
    space = classes == SPACE
    starts = np.ones(len(points), bool)
    changed = classes[1:] != classes[:-1]
    # A word begins where the class changes, unless a blank before it is part of it.
    starts[1:] = changed & (points[:-1] != 32)
    # White space begins a piece after a word, and its last character stands alone before one.
    before_word = np.zeros(len(points), bool)
    before_word[:-1] = space[:-1] & ~space[1:]
    starts[1:] |= space[1:] & (changed | before_word[1:])
    if "'" in text:
        _contractions(points, classes, starts)
    return np.flatnonzero(starts)


def segments(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Cut a very long text where a blank follows a word: no word crosses such a place."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class MergedWords:
    """A cache of words with the bytes of their token ids.

    It is emptied when the words it holds exceed ``limit`` characters, so
    that a worker's memory stays bounded over any number of texts.
    """

    MARK = "\0"

    def __init__(self, encoding: tiktoken.Encoding, limit: int = 4_000_000):
        self.encoding, self.limit = encoding, limit
        self.ids: dict[str, bytes] = {}
        self.held = 0
        self.mark_id = encoding.encode_single_token(self.MARK)

    def encode(self, words: list[str]) -> bytes:
        """The ids of all words in turn; those not held yet are merged in one call."""
        found = list(map(self.ids.get, words))
        if None in found:
            places = [i for i, ids in enumerate(found) if ids is None]
            self._learn(list({words[i] for i in places}))
            for i in places:
                found[i] = self.ids[words[i]]
        return b"".join(found)

    def _learn(self, new: list[str]) -> None:
        if self.held > self.limit:
            self.ids.clear()
            self.held = 0
        line = self.MARK.join(new)
        self.held += len(line)
        if line.count(self.MARK) >= len(new):  # the texts themselves hold the mark
            for word in new:
                pieces = (array("I", self.encoding.encode_ordinary(w)) for w in word.split(self.MARK))
                self.ids[word] = array("I", [self.mark_id]).tobytes().join(p.tobytes() for p in pieces)
            return
        coded = array("I", self.encoding.encode_ordinary(line)).tobytes()
        cuts = (np.flatnonzero(np.frombuffer(coded, "<u4") == self.mark_id) * 4).tolist()
        bounds = zip([0, *(c + 4 for c in cuts)], [*cuts, len(coded)])
        self.ids.update(zip(new, [coded[a:b] for a, b in bounds]))


class ByteCoder:
    """Encodes and decodes with one vocabulary, given as the bytes of its rank file."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}

        def encoding(name: str, pattern: str) -> tiktoken.Encoding:
            return tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

        self.merged = MergedWords(encoding("words", r"[^\x00]+|\x00"))
        self.classes = self._class_table(encoding)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.alphabet = np.frombuffer(b"".join(tokens), np.uint8)

    @staticmethod
    def _class_table(encoding) -> np.ndarray:
        """The class of every code point, as the tokenizer library itself sees it."""
        table = np.full(0x110000, OTHER, np.uint8)
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
            coder = encoding(pattern, pattern)
            members = coder.decode_bytes(coder.encode_ordinary(every)).decode()
            table[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
        return table

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a text, and the byte offset at which each token ends."""
        found = []
        for part in segments(text or ""):
            if part:
                bounds = [*word_starts(part, self.classes).tolist(), len(part)]
                words = [part[a:b] for a, b in zip(bounds, bounds[1:])]
                found.append(self.merged.encode(words))
        ids = np.frombuffer(b"".join(found), "<u4")
        return ids, np.cumsum(self.sizes[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes that the ids stand for, each token written up to its offset."""
        if not len(ids):
            return b""
        sizes = np.diff(ends, prepend=0)
        shift = np.repeat(self.places[ids] - (ends - sizes), sizes)
        shift += np.arange(len(shift))
        return self.alphabet[shift].tobytes()


_CODERS: dict[bytes, ByteCoder] = {}


def coder(rank_file: bytes) -> ByteCoder:
    """The coder of a vocabulary, built once in each process."""
    key = hashlib.sha256(rank_file).digest()
    if key not in _CODERS:
        _CODERS[key] = ByteCoder(rank_file)
    return _CODERS[key]


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file of a public vocabulary; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: ``id_col``, ``ids`` and ``ends``, one row per input row.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``ends`` the byte offset, of the same width, at which each token ends. A
    null or empty text gives empty values. Other columns are not read, so
    their names cannot clash; repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches):
        own = coder(shared.value)
        for batch in text_slices(batches, 1, 1 << 20):
            coded = [own.encode(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), packed([c[0] for c in coded], "<u4"), packed([c[1] for c in coded], "<u4")],
                ["id", "ids", "ends"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids binary, ends binary").withColumnRenamed("id", id_col)


def decode(coded: DataFrame, rank_file: bytes, id_col: str = "doc_id") -> DataFrame:
    """Turn the rows of ``encode`` back into bytes: ``id_col`` and ``decoded``."""
    shared = coded.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches):
        own = coder(shared.value)
        for batch in text_slices(batches, 1, 1 << 20):
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            texts = [
                own.decode(np.frombuffer(i or b"", "<u4"), np.frombuffer(e or b"", "<u4").astype(np.int64))
                for i, e in pairs
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["id", "decoded"])

    kind = coded.schema[id_col].dataType.simpleString()
    rows = coded.select(F.col(id_col).alias("id"), "ids", "ends")
    return rows.mapInArrow(run, f"id {kind}, decoded binary").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass and return digests of both.

    One row per input row: ``id_col``, ``n_tokens``, ``ids_sha256`` over the
    ids as little-endian unsigned 32-bit integers, and ``decoded_sha256`` over
    the bytes they decode to. Texts and ids never leave the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches):
        own = coder(shared.value)
        for batch in text_slices(batches, 1):
            rows = []
            for text in batch.column(1).to_pylist():
                ids, ends = own.encode(text)
                decoded = own.decode(ids, ends)
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            counts, coded, decoded = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(coded), pa.array(decoded)],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, to verify a tokenised corpus against its texts."""
    return round_trip(spark.read.parquet(table_path(data_dir, "documents")), read_ranks())
