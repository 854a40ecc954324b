"""Alignment of two tokenizers: which tokens of one cover the text of which tokens of the other.

Both tokenizers cut the same bytes, so their tokens are two sorted lists of
ends. Merging the lists gives every overlap, and the ends that both share cut
the text into the smallest groups of tokens that stand for the same bytes.
The merge is divided along its diagonals: a binary search on each finds where
the merged order passes, and all pieces between them are merged side by side.

How often a pair of ids is linked is counted over the whole corpus. Texts are
worked on in stretches of a few megabytes, which look up only the distinct
pairs they hold.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm import byte_bpe
from tablefit.llm.components import saved
from tablefit.llm.texts import text_slices
from tablefit.session import table_path

PIECE_STEPS = 512
STRETCH_BYTES = 4 << 20


def split_points(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many items of ``a`` are among the first ``diagonals`` items of the merged lists; ties take ``a`` first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        earlier = np.zeros(len(low), bool)
        earlier[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & earlier, middle + 1, low), np.where(open_ & ~earlier, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two lists of token ends that cover the same bytes.

    Returns the positions in ``a`` and in ``b`` of every overlapping pair, in
    text order, and for each pair whether a group ends with it.
    """
    total = len(a) + len(b)
    diagonals = np.arange(0, total, steps)
    i = split_points(a, b, diagonals)
    j = diagonals - i
    last = np.iinfo(np.int64).max
    a, b = np.append(a, last), np.append(b, last)
    found_i, found_j = np.empty((steps, len(i)), np.int64), np.empty((steps, len(i)), np.int64)
    takes_a = np.empty((steps, len(i)), bool)
    for step in range(min(steps, total)):
        found_i[step], found_j[step] = i, j
        taken = takes_a[step] = a[i] <= b[j]
        i, j = np.minimum(i + taken, len(a) - 1), np.minimum(j + ~taken, len(b) - 1)
    # Pieces follow one another, so the merged order runs through each in turn.
    found_i, found_j, takes_a = (x.T.reshape(-1)[:total] for x in (found_i, found_j, takes_a))
    # An end of b that a shares has been passed already: nothing is left between the two.
    fresh = takes_a | (a[found_i - 1] != b[found_j])
    found_i, found_j = found_i[fresh], found_j[fresh]
    return found_i, found_j, a[found_i] == b[found_j]


def vocabulary_ranks(definition: str) -> bytes:
    """The rank file of a byte-level BPE vocabulary given as a tokenizer definition in JSON.

    Such definitions write every byte as one visible character: those that
    have one as themselves, the others as the characters from 256 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    data = json.loads(definition)
    special = {token["content"] for token in data["added_tokens"]}
    tokens = ((bytes(byte_of[c] for c in t), i) for t, i in data["model"]["vocab"].items() if t not in special)
    return b"\n".join(base64.b64encode(token) + b" %d" % i for token, i in tokens)


class PieceCoder:
    """Encodes texts with a sentence-piece model and knows the bytes of every piece."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(i) for i in range(self.model.get_piece_size())]
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_ALIGNERS: dict[bytes, Aligner] = {}


class Aligner:
    """Aligns texts under two vocabularies."""

    def __init__(self, rank_file: bytes, model: bytes):
        self.first, self.second = byte_bpe.coder(rank_file), PieceCoder(model)
        n, m = len(self.first.sizes), len(self.second.sizes)
        # How an id is written inside a group and at its end, for both vocabularies.
        self.written = pa.array(
            [f"{i}{sign}" for count, signs in ((n, ",|"), (m, ",;")) for sign in signs for i in range(count)]
        )

    @classmethod
    def shared(cls, rank_file: bytes, model: bytes) -> Aligner:
        """The aligner of two vocabularies, built once in each process."""
        key = hashlib.sha256(rank_file + model).digest()
        if key not in _ALIGNERS:
            _ALIGNERS[key] = cls(rank_file, model)
        return _ALIGNERS[key]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text under both; none where either does not give the text's own bytes back."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return none
        ids, ends = self.first.encode(" " + text)
        pieces = self.second.encode(text)
        whole = b" " + text.encode()
        if self.second.decode(pieces) != whole or self.first.decode(ids, ends) != whole:
            return none
        return ids.astype(np.int64), pieces

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Align a stretch of texts in one merge; every text ends where both have a token's end.

        Returns the figures of each text, the linked ids of each overlap, and
        where each text's overlaps end.
        """
        coded = [self.tokens(t) for t in texts]
        n_a, n_b = (np.array([len(c[side]) for c in coded], np.int64) for side in (0, 1))
        a, b = (np.concatenate([np.zeros(0, np.int64), *(c[side] for c in coded)]) for side in (0, 1))
        at_a, at_b, closes = overlaps(np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b]))
        upto_a, upto_b = np.cumsum(n_a), np.cumsum(n_b)
        link_ends = np.searchsorted(at_a, upto_a)
        stops = np.flatnonzero(closes)
        group_ends = np.searchsorted(stops, link_ends)
        digests = self._group_digests(a, b, at_a[stops] + 1, at_b[stops] + 1, upto_a + upto_b)
        figures = {
            "n_a": n_a, "n_b": n_b, "n_groups": np.diff(group_ends, prepend=0),
            "n_links": np.diff(link_ends, prepend=0), "groups_sha256": digests,
        }
        return figures, a[at_a], b[at_b], link_ends

    def _group_digests(self, a, b, stops_a, stops_b, text_ends) -> list[str]:
        """Digests of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
        n, m = len(self.first.sizes), len(self.second.sizes)
        a, b = a.copy(), b + 2 * n
        a[stops_a - 1] += n
        b[stops_b - 1] += m
        # A group's ids of a come before its ids of b.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(np.append(0, stops_b)[:-1], np.diff(stops_a, prepend=0))] = a
        order[np.arange(len(b)) + np.repeat(stops_a, np.diff(stops_b, prepend=0))] = b
        line = self.written.take(pa.array(order))
        ends = np.frombuffer(line.buffers()[1], np.int32)[np.append(0, text_ends)].tolist() if len(order) else None
        if ends is None:
            return [""] * len(text_ends)
        data = memoryview(line.buffers()[2])
        return [hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:])]


def aligned_stretches(docs: DataFrame, rank_file: bytes, model: bytes, id_col: str, text_col: str) -> DataFrame:
    """Stretches of aligned texts, one per row.

    ``pairs`` and ``times`` hold the distinct linked ids (``a << 32 | b``) of
    a stretch and how often each is linked; ``links`` has the place of every
    link in ``pairs``, compressed, and ``link_ends`` where each text's end.
    """
    shared = docs.sparkSession.sparkContext.broadcast((rank_file, model))

    def run(batches):
        aligner, compress = Aligner.shared(*shared.value), zstandard.ZstdCompressor(level=1).compress
        first = TaskContext.get().partitionId() << 33
        for number, batch in enumerate(text_slices(batches, 1, STRETCH_BYTES)):
            figures, a, b, link_ends = aligner.align(batch.column(1).to_pylist())
            pairs, links, times = np.unique(a << 32 | b, return_inverse=True, return_counts=True)
            lists = [batch.column(0), *map(pa.array, figures.values()), *map(pa.array, (link_ends, pairs, times))]
            arrays = [pa.ListArray.from_arrays([0, len(x)], x) for x in lists]
            packed = pa.array([compress(links.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + number]), *arrays, packed],
                ["stretch", "id", *figures, "link_ends", "pairs", "times", "links"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    lists = "n_a n_b n_groups n_links link_ends pairs times".split()
    schema = ", ".join(
        ["stretch bigint", f"id array<{kind}>", *(f"{x} array<bigint>" for x in lists[:4]), "groups_sha256 array<string>",
         *(f"{x} array<bigint>" for x in lists[4:]), "links binary"]
    )
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def pair_counts(stretches: DataFrame) -> DataFrame:
    """``pair``, its ``total`` links in the corpus, and ``best``: no other id of a has more links with its id of b."""
    each = stretches.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    totals = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("total"))
    b = F.col("pair").bitwiseAND((1 << 32) - 1)
    highest = totals.groupBy(b.alias("b")).agg(F.max("total").alias("highest"))
    return totals.join(highest, b == F.col("b")).select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))


def align(docs: DataFrame, rank_file: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every text under a byte-level BPE vocabulary (a) and a sentence-piece model (b).

    One row per row of ``docs``: ``id_col``, the numbers of tokens ``n_a`` and
    ``n_b``, of groups and of links (overlapping pairs), ``n_best`` (links
    whose ids of a and b are linked as often as any with that id of b),
    ``count_sum`` (the corpus-wide count of each link's ids, summed) and
    ``groups_sha256``. Texts that are null, empty or changed by a tokenizer
    have no tokens: zeros and an empty digest. Other columns are not read, and
    repeated rows count each.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    stretches = saved(aligned_stretches(docs, rank_file, model, id_col, text_col))
    held = stretches.select("stretch", F.posexplode("pairs").alias("place", "pair"))
    counts = held.join(pair_counts(stretches), "pair").select(F.col("stretch").alias("of"), "place", "total", "best")

    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        row = {name: texts.column(name).combine_chunks().flatten() for name in texts.column_names if name not in ("stretch", "links")}
        total, best = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, np.int64)
        place = counts.column("place").to_numpy()
        total[place], best[place] = counts.column("total").to_numpy(), counts.column("best").to_numpy()
        packed = np.frombuffer(zstandard.decompress(texts.column("links")[0].as_py()), np.uint8)
        links = np.ascontiguousarray(packed.reshape(4, -1).T).view("<u4").reshape(-1)
        ends = np.append(0, row.pop("link_ends").to_numpy())
        sums = {
            name: pa.array(np.diff(np.append(0, np.cumsum(values[links]))[ends]))
            for name, values in (("n_best", best), ("count_sum", total))
        }
        return pa.table({"id": row["id"], **{k: row[k] for k in ("n_a", "n_b", "n_groups", "n_links")}, **sums,
                         "groups_sha256": row["groups_sha256"]})

    figures = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint"
    texts = stretches.drop("pairs", "times").groupBy("stretch")
    found = texts.cogroup(counts.groupBy("of")).applyInArrow(run, f"id {kind}, {figures}, groups_sha256 string")
    return found.withColumnRenamed("id", id_col)


def read_vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """The public byte-level and sentence-piece vocabularies; ``folder`` defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        ranks = vocabulary_ranks(file.read())
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return ranks, file.read()


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two public tokenizers' tokens match in every document, to move labels or scores between models."""
    return align(spark.read.parquet(table_path(data_dir, "documents")), *read_vocabularies())
