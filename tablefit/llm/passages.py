"""Repeated passages: remove every stretch of bytes that also stands anywhere else in the corpus.

A sorted list of all suffixes would show every repeated string, but it is
hundreds of times the size of the texts. So only some suffixes are sorted. Of
the short strings inside a window of text, the one with the lowest hash is its
anchor; equal windows have equal anchors, and neighbouring windows mostly share
one. The windows of an anchor make up a piece of text.

1. Pieces are counted by digest. An anchor that occurs once holds nothing
   repeated, and in pieces that occur twice all windows are.
2. What is left are different pieces around equal anchors, such as the two ends
   of a copied passage. Their suffixes, from the anchor on, are range-partitioned
   by the bytes they begin with, between splitters that Spark samples. Each
   partition sorts them by multikey quicksort and reads repeated windows off the
   common prefixes of neighbours.
3. Windows that might reach across the edge of a partition are compared by
   digest with those of other partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablefit.llm.texts import text_slices
from tablefit.session import table_path, workspace

ANCHOR_BYTES = 64
BLOCK_BYTES = 1 << 20
PIECES_PER_PARTITION = 100_000
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone
PLACE_BITS = np.uint64((1 << 24) - 1)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base & ((1 << 64) - 1), np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    size = 1 << int(len(data)).bit_length()
    if size not in _TABLES:
        _TABLES[size] = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
    powers, inverse = _TABLES[size]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    found = (sums[length:] - sums[:-length]) * inverse[: len(data) - length + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbouring keys."""
    rows = np.concatenate([keys, np.full(-len(keys) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).reshape(-1)
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(keys) - width + 1
    return np.minimum(onward[:count], upto[width - 1 : width - 1 + count])


def anchored_runs(data: np.ndarray, text_ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``length`` bytes with one anchor, in texts that follow one another in ``data``.

    Returns each run's first window, number of windows, anchor position and
    anchor hash. Windows never reach into the next text.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes = string_hashes(data, ANCHOR_BYTES)
    # Of equal strings in a window the first is the anchor.
    keys = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (lowest(keys, length - ANCHOR_BYTES + 1) & PLACE_BITS).astype(np.int64)
    inside = np.ones(len(anchors), np.int8)
    for end in text_ends[text_ends < len(data)].tolist():
        inside[max(end - length + 1, 0) : end] = 0
    first = inside.astype(bool)
    first[1:] &= (anchors[1:] != anchors[:-1]) | (inside[:-1] == 0)
    starts = np.flatnonzero(first)
    counts = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
    return starts, counts, anchors[starts], hashes[anchors[starts]].view(np.int64)


def blocks(texts: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """The texts in blocks of bounded size: data, where each text ends in it, and where the block begins in its text.

    A long text is cut into blocks that overlap by one byte less than a
    window, so every window lies in exactly one.
    """
    data = b"".join(texts)
    if len(texts) != 1:
        yield data, np.cumsum([len(t) for t in texts]), np.zeros(len(texts), np.int64)
        return
    for start in range(0, max(len(data), 1), BLOCK_BYTES):
        part = data[start : start + BLOCK_BYTES + length - 1]
        yield part, np.array([len(part)]), np.array([start])


def pieces(docs: DataFrame, length: int) -> DataFrame:
    """Every run of windows with one anchor: its place, the anchor's hash and the digest of the text it covers."""

    def run(batches):
        for batch in text_slices(batches, 2, BLOCK_BYTES):
            for data, ends, offsets in blocks([(t or "").encode() for t in batch.column(2).to_pylist()], length):
                starts, counts, anchors, hashes = anchored_runs(np.frombuffer(data, np.uint8), ends, length)
                text = np.searchsorted(ends, starts, "right")
                stops = starts + counts + length - 1
                digests = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]
                begin = np.append(0, ends)[text] - offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)), pa.array(starts - begin),
                        pa.array(counts.astype(np.int32)), pa.array((anchors - starts).astype(np.int32)), pa.array(hashes),
                        pa.array(np.array(digests, np.uint64).view(np.int64)),
                    ],
                    ["id", "tag", "start", "windows", "lead", "anchor", "piece"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    place = f"id {kind}, tag int, start bigint, windows int, lead int"
    return docs.mapInArrow(run, f"{place}, anchor bigint, piece bigint")


def multikey_order(texts: np.ndarray) -> np.ndarray:
    """Sort rows of bytes: by their first eight bytes, then only ties by the next eight, and so on."""
    words = np.ascontiguousarray(np.pad(texts, ((0, 0), (0, -texts.shape[1] % 8)))).view(">u8").astype(np.uint64)
    order, group = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    tied = np.arange(len(texts))
    for depth in range(words.shape[1]):
        if not len(tied):
            break
        rows, own = order[tied], group[tied]
        key = words[rows, depth]
        by = np.lexsort((key, own))
        order[tied], key = rows[by], key[by]
        fresh = np.append(True, (own[1:] != own[:-1]) | (key[1:] != key[:-1]))
        alone = fresh & np.append(fresh[1:], True)
        group[tied] = np.cumsum(fresh)
        tied = tied[~alone]
    return order


def shared_prefixes(texts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the one before it in sorted order."""
    found = np.zeros(len(order), np.int64)
    for start in range(1, len(order), 1 << 14):
        here = order[start : start + (1 << 14)]
        found[start : start + len(here)] = common_bytes(texts[here], texts[order[start - 1 : start - 1 + len(here)]])
    return found


def common_bytes(texts: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with ``other`` from the first on."""
    differ = texts != other
    return np.where(differ.any(axis=1), differ.argmax(axis=1), texts.shape[1])


def padded(texts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(t[:width].ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width)


def repeated_windows(onward: list[bytes], back: list[bytes], windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of a sorted partition are repeated in it, and which may be repeated beyond its edges.

    ``onward`` holds each piece from its anchor on, ``back`` what precedes the
    anchor, backwards. Entry [i, n] of both results is piece i's window that
    begins n bytes before the anchor. Two such windows are equal if the pieces
    share n bytes back and the rest onward, which the prefixes shared by
    neighbours tell for all n.
    """
    width, leads = length - ANCHOR_BYTES + 1, np.array([len(b) for b in back])
    right, left = padded(onward, length), padded(back, width)
    order_right, order_left = multikey_order(right), multikey_order(left)
    shared_right, shared_left = shared_prefixes(right, order_right), shared_prefixes(left, order_left)
    same = np.zeros((len(onward), width), bool)
    class_right, class_left = np.empty(len(onward), np.int64), np.empty(len(onward), np.int64)
    for n in range(width):
        own = np.flatnonzero((n <= leads) & (n > leads - windows))
        if not len(own):
            continue
        class_right[order_right] = np.cumsum(shared_right < length - n)
        class_left[order_left] = np.cumsum(shared_left < n)
        keys = class_right[own] * (len(onward) + 1) + class_left[own]
        _, found, counts = np.unique(keys, return_inverse=True, return_counts=True)
        same[own, n] = counts[found] > 1

    # Partitions are cut in the order of both texts. A piece shares at least as much with
    # those at the edge as with any beyond it: onward, and also back where all of onward is equal.
    edge, before = np.zeros((len(onward), width), bool), np.arange(width)
    order = list(zip(onward, back))
    for i in (order.index(min(order)), order.index(max(order))):
        ahead = common_bytes(right, right[i]) >= length - before[:, None]
        behind = common_bytes(left, left[i]) >= before[:, None]
        whole = np.array([text == onward[i] for text in onward])
        edge |= (ahead & (behind | ~whole)).T
    return same, edge & (before <= leads[:, None]) & (before > (leads - windows)[:, None])


def sorted_matches(texts: DataFrame, length: int, partitions: int) -> DataFrame:
    """Repeated windows among pieces with equal anchors.

    Rows without a digest are runs of repeated windows (``start`` to ``stop``);
    rows with one are single windows to be compared across partitions, ``known``
    if their partition repeats them already.
    """

    def run(batches):
        table = pa.Table.from_batches(batches, schema)
        if not table.num_rows:
            return
        onward, back = table.column("onward").to_pylist(), table.column("back").to_pylist()
        start, windows = table.column("start").to_numpy(), table.column("windows").to_numpy()
        same, edge = repeated_windows(onward, back, windows, length)
        anchor = start + np.array([len(b) for b in back])
        # Read from the anchor backwards, a run begins at its last window.
        steps = np.diff(np.pad(same, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        piece, last = np.nonzero(steps == 1)
        first = np.nonzero(steps == -1)[1]
        # Beyond the edges a string counts once for this partition, however often it stands here.
        digests, rim, before = {}, *np.nonzero(edge)
        for i, n, found in zip(rim.tolist(), before.tolist(), same[rim, before].tolist()):
            digests[xxhash.xxh3_128_digest(back[i][:n][::-1] + onward[i][: length - n])] = i, n, found
        rim, before, known = np.array(list(digests.values()), np.int64).reshape(-1, 3).T
        rows = pa.array(np.concatenate([piece, rim]))
        begin = np.concatenate([anchor[piece] - first + 1, anchor[rim] - before])
        stop = np.concatenate([anchor[piece] - last + 1, anchor[rim] - before + 1])
        out = pa.table({
            "id": table.column("id").take(rows), "tag": table.column("tag").take(rows), "start": begin, "stop": stop,
            "digest": pa.array([None] * len(piece) + list(digests), pa.binary()),
            "known": np.concatenate([np.ones(len(piece), bool), known.astype(bool)]),
        })
        yield from out.to_batches(max_chunksize=1 << 16)

    schema, kind = to_arrow_schema(texts.schema), texts.schema["id"].dataType.simpleString()
    ranged = texts.repartitionByRange(partitions, "onward", "back")
    return ranged.mapInArrow(run, f"id {kind}, tag int, start bigint, stop bigint, digest binary, known boolean")


def cut_pieces(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The text of pieces at ``places``, split at the anchor: ``onward`` from it, and ``back`` before it, backwards."""
    wanted = places.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "windows", "lead")).alias("places"))

    def run(batches):
        for batch in text_slices(batches, 2, BLOCK_BYTES):
            texts = [t.encode() for t in batch.column(2).to_pylist()]
            found = [
                (i, p["start"], p["windows"], texts[i][p["start"] + p["lead"] : p["start"] + p["windows"] + length - 1],
                 texts[i][p["start"] : p["start"] + p["lead"]][::-1])
                for i, places in enumerate(batch.column(3).to_pylist()) for p in places
            ]
            rows, starts, windows, onward, back = zip(*found)
            rows = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts, pa.int64()),
                 pa.array(windows, pa.int32()), pa.array(onward, pa.binary()), pa.array(back, pa.binary())],
                ["id", "tag", "start", "windows", "onward", "back"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    texts = same_rows(docs, wanted, "inner").select("id", "tag", "text", "places")
    return texts.mapInArrow(run, f"id {kind}, tag int, start bigint, windows int, onward binary, back binary")


def same_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join what was found in texts back to them; a null id equals itself."""
    found = found.withColumnsRenamed({"id": "_id", "tag": "_tag"}).hint("shuffle_hash")
    return docs.join(found, (docs["tag"] == found["_tag"]) & docs["id"].eqNullSafe(found["_id"]), how).drop("_id", "_tag")


def repeated_spans(docs: DataFrame, length: int = 200, pieces_per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Runs of positions (``start`` to ``stop``) at which a string of ``length`` bytes begins that also begins elsewhere.

    ``docs`` has the columns ``id``, ``tag`` (a hash of the text) and ``text``.
    Intermediate tables are written to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "passages", uuid.uuid4().hex)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    found = written(pieces(docs, length), "pieces")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("piece").alias("low"), F.max("piece").alias("high"))
    anchors = anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    # Both sides of the join are plain tables, so that Spark can split a hot anchor.
    shared = written(found.join(written(anchors, "anchors"), "anchor"), "shared")

    counted = shared.where("mixed").groupBy("anchor", "piece").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "tag", "start", "windows", "lead")).alias("at")
    )
    counted = written(counted, "counted")
    again = shared.where("mixed").join(counted.where("n > 1").select("anchor", "piece"), ["anchor", "piece"])
    copied = shared.where("not mixed").unionByName(again).select("id", "tag", "start", (F.col("start") + F.col("windows")).alias("stop"))

    texts = written(cut_pieces(docs, counted.select("at.*"), length), "texts")
    partitions = max(1, -(-texts.count() // pieces_per_partition))
    matches = written(sorted_matches(texts, length, partitions), "matches")
    rims = matches.where("digest is not null")
    twice = rims.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    place = ["id", "tag", "start", "stop"]
    return copied.union(matches.where("digest is null").select(place)).union(rims.where("not known").join(twice, "digest").select(place))


def remove_repeats(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
    pieces_per_partition: int = PIECES_PER_PARTITION,
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that begins anywhere else too.

    One row per row of ``docs``: ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken removed stretches) and ``kept``, the bytes that
    remain. All copies go, also those within one text; strings are compared in
    the texts as given and never reach from one into the next. Null texts are
    empty. A row that is repeated is a copy of itself. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text).alias("tag"), text.alias("text"))
    spans = repeated_spans(rows, length, pieces_per_partition)
    spans = spans.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def run(batches):
        for batch in text_slices(batches, 1):
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, kept, at, removed, n_spans = text.encode(), [], 0, 0, 0
                ended = -1
                for start, stop in sorted((s["start"], s["stop"] + length - 1) for s in spans or []):
                    if start > ended:
                        n_spans += 1
                        kept.append(data[at:start])
                    if stop > ended:
                        removed += stop - max(start, ended)
                        at = ended = stop
                kept.append(data[at:])
                out.append((len(data), removed, n_spans, b"".join(kept)))
            sizes, removed, n_spans, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, n_spans)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    joined = same_rows(rows, spans, "left").select("id", "text", "spans")
    return joined.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 200 bytes or more that repeat in the corpus."""
    found = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
