"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Two fingerprints within ``2 r`` bits of each other share a value within ``r``
bits of both. So every distinct fingerprint stands for all its variants within
``r`` bits, and those that share a variant are near-duplicates. Variants are
shuffled by their leading bits: a fingerprint travels once to each value those
bits can take, and the variants themselves are written out by the task that
compares them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.components import connected_components, local_roots, saved
from tablefit.llm.texts import text_slices
from tablefit.session import table_path

EACH_BYTE = np.uint64(0x0101010101010101)
VARIANTS_PER_TASK = 1 << 22


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text: a bit is set if more than half of its shingles' hashes set it."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    first, last = starts[: max(1, len(tokens) - words + 1)].tolist(), (ends[min(words, len(tokens)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(first, last)], np.uint64)
    counts = np.zeros(64, np.int64)
    blocks = np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & EACH_BYTE, blocks)  # eight counts up to 255 in each
        counts[bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(counts * 2 > len(hashes)).tolist())


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` (the fingerprint as a signed integer), one row per input row."""

    def run(batches):
        for batch in text_slices(batches, 1):
            found = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(found.view(np.int64))], ["doc_id", "text_hash", "bits"]
            )

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint"), text, F.xxhash64(text))
    return rows.mapInArrow(run, "doc_id bigint, text_hash bigint, bits bigint")


def masks(width: int, weight: int) -> np.ndarray:
    """All ``width``-bit values with exactly ``weight`` bits set."""
    found = np.zeros(1, np.uint64) if weight == 0 else np.zeros(0, np.uint64)
    if weight:
        rest = [masks(i, weight - 1) | np.uint64(1 << i) for i in range(width)]
        found = np.concatenate([found, *rest])
    return found


def colliding(
    values: np.ndarray, left: np.ndarray, width: int, most_bits: int, limit: int, whole: np.ndarray | None = None
) -> np.ndarray:
    """Pairs that tie together the fingerprints which share a variant and differ in ``most_bits`` at most.

    ``values`` may differ from a variant in up to ``left`` of their lowest
    ``width`` bits; their other bits are the variant's already. ``whole`` holds
    the unchanged fingerprints, where ``values`` does not. More than ``limit``
    variants are taken in two halves by their next bit. Returns index pairs,
    fewer than there are fingerprints for each part taken.
    """
    whole = values if whole is None else whole
    total = sum(int((left >= w).sum()) * math.comb(width, w) for w in range(int(left.max(initial=0)) + 1))
    if total > limit and width > 8:
        top = np.uint64(1 << (width - 1))
        parts = []
        for bit in (np.uint64(0), top):
            flipped = (values & top) != bit
            own = np.flatnonzero(left >= flipped)
            moved = np.where(flipped, values ^ top, values)[own]
            parts.append(own[colliding(moved, (left - flipped)[own], width - 1, most_bits, limit, whole[own])])
        return np.concatenate(parts)
    variants, owners = [], []
    for weight in range(int(left.max(initial=0)) + 1):
        own = np.flatnonzero(left >= weight)
        flips = masks(width, weight)
        variants.append((values[own][:, None] ^ flips[None, :]).reshape(-1))
        owners.append(np.repeat(own, len(flips)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    same = np.flatnonzero(variants[order[1:]] == variants[order[:-1]])
    a, b = owners[order[same]], owners[order[same + 1]]
    close = np.bitwise_count(whole[a] ^ whole[b]) <= most_bits
    a, b = a[close], b[close]
    roots = local_roots(a, b, len(values))
    linked = np.flatnonzero(roots != np.arange(len(values)))
    return np.stack([linked, roots[linked]], axis=1)


def link_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints (``bits``) within ``max_bits`` (even) of each other."""
    radius = max_bits // 2
    each = sum(math.comb(64, w) for w in range(radius + 1))
    lead = max(1, math.ceil(math.log2(max(distinct.count() * each / VARIANTS_PER_TASK, 1))))
    width = 64 - lead

    def run(table: pa.Table) -> pa.Table:
        values = table.column("bits").to_numpy().view(np.uint64)
        part = np.uint64(table.column("part")[0].as_py())
        spent = np.bitwise_count((values >> np.uint64(width)) ^ part).astype(np.int64)
        low = values & np.uint64((1 << width) - 1)
        pairs = colliding(low, radius - spent, width, max_bits, VARIANTS_PER_TASK, values)
        a, b = values[pairs[:, 0]].view(np.int64), values[pairs[:, 1]].view(np.int64)
        return pa.table({"a": a, "b": b})

    flips = np.concatenate([masks(lead, w) for w in range(min(radius, lead) + 1)]).tolist()
    own = F.shiftrightunsigned("bits", width)
    parts = F.explode(F.array(*[own.bitwiseXOR(F.lit(f).cast("bigint")) for f in flips]))
    return distinct.select("bits", parts.alias("part")).groupBy("part").applyInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    One row per input row: ``doc_id``, ``text_hash``, ``bits``, and of the
    document that stands for its group, the one with the smallest id,
    ``component_id`` and ``component_hash``. Texts without words have
    fingerprint zero and link like any other. A null id comes after all
    others; repeated rows are returned each.
    """
    marked = saved(fingerprints(docs, words))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash"))
    classes = marked.groupBy("bits").agg(first.alias("first"))
    groups = connected_components(link_fingerprints(classes.select("bits"), max_bits))
    named = classes.join(groups, classes.bits == groups.node, "left")
    named = saved(named.select("bits", "first", F.coalesce("component", "bits").alias("component")))
    heads = named.groupBy("component").agg(F.min("first").alias("head"))
    heads = named.join(heads, "component").select("bits", "head")
    return marked.join(heads, "bits").select(
        "doc_id", "text_hash", "bits",
        F.col("head.doc_id").alias("component_id"), F.col("head.text_hash").alias("component_hash"),
    )


def keep_one_of_each(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns."""
    groups = near_duplicates(docs, words, max_bits)
    heads = groups.select(F.col("component_id").alias("_id"), F.col("component_hash").alias("_hash")).distinct()
    marked = docs.withColumn("_text_hash", F.xxhash64(F.col("text").cast("string")))
    same = marked["doc_id"].eqNullSafe(heads["_id"]) & (marked["_text_hash"] == heads["_hash"])
    kept = marked.join(heads, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"])
    return kept.drop("_text_hash")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
