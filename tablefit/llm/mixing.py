"""Interleaving sources so that every stretch of a corpus holds them at their target weights.

Rows of a source are dealt into blocks. With weight ``w`` the k-th block of a
source may take its slot from ``k / w`` on and must have it before
``(k + 1) / w``; giving each slot to the released block with the earliest
deadline keeps every source within one block of its exact share at all times,
whatever the weights and however many sources there are.

Each slot depends on those before it, so one task works out the schedule. It
sees one row per source and emits one row per block, never the documents, and
holds one entry per source.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.session import table_path

ROWS_PER_BUCKET = 50_000
# Weights are compared as whole multiples of this part of their sum, so that no rounding builds up.
PARTS = 1 << 62


def schedule(sources: Iterable[tuple[str, float, int]]) -> Iterator[tuple[str, int, int]]:
    """Slots for the blocks of sources given as (name, weight, number of blocks).

    Yields (name, block, slot) by ascending slot. A source that has run out
    leaves its later slots to blocks that are released by then, or empty.
    """
    sources = sorted(s for s in sources if s[2] > 0)
    total = math.fsum(weight for _, weight, _ in sources)
    parts = [max(1, int(weight / total * PARTS)) for _, weight, _ in sources]
    whole = sum(parts)
    waiting = [(0, i, 0) for i in range(len(sources))]
    ready: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * whole // parts[i]), i, block))
        _, i, block = heapq.heappop(ready)
        yield sources[i][0], block, slot
        slot += 1
        if block + 1 < sources[i][2]:
            heapq.heappush(waiting, ((block + 1) * whole // parts[i], i, block + 1))


def tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """``source`` and ``weight``: the sources' row counts to the power ``exponent``, which lifts small ones."""
    counts = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).count()
    return counts.select("source", F.pow("count", F.lit(exponent)).alias("weight"))


def scheduled_blocks(sources: DataFrame) -> DataFrame:
    """``_name``, ``_block`` and ``_slot`` of all blocks, from ``_name``, ``weight`` and ``blocks`` per source."""

    def run(batches):
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]
        found: list[tuple[str, int, int]] = []

        def packed():
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["_name", "_block", "_slot"])

        for placed in schedule(rows):
            found.append(placed)
            if len(found) == 50_000:
                yield packed()
                found.clear()
        if found:
            yield packed()

    rows = sources.select("_name", "weight", "blocks").repartition(1)
    return rows.mapInArrow(run, "_name string, _block bigint, _slot bigint")


def row_hash(docs: DataFrame) -> Column:
    """The hash that orders the rows of a source."""
    return F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns])


def place_rows(docs: DataFrame, weights: DataFrame, block_rows: int = 64, order: str | None = None) -> DataFrame:
    """``docs`` with ``_slot`` and ``_place``, the order of the mix.

    ``weights`` has one row per ``source`` with its positive ``weight``, of
    any scale. Rows of a source follow in the order of their hash, or of the
    column ``order`` that holds one. All rows are kept: when a source has run
    out, the others go on at their own pace. A null source is one with the
    empty name; a source of ``docs`` without a positive weight is an error
    when the rows are computed. A source is numbered in buckets of about
    50,000 rows, so none meets in one task. Columns of ``docs`` may have any
    name but ``_slot`` and ``_place``, which are replaced.
    """
    buckets = max(1, math.ceil(docs.count() / ROWS_PER_BUCKET))
    kept = [c for c in docs.columns if c not in ("_slot", "_place")]
    hashed = F.col(order) if order else row_hash(docs)
    rows = docs.select(
        F.struct(*kept).alias("row"), F.coalesce("source", F.lit("")).alias("_name"), hashed.alias("_hash")
    ).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))

    sizes = rows.groupBy("_name", "_bucket").count()
    before = F.sum("count").over(Window.partitionBy("_name").orderBy("_bucket")) - F.col("count")
    sizes = sizes.withColumn("_before", before)
    given = weights.select(F.coalesce("source", F.lit("")).alias("_name"), F.col("weight").cast("double"))
    sources = sizes.groupBy("_name").agg(F.ceil(F.sum("count") / block_rows).alias("blocks")).join(given, "_name", "left")
    usable = (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    missing = F.raise_error(F.concat(F.lit("no weight for source "), "_name")).cast("double")
    sources = sources.withColumn("weight", F.when(usable, F.col("weight")).otherwise(missing))

    # The slots of a bucket's blocks travel with its size, so that the rows need no shuffle of their own for them.
    first = F.floor(F.col("_before") / block_rows)
    last = F.floor((F.col("_before") + F.col("count") - 1) / block_rows)
    blocks = sizes.select("_name", "_bucket", "_before", F.explode(F.sequence(first, last)).alias("_block"))
    blocks = blocks.join(scheduled_blocks(sources), ["_name", "_block"])
    slots = F.transform(F.sort_array(F.collect_list(F.struct("_block", "_slot"))), lambda b: b["_slot"])
    blocks = blocks.groupBy("_name", "_bucket").agg(F.first("_before").alias("_before"), slots.alias("_slots"))

    inside = F.row_number().over(Window.partitionBy("_name", "_bucket").orderBy("_hash")) - 1
    ranked = rows.withColumn("_inside", inside).join(blocks, ["_name", "_bucket"])
    rank = F.col("_before") + F.col("_inside")
    turn = F.floor(rank / block_rows) - F.floor(F.col("_before") / block_rows)
    slot = F.get("_slots", turn.cast("int"))
    return ranked.select("row.*", slot.alias("_slot"), F.pmod(rank, F.lit(block_rows)).alias("_place"))


def mix(docs: DataFrame, weights: DataFrame, block_rows: int = 64) -> DataFrame:
    """All rows of ``docs`` in the order of the mix, columns unchanged.

    Partitions, and so the files written from them, are consecutive runs of
    the mix: each holds the sources at their weights.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "source", row_hash(docs).alias("hash"))
    placed = place_rows(whole, weights, block_rows, "hash")
    ordered = placed.repartitionByRange("_slot", "_place").sortWithinPartitions("_slot", "_place")
    return ordered.select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources.

    ``slot`` counts blocks of 64 documents over the whole mix and ``place``
    the documents within a block.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source")
    placed = place_rows(docs, tempered_weights(docs))
    return placed.select("doc_id", "source", F.col("_slot").alias("slot"), F.col("_place").alias("place"))
