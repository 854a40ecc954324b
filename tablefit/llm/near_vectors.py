"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Unit vectors with a cosine of ``c`` are ``2 - 2c`` apart in squared distance.
After a rotation that spreads the difference over all dimensions, the vectors
are split into blocks; two vectors that close must be within a block's
proportional share of that distance in at least one block. Each block is
joined by range on a grid, and the union of what the blocks find is verified
with the whole vectors. A pair is counted in the first block that finds it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.components import connected_components, local_roots, saved
from tablefit.llm.vectors import is_finite, matrix
from tablefit.session import table_path

SCALE = float(1 << 20)


class Blocks:
    """The rotated blocks of vectors of one length, in whole numbers so that every task agrees on distances."""

    def __init__(self, size: int, cosine: float, width: int = 8):
        rotation, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
        self.rotation = rotation
        self.slices = [slice(i, min(i + width, size)) for i in range(0, size, width)]
        shares = [(s.stop - s.start) / size for s in self.slices]
        # The slack covers the rounding of both vectors' coordinates.
        self.reach = [
            math.sqrt((2 - 2 * cosine) * share) * SCALE + 2 * math.sqrt(s.stop - s.start)
            for s, share in zip(self.slices, shares)
        ]

    @staticmethod
    def units(vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(float)
        vectors = vectors / np.abs(vectors).max(1, keepdims=True)
        return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))

    def turned(self, units: np.ndarray) -> np.ndarray:
        return np.rint(np.einsum("ij,jk->ik", units, self.rotation) * SCALE)

    def cells(self, turned: np.ndarray, block: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Grid cells within reach of each row: (rows, first and second cell number), each row's own cell first."""
        start, reach = self.slices[block].start, self.reach[block]
        pair = turned[:, start : start + 2]
        if pair.shape[1] == 1:
            pair = np.concatenate([pair, pair * 0], axis=1)
        side = 2 * reach
        own = np.floor(pair / side)
        inside = pair - own * side
        step = np.where(inside < reach, -1, 1)
        gap = np.minimum(inside, side - inside)
        rows = np.arange(len(pair))
        found = [(rows, own[:, 0], own[:, 1])]
        for x, y in ((1, 0), (0, 1), (1, 1)):
            near = np.flatnonzero((gap[:, 0] * x) ** 2 + (gap[:, 1] * y) ** 2 <= reach**2)
            found.append((near, own[near, 0] + step[near, 0] * x, own[near, 1] + step[near, 1] * y))
        return found


def _links(table: pa.Table, blocks: Blocks, cosine: float) -> pa.Table:
    """Links of the vectors at home in one cell with all vectors in its reach."""
    role, ids, copies = (table.column(c).to_numpy() for c in ("role", "vec_id", "copies"))
    block = table.column("block")[0].as_py()
    units = blocks.units(matrix(table.column("vector")))
    turned = blocks.turned(units)
    home, near = np.flatnonzero(role != 1), np.flatnonzero(role != 0)
    counts, ties = np.zeros(len(ids), np.int64), []
    for start in range(0, len(home), 512):
        rows = home[start : start + 512]
        linked = units[rows] @ units[near].T >= cosine
        linked &= ids[rows][:, None] != ids[near][None, :]
        for i in range(block + 1):
            a, b = turned[rows, blocks.slices[i]], turned[near, blocks.slices[i]]
            apart = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
            within = apart <= blocks.reach[i] ** 2
            linked &= within if i == block else ~within
        counts[rows] = linked @ copies[near]
        a, b = np.nonzero(linked)
        if len(a):
            roots = local_roots(rows[a], near[b], len(ids))
            moved = np.flatnonzero(roots != np.arange(len(ids)))
            ties.append(np.stack([moved, roots[moved]]))
    a, b = np.concatenate(ties, axis=1) if ties else np.zeros((2, 0), np.int64)
    roots = local_roots(a, b, len(ids))
    kept = np.flatnonzero((counts > 0) | (roots != np.arange(len(ids))))
    return pa.table({"a": ids[kept], "b": ids[roots[kept]], "links": counts[kept]})


def link_vectors(classes: DataFrame, size: int, cosine: float, cell_rows: int = 4096) -> DataFrame:
    """``a``, ``b``, ``links``: edges that connect linked vectors, and parts of each ``a``'s number of links."""
    blocks = Blocks(size, cosine)

    def spread(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            turned = blocks.turned(blocks.units(matrix(pa.chunked_array([batch.column(3)]))))
            for block in range(len(blocks.slices)):
                for i, (rows, x, y) in enumerate(blocks.cells(turned, block)):
                    own = batch.take(pa.array(rows))
                    cells = [np.full(len(rows), block, np.int32), x.astype(np.int32), y.astype(np.int32)]
                    yield pa.RecordBatch.from_arrays(
                        [*own.columns, *map(pa.array, cells), pa.array(np.full(len(rows), i == 0))],
                        ["label", "vec_id", "copies", "vector", "block", "x", "y", "home"],
                    )

    kinds = {f.name: f.dataType.simpleString() for f in classes.schema.fields}
    schema = f"label {kinds['label']}, vec_id bigint, copies bigint, vector {kinds['vector']}, "
    rows = classes.select("label", "vec_id", "copies", "vector").mapInArrow(
        spread, schema + "block int, x int, y int, home boolean"
    )
    cell = ["label", "block", "x", "y"]
    # A cell with many vectors is split into parts, and each pair of parts is compared in a task of its own.
    crowded = rows.groupBy(*cell).count().where(F.col("count") > cell_rows)
    crowded = crowded.select(*cell, F.ceil(F.col("count") / cell_rows).alias("parts"))
    rows = rows.join(crowded, cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    own = F.pmod(F.xxhash64("vec_id"), F.col("parts"))

    def task(a, b, role: int):
        return F.struct(a.alias("first"), b.alias("second"), F.lit(role).alias("role"))

    zero = F.lit(0).cast("bigint")
    alone = F.when(F.col("home"), F.array(task(zero, zero, 2))).otherwise(F.array(task(zero, zero, 1)))
    at_home = F.when(F.col("home"), F.transform(every, lambda i: task(own, i, 0))).otherwise(F.array())
    split = F.concat(F.transform(every, lambda i: task(i, own, 1)), at_home)
    tasks = rows.withColumn("task", F.explode(F.when(F.col("parts") == 1, alone).otherwise(split)))
    tasks = tasks.select(*cell, "vec_id", "copies", "vector", "task.*")
    return tasks.groupBy(*cell, "first", "second").applyInArrow(
        lambda table: _links(table, blocks, cosine), "a bigint, b bigint, links bigint"
    )


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Number of links and component of every vector.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. One row per input
    row: ``vec_id``, ``n_links`` (other rows of the same label whose cosine is
    at least ``cosine``), ``component_id`` (the smallest id reachable over
    links) and ``kept`` (true for that smallest id). Rows with a null id or
    label, or a vector that is null, zero, or holds nulls or non-finite
    numbers, link with nothing, and so do vectors of different lengths. Equal
    vectors are compared once and counted as often as they occur.
    """
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    usable = usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = rows.where("usable").groupBy("label", F.col("embedding").alias("vector"))
    classes = saved(classes.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    sizes = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    links = None
    for size in sizes:
        found = link_vectors(classes.where(F.size("vector") == size), size, cosine)
        links = found if links is None else links.union(found)
    if links is None:
        links = vectors.sparkSession.createDataFrame([], "a bigint, b bigint, links bigint")
    links = saved(links)
    groups = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = classes.join(counts, classes.vec_id == counts.node, "left").drop("node")
    named = named.join(groups, named.vec_id == groups.node, "left").select(
        F.col("label").alias("_label"),
        F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
        F.coalesce("component", "vec_id").alias("_component"),
    )
    same = rows["usable"] & (rows["label"] == named["_label"]) & (rows["embedding"] == named["_vector"])
    component = F.coalesce("_component", "vec_id")
    return rows.join(named, same, "left").select(
        "vec_id",
        F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of the same label."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
