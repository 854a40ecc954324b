"""Nearest-neighbour search and classification on Spark.

Exact search sorts training rows into cells, boxes in the few directions in
which the rows vary most. A query is first compared with its own cell alone; the
distance of its k-th neighbour there tells which other cells can hold a nearer row,
as no row is nearer than its box. Only these cells are compared, and within a cell,
again, only the small boxes near the query. So the work follows the number of rows
wherever a few directions tell most rows apart. Where they don't, every query is
compared with all rows, in blocks.

Every comparison is a cogroup of a cell's training rows with the queries that need
them; both are cut so that neither a large cell nor one that many queries need
lands in one task. A vectorised kernel keeps each query's k nearest rows, as one
list per query and cell, and one aggregation merges the lists.

Approximate search (``approx_neighbours``) probes only the few k-means
cells of the training rows nearest to each query, with the same kernel,
and falls back to exact search for any query whose probed cells hold fewer
than k training rows.

Distances are squared Euclidean in float64, summed over the features in
their given order, and neighbours are ranked by (distance, training key),
so results do not depend on how rows are blocked or partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BLOCK_ROWS = 65_536
FEWEST_QUERIES = 1_024
MOST_CELLS = 4_096
MOST_PARTITIONS = 2_000
# Cells are bounded in this many directions, and laid out by this many training rows.
DIRECTIONS = 6
LAYOUT_ROWS = 50_000
# Distances a task holds at once; a block pair is scored in slices of its queries.
SLICE_DISTANCES = 4_000_000
# Within a block, training rows lie in boxes of about this many, laid out by a part of the rows.
LEAF_ROWS = 128
LEAF_LAYOUT_ROWS = 16_384
# Queries compared at a time, and the training rows around them that first tell how near neighbours are.
TOGETHER = 64
AROUND = 1_024


def as_vector(cols: Sequence[str] | str) -> Column:
    """Features as one ``array<double>`` column, from an array column or several numbers."""
    if isinstance(cols, str):
        return F.transform(F.col(cols), lambda v: v.cast("double"))
    return F.array(*[F.col(c).cast("double") for c in cols])


def ordered_squared_distance(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of rows ``i`` of ``a`` to rows ``j`` of ``b``, summed feature by feature in order.

    A fixed left-to-right order makes equal distances come out bit-equal
    however the rows were blocked, so ties are broken by key alone.
    """
    acc = np.zeros(len(i), dtype=np.float64)
    for x, y in zip(np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)):
        d = x[i] - y[j]
        acc += d * d
    return acc


def _slices(queries: int, rows: int):
    step = max(1, SLICE_DISTANCES // max(1, rows))
    return [slice(start, start + step) for start in range(0, queries, step)]


def _top_k_block(q_vecs, limits, t_vecs, k):
    """Each query's k nearest of one block of training rows in key order: (query index, train index, d2).

    Both sides are sorted into small boxes. A few queries that lie together are compared
    with the boxes that can hold a neighbour of theirs. Candidates come from the
    matrix-product form of the squared distance. Everything within a rounding margin of
    the k-th of the rows around a query, or of the squared distance in ``limits`` that no
    neighbour exceeds, is re-scored exactly as a sum of squared differences.
    """
    kk = min(k, len(t_vecs))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if not (kk and len(q_vecs)):
        return found[0]
    halvings = math.ceil(math.log2(max(1, len(t_vecs) / LEAF_ROWS))) if np.isfinite(t_vecs).all() else 0
    if halvings:
        leaves = Cells.lay_out(t_vecs[:: max(1, len(t_vecs) // LEAF_LAYOUT_ROWS)], halvings)
        t_order, sizes = leaves.bound(leaves.places(t_vecs))
        t_vecs, ends = t_vecs[t_order], np.cumsum(sizes)
        places = leaves.places(q_vecs)
        home = leaves.home(places)
        q_order = np.argsort(home, kind="stable")
    else:
        t_order, q_order = np.arange(len(t_vecs)), np.arange(len(q_vecs))
    # One product gives |b|^2 - 2ab, which |a|^2 turns into the squared distance.
    norms = np.einsum("ij,ij->i", t_vecs, t_vecs)
    wide, largest = np.column_stack([t_vecs, norms]), norms.max()
    # Where queries are few, many of them together would span too many boxes.
    together = max(8, min(TOGETHER, 4 * LEAF_ROWS * len(q_vecs) // len(t_vecs))) if halvings else TOGETHER
    for part in _slices(len(q_vecs), max(len(t_vecs), SLICE_DISTANCES // together)):
        rows = q_order[part]
        vectors, bound = q_vecs[rows], limits[rows].copy()
        own = np.einsum("ij,ij->i", vectors, vectors)
        margin = 1e-9 * (own + largest) + 1e-12
        factors = np.column_stack([-2.0 * vectors, np.ones(len(vectors))])
        far = np.isinf(bound)
        near = slice(0, len(t_vecs))
        if halvings and far.any():
            start = ends[home[rows[len(rows) // 2]]] - (AROUND + kk) // 2
            start = max(0, min(start, len(t_vecs) - AROUND - kk))
            around = factors[far] @ wide[start : start + AROUND + kk].T
            bound[far] = np.partition(around, kk - 1, axis=1)[:, kk - 1] + own[far] + margin[far]
        if halvings:
            reach = np.sqrt(np.maximum(bound + margin, 0.0)) + 1e-9 * np.abs(vectors).max(axis=1)
            near = np.flatnonzero(np.repeat(leaves.reached(places[rows], reach), sizes))
        others = wide[near]
        approx = factors @ others.T
        if not halvings and far.any():
            bound[far] = np.partition(approx[far], kk - 1, axis=1)[:, kk - 1] + own[far]
        pairs = np.flatnonzero(approx <= (bound + margin - own)[:, None])
        qi, ti = np.divmod(pairs, max(1, len(others)))
        exact = ordered_squared_distance(vectors, others, qi, ti)
        ti = t_order[near][ti]
        order = np.lexsort((ti, exact, qi))
        qi, ti, exact = qi[order], ti[order], exact[order]
        # Position of each candidate within its query's sorted run.
        keep = (np.arange(qi.size) - np.searchsorted(qi, qi, side="left")) < kk
        found.append((rows[qi[keep]], ti[keep], exact[keep]))
    qi, ti, exact = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(qi, kind="stable")
    return qi[order], ti[order], exact[order]


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def _kernel(k: int, schema: pa.Schema):
    """A cogroup function: a list of each query's k nearest training rows, for queries that have any."""
    near = schema.field("near").type

    def run(q: pa.Table, t: pa.Table) -> pa.Table:
        t = t.take(pc.sort_indices(t, [("t_id", "ascending")], null_placement="at_start"))
        empty = not (len(q) and len(t))
        none = np.zeros(0, np.int64)
        limits = q["limit"].to_numpy()
        qi, ti, d2 = (none, none, np.zeros(0)) if empty else _top_k_block(_matrix(q["q_vec"]), limits, _matrix(t["t_vec"]), k)
        rows, starts = np.unique(qi, return_index=True)
        items = [pa.array(d2), *(t[c].combine_chunks().take(pa.array(ti)) for c in ("t_id", "t_lab"))]
        items = pa.StructArray.from_arrays([i.cast(f.type) for i, f in zip(items, near.value_type)], fields=list(near.value_type))
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(qi)), pa.int32()), items)
        columns = [q[c].take(pa.array(rows)) for c in ("q_id", "q_lab") if c in q.column_names]
        return pa.Table.from_arrays([*columns, lists.cast(near)], schema=schema)

    return run


def _compare(queries: DataFrame, train: DataFrame, k: int, q_rows: int) -> DataFrame:
    """The k nearest training rows of every query among those of the same ``unit``, as a list ``near``.

    A query may be there for several units. The queries of a unit are dealt
    over groups of about ``q_rows``, each with a copy of its training rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    names = ["q_id", "q_lab"] if "q_lab" in queries.columns else ["q_id"]
    item = T.StructType([T.StructField("d2", T.DoubleType()), *(T.StructField(n, train.schema[c].dataType) for n, c in (("t_key", "t_id"), ("t_label", "t_lab")))])
    schema = T.StructType(
        [*(T.StructField(n.replace("id", "key").replace("lab", "label"), queries.schema[n].dataType) for n in names), T.StructField("near", T.ArrayType(item))]
    )
    pieces = queries.groupBy("unit").agg(F.ceil(F.count(F.lit(1)) / q_rows).cast("int").alias("pieces")).checkpoint()
    groups = pieces.agg(F.sum("pieces")).first()[0] or 1
    # Hashing puts several groups into a task; more tasks than groups keep that rare while they are few.
    parts = min(4 * groups, MOST_PARTITIONS)
    pieces = F.broadcast(pieces)
    q = queries.join(pieces, "unit").withColumn("piece", F.pmod(F.xxhash64("q_id"), F.col("pieces")).cast("int"))
    t = train.join(pieces, "unit").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    q, t = (side.drop("pieces").repartition(parts, "unit", "piece").groupBy("unit", "piece") for side in (q, t))
    return q.cogroup(t).applyInArrow(_kernel(k, to_arrow_schema(schema)), schema)


def _merged(lists: DataFrame, k: int) -> DataFrame:
    """One row per neighbour: each query's k best of all its lists by (d2, training key), with their rank."""
    keys = [c for c in ("q_key", "q_label") if c in lists.columns]
    best = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k)
    rows = lists.groupBy(*keys).agg(best.alias("near")).select(*keys, F.posexplode("near").alias("rank", "n"))
    return rows.select("q_key", "n.t_key", "n.t_label", "n.d2", *keys[1:], (F.col("rank") + 1).alias("rank"))


@dataclass
class Cells:
    """Boxes of training rows along a few directions, found by halving a sample of them again and again."""

    centre: np.ndarray
    directions: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def lay_out(cls, sample: np.ndarray, halvings: int) -> Cells:
        centre = sample.mean(axis=0)
        _, directions = np.linalg.eigh((sample - centre).T @ (sample - centre))
        directions = directions[:, ::-1][:, :DIRECTIONS]
        axes, cuts = np.zeros(2**halvings - 1, np.int64), np.zeros(2**halvings - 1)
        parts = [(sample - centre) @ directions]
        for node in range(len(axes)):
            part = parts[node]
            if len(part):
                axes[node] = np.argmax(np.ptp(np.quantile(part, [0.1, 0.9], axis=0), axis=0))
                cuts[node] = np.median(part[:, axes[node]])
            right = part[:, axes[node]] > cuts[node]
            parts += [part[~right], part[right]]
        return cls(centre, directions, axes, cuts)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.directions

    def home(self, places: np.ndarray) -> np.ndarray:
        """The cell of every row."""
        node, rows = np.zeros(len(places), np.int64), np.arange(len(places))
        while len(node) and node[0] < len(self.axes):
            node = 2 * node + 1 + (places[rows, self.axes[node]] > self.cuts[node])
        return node - len(self.axes)

    def bound(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Set the boxes to those of these rows; returns the rows in the order of their cells, and each cell's size."""
        home = self.home(places)
        order = np.argsort(home, kind="stable")
        sizes = np.bincount(home, minlength=len(self.axes) + 1)
        starts, full = np.cumsum(sizes) - sizes, sizes > 0
        self.low, self.high = (np.full((len(sizes), places.shape[1]), x) for x in (np.inf, -np.inf))
        for box, f in ((self.low, np.minimum), (self.high, np.maximum)):
            box[full] = f.reduceat(places[order], starts[full])
        return order, sizes

    def reached(self, places: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """For every cell, whether it may hold a training row no farther than ``reach`` from one of the rows."""
        around = np.maximum(np.maximum(self.low - places.max(axis=0), places.min(axis=0) - self.high), 0.0)
        close = np.flatnonzero((around**2).sum(axis=1) <= np.fmax.reduce(reach) ** 2)
        gap = np.zeros((len(places), len(close)))
        for x, low, high in zip(places.T, self.low[close].T, self.high[close].T):
            gap += np.maximum(np.maximum(low - x[:, None], x[:, None] - high), 0.0) ** 2
        found = np.zeros(len(self.low), bool)
        found[close] = (gap <= (reach**2)[:, None]).any(axis=0)
        return found

    def within(self, places: np.ndarray, reach: np.ndarray) -> pa.ListArray:
        """For every row, the cells that may hold a training row no farther than ``reach``."""
        around = np.maximum(self.low - places.max(axis=0), places.min(axis=0) - self.high)
        close = np.flatnonzero(np.sqrt((np.maximum(around, 0.0) ** 2).sum(axis=1)) <= reach.max())
        gap = np.zeros((len(places), len(close)))
        for i in range(places.shape[1]):
            x = places[:, i, None]
            gap += np.maximum(np.maximum(self.low[close, i] - x, x - self.high[close, i]), 0.0) ** 2
        rows, found = np.nonzero(gap <= (reach**2)[:, None])
        ends = np.searchsorted(rows, np.arange(len(places) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(close[found], pa.int32()))


def _in_cells(rows: DataFrame, vector: str, cells: Cells, bounds: bool = False) -> DataFrame:
    """Adds each row's ``cell``; with ``bounds``, returns the count and the box of every cell instead."""

    def add(batches):
        for batch in batches:
            home = cells.home(cells.places(_matrix(batch.column(vector))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32())], [*batch.schema.names, "cell"])

    def measure(batches):
        for batch in batches:
            places = cells.places(_matrix(batch.column(vector)))
            home = cells.home(places)
            order = np.argsort(home, kind="stable")
            found, starts, n = np.unique(home[order], return_index=True, return_counts=True)
            if len(found):
                low, high = (pa.array(list(f.reduceat(places[order], starts)), pa.list_(pa.float64())) for f in (np.minimum, np.maximum))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(n), low, high], ["cell", "n", "low", "high"])

    if not bounds:
        return rows.mapInArrow(add, T.StructType([*rows.schema.fields, T.StructField("cell", T.IntegerType())]))
    found = rows.select(vector).mapInArrow(measure, "cell int, n bigint, low array<double>, high array<double>")
    width = range(cells.directions.shape[1])
    low, high = (F.array(*[f(F.col(c)[i]) for i in width]).alias(c) for f, c in ((F.min, "low"), (F.max, "high")))
    return found.groupBy("cell").agg(F.sum("n").alias("n"), low, high)


def _with_reach(q: DataFrame, t: DataFrame, cells: Cells, k: int, q_rows: int, block_rows: int, sizes: dict[int, int]) -> DataFrame:
    """Adds to every query a ``limit`` on the squared distance of its neighbours, and the ``cells`` within it.

    The limit is the distance of the k-th row in the query's own cell, or in a part of a large one.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([*q.schema.fields, T.StructField("limit", T.DoubleType()), T.StructField("cells", T.ArrayType(T.IntegerType()))])
    form, names = to_arrow_schema(schema), q.columns

    def run(own: pa.Table, rows: pa.Table) -> pa.Table:
        own = own.select(names)
        if not len(own):
            return form.empty_table()
        vectors, others = _matrix(own["q_vec"]), _matrix(rows["t_vec"])
        limits = np.full(len(vectors), np.inf)
        if len(others) >= k:
            found, _, d2 = _top_k_block(vectors, limits, others, k)
            last = np.flatnonzero(np.bincount(found, minlength=len(vectors)) == k)
            limits[last] = d2[np.searchsorted(found, last, side="right") - 1]
        # Places along the directions are rounded too.
        reach = np.sqrt(limits) + 1e-9 * np.abs(vectors).max(axis=1)
        places = cells.places(vectors)
        found = pa.chunked_array([cells.within(places[part], reach[part]) for part in _slices(len(places), len(cells.low))])
        return pa.Table.from_arrays([*own.columns, pa.array(limits), found], schema=form)

    thin = F.pmod(F.xxhash64("t_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    shares = t.sparkSession.createDataFrame([(c, min(1.0, block_rows / n)) for c, n in sizes.items()], "cell int, share double")
    t = t.join(F.broadcast(shares), "cell").where(thin).select("cell", "t_vec")
    homes = _in_cells(q, "q_vec", cells)
    pieces = homes.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / q_rows).cast("int").alias("pieces")).checkpoint()
    parts = min(4 * (pieces.agg(F.sum("pieces")).first()[0] or 1), MOST_PARTITIONS)
    pieces = F.broadcast(pieces)
    homes = homes.join(pieces, "cell").withColumn("piece", F.pmod(F.xxhash64("q_id"), F.col("pieces")).cast("int"))
    t = t.join(pieces, "cell").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    homes, t = (side.drop("pieces").repartition(parts, "cell", "piece").groupBy("cell", "piece") for side in (homes, t))
    return homes.cogroup(t).applyInArrow(run, schema)


def exact_neighbours(
    train: DataFrame,
    queries: DataFrame,
    features: Sequence[str] | str,
    train_key: str,
    train_label: str,
    query_key: str,
    query_label: str | None = None,
    k: int = 5,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    ring_rows: int | None = None,
) -> DataFrame:
    """The k nearest training rows of every query row.

    Returns ``(q_key, t_key, t_label, d2, rank[, q_label])`` with rank 1..k;
    a query gets fewer than k rows only when there are fewer training rows.
    ``ring_rows`` is about how many training rows a cell holds, a block by default.
    """
    t = train.select(
        F.col(train_key).alias("t_id"), F.col(train_label).alias("t_lab"), as_vector(features).alias("t_vec")
    )
    qcols = [F.col(query_key).alias("q_id"), as_vector(features).alias("q_vec")]
    if query_label:
        qcols.append(F.col(query_label).alias("q_lab"))
    q = queries.select(*qcols)

    n_train, n_queries = t.count(), q.count()
    # Queries are cut further only until every core has a few blocks.
    share = math.ceil(n_queries / (4 * train.sparkSession.sparkContext.defaultParallelism))
    q_rows = min(block_rows, max(FEWEST_QUERIES, share))
    if n_train > (ring_rows or block_rows) and n_queries:
        halvings = math.ceil(math.log2(min(MOST_CELLS, n_train / (ring_rows or block_rows))))
        sample = t.where(F.pmod(F.xxhash64("t_id"), F.lit(n_train)) < LAYOUT_ROWS).select("t_vec").limit(2 * LAYOUT_ROWS)
        sample = _matrix(sample.toArrow()["t_vec"])
        if len(sample):
            cells = Cells.lay_out(sample, halvings)
            boxes = _in_cells(t, "t_vec", cells, bounds=True).collect()
            cells.low, cells.high = np.full((2**halvings, cells.directions.shape[1]), np.inf), np.full((2**halvings, cells.directions.shape[1]), -np.inf)
            for box in boxes:
                cells.low[box.cell], cells.high[box.cell] = box.low, box.high
            sizes = {box.cell: box.n for box in boxes}
            t_cells = _in_cells(t, "t_vec", cells)
            near = _with_reach(q, t_cells, cells, k, q_rows, block_rows, sizes).checkpoint()
            table = t.sparkSession.createDataFrame([(c, math.ceil(n / block_rows)) for c, n in sizes.items()], "cell int, blocks int")
            table = F.broadcast(table)
            return _merged(_compare(_visits(near, table), _blocks(t_cells, table), k, q_rows), k)
    blocks = _block_count(n_train, block_rows)
    t = t.withColumn("unit", F.pmod(F.xxhash64("t_id"), F.lit(blocks)).cast("bigint"))
    q = q.withColumn("limit", F.lit(float("inf"))).withColumn("unit", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    return _merged(_compare(q, t, k, q_rows), k)


def _block_count(rows: int, block_rows: int) -> int:
    return max(1, math.ceil(rows / block_rows))


MOST_BLOCKS = 1 << 20


def _blocks(train: DataFrame, table: DataFrame) -> DataFrame:
    """Training rows with the ``unit`` that each belongs to: its ``cell``, or one of a large cell's blocks."""
    block = F.pmod(F.xxhash64("t_id"), F.col("blocks"))
    return train.join(table, "cell").withColumn("unit", F.col("cell") * F.lit(MOST_BLOCKS).cast("bigint") + block).drop("cell", "blocks")


def _visits(queries: DataFrame, table: DataFrame) -> DataFrame:
    """Every query once for each unit of its ``cells``."""
    rows = queries.withColumn("cell", F.explode("cells")).drop("cells").join(table, "cell")
    block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return rows.withColumn("block", block).withColumn("unit", F.col("cell") * F.lit(MOST_BLOCKS).cast("bigint") + F.col("block")).drop("cell", "blocks", "block")


def vote(neighbours: DataFrame) -> DataFrame:
    """Majority training label per query (ties to the smaller label).

    ``neighbours`` holds ``q_key``, ``t_label`` and optionally ``q_label``
    and ``k``; votes are counted per query (and per k when given).
    """
    keys = ["q_key"] + (["k"] if "k" in neighbours.columns else [])
    extra = ["q_label"] if "q_label" in neighbours.columns else []
    counts = neighbours.groupBy(*keys, *extra, "t_label").agg(F.count(F.lit(1)).alias("votes"))
    best = counts.groupBy(*keys, *extra).agg(
        F.min(F.struct((-F.col("votes")).alias("neg_votes"), F.col("t_label").alias("label"))).alias("best")
    )
    return best.select(*keys, *extra, F.col("best.label").alias("predicted"))


def _votes_by_k(max_k: int):
    """A function from lists of labels, nearest first, to the majority labels of the first 1, 2, ... ``max_k``."""

    def votes(labels: pa.Array) -> pa.Array:
        coded = labels.flatten().dictionary_encode(null_encoding="encode")
        order = pc.sort_indices(coded.dictionary, null_placement="at_start").to_numpy()
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        codes = place[coded.indices.to_numpy()]
        sizes = pc.list_value_length(labels).to_numpy()
        rows = np.repeat(np.arange(len(labels)), sizes)
        ranks = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        best, most = np.zeros((len(labels), max_k), np.int64), np.zeros((len(labels), max_k), np.int64)
        for code in range(len(order)):
            counts = np.zeros((len(labels), max_k), np.int64)
            mine = codes == code
            np.add.at(counts, (rows[mine], ranks[mine]), 1)
            counts = counts.cumsum(axis=1)
            best[counts > most] = code
            most = np.maximum(most, counts)
        ends = pa.array(np.arange(len(labels) + 1) * max_k, pa.int32())
        return pa.ListArray.from_arrays(ends, coded.dictionary.take(pa.array(order[best.ravel()])))

    return votes


def sweep_votes(neighbours: DataFrame, max_k: int) -> DataFrame:
    """Predicted label of every query for every k from 1 to ``max_k``, ties to the smaller label.

    A neighbour of rank r votes in every k >= r, so one search at the largest
    k serves the whole sweep.
    """
    keys = ["q_key", "q_label"] if "q_label" in neighbours.columns else ["q_key"]
    ranked = F.array_sort(F.collect_list(F.struct("rank", "t_label")))
    labels = neighbours.where(F.col("rank") <= max_k).groupBy(*keys).agg(F.transform(ranked, lambda n: n["t_label"]).alias("labels"))
    votes = F.arrow_udf(_votes_by_k(max_k), T.ArrayType(neighbours.schema["t_label"].dataType))
    rows = labels.select(*keys, F.posexplode(votes("labels")).alias("k", "predicted"))
    return rows.withColumn("k", F.col("k") + 1)


def classify(
    train: DataFrame,
    queries: DataFrame,
    features: Sequence[str] | str,
    key: str,
    label: str,
    k: int = 5,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``(key, label, predicted)``: each query's majority label among its k nearest."""
    nb = exact_neighbours(train, queries, features, key, label, key, label, k, block_rows)
    return vote(nb).select(
        F.col("q_key").alias(key), F.col("q_label").alias(label), "predicted"
    )


# ----------------------------------------------------------------- approximate


# Queries searched exactly to measure how many cells a search needs.
TRIED_QUERIES = 200
# Training rows that the position of a k-means centroid is learnt from.
CENTRE_ROWS = 256


def _nearest_cells_udf(centres: np.ndarray):
    """A vectorised UDF: ids of the n centroids nearest to each vector.

    The centroids travel inside the function: about the square root of the
    training rows, each as wide as the features.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest(vecs: pd.Series, n: pd.Series) -> pd.Series:
        if len(vecs) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(vecs.to_numpy()).astype(np.float64, copy=False)
        m = int(n.iloc[0])
        found = []
        for part in _slices(len(x), len(centres)):
            d = (x[part] * x[part]).sum(1)[:, None] + (centres * centres).sum(1)[None, :] - 2.0 * (x[part] @ centres.T)
            order = np.argmin(d, axis=1)[:, None] if m == 1 else np.argsort(d, axis=1, kind="stable")[:, :m]
            found += order.astype(np.int32).tolist()
        return pd.Series(found)

    return nearest


def approx_neighbours(
    train: DataFrame,
    queries: DataFrame,
    features: Sequence[str] | str,
    train_key: str,
    train_label: str,
    query_key: str,
    query_label: str | None = None,
    k: int = 5,
    cells: int | None = None,
    probes: int | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    seed: int = 7,
    recall: float = 0.95,
) -> DataFrame:
    """Approximate k nearest neighbours by probing the nearest k-means cells.

    Training rows are assigned to ``cells`` k-means centroids (about the
    square root of the training size by default), which are fitted on about
    ``CENTRE_ROWS`` rows for each, or on all if there are fewer. A query is scored only
    against the training rows of its ``probes`` nearest cells. By default that
    number is measured: the exact neighbours of a few queries show how many
    cells hold the share ``recall`` of them. A large cell
    is split into blocks of ``block_rows`` so that no cell lands in one task.
    Queries whose probed cells hold fewer than k training rows are searched
    exactly instead, so every query gets k neighbours.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = train.sparkSession
    t = train.select(
        F.col(train_key).alias("t_id"), F.col(train_label).alias("t_lab"), as_vector(features).alias("t_vec")
    ).persist()
    qcols = [F.col(query_key).alias("q_id"), as_vector(features).alias("q_vec")]
    if query_label:
        qcols.append(F.col(query_label).alias("q_lab"))
    q = queries.select(*qcols).persist()
    cached = [t, q]
    try:
        n_train = t.count()
        cells = cells or max(1, int(math.sqrt(n_train)))
        some = t.where(F.pmod(F.xxhash64("t_id"), F.lit(n_train)) < CENTRE_ROWS * cells) if n_train > CENTRE_ROWS * cells else t
        km = KMeans(k=cells, seed=seed, featuresCol="v", maxIter=10).fit(some.select(array_to_vector("t_vec").alias("v")))
        centres = np.array([c for c in km.clusterCenters()], dtype=np.float64)
        nearest_cells = _nearest_cells_udf(centres)

        t_cell = t.withColumn("cell", nearest_cells(F.col("t_vec"), F.lit(1))[0]).persist()
        cached.append(t_cell)
        exact_names = ("vec", "t_id", "t_lab", "q_id", "q_lab" if query_label else None, k, block_rows)
        whole = t.withColumnRenamed("t_vec", "vec")
        if probes is None:
            tried = q.orderBy(F.xxhash64("q_id"), "q_id").limit(TRIED_QUERIES).persist()
            cached.append(tried)
            exact = exact_neighbours(whole, tried.withColumnRenamed("q_vec", "vec"), *exact_names)
            order = tried.select(F.col("q_id").alias("q_key"), nearest_cells("q_vec", F.lit(cells)).alias("order"))
            homes = t_cell.select(F.col("t_id").alias("t_key"), "cell")
            place = F.array_position("order", F.col("cell"))
            needed = exact.join(order, "q_key").join(homes, "t_key").agg(F.percentile(place, F.lit(recall))).first()[0]
            probes = math.ceil(needed or 1)
        probes = min(probes, cells)
        # A large cell is cut into blocks of training rows, and its queries are dealt over several tasks.
        blocks = F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks")
        table = F.broadcast(t_cell.groupBy("cell").agg(blocks))
        probing = q.withColumn("limit", F.lit(float("inf"))).withColumn("cells", nearest_cells(F.col("q_vec"), F.lit(probes)))
        q_rows = max(1, min(block_rows, math.ceil(probes * q.count() / spark.sparkContext.defaultParallelism)))
        found = _merged(_compare(_visits(probing, table), _blocks(t_cell, table), k, q_rows), k).persist()
        cached.append(found)
        # Queries with fewer than k candidates in their probed cells get an exact search.
        enough = found.groupBy("q_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select("q_key")
        short = q.join(enough.withColumnRenamed("q_key", "q_id"), "q_id", "left_anti").persist()
        cached.append(short)
        kept = found.join(enough, "q_key", "left_semi")
        if short.isEmpty():
            return kept.checkpoint()
        exact = exact_neighbours(whole, short.withColumnRenamed("q_vec", "vec"), *exact_names)
        return kept.unionByName(exact).checkpoint()
    finally:
        for df in cached:
            df.unpersist()
