"""Connected components of a graph that lives in DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs nothing."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``a``, ``b``, both bigint).

    Returns ``node`` and ``component``, the smallest node reachable; nodes
    without an edge to another node don't appear. Each round first links every
    node's larger neighbours, then its smaller ones, to the smallest node it
    knows, until the edges are stars around the smallest nodes. A hub's edges
    stay separate rows throughout.
    """
    known = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = None
    while True:
        state = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or state[0] == 0:
            return known.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                known.select("b", "b").distinct()
            )
        mark = state
        both = known.union(known.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        known = saved(small.union(lowest).distinct())


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the edges ``a``-``b``."""
    roots = np.arange(n)
    while True:
        low = np.minimum(roots[a], roots[b])
        new = roots.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new
