"""Small helpers for walking Arrow batches of texts in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def text_slices(
    batches: Iterable[pa.RecordBatch], column: int, max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that no piece holds more than ``max_bytes`` of text.

    A row with a longer text comes alone; rows keep their order and none is
    dropped. ``column`` is the position of the text column.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def packed(arrays: list[np.ndarray], dtype: str) -> pa.Array:
    """One binary value per array: its numbers as little-endian ``dtype``."""
    return pa.array([a.astype(dtype, copy=False).tobytes() for a in arrays], pa.binary())


def keep_rows(docs: DataFrame, text_col: str, make_decider: Callable[[], Callable[[list], list[bool]]]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text a decider keeps.

    ``make_decider`` is called in each task and returns a function from a list
    of texts to a list of booleans. No shuffle takes place, and rows are told
    apart by nothing but their text.
    """
    place = docs.columns.index(text_col)

    def run(batches):
        decide = make_decider()
        for batch in text_slices(batches, place):
            yield batch.filter(pa.array(decide(batch.column(place).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
