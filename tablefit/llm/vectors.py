"""Columns and arrays of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null and holds neither nulls nor non-finite numbers."""
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(fine, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as rows of a matrix."""
    values = pa.concat_arrays([chunk.flatten() for chunk in column.chunks])
    return values.to_numpy(zero_copy_only=False).reshape(len(column), -1)
