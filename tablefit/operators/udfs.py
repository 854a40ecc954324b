"""Python on the executors, for rules with no native form.

Both operators ship Arrow batches to Python workers; rows never pass
through the driver. Prefer the native expressions in
``tablefit.functions`` wherever a rule can be written with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def map_column(df: DataFrame, col: str, out: str, fn: Callable, return_type: str | T.DataType) -> DataFrame:
    """Add ``out = fn(col)`` computed by a caller's per-value Python rule.

    NULL values are passed to ``fn``. A value on which ``fn`` raises, or whose
    result does not fit ``return_type``, gives NULL for that row rather than
    failing the job.
    """
    kind = to_arrow_type(T.DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type)

    def safe(value):
        try:
            return pa.scalar(fn(value), kind).as_py()
        except Exception:
            return None

    rule = F.udf(safe, returnType=return_type, useArrow=True)
    return df.withColumn(out, rule(F.col(col)))


def score_with_udf(
    df: DataFrame,
    make_predictor: Callable[[], Callable[[np.ndarray], np.ndarray]],
    features: Sequence[str],
    out: str = "prediction",
    batch_size: int = 4096,
) -> DataFrame:
    """Score rows with a predictor that is not a Spark model, in Arrow batches.

    ``make_predictor`` runs once per Python worker and returns a function
    mapping a 2-D array of feature rows to one number per row. ``features``
    names the numeric columns, in the predictor's order.
    """
    udf = predict_batch_udf(
        make_predictor, return_type=T.DoubleType(), batch_size=batch_size, input_tensor_shapes=[[len(features)]]
    )
    return df.withColumn(out, udf(F.array(*[F.col(c).cast("double") for c in features])))


def score_vectors_with_udf(
    df: DataFrame,
    make_predictor: Callable[[], Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]],
    features: str = "features",
    out: str = "prediction",
) -> DataFrame:
    """Score a vector column with a predictor that is not a Spark model, without making its rows dense.

    The predictor gets a batch as three equally long arrays, the row, position
    and value of every stored entry, and the number of rows; it returns one
    number per row. A row costs what it stores, however wide the encoding is.
    """

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        predict = make_predictor()
        for positions, values in batches:
            rows = np.repeat(np.arange(len(values)), [len(v) for v in values])
            entries = np.concatenate(positions.to_list()), np.concatenate(values.to_list())
            yield pd.Series(predict(rows, *entries, len(values)))

    vector = F.unwrap_udt(F.col(features))
    every = F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    return df.withColumn(out, score(F.coalesce(vector["indices"], every), vector["values"]))
