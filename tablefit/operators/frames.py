"""Row and column operators on whole tables: renames, casts, trims, dedup."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_columns(df: DataFrame, cols: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Project columns; a mapping gives ``{source: alias}``."""
    if isinstance(cols, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in cols.items()])
    return df.select(*cols)


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; the stored names are not used."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*cols)


def years_since(df: DataFrame, col: str, out: str, as_of: int = 2023) -> DataFrame:
    """Add ``as_of - col``; the base year is a fixed constant, not today."""
    return df.withColumn(out, F.lit(as_of) - F.col(col))


def cast_columns(df: DataFrame, cols: Iterable[str], to: str) -> DataFrame:
    """Cast named columns with ``try_cast``: a value that does not convert is NULL."""
    return df.withColumns({c: F.col(c).try_cast(to) for c in cols})


def cast_by_type(df: DataFrame, source: str = "bigint", to: str = "double") -> DataFrame:
    """Cast every column of one type to another, in a single projection."""
    return df.withColumns({c: F.col(c).cast(to) for c, t in df.dtypes if t == source})


def select_by_type(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the ``string``, ``double`` or ``numeric`` columns, less ``exclude``."""
    skip = set(exclude)
    out = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        dt = field.dataType
        if kind == "string" and isinstance(dt, T.StringType):
            out.append(field.name)
        elif kind == "double" and isinstance(dt, T.DoubleType):
            out.append(field.name)
        elif kind == "numeric" and isinstance(dt, T.NumericType):
            out.append(field.name)
        elif kind == "non_string" and not isinstance(dt, T.StringType):
            out.append(field.name)
    return out


def filter_below(df: DataFrame, bounds: Mapping[str, float]) -> DataFrame:
    """Keep rows strictly below every bound; a NULL compared fails and drops out."""
    cond = None
    for col, bound in bounds.items():
        c = F.col(col) < F.lit(bound)
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def exclude_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Remove rows holding one of ``values``; NULLs are removed with them."""
    return df.filter(~F.col(col).isin(list(values)))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a NULL (or NaN) in any of ``subset``, default all columns."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def drop_repeats(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in every column count once.

    Without ``key`` the grouping is on every column with no aggregate
    function, which plans as a hash aggregate with partial aggregation on
    every task, so most copies vanish before the shuffle. With ``key`` one
    arbitrary row per key is kept; that plans as a sort-based aggregate of
    ``first()`` values and is only needed when rows sharing a key may differ.
    """
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()


def first_null_reason(cols: Sequence[str]):
    """Name of the first of ``cols`` that is NULL on the row, else NULL."""
    expr = None
    for c in cols:
        expr = (F.when if expr is None else expr.when)(F.col(c).isNull(), F.lit(c))
    return expr if expr is not None else F.lit(None).cast("string")


def sort_rows(df: DataFrame, cols: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Global sort; NULLs first when ascending and last when descending.

    Plans as a range-partitioned sort, so no task holds the whole table.
    """
    asc = [ascending] * len(cols) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(c).asc_nulls_first() if a else F.col(c).desc_nulls_last() for c, a in zip(cols, asc)])


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None, ascending: bool = True) -> DataFrame:
    """The first ``n`` rows; with an order, the top ``n`` by a per-task top-n merged once."""
    if order_by:
        return sort_rows(df, order_by, ascending).limit(n)
    return df.limit(n)


def in_short_parts(rows: DataFrame, key: str, most: int = 500_000) -> DataFrame:
    """``rows`` in partitions of about ``most`` rows, or as they are if none is longer.

    A cached partition is read by one task whole. A file's part that is small on disk
    can hold very many rows, and all rows can lie in one part beside many empty ones.
    """
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"))
    whole, longest = sizes.agg(F.sum("n"), F.max("n")).first()
    if (longest or 0) <= most:
        return rows
    return rows.repartition(max(math.ceil(whole / most), rows.rdd.getNumPartitions()), key)
