"""Profiles of a table: summaries, category counts, shapes, distinct counts.

Each profile is one aggregation job. Summaries of several columns are
computed in one pass by unpivoting to ``(column, value)`` first, so the
number of jobs does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _long_values(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot ``cols`` to rows of ``(column, value)``."""
    return df.select(*[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        ids=[], values=list(cols), variableColumnName="column", valueColumnName="value"
    )


def _long_by(df: DataFrame, key: str, cols: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot ``cols`` to rows of ``(key, column, value)``."""
    return df.select(key, *[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        ids=[key], values=list(cols), variableColumnName="column", valueColumnName="value"
    )


def running_counts(df: DataFrame, group: str, value: str, parts: int | None = None) -> DataFrame:
    """Per distinct ``value`` of each ``group``: how many rows are <= it, and the group's total.

    Returns ``(group, value, rows, at_most, total)``. Repeated values collapse on
    every task first; the distinct values are then range-partitioned, each
    partition's count per group is added up into a table of partitions x
    groups, and those offsets are added back to a running count inside each
    partition. No task ever holds more than its own range of values, however
    many distinct values a group has. The ranged counts are checkpointed:
    both uses must see the same ranges.
    """
    spark = df.sparkSession
    parts = parts or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(parts, group, value).withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint()
    per_part = ranged.groupBy(group, "_part").agg(F.sum("_n").alias("_part_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    offsets = per_part.select(
        group,
        "_part",
        F.coalesce(F.sum("_part_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_part_n").over(whole).alias("total"),
    )
    within = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    # One row per (group, partition): bounded by the partition count.
    return ranged.join(F.broadcast(offsets), [group, "_part"]).select(
        group,
        value,
        F.col("_n").alias("rows"),
        (F.col("_offset") + F.sum("_n").over(within)).alias("at_most"),
        "total",
    )


def summarize(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample stddev, min, quartiles and max of numeric columns.

    One row per column; NULLs are ignored by every statistic and the sample
    standard deviation is NULL below two values.

    With ``exact`` a quartile p is the smallest value v with at least a share
    p of the non-null values <= v. It is found from value counts: each task
    first collapses repeated values, then a distributed running count over
    each column's distinct values (``running_counts``) picks the quartiles.
    Without ``exact`` the quartiles come from ``percentile_approx`` sketches,
    merged across tasks, whose rank error is at most 1/accuracy of the count.
    """
    long = _long_values(df, cols, "double")
    v = F.col("value")
    stats = long.groupBy("column").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    probs = ((0.25, "q25"), (0.5, "median"), (0.75, "q75"))
    if exact:
        ranked = running_counts(long.where(v.isNotNull()), "column", "value")
        quartiles = ranked.groupBy("column").agg(
            *[F.min(F.when(F.col("at_most") >= F.lit(p) * F.col("total"), v)).alias(name) for p, name in probs]
        )
    else:
        quartiles = long.groupBy("column").agg(
            *[F.percentile_approx(v, p, accuracy).alias(name) for p, name in probs]
        )
    out = stats.join(quartiles, "column", "left")
    return out.select(
        "column",
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        *[F.col(name).cast("double").alias(name) for _, name in probs],
        "max",
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Count, nulls and statistics of every top-level column of numbers or text.

    Numbers get the statistics of ``summarize``, with NaN taken as null; text
    gets its first and last value in code-point order (``min_text``,
    ``max_text``). Columns of other types have no row.
    """
    numbers = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType)]
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    statistics = ["mean", "stddev", "min", "q25", "median", "q75", "max"]
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    v = F.col("value")
    parts = []
    if numbers:
        values = df.select(*[F.nullif(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in numbers])
        nulls = _long_values(values, numbers, "double").groupBy("column").agg(F.count_if(v.isNull()).alias("nulls"))
        parts.append(
            summarize(values, numbers)
            .join(nulls, "column")
            .select("column", "count", "nulls", *statistics, no_text.alias("min_text"), no_text.alias("max_text"))
        )
    if texts:
        parts.append(
            _long_values(df, texts, "string")
            .groupBy("column")
            .agg(
                F.count(v).alias("count"),
                F.count_if(v.isNull()).alias("nulls"),
                *[F.first(no_number).alias(s) for s in statistics],
                F.min(v).alias("min_text"),
                F.max(v).alias("max_text"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def drift_from_whole(df: DataFrame, period: str, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """How far each period's values lie from the whole table's, column by column.

    Returns ``(period, column, rows, nulls, distance)``. For numbers the
    distance is the largest gap between the two cumulative shares; for text,
    half the summed differences between the shares of each value. It is null
    where a period holds only nulls. Values are counted before they are
    compared, so a common value costs no more than a rare one.
    """
    v = F.col("value")
    words = _long_by(df, period, texts, "string")
    figures = _long_by(df, period, numbers, "double")
    sizes = [
        long.groupBy(period, "column").agg(F.count(F.lit(1)).alias("rows"), F.count_if(v.isNull()).alias("nulls"))
        for long in (words, figures)
    ]

    # A period's cumulative share only steps at its own values, so the widest
    # gap lies at one of them or just before it.
    figures = figures.where(v.isNotNull())
    whole = running_counts(figures, "column", "value").select(
        "column", "value", (F.col("at_most") / F.col("total")).alias("upto"),
        ((F.col("at_most") - F.col("rows")) / F.col("total")).alias("below"),
    )
    own = running_counts(figures.withColumn("group", F.struct(period, "column")), "group", "value").select(
        "group.*", "value", (F.col("at_most") / F.col("total")).alias("own_upto"),
        ((F.col("at_most") - F.col("rows")) / F.col("total")).alias("own_below"),
    )
    gap = F.greatest(F.abs(F.col("own_upto") - F.col("upto")), F.abs(F.col("own_below") - F.col("below")))
    steps = own.join(whole, ["column", "value"]).groupBy(period, "column").agg(F.max(gap).alias("distance"))

    # Values missing from a period add their whole share; those present add the rest.
    words = words.where(v.isNotNull())
    counts = words.groupBy("column", "value", period).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("all_n", F.sum("n").over(Window.partitionBy("column", "value")))
    period_total = words.groupBy("column", period).agg(F.count(F.lit(1)).alias("period_n"))
    total = words.groupBy("column").agg(F.count(F.lit(1)).alias("total_n"))
    share = F.col("all_n") / F.col("total_n")
    moved = F.sum(F.abs(F.col("n") / F.col("period_n") - share) - share)
    shares = counts.join(period_total, ["column", period]).join(total, "column")
    shares = shares.groupBy(period, "column").agg(F.greatest(F.lit(0.0), (moved + 1) / 2).alias("distance"))
    return sizes[0].union(sizes[1]).join(steps.unionByName(shares), [period, "column"], "left").select(
        period, "column", "rows", "nulls", "distance"
    )


def value_counts(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """Rows per distinct value of ``col``; NULL is one value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``, NULL included."""
    return df.select(col).distinct()


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per value of each of ``cols`` in one job: ``(column, value, rows)``.

    Map-side partial aggregation collapses a hot value to one row per task
    before the shuffle, so a value holding a third of the table costs no
    more than any other.
    """
    long = _long_values(df, cols, "string")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct(df: DataFrame, cols: Sequence[str], log_size: int = 14) -> DataFrame:
    """HyperLogLog estimates of the distinct non-null values of each column.

    One pass; a column's sketch grows to at most ``2 ** log_size`` entries,
    which gives an error of about 1%. A sketch lists the values themselves
    while they are few, so small counts come out exact.
    """
    row = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), log_size)).alias(c) for c in cols])
    return row.unpivot(ids=[], values=list(cols), variableColumnName="column", valueColumnName="approx_distinct")


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """``(table_name, rows, columns)``; nested columns count once."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Shapes of several tables as one DataFrame."""
    out = None
    for name, df in tables.items():
        s = table_shape(df, name)
        out = s if out is None else out.unionByName(s)
    return out
