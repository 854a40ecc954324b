"""Repeatable train/test splits.

``keyed_split`` is a filter on a hash of the row key: no shuffle, no sort,
and the same rows on every run whatever the partitioning. ``stratified_split``
gives an exact test size with the class shares kept, without ever putting a
whole class into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefit.functions.hashing import unit_draw


def with_draw(df: DataFrame, key: str, seed: int = 42, out: str = "u") -> DataFrame:
    return df.withColumn(out, unit_draw(key, seed))


def keyed_split(
    df: DataFrame, key: str, seed: int = 42, test_share: float = 0.2
) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: a row is test when its key's draw is >= 1 - test_share.

    Copies of a row share a key and so always fall on the same side.
    """
    u = unit_draw(key, seed)
    cut = F.lit(1.0 - test_share)
    return df.filter(u < cut), df.filter(u >= cut)


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str | None = None):
    """Two-way split; with a key it is ``keyed_split``, else ``randomSplit``.

    ``randomSplit`` sizes are approximate and depend on the partitioning.
    """
    if key is not None:
        total = float(sum(weights))
        return keyed_split(df, key, seed, weights[1] / total)
    return df.randomSplit(list(weights), seed)


def _test_quotas(class_sizes: DataFrame, label: str, numerator: int, denominator: int) -> DataFrame:
    """Test rows per class: ceil(share * n) in all, shared by largest remainder.

    ``share`` is the exact fraction numerator/denominator, so the quotas use
    integer arithmetic only. Remainder ties go to the smaller label. The
    input has one row per class.
    """
    scaled = F.col("n") * F.lit(numerator)
    sized = class_sizes.select(
        label,
        "n",
        F.floor(scaled / F.lit(denominator)).cast("bigint").alias("base"),
        F.pmod(scaled, F.lit(denominator)).alias("remainder"),
    )
    everything = Window.partitionBy()
    by_remainder = Window.partitionBy().orderBy(F.col("remainder").desc(), F.col(label).asc())
    total = F.sum("n").over(everything)
    target = F.floor((total * F.lit(numerator) + F.lit(denominator - 1)) / F.lit(denominator))
    extra = target - F.sum("base").over(everything)
    return sized.select(
        label,
        "n",
        (F.col("base") + F.when(F.row_number().over(by_remainder) <= extra, 1).otherwise(0)).alias("quota"),
    )


def _join_on_class(left: DataFrame, right: DataFrame, label: str, cols=("quota",)) -> DataFrame:
    """Left join on the class, NULL matching NULL, adding ``cols`` of ``right``."""
    r = right.select(F.col(label).alias("_class"), *cols)
    return left.join(r, left[label].eqNullSafe(r["_class"]), "left").drop("_class")


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    test_numerator: int = 3,
    test_denominator: int = 10,
    seed: int = 21,
    buckets: int = 1 << 20,
    out: str = "is_test",
) -> DataFrame:
    """Add ``out``: an exact-size stratified test flag, the same on every run.

    With n rows the test set has ceil(share * n) rows, shared among classes
    by largest remainder. Within a class the test rows are those with the
    smallest draw u of their key (ties by key).

    No class is ever sorted in one task. Rows fall into ``buckets`` ranges of
    u; counts per (class, bucket) are aggregated with partial aggregation,
    and a running count over that table (one row per non-empty bucket) finds
    each class's boundary bucket. Only one row per class -- its boundary
    bucket, the rows before it and its quota -- is broadcast back. Rows below
    the boundary are test, rows above are train, and only the rows of the
    boundary bucket (about n / buckets per class) are ranked.
    """
    drawn = df.withColumn("_u", unit_draw(key, seed)).withColumn(
        "_bucket", F.floor(F.col("_u") * F.lit(buckets)).cast("int")
    )
    counts = drawn.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(label).agg(F.sum("_n").alias("n"))
    quotas = _test_quotas(sizes, label, test_numerator, test_denominator)
    running = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = _join_on_class(counts.withColumn("_through", F.sum("_n").over(running)), quotas, label)
    # The boundary bucket of a class is the first whose running count reaches
    # the quota; a zero quota puts the boundary below every bucket.
    reached = (
        cumulative.where(F.col("_through") >= F.col("quota"))
        .groupBy(label)
        .agg(F.min(F.struct("_bucket", (F.col("_through") - F.col("_n")).alias("_before"))).alias("b"))
    )
    boundary = (
        _join_on_class(reached, quotas, label)
        .select(
            label,
            F.when(F.col("quota") > 0, F.col("b._bucket")).otherwise(F.lit(-1)).alias("_edge"),
            F.when(F.col("quota") > 0, F.col("b._before")).otherwise(F.lit(0)).alias("_before"),
            "quota",
        )
    )
    # One row per class: small enough to broadcast whatever the table size.
    joined = _join_on_class(drawn, F.broadcast(boundary), label, ["_edge", "_before", "quota"])
    at_edge = F.col("_bucket") == F.col("_edge")
    settled = joined.where(~at_edge).withColumn(out, F.col("_bucket") < F.col("_edge"))
    rank_in_bucket = Window.partitionBy(label, "_bucket").orderBy("_u", key)
    ranked = joined.where(at_edge).withColumn(
        out, (F.col("_before") + F.row_number().over(rank_in_bucket)) <= F.col("quota")
    )
    cols = df.columns + [out]
    return settled.select(*cols).unionByName(ranked.select(*cols))

