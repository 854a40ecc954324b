"""Feature engineering with stock ``pyspark.ml`` stages.

Every stage here is a standard MLlib estimator or transformer, so any
pipeline built from them saves and reloads as a ``PipelineModel`` and scores
on the executors. Category dictionaries are also available as plain
DataFrames for inspection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    PolynomialExpansion,
    RFormula,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.operators.profile import category_counts


def index_columns(
    cols: Sequence[str], outs: Sequence[str] | None = None, invalid: str = "error"
) -> StringIndexer:
    """One indexer for many columns: codes 0, 1, 2... by falling frequency.

    Ties are broken by the value in ascending order. ``invalid`` is what a
    NULL or unseen value does at transform time: ``error``, ``skip`` (drop
    the row) or ``keep`` (an extra code).
    """
    outs = list(outs) if outs else [f"{c}_index" for c in cols]
    return StringIndexer(
        inputCols=list(cols), outputCols=outs, stringOrderType="frequencyDesc", handleInvalid=invalid
    )


def index_column(col: str, out: str | None = None, invalid: str = "error") -> StringIndexer:
    """One column's codes by falling frequency, ties by value; an unseen value fails by default."""
    return StringIndexer(
        inputCol=col, outputCol=out or f"{col}_index", stringOrderType="frequencyDesc", handleInvalid=invalid
    )


def feature_names(df: DataFrame, features: str = "features") -> list[str]:
    """Names of a vector column's slots, from the attributes the encoders attach.

    One-hot slots read ``<column>_<value>``; numbers keep their column name.
    """
    meta = df.schema[features].metadata.get("ml_attr", {})
    attrs = meta.get("attrs", {})
    slots = [a for group in attrs.values() for a in group]
    names = [""] * int(meta.get("num_attrs", len(slots)))
    for a in slots:
        names[a["idx"]] = a.get("name", str(a["idx"]))
    return names


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value, code, rows)``: each value's code as an indexer assigns it.

    Codes follow falling row count, ties by value. NULL values are not coded.
    The values are sorted across tasks, and a value's code is its place in its
    task after those of earlier tasks, so a column may have any number of them.
    """
    counts = category_counts(df, cols).where(F.col("value").isNotNull())
    order = [F.col("column"), F.col("rows").desc(), F.col("value")]
    placed = counts.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("task", F.shiftright("at", 33))
    # One short row per task and column reaches the driver.
    parts = placed.groupBy("column", "task").agg(F.min("at").alias("first"), F.count("*").alias("n")).collect()
    shifts, before = [], {}
    for part in sorted(parts, key=lambda r: (r["column"], r["task"])):
        done = before.get(part["column"], 0)
        shifts.append((part["column"], part["task"], done - part["first"]))
        before[part["column"]] = done + part["n"]
    shifts = df.sparkSession.createDataFrame(shifts, "column string, task bigint, shift bigint")
    code = (F.col("at") + F.col("shift")).cast("int").alias("code")
    return placed.join(shifts, ["column", "task"]).select("column", "value", code, "rows")


SPARSE = 0  # how a stored vector marks that it lists only the places and values it holds


def formula_table(df: DataFrame, terms: Sequence[str], label: str, keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, ``label`` and the feature vector of an additive formula, without a dictionary on the driver.

    Text terms become indicators of every code of ``category_dictionary`` but
    the last, numbers pass, in the order of ``terms``: the features that
    ``formula_features`` gives when fitted on ``df``. The dictionary is joined
    to the rows. ``features`` is the stored form of a sparse vector; write the
    table and read it with ``FORMULA_FEATURES`` to get vectors. Rows need all
    terms present.
    """
    texts = [c for c in terms if dict(df.dtypes)[c] == "string"]
    codes = category_dictionary(df, texts).persist()
    sizes = {r["column"]: r["n"] for r in codes.groupBy("column").agg(F.count("*").alias("n")).collect()}
    entries, size = [], 0
    for c in terms:
        if c in texts:
            own = codes.where(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias(f"_{c}"))
            df = df.join(own, c)
            width = max(sizes.get(c, 1) - 1, 0)
            entry = F.when(F.col(f"_{c}") < width, F.struct((F.col(f"_{c}") + size).alias("at"), F.lit(1.0).alias("value")))
        else:
            width, value = 1, F.col(c).cast("double")
            entry = F.when(value != 0, F.struct(F.lit(size).alias("at"), value.alias("value")))
        entries.append(entry)
        size += width
    held = F.array_compact(F.array(*entries))
    vector = F.struct(
        F.lit(SPARSE).cast("tinyint").alias("type"), F.lit(size).alias("size"),
        held["at"].alias("indices"), held["value"].alias("values"),
    )
    return df.select(*keep, F.col(label).cast("double").alias("label"), vector.alias("features"))


FORMULA_FEATURES = [T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())]


def plain_wide_codes(df: DataFrame, cols: Sequence[str], most: int = 32) -> DataFrame:
    """Turn the codes of columns with more than ``most`` categories into plain numbers.

    A tree tries every grouping of a category's values only up to its number
    of bins; beyond that it can still split on the codes' order, which is by
    frequency.
    """
    kinds = {c: len(df.schema[c].metadata.get("ml_attr", {}).get("vals", [])) for c in cols}
    return df.withColumns({c: F.col(c) + F.lit(0.0) for c, n in kinds.items() if n > most})


def one_hot(cols: Sequence[str], outs: Sequence[str] | None = None, drop_last: bool = True) -> OneHotEncoder:
    """k codes become k - 1 indicators; the last code is all zeros."""
    outs = list(outs) if outs else [f"{c}_vec" for c in cols]
    return OneHotEncoder(inputCols=list(cols), outputCols=outs, dropLast=drop_last, handleInvalid="error")


def assemble_features(cols: Sequence[str], out: str = "features", invalid: str = "error") -> VectorAssembler:
    """Concatenate numbers and vectors in the given order into one vector."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=invalid)


def formula_features(
    formula: str, features: str = "features", label: str = "label", invalid: str = "skip"
) -> RFormula:
    """R-style formula: strings become indicators (one value as baseline), numbers pass.

    With ``invalid="skip"`` a row holding a category value not seen in
    fitting is dropped at transform time.
    """
    return RFormula(formula=formula, featuresCol=features, labelCol=label, handleInvalid=invalid)


def polynomial_features(cols: Sequence[str], degree: int = 2, out: str = "poly") -> Pipeline:
    """All monomials of ``cols`` up to ``degree``, with no constant term."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(cols), outputCol=f"{out}_in", handleInvalid="error"),
            PolynomialExpansion(degree=degree, inputCol=f"{out}_in", outputCol=out),
        ]
    )


def fit_pipeline(df: DataFrame, stages: Sequence) -> PipelineModel:
    """Fit the stages in order into one reusable transform."""
    return Pipeline(stages=list(stages)).fit(df)


def vector_column(col: str | Column) -> Column:
    """A vector column as ``array<double>``, for output and comparison."""
    return vector_to_array(F.col(col) if isinstance(col, str) else col, "float64")
