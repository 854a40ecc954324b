"""Tables that many writers append to: every append is a folder, and merges keep reading fast.

Layout under a table's folder:

* ``append=<time>-<random>/``        - the rows of one append
* ``merge=<time>-<random>/rows/``    - all rows up to a merge, in few files
* ``merge=<time>-<random>/names/``   - the appends that these rows come from; written last

Readers take the newest merge that finished and the appends it lacks, so they
see the same rows before and after a merge, and one that breaks off changes
nothing. Nothing is overwritten or deleted: merged appends stay until someone
removes them, but are not opened again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablefit.sources.fs import children, finished, fresh_name


def append_rows(rows: DataFrame, table: str) -> None:
    """Add ``rows`` to the table; several writers may do so at once."""
    rows.write.mode("errorifexists").parquet(f"{table}/{fresh_name('append')}")


def _merged(spark: SparkSession, table: str) -> tuple[list[str], set[str]]:
    """The folder of the newest merge's rows, if there is one, and the appends they hold."""
    for name in reversed(children(spark, table, "merge=")):
        names = f"{table}/{name}/names"
        if finished(spark, names):
            return [f"{table}/{name}/rows"], {r.name for r in spark.read.schema("name string").parquet(names).collect()}
    return [], set()


def _folders(spark: SparkSession, table: str) -> tuple[list[str], list[str], set[str]]:
    """What a reader opens, the appends among it, and those merged already."""
    merged, known = _merged(spark, table)
    new = [n for n in children(spark, table, "append=") if n not in known and finished(spark, f"{table}/{n}")]
    return [*merged, *(f"{table}/{n}" for n in new)], new, known


def read_appended(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows appended so far; none if the table doesn't exist yet."""
    folders, _, _ = _folders(spark, table)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_appends(spark: SparkSession, table: str, schema: T.StructType, rows_per_file: int = 1_000_000) -> int:
    """Fold the rows of all finished appends into few files; returns how many appends were new.

    Without new appends nothing is written. Appends that arrive meanwhile are
    left to the next merge.
    """
    folders, new, known = _folders(spark, table)
    if not new:
        return 0
    rows = spark.read.schema(schema).parquet(*folders)
    files = max(1, -(-rows.count() // rows_per_file))
    merge = f"{table}/{fresh_name('merge')}"
    rows.repartition(files).write.parquet(f"{merge}/rows")
    names = spark.createDataFrame([(n,) for n in sorted(known.union(new))], "name string")
    names.coalesce(1).write.parquet(f"{merge}/names")
    return len(new)
