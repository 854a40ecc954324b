"""Where jobs keep what they write.

Jobs that write tables, models, run rows or stream checkpoints put them
under one workspace folder. By default that folder lives inside the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``; a caller
may pass any other shared folder instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` and falls back to the folder set with
    ``SparkContext.setCheckpointDir``. Raises when neither is set: a job
    must never fall back to a folder local to one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for "
            "checkpoints and job output, or pass a workspace folder explicitly"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str, root: str | None = None) -> str:
    """A folder for job output: ``<root>/tablefit/<parts...>``.

    ``root`` defaults to the session's checkpoint folder.
    """
    base = (root or checkpoint_root(spark)).rstrip("/")
    return "/".join([base, "tablefit", *parts])


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of input tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def output_path(spark: SparkSession, kind: str, name: str, data_dir: str) -> str:
    """Default folder for a job's output, one per input folder.

    The input folder's path is hashed into the name, so jobs run over
    different inputs never write to the same table.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return workspace(spark, kind, name, tag)
