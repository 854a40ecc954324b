"""File-system helpers on the session's Hadoop file system (HDFS, object stores, local).

Job output is never deleted or overwritten here: every write goes to a
fresh folder, and readers pick the newest folder that finished.
"""

from __future__ import annotations

import os
import time
import uuid
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def children(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` that start with ``prefix`` (none if it is missing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` as a folder unless it exists."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def finished(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` committed (its success marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS}")


def fresh_name(prefix: str) -> str:
    """A new folder name that sorts after every earlier one: ``<prefix>=<millis>-<random>``."""
    return f"{prefix}={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file at ``path``; False if it exists already.

    Of several callers at once, one succeeds: the file system itself refuses
    to create the file twice.
    """
    p, fs = _fs(spark, path)
    fs.mkdirs(p.getParent())
    if fs.getUri().getScheme() == "file":
        try:
            os.close(os.open(unquote(urlparse(path).path), os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True


def copy_new(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a folder to ``dst``, which must not exist yet."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, src_fs = _fs(spark, src)
    d, dst_fs = _fs(spark, dst)
    if dst_fs.exists(d):
        raise FileExistsError(f"{dst} already exists and is never overwritten")
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, s, dst_fs, d, False, conf):
        raise OSError(f"could not copy {src} to {dst}")
