"""Small file-system calls through Hadoop's FileSystem API.

Paths may live on any Hadoop-compatible file system (HDFS, object stores,
local disk), so the calls go through the session's Hadoop configuration
rather than Python's ``os`` module.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def move_folder(spark: SparkSession, path: str, target: str) -> bool:
    """Give a folder this process created in the same run another path; False if it does not exist."""
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.rename(p, _path(spark, target)[1]))


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (never an input path)."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority added)."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table is there as a whole: a single file, or a folder that Spark finished writing."""
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and (bool(fs.getFileStatus(p).isFile()) or exists(spark, f"{path}/_SUCCESS"))
