"""Listing and existence checks on any Hadoop-supported path (local, HDFS,
object stores), through the session's Hadoop configuration.

This is the one place that reaches the JVM from Python: Spark has no public
Python API for file listing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def file_stamps(spark: SparkSession, path: str) -> list[str]:
    """``path|size|modified`` for every file below ``path``."""
    fs, hpath = _fs(spark, path)
    files = fs.listFiles(hpath, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return out


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or a folder with all it holds."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
