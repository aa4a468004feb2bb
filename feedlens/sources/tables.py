"""Parquet tables stored as ``<root>/<name>.parquet`` (a file or a folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedlens.sources.fs import file_stamps, is_file


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a small input at least as many partitions as there are task slots.

    A table stored as one small file scans as one partition, which would put
    per-row text work on a single core.  Large inputs already scan as many
    splits, and are returned unchanged (no extra shuffle).  Column pruning
    still reaches the scan below the repartition.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, root: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Batch read of one table; columns are pruned by the callers' selects.

    ``spread_rows`` applies :func:`spread`, for jobs with heavy per-row work.
    """
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if spread_rows else df


def table_signature(spark: SparkSession, root: str, name: str) -> str:
    """A digest of a table's files (paths, sizes, modification times).

    It changes whenever the table's content is rewritten, so it can key
    results derived from the table, such as a fitted model.
    """
    parts = file_stamps(spark, table_path(root, name))
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]


#: Bytes of files in one micro-batch; a single larger file is a batch by itself.
BATCH_BYTES = 1 << 30
#: The same where one task gathers the micro-batch into one output file.
ONE_FILE_BATCH_BYTES = 1 << 28


def bounded(reader: DataStreamReader, max_files: int | None = None,
            one_file: bool = False) -> DataStreamReader:
    """A file stream whose micro-batches are limited by files or by bytes."""
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", min(BATCH_BYTES, ONE_FILE_BATCH_BYTES) if one_file else BATCH_BYTES)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None,
                 spread_rows: bool = False, one_file: bool = False) -> DataFrame:
    """Streaming read of one table with the schema taken from its footer.

    A table folder is watched for new files.  A single-file table is read
    through its parent folder with a file-name filter, since a file stream
    source needs a folder; such a stream delivers each batch as one
    partition, so ``spread_rows`` spreads it over the task slots before
    heavy per-row work.

    A micro-batch takes files of about ``BATCH_BYTES`` in all, or at most
    ``max_files_per_trigger``, so that a catch-up run is many bounded batches.
    With ``one_file`` they take about ``ONE_FILE_BATCH_BYTES``, for jobs that
    write each batch as one file, hence in one task.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = bounded(spark.readStream.schema(schema), max_files_per_trigger, one_file)
    if is_file(spark, path):
        stream = (reader.option("pathGlobFilter", os.path.basename(path))
                  .parquet(os.path.dirname(path)))
        if spread_rows:
            stream = stream.repartition(spark.sparkContext.defaultParallelism)
        return stream
    return reader.parquet(path)
