"""A table with one current row per key, kept up by micro-batches.

Rows lie in buckets by key.  A micro-batch rewrites only the buckets that it
touches, into a folder of its own, and then lists where each bucket now is:

    version=<batch>/bucket=<n>/...   the buckets that the batch rewrote
    current/batch_id=<batch>/...     for every bucket, the batch that wrote it last

Readers go by the newest list, so they see whole batches only.  A batch that
comes again after a restart starts from the list before it and replaces its own
folders, so it changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import materialize_small
from feedlens.sources.fs import delete
from feedlens.streaming import sinks


class KeyedTable:
    """The table below ``base`` with the key columns ``keys``.

    ``merge`` is given the stored and the new rows of the touched buckets and
    returns one row per key.  Choose ``buckets`` so that one fits a task; an
    existing table keeps its number."""

    def __init__(self, base: str, keys: list[str], merge: Callable[[DataFrame], DataFrame], buckets: int = 32):
        self.base, self.keys, self.merge, self.buckets = base, keys, merge, buckets
        self._written: set[tuple[int, int]] = set()

    def _versions(self, spark: SparkSession, before: int) -> dict[int, int]:
        """For each bucket the batch that wrote it last, as listed before a batch."""
        last = sinks.previous_batch(spark, os.path.join(self.base, "current"), before)
        if last is None:
            return {}
        rows = spark.read.parquet(sinks.batch_dir(os.path.join(self.base, "current"), last)).collect()
        return {r["bucket"]: r["version"] for r in rows}

    def _path(self, bucket: int, version: int) -> str:
        return os.path.join(self.base, f"version={version}", f"bucket={bucket}")

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Merge the rows of one micro-batch into the table."""
        spark = changes.sparkSession
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        changes = materialize_small(changes.withColumn("bucket", bucket))
        touched = [r["bucket"] for r in changes.select("bucket").distinct().collect()]
        versions = self._versions(spark, batch_id)
        stored = [self._path(b, versions[b]) for b in touched if b in versions]
        rows = changes.drop("bucket")
        if stored:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*stored))
        if touched:
            (self.merge(rows).withColumn("bucket", bucket).repartition(len(touched), "bucket")
             .write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(self.base, f"version={batch_id}")))
        current = versions | dict.fromkeys(touched, batch_id)
        listed = spark.createDataFrame(list(current.items()), "bucket int, version long")
        sinks.write_batch(listed.coalesce(1), os.path.join(self.base, "current"), batch_id)
        self._drop_replaced(spark, versions, batch_id)
        self._written |= {(b, batch_id) for b in touched}

    def _drop_replaced(self, spark: SparkSession, versions: dict[int, int], batch_id: int) -> None:
        """Delete what this run wrote and earlier batches have replaced.  What
        the present batch replaces stays, as the batch may come again."""
        for bucket, version in [w for w in self._written if versions.get(w[0]) != w[1] and w[1] < batch_id]:
            delete(spark, self._path(bucket, version))
            self._written.discard((bucket, version))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The current rows; none before the first batch."""
        paths = [self._path(b, v) for b, v in self._versions(spark, 2 ** 62).items()]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
