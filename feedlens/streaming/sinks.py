"""Per-batch folder sinks and readers for their output."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.logs import log
from feedlens.sources.fs import child_names

BATCH_COLUMN = "batch_id"


def batch_dir(base: str, batch_id: int) -> str:
    return os.path.join(base, f"{BATCH_COLUMN}={batch_id}")


def write_batch(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet",
                files: int | None = None, options: dict | None = None) -> None:
    """Write one micro-batch to its own folder, replacing any earlier attempt.

    ``files`` gathers the batch into that many files (one per batch for an
    archive); the work before the gather stays parallel.
    """
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").format(fmt).options(**(options or {})).save(batch_dir(base, batch_id))


def preview(df: DataFrame, n: int, label: str) -> None:
    """Print the first ``n`` records of a batch (a limited read)."""
    rows = df.limit(n).collect()
    log.info("%s: first %d records", label, len(rows))
    for r in rows:
        print(r[0] if len(r) == 1 else r)


def console_preview(stream: DataFrame, n: int = 10, checkpoint: str | None = None):
    """Print the first ``n`` records of each micro-batch (a console sink)."""
    writer = stream.writeStream.format("console").option("numRows", n).option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def foreach_batch_dirs(base: str, fmt: str = "parquet", files: int | None = None,
                       transform: Callable[[DataFrame], DataFrame] | None = None,
                       show: int = 0, options: dict | None = None):
    """A ``foreachBatch`` function writing each batch to ``base/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        write_batch(out, base, batch_id, fmt, files, options)
        if show:
            preview(batch.sparkSession.read.format(fmt).options(**(options or {}))
                    .load(batch_dir(base, batch_id)), show, f"batch {batch_id}")
    return write


def read_batches(spark: SparkSession, base: str, fmt: str = "parquet",
                 schema=None) -> DataFrame:
    """All batch folders under ``base``; ``batch_id`` comes from the folder names."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(base)


def latest_per_key(log_rows: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """The newest row per key from an update log (highest ``order``, default
    the batch id).  Partial maxima merge map-side, so hot keys do not pile
    into one task."""
    order = order or [BATCH_COLUMN]
    others = [c for c in log_rows.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return log_rows.groupBy(*keys).agg(best.alias("_w")).select(*keys, "_w.*")


def previous_batch(spark: SparkSession, base: str, batch_id: int) -> int | None:
    """The highest batch id below ``batch_id`` that has a folder under ``base``."""
    prefix = f"{BATCH_COLUMN}="
    ids = [int(name[len(prefix):]) for name in child_names(spark, base) if name.startswith(prefix)]
    earlier = [i for i in ids if i < batch_id]
    return max(earlier) if earlier else None


