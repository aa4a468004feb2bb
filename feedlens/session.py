"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "feedlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution stays on (coalescing small shuffles and splitting
    skewed partitions at run time); timestamps are read and written in UTC;
    streaming state lives in RocksDB; the web UI is off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Running counts keep one state row per key (every distinct mention);
        # RocksDB keeps that state off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    When the session has none (a local run or a test), one fresh local folder
    per application is created and registered as the checkpoint folder, so
    later calls and ``DataFrame.checkpoint`` use the same place.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="feedlens-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def materialize_small(df):
    """Compute a small result once for several readers.

    It is written to the session's checkpoint folder, which cuts its lineage
    and survives the loss of an executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A new folder path for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "feedlens", job,
                        uuid.uuid4().hex[:12], *parts)


@contextmanager
def short_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """What runs inside gets at most ``rows`` rows in an Arrow batch.  Rows with
    whole texts or long lists are large, so that a batch of the usual length,
    held by Spark and by Python, would take up to hundreds of megabytes in
    every task."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
