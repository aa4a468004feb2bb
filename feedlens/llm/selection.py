"""Joins of texts with lists of ids, without moving texts that are not listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import work_path


#: Rows of a few numbers that may go to every task: some tens of megabytes.
FEW = 2_000_000


def few_or_joined(ids: DataFrame) -> DataFrame:
    """``ids``, to be sent to every task when there are at most ``FEW``; more
    are joined as usual."""
    return F.broadcast(ids) if ids.count() <= FEW else ids


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_id`` that no two rows share, whatever their doc_id.

    The rows are written with it to the shared folder: counted anew at each
    reading, a row could get another number."""
    path = work_path(docs.sparkSession, "row_ids")
    docs.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with each row's ``row_id`` as its doc_id, for operators that
    take rows with the same doc_id as one document."""
    return docs.withColumn("doc_id", F.col("row_id"))


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` but for the rows in ``rows`` (row_id)."""
    return docs.join(few_or_joined(rows.select("row_id")), "row_id", "left_anti").select(docs.columns)
