"""Ranking helpers: global top-k and an exact, skew-safe top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order``.

    Only for small results (grouped counts over a bounded key such as a
    language code): the window has no partition key, so it runs in one task.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so nothing large moves.
    """
    head = df.orderBy(*order).limit(k)
    return rank_all(head, order, rank_col)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order).

    Spark plans ``row_number() <= k`` as a partial per-partition group limit
    before the shuffle on ``group`` and a final one after it, so each map
    task sends at most ``k`` rows per group: a group holding most of the
    rows (one language can dominate) costs no more than any other.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
