"""Shared helpers for jobs: logging and reuse of small results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlens.logs import log
from feedlens.session import materialize_small

__all__ = ["log", "reuse_small"]


def reuse_small(df: DataFrame) -> DataFrame:
    """Materialise a small result that several actions read (see
    ``feedlens.session.materialize_small``)."""
    return materialize_small(df)
