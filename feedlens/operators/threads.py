"""Conversations: statuses joined by their replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.components import connected_components


def reply_threads(statuses: DataFrame) -> DataFrame:
    """``status_id, thread_id, statuses, accounts`` for every distinct status.

    A thread is all posts that replies join, in either direction and through
    any number of others, be they captured or only replied to.  ``thread_id`` is
    its lowest post id, ``statuses`` counts its captured posts and ``accounts``
    their authors.  A status without replies is a thread of its own.
    """
    links = (statuses.where("in_reply_to_status_id IS NOT NULL")
             .select(F.col("status_id").alias("a"), F.col("in_reply_to_status_id").alias("b")))
    threads = connected_components(links).select(F.col("node").alias("status_id"), F.col("component").alias("thread"))
    authors = (statuses.select("status_id", F.col("user.id").alias("user_id")).distinct()
               .join(threads, "status_id", "left")
               .select("status_id", "user_id", F.coalesce("thread", "status_id").alias("thread_id")))
    sizes = authors.groupBy("thread_id").agg(F.count_distinct("status_id").alias("statuses"),
                                             F.count_distinct("user_id").alias("accounts"))
    return (authors.select("status_id", "thread_id").distinct().join(sizes, "thread_id")
            .select("status_id", "thread_id", "statuses", "accounts"))
