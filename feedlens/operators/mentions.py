"""Mention extraction, counting and ranking.

A mention is a whole space-separated token that starts with ``@`` and has
more than one character, kept exactly as written: ``@bob``, ``@Bob`` and
``@bob:`` are three keys and ``(@bob)`` is none.  Every occurrence counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import is_mention, mentions, space_tokens
from feedlens.operators.ranking import top_k, top_k_per_group


def mention_order():
    """Count descending, then mention ascending by code point."""
    return [F.col("cnt").desc(), F.col("mention").asc()]


def mention_occurrences(df: DataFrame, text: str = "text",
                        keep: tuple[str, ...] = ("status_id",)) -> DataFrame:
    """One row per mention occurrence: ``keep`` columns, ``pos`` and ``mention``.

    ``pos`` is the 0-based index among the pieces of the split, empty pieces
    counted.  Null text gives no rows.
    """
    exploded = df.select(*keep, F.posexplode(space_tokens(text)).alias("pos", "mention"))
    return exploded.where(is_mention(F.col("mention")))


def mention_tokens(df: DataFrame, text: str = "text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per mention occurrence with just the token (and ``keep``)."""
    return df.select(*keep, F.explode(mentions(text)).alias("mention"))


def hour_hashtags(statuses: DataFrame) -> DataFrame:
    """``hour, hashtag, status_id``: the hashtags of each status, each once.

    A hashtag is the longest run of letters, numbers and ``_`` after a ``#`` in
    the lower-cased text; the hour is that of ``created_at`` in UTC."""
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"#([\p{L}\p{N}_]+)"), F.lit(1))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600)
    return statuses.select(hour.alias("hour"), F.explode(F.array_distinct(found)).alias("hashtag"), "status_id")


def mention_counts(mention_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per mention (and per ``by``); partial counts combine map-side."""
    return mention_rows.groupBy(*by, "mention").agg(F.count(F.lit(1)).alias("cnt"))


def top_mentions(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` mentions with the highest count, ties by mention (code point)."""
    return top_k(counts, mention_order(), k).select("rank", "mention", "cnt")


def top_mentions_by(counts: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned tokens within each ``by`` value."""
    ranked = top_k_per_group(counts, [by], mention_order(), k)
    return ranked.select(by, "rank", "mention", "cnt")


def approx_distinct_mentions(mention_rows: DataFrame, by: tuple[str, ...] = (),
                             rsd: float = 0.01) -> DataFrame:
    """Exact occurrences and a HyperLogLog++ estimate of distinct mentions.

    ``rsd`` is the relative standard deviation of the estimate; at 0.01 a
    5% error is five standard deviations.  The sketches merge map-side, so a
    dominant group costs no more than any other.
    """
    return mention_rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.approx_count_distinct("mention", rsd).cast("double").alias("distinct_estimate"))


def approx_heavy_hitters(mention_rows: DataFrame, support: float = 0.005,
                         error: float = 0.0005) -> DataFrame:
    """Mentions whose share of all occurrences may reach ``support``.

    Spark's frequent-items sketch, merged map-side, overcounts a mention by at
    most 3.5 occurrences in as many as it has counters, here ``error * N`` (N =
    all occurrences).  Returned: every mention with ``est_cnt >= support * N``;
    that includes all mentions at or above ``support * N`` and none below
    ``(support - error) * N``.
    """
    most = int(1 / (support - error)) + 1
    counters = max(most, int(-(-3.5 // error)))
    found = mention_rows.agg(F.count("mention").alias("n"),
                             F.expr(f"approx_top_k(mention, {most}, {counters})").alias("top"))
    return (found.select("n", F.inline("top").alias("mention", "est_cnt"))
            .where(F.col("est_cnt") >= F.lit(support) * F.col("n"))
            .select("mention", F.col("est_cnt").cast("double").alias("est_cnt")))
