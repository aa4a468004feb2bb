"""Language counts and rankings.

``lang`` values are compared as exact strings ('en' and 'en-gb' differ) and
null is a group of its own.  The number of language codes is bounded, so
grouped language results are small and may be ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.ranking import rank_all, top_k


def frequent_first():
    return [F.col("cnt").desc(), F.col("lang").asc_nulls_last()]


def rarest_first():
    return [F.col("cnt").asc(), F.col("lang").asc_nulls_last()]


def language_counts(df: DataFrame, lang: str = "lang") -> DataFrame:
    """Rows per language value, null included."""
    return df.groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("cnt"))


def languages_ranked(counts: DataFrame) -> DataFrame:
    """All languages, most frequent first, with a 1-based rank."""
    return rank_all(counts, frequent_first()).select("rank", "lang", "cnt")


def rarest_languages(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` rarest languages, rarest first."""
    return top_k(counts, rarest_first(), k).select("rank", "lang", "cnt")


def language_shares(counts: DataFrame) -> DataFrame:
    """Each language's count and its share of the total."""
    total = counts.select(F.sum("cnt")).scalar()
    return counts.select("lang", "cnt", (F.col("cnt") / total).alias("share"))


def filter_languages(df: DataFrame, langs, lang: str = "lang") -> DataFrame:
    """Rows whose language is exactly one of ``langs``; null is dropped."""
    return df.where(F.col(lang).isin(list(langs)))
