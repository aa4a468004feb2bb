"""Exploration helpers: projections, completeness, totals, sampling rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import space_tokens


def sql_view(spark: SparkSession, df: DataFrame, sql: str, name: str = "posts") -> DataFrame:
    """Name ``df`` as a temporary view and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)


def project_text(df: DataFrame) -> DataFrame:
    """Language and text only."""
    return df.select("lang", "text")


def project_nested(df: DataFrame, handle: str = "user.screen_name") -> DataFrame:
    """Language, the author's handle lifted out of the ``user`` struct, and text."""
    return df.select("lang", F.col(handle).alias("screen_name"), "text")


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null in ``columns`` (default: all); ``""`` and ``"N/A"`` stay."""
    return df.na.drop("any", subset=columns)


def tokenize(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-empty space-separated token (column ``token``)."""
    tokens = df.select(*keep, F.explode(space_tokens(text)).alias("token"))
    return tokens.where(F.col("token") != "")


def mention_total(mention_rows: DataFrame) -> int:
    """Number of mention occurrences."""
    return mention_rows.count()


def language_total(df: DataFrame, lang: str = "lang") -> int:
    """Number of language groups, the null group included."""
    return df.select(lang).distinct().count()


def row_counts(df: DataFrame, stages: dict[str, Column]) -> DataFrame:
    """Rows at several stages in one pass: ``loaded`` plus one count per condition."""
    return df.agg(F.count(F.lit(1)).alias("loaded"),
                  *[F.count_if(cond).alias(name) for name, cond in stages.items()])


def take_rows(df: DataFrame, n: int, order: list | None = None) -> DataFrame:
    """The first ``n`` rows; give ``order`` for a repeatable choice."""
    return (df.orderBy(*order) if order else df).limit(n)


def preview(df: DataFrame, n: int = 20, width: int = 20) -> DataFrame:
    """The first ``n`` rows as strings cut to ``width`` characters, like ``show``."""
    def cell(c: str) -> Column:
        s = F.col(c).cast("string")
        return F.when(F.length(s) > width, F.concat(F.substring(s, 1, width - 3), F.lit("...")))\
            .otherwise(s).alias(c)
    return df.limit(n).select(*[cell(c) for c in df.columns])
