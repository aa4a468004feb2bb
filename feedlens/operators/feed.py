"""Operators over raw feed lines ``(path, line_no, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sources.lines import batch_time, id_is_valid

DECODED_COLUMNS = ("path", "line_no", "status_id", "created_at", "lang", "text",
                   "user_id", "user_name", "screen_name", "in_reply_to_status_id",
                   "retweet_count", "favorite_count")


def decoded_statuses(parsed: DataFrame) -> DataFrame:
    """Typed status rows, one per record line."""
    return parsed.where("is_record").select(*DECODED_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that cannot become a status, with the reason and the line unchanged.

    ``parsed`` must carry ``value`` (see ``parse_status_lines(keep_value=True)``).
    """
    reason = (F.when(~F.col("is_record"), F.lit("not_object"))
              .when(~id_is_valid(F.col("raw_id")), F.lit("bad_id")))
    return (parsed.select("path", "line_no", reason.alias("reason"), "value")
            .where(F.col("reason").isNotNull()))


def batch_counts(parsed: DataFrame) -> DataFrame:
    """Per feed file: batch time, lines, records and bad lines."""
    counts = parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_record").alias("records"))
    return counts.select("path", batch_time(F.col("path")).alias("batch_time"),
                         "lines", "records", (F.col("lines") - F.col("records")).alias("bad"))


def exploration_counts(parsed: DataFrame, langs=("en", "fr", "es")) -> DataFrame:
    """Lines, records, records in ``langs`` and complete ones, in one pass."""
    in_langs = F.col("is_record") & F.col("lang").isin(list(langs))
    complete = in_langs & F.col("screen_name").isNotNull() & F.col("text").isNotNull()
    return parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_record").alias("records"),
        F.count_if(in_langs).alias("en_fr_es"),
        F.count_if(complete).alias("complete"))
