"""A daily archive made from the many small files of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.logs import log
from feedlens.sources.fs import child_names
from feedlens.sources.lines import batch_time, is_json_object, trimmed

COLUMNS = ["day", "path", "line_no", "value"]


def first_records(lines: DataFrame) -> DataFrame:
    """Each distinct record line where it came first: ``day, path, line_no,
    value``.  Lines that are not one JSON object are left out.  The first is
    that of the earliest batch, then the least path and line number."""
    kept = lines.where(is_json_object(trimmed(F.col("value"))))
    place = F.struct(batch_time(F.col("path")).alias("time"), "path", "line_no")
    return (kept.groupBy("value").agg(F.min(place).alias("first"))
            .select(F.expr("date_add(DATE'1970-01-01', CAST(unix_seconds(first.time) DIV 86400 AS INT))").alias("day"),
                    "first.path", "first.line_no", "value"))


def compact_feed(lines: DataFrame, archive: str) -> DataFrame:
    """Add the record lines (path, line_no, value) that ``archive`` lacks, and
    return the archive.

    It has one folder per day with few files, whose size follows Spark's
    advisory partition size, so a busy day is written by many tasks.  Nothing
    stored is ever rewritten: a second run over the same files adds nothing, and
    one that was interrupted can be started again.
    """
    spark = lines.sparkSession
    read, bad = lines.agg(F.count("*"), F.count_if(~is_json_object(trimmed(F.col("value"))))).first()
    rows = first_records(lines)
    stored = 0
    if child_names(spark, archive):
        known = read_archive(spark, archive)
        stored = known.count()
        rows = rows.join(known.select("value"), "value", "left_anti")
    (rows.select(COLUMNS).hint("rebalance", "day").sortWithinPartitions("day", "path", "line_no")
     .write.mode("append").partitionBy("day").parquet(archive))
    result = read_archive(spark, archive)
    added = result.count() - stored
    log.info("compacted %d lines: %d bad, %d repeated or stored before, %d added",
             read, bad, read - bad - added, added)
    return result


def read_archive(spark, archive: str) -> DataFrame:
    """All lines of a daily archive."""
    schema = "path string, line_no int, value string, day date"
    return spark.read.schema(schema).parquet(archive).select(COLUMNS)
