"""JSON-lines archives: file scans and sample-based schema inference.

An archive is a folder tree of JSON-lines files (one folder per capture
batch).  Files are read with Spark's own readers; for archives held as a
lines table, the schema is inferred from a sample of lines with
``schema_of_variant_agg`` (merged map-side like any aggregate) and then
applied to every line with ``from_json``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import work_path
from feedlens.sources.lines import is_json_object, trimmed
from feedlens.sources.tables import bounded


def json_scan(spark: SparkSession, glob: str) -> DataFrame:
    """JSON lines under ``glob`` with the schema inferred from all rows."""
    return spark.read.json(glob)


def json_scan_sampled(spark: SparkSession, glob: str, ratio: float = 0.1) -> DataFrame:
    """JSON lines under ``glob`` with the schema inferred from a sample of
    rows; every row is still returned."""
    return spark.read.option("samplingRatio", ratio).json(glob)


def text_scan(spark: SparkSession, glob: str) -> DataFrame:
    """Files under ``glob`` as one row per line (column ``value``)."""
    return spark.read.text(glob)


def feed_file_lines(spark: SparkSession, glob: str, stream: bool = False,
                    root: str | None = None) -> DataFrame:
    """Feed files as ``(path, line_no, value)`` rows.

    Lines end with a line feed; a carriage return before it stays.  With
    ``root``, paths are given relative to that folder
    (``feed/<prefix>-<ms>.stream/part-00000``).  Files may have any size: large
    ones are read by several tasks.

    A stream's lines come without numbers; :func:`number_lines` adds them to
    each micro-batch.
    """
    reader = bounded(spark.readStream) if stream else spark.read
    path = F.col("_metadata.file_path")
    if root:
        path = F.regexp_replace(path, "^.*?" + re.escape(root.rstrip("/")) + "/", "")
    lines = reader.format("text").option("lineSep", "\n").load(glob).select(
        path.alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"), "value")
    return lines if stream else number_lines(lines)


def number_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, value`` for lines of file parts (path, block, file_size,
    value); lines that have their numbers are returned as they are.

    Each part of a file numbers its own lines, and the counts of the parts
    before it are added.  The lines are first written to the shared folder, so
    that both steps see the same parts.  The reader drops a byte-order mark;
    where a file is longer than its lines by one, the mark is put back.
    """
    if "line_no" in lines.columns:
        return lines
    spark, folder = lines.sparkSession, work_path(lines.sparkSession, "numbered_lines")
    lines.withColumn("at", F.monotonically_increasing_id()).write.parquet(folder)
    lines = spark.read.parquet(folder)
    parts = lines.groupBy("path", "block").agg(
        F.min("at").alias("first"), F.count("at").alias("n"), F.first("file_size").alias("file_size"),
        F.sum(F.octet_length("value") + 1).alias("bytes"))
    of_file = Window.partitionBy("path")
    before = F.sum("n").over(of_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    # The last line may lack its line feed, so 3 bytes more show as 2 or 3.
    marked = (F.col("file_size") - F.sum("bytes").over(of_file)).isin(2, 3)
    parts = parts.select("path", "block", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         marked.alias("marked"))
    line_no = F.col("at") + F.col("shift")
    value = F.when((line_no == 0) & F.col("marked"), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    return lines.join(parts, ["path", "block"]).select("path", line_no.cast("int").alias("line_no"), value.alias("value"))


def _variant_type_to_ddl(text: str) -> str:
    """Turn a variant schema string (``OBJECT<a: BIGINT, ...>``) into DDL."""
    text = text.replace("OBJECT<", "STRUCT<")
    text = re.sub(r"\bVOID\b", "STRING", text)
    return re.sub(r"([<,]\s*)([^<>,:`\s][^<>,:`]*):\s",
                  lambda m: f"{m.group(1)}`{m.group(2)}`: ", text)


def _object_schema(lines: DataFrame, column: str) -> str | None:
    objects = (lines.select(trimmed(F.col(column)).alias("t"))
               .where(F.col("t").startswith("{")))
    found = objects.select(F.expr("schema_of_variant_agg(try_parse_json(t))")).first()[0]
    return found if found and found.startswith("OBJECT<") else None


def infer_line_schema(lines: DataFrame, ratio: float = 0.1, seed: int = 17,
                      column: str = "value") -> str:
    """DDL of the object schema inferred from a ``ratio`` sample of lines.

    A sample without any JSON object gives a schema without fields.
    """
    found = _object_schema(lines.sample(fraction=ratio, seed=seed), column)
    return _variant_type_to_ddl(found) if found else "STRUCT<>"


def parse_with_schema(lines: DataFrame, ddl: str, column: str = "value") -> DataFrame:
    """Every line with ``is_record`` and its fields under the given schema.

    ``ddl`` is a ``STRUCT<...>`` type.  Whether a line is a record does not
    depend on it: an object whose field does not fit the sampled type is
    still a record, with that field null.
    """
    keep = [c for c in lines.columns if c != column]
    staged = lines.select(*keep, trimmed(F.col(column)).alias("_t"))
    t = F.col("_t")
    # One generator row per line holds both parses, so filters on the
    # record's fields are not pushed below them with the parse copied in.
    both = F.struct(is_json_object(t).alias("ok"),
                    F.from_json(t, ddl, {"mode": "PERMISSIVE"}).alias("rec"))
    parsed = staged.select(*keep, F.explode(F.array(both)).alias("_s"))
    return parsed.select(*keep, F.when(F.col("_s.ok"), F.col("_s.rec")).alias("record"),
                         F.col("_s.ok").alias("is_record"))
