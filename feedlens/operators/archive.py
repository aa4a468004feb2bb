"""Operators over the status archive (one row per delivered status)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 with microseconds and a zone offset ("Z" for UTC).
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def flatten_statuses(statuses: DataFrame) -> DataFrame:
    """The flat tweet shape: the author's id and name, text and language.

    ``id`` identifies the author, not the post, so it repeats.
    """
    return statuses.select(F.col("user.id").alias("id"), F.col("user.name").alias("name"),
                           "text", "lang")


def encode_json(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row as one JSON line: every column, nested structs as objects,
    nulls written as null and timestamps as ISO-8601 instants."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                      {"ignoreNullFields": "false", "timestampFormat": ISO_INSTANT})
    return df.select(*keep, value.alias("value"))


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows: every field at every depth, each struct directly
    followed by its own fields.  Reads no data."""
    rows = []

    def walk(struct: T.StructType, prefix: str) -> None:
        for field in struct.fields:
            path = prefix + field.name
            rows.append((len(rows) + 1, path, field.dataType.simpleString(), field.nullable))
            if isinstance(field.dataType, T.StructType):
                walk(field.dataType, path + ".")

    walk(schema, "")
    return spark.createDataFrame(
        rows, "ordinal int, path string, data_type string, nullable boolean")


def redeliveries(statuses: DataFrame) -> DataFrame:
    """Statuses delivered more than once, with delivery and version counts.

    Versions are distinct whole rows (nulls equal to nulls).  Deliveries and
    capture times are counted per id over the id and capture columns only;
    whole rows are then compared just for the redelivered ids (a semi join,
    which adaptive execution broadcasts when that id set proves small).
    The joined rows are already partitioned by id, so grouping them by all
    columns and then by id adds no shuffle.
    """
    per_id = (statuses.groupBy("status_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"))
        .where(F.col("deliveries") > 1))
    repeated = statuses.join(per_id.select("status_id"), "status_id", "left_semi")
    versions = (repeated.groupBy(*statuses.columns).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("status_id").agg(F.count(F.lit(1)).alias("versions")))
    return per_id.join(versions, "status_id").select(
        "status_id", "deliveries", "versions", "first_captured_at", "last_captured_at")


def current_statuses(statuses: DataFrame) -> DataFrame:
    """One current row per status: the latest capture wins, then the highest
    retweet count, then the highest favourite count; remaining ties prefer
    the more complete row (author, then text, then language present).

    ``max_by`` merges partial results map-side, so a status delivered very
    many times does not gather its rows in one task.
    """
    winner = F.max_by(
        F.struct("created_at", "captured_at", "lang", "text",
                 F.col("user.id").alias("user_id"),
                 F.col("user.screen_name").alias("screen_name"),
                 "retweet_count", "favorite_count"),
        F.struct("captured_at", "retweet_count", "favorite_count",
                 F.col("user").isNotNull(), F.col("text").isNotNull(), F.col("lang").isNotNull()))
    return (statuses.groupBy("status_id")
            .agg(winner.alias("w"), F.count(F.lit(1)).alias("deliveries"))
            .select("status_id", "w.*", "deliveries"))
