"""Jobs over raw feed lines: ``status_lines`` (full status objects) and
``tweet_lines`` (flat tweet records)."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import feed as fd
from feedlens.operators import languages as lg
from feedlens.operators import mentions as mn
from feedlens.operators.labelling import (fit_labeller, label_languages, log_agreement,
                                          training_records)
from feedlens.plans.common import log, reuse_small
from feedlens.session import shared_root, work_path
from feedlens.sources.json_archive import infer_line_schema, parse_with_schema
from feedlens.sources.lines import decode_flat_posts, parse_status_lines
from feedlens.sources.tables import read_table


def _parsed(spark: SparkSession, root: str, keep_value: bool = False) -> DataFrame:
    return parse_status_lines(read_table(spark, root, "status_lines", spread_rows=True), keep_value=keep_value)


def status_line_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed status rows from feed lines, through a declared schema."""
    return fd.decoded_statuses(_parsed(spark, root))


def status_line_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Feed lines that cannot become a status, written apart from the decoded rows.

    Writes ``<output>/decoded`` (records with a valid id) and
    ``<output>/quarantine`` from one persisted parse, and returns the
    quarantine table.
    """
    shared_root(spark)
    output = output or work_path(spark, "status_line_quarantine")
    parsed = _parsed(spark, root, keep_value=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (fd.decoded_statuses(parsed).where(F.col("status_id").isNotNull())
         .write.mode("overwrite").parquet(os.path.join(output, "decoded")))
        fd.quarantine(parsed).write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    finally:
        parsed.unpersist()
    return spark.read.parquet(os.path.join(output, "quarantine"))


def archive_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, JSON records and bad lines per feed batch file."""
    return fd.batch_counts(_parsed(spark, root))


def exploration_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, records, en/fr/es records and complete ones."""
    return fd.exploration_counts(_parsed(spark, root))


def feed_language_census(spark: SparkSession, root: str) -> DataFrame:
    """Feed records per language, most frequent first; logs the group count."""
    records = _parsed(spark, root).where("is_record")
    counts = reuse_small(lg.language_counts(records))
    log.info("language groups (null included): %d", counts.count())
    return lg.languages_ranked(counts)


def sampled_schema_scan(spark: SparkSession, root: str, ratio: float = 0.1) -> DataFrame:
    """Every feed line under a schema inferred from a ``ratio`` sample.

    Output: path, line_no, is_record and the inferred top-level fields
    (null for lines that are not records).
    """
    lines = read_table(spark, root, "status_lines", spread_rows=True)
    ddl = infer_line_schema(lines, ratio)
    parsed = parse_with_schema(lines, ddl)
    fields = parsed.schema["record"].dataType.fieldNames()
    return parsed.select("path", "line_no", "is_record",
                         *[F.col("record").getField(f).alias(f) for f in fields])


#: What the exploration returns of each record, whatever the sample holds.
_EXPLORED = "STRUCT<lang: STRING, text: STRING, user: STRUCT<screenName: STRING>>"


def archive_exploration(spark: SparkSession, root: str, ratio: float = 0.1,
                        langs=("en", "fr", "es"), rare: int = 50) -> DataFrame:
    """Explore the JSON archive held as feed lines.

    Infers the schema from a ``ratio`` sample and prints it, logs the record
    count, shows the ``rare`` rarest languages and logs the number of
    returned rows (all from one grouped pass), and returns the complete
    en/fr/es records: source path and line, language, author handle, text.
    """
    lines = read_table(spark, root, "status_lines", spread_rows=True)
    parse_with_schema(lines, infer_line_schema(lines, ratio)).select("record").printSchema()
    rows = parse_with_schema(lines, _EXPLORED).where("is_record").select(
        F.col("path").alias("source_path"), F.col("line_no").alias("source_line_no"),
        "record.lang", F.col("record.user.screenName").alias("screen_name"), "record.text")
    complete = (F.col("lang").isin(list(langs)) & F.col("screen_name").isNotNull()
                & F.col("text").isNotNull())
    by_lang = reuse_small(rows.groupBy("lang").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if(complete).alias("complete")))
    totals = by_lang.agg(F.sum("cnt"), F.sum("complete")).first()
    log.info("records: %d", totals[0] or 0)
    lg.rarest_languages(by_lang.select("lang", "cnt"), rare).show(rare, truncate=False)
    log.info("complete %s rows: %d", "/".join(langs), totals[1] or 0)
    return rows.where(complete)


def language_labelling(lines: DataFrame, statuses: DataFrame, model_path: str | None = None) -> DataFrame:
    """Languages predicted for all statuses by a classifier learned from feed lines.

    The model is saved at ``model_path`` for later scoring.  Without lines that
    state a language there is no model, and no rows."""
    spark = lines.sparkSession
    folder = work_path(spark, "language_labelling")
    training_records(parse_status_lines(lines)).write.parquet(os.path.join(folder, "records"))
    model = fit_labeller(spark.read.parquet(os.path.join(folder, "records")))
    if model is None:
        return spark.createDataFrame([], "status_id bigint, lang string, predicted_lang string")
    model.write().save(model_path or os.path.join(folder, "model"))
    label_languages(model, statuses).write.parquet(os.path.join(folder, "labelled"))
    labelled = spark.read.parquet(os.path.join(folder, "labelled"))
    log_agreement(labelled)
    return labelled


# ---- flat posts -----------------------------------------------------------------

def flat_tweet_decode(spark: SparkSession, root: str) -> DataFrame:
    """Flat tweet lines decoded leniently, bad lines flagged."""
    return decode_flat_posts(read_table(spark, root, "tweet_lines", spread_rows=True))


def flat_tweet_decode_strict(spark: SparkSession, root: str) -> DataFrame:
    """Flat tweet lines decoded strictly: unknown fields fail, a missing id is 0."""
    return decode_flat_posts(read_table(spark, root, "tweet_lines", spread_rows=True), strict=True)


def mention_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Decode flat tweet files and rank the ``k`` most mentioned tokens.

    Bad lines are kept as null records.  Logs the number of posts (bad
    lines included), of bad lines and of mention occurrences in one pass.
    """
    posts = decode_flat_posts(read_table(spark, root, "tweet_lines", spread_rows=True))
    stats = posts.agg(F.count(F.lit(1)), F.count_if("bad"),
                       F.sum(F.size(F.coalesce(mn.mentions("text"),
                                               F.array().cast("array<string>"))))).first()
    log.info("posts: %d (bad lines: %d); mention occurrences: %d",
             stats[0], stats[1], stats[2] or 0)
    return mn.top_mentions(mn.mention_counts(mn.mention_tokens(posts)), k)


# ---- the same results in DuckDB SQL (tables as views under their names) -----

# Feed lines with the record test and decoded fields.  ``t`` is the line
# without a leading byte-order mark and surrounding whitespace.
FEED_CTE = r"""
lines AS (
  SELECT path, line_no, value,
         regexp_replace(value, '^\x{FEFF}?[ \t\n\x0B\f\r]*|[ \t\n\x0B\f\r]+$', '', 'g') AS t
  FROM status_lines),
flagged AS (
  SELECT *, coalesce(starts_with(t, '{') AND json_valid(t), false) AS is_record FROM lines),
records AS (
  SELECT path, line_no, value, t,
         json_type(t, '$.id') AS id_type,
         CASE WHEN json_type(t, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(t, '$.id')::VARCHAR AS BIGINT)
              WHEN json_type(t, '$.id') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(t, '$.id'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(t, '$.id') AS BIGINT) END AS status_id,
         make_timestamp(TRY_CAST(json_extract(t, '$.createdAt')::VARCHAR AS BIGINT) * 1000) AS created_at,
         json_extract_string(t, '$.lang') AS lang,
         CASE json_type(t, '$.text') WHEN 'VARCHAR' THEN json_extract_string(t, '$.text')
                                     WHEN 'NULL' THEN NULL
                                     ELSE json_extract(t, '$.text')::VARCHAR END AS text,
         json_type(t, '$.text') = 'VARCHAR' AS text_is_string,
         TRY_CAST(json_extract(t, '$.user.id')::VARCHAR AS BIGINT) AS user_id,
         json_extract_string(t, '$.user.name') AS user_name,
         json_extract_string(t, '$.user.screenName') AS screen_name,
         nullif(TRY_CAST(json_extract(t, '$.inReplyToStatusId')::VARCHAR AS BIGINT), -1)
           AS in_reply_to_status_id,
         TRY_CAST(json_extract(t, '$.retweetCount')::VARCHAR AS BIGINT) AS retweet_count,
         TRY_CAST(json_extract(t, '$.favoriteCount')::VARCHAR AS BIGINT) AS favorite_count
  FROM flagged WHERE is_record)
"""

STATUS_LINE_DECODE_SQL = f"""
WITH {FEED_CTE}
SELECT path, line_no, status_id, created_at, lang, text, user_id, user_name, screen_name,
       in_reply_to_status_id, retweet_count, favorite_count
FROM records
"""

STATUS_LINE_QUARANTINE_SQL = f"""
WITH {FEED_CTE}
SELECT path, line_no, 'not_object' AS reason, value FROM flagged WHERE NOT is_record
UNION ALL
SELECT path, line_no, 'bad_id' AS reason, value FROM records WHERE status_id IS NULL
"""

BATCH_COUNTS_SQL = f"""
WITH {FEED_CTE}
SELECT path,
       make_timestamp(CAST(regexp_extract(path, '-([0-9]+)\\.stream', 1) AS BIGINT) * 1000) AS batch_time,
       count(*) AS lines, count(*) FILTER (WHERE is_record) AS records,
       count(*) FILTER (WHERE NOT is_record) AS bad
FROM flagged GROUP BY path
"""

EXPLORATION_COUNTS_SQL = f"""
WITH {FEED_CTE}
SELECT (SELECT count(*) FROM flagged) AS lines,
       (SELECT count(*) FROM records) AS records,
       (SELECT count(*) FROM records WHERE lang IN ('en', 'fr', 'es')) AS en_fr_es,
       (SELECT count(*) FROM records WHERE lang IN ('en', 'fr', 'es')
          AND screen_name IS NOT NULL AND text IS NOT NULL) AS complete
"""

EXPLORATION_ROWS_SQL = f"""
WITH {FEED_CTE}
SELECT path AS source_path, line_no AS source_line_no, lang, screen_name, text FROM records
WHERE lang IN ('en', 'fr', 'es') AND screen_name IS NOT NULL AND text IS NOT NULL
"""

FEED_LANGUAGE_CENSUS_SQL = f"""
WITH {FEED_CTE},
counts AS (SELECT lang, count(*) AS cnt FROM records GROUP BY lang)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, lang ASC NULLS LAST) AS INTEGER) AS rank, lang, cnt
FROM counts
"""

# Flat tweet lines, leniently and strictly decoded.
FLAT_CTE = r"""
lines AS (
  SELECT path, line_no,
         regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
  FROM tweet_lines),
objects AS (
  SELECT *, coalesce(starts_with(t, '{') AND json_valid(t), false) AS obj FROM lines),
fields AS (
  SELECT path, line_no, obj,
         CASE WHEN obj THEN json_type(t, '$.id') END AS id_type,
         CASE WHEN obj THEN
           CASE WHEN json_type(t, '$.id') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(t, '$.id')::VARCHAR AS BIGINT)
                WHEN json_type(t, '$.id') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(t, '$.id'), '-?[0-9]+')
                  THEN TRY_CAST(json_extract_string(t, '$.id') AS BIGINT) END END AS id_value,
         CASE WHEN obj THEN json_extract_string(t, '$.name') END AS name,
         CASE WHEN obj THEN
           CASE json_type(t, '$.text') WHEN 'VARCHAR' THEN json_extract_string(t, '$.text')
                                       WHEN 'NULL' THEN NULL
                                       ELSE json_extract(t, '$.text')::VARCHAR END END AS text,
         CASE WHEN obj THEN json_extract_string(t, '$.lang') END AS lang,
         CASE WHEN obj THEN len(list_filter(json_keys(t), lambda k: k NOT IN ('id', 'name', 'text', 'lang')))
           END AS extra_fields
  FROM objects),
lenient AS (
  SELECT *, (NOT obj OR (id_type IS NOT NULL AND id_type <> 'NULL' AND id_value IS NULL)) AS bad
  FROM fields)
"""

FLAT_DECODE_SQL = f"""
WITH {FLAT_CTE}
SELECT path, line_no,
       CASE WHEN NOT bad THEN id_value END AS id, CASE WHEN NOT bad THEN name END AS name,
       CASE WHEN NOT bad THEN text END AS text, CASE WHEN NOT bad THEN lang END AS lang, bad
FROM lenient
"""

FLAT_DECODE_STRICT_SQL = f"""
WITH {FLAT_CTE},
strict AS (SELECT *, (bad OR coalesce(extra_fields, 0) > 0) AS sbad FROM lenient)
SELECT path, line_no,
       CASE WHEN NOT sbad THEN coalesce(id_value, 0) END AS id, CASE WHEN NOT sbad THEN name END AS name,
       CASE WHEN NOT sbad THEN text END AS text, CASE WHEN NOT sbad THEN lang END AS lang, sbad AS bad
FROM strict
"""

FLAT_TOP_MENTIONS_SQL = f"""
WITH {FLAT_CTE},
tokens AS (SELECT unnest(string_split(text, ' ')) AS mention FROM lenient WHERE NOT bad),
counts AS (SELECT mention, count(*) AS cnt FROM tokens
           WHERE starts_with(mention, '@') AND length(mention) > 1 GROUP BY mention)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, mention) AS INTEGER) AS rank, mention, cnt
FROM counts ORDER BY rank LIMIT 10
"""

COMPACTED_FEED_SQL = f"""
WITH {FEED_CTE},
placed AS (
  SELECT value, path, line_no, CAST(regexp_extract(path, '([0-9]+)\\.stream', 1) AS BIGINT) AS ms FROM records),
firsts AS (
  SELECT value, arg_min({{'ms': ms, 'path': path, 'line_no': line_no}}, (ms, path, line_no)) AS f
  FROM placed GROUP BY value)
SELECT CAST(make_timestamp(f.ms * 1000) AS DATE) AS day, f.path, f.line_no, value FROM firsts
"""
