"""Streaming jobs run over the stored tables.

Each function reads a table as a stream (``statuses`` or ``status_lines``),
runs the streaming job with an ``availableNow`` trigger into a new folder
under the shared checkpoint root, waits for it to finish and returns the
final result read back from the job's output.  The same jobs run
continuously in 2-second micro-batches when started from
``feedlens.streaming.jobs`` with the default trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import tracking as tr
from feedlens.operators.accounts import archive_handles
from feedlens.operators.mentions import mention_tokens
from feedlens.plans.clustering import (labelled_model, language_model, load_labels,
                                       predicted_language)
from feedlens.plans.feed import FEED_CTE
from feedlens.session import shared_root, work_path
from feedlens.sources.tables import read_table, stream_table
from feedlens.streaming import jobs
from feedlens.streaming.sinks import read_batches

CATCH_UP = {"availableNow": True}


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    shared_root(spark)
    base = work_path(spark, job)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def _terms(spark: SparkSession, root: str):
    return tr.normalized_terms(read_table(spark, root, "track_terms"))


def stream_status_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed statuses ingested from the feed stream; bad lines quarantined."""
    out, ckpt = _folders(spark, "stream_status_ingest")
    _run(jobs.ingest_statuses(stream_table(spark, root, "status_lines", spread_rows=True), out, ckpt, CATCH_UP))
    return read_batches(spark, os.path.join(out, "records")).drop("batch_id")


def stream_status_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The feed merged into one current row per status id."""
    out, ckpt = _folders(spark, "stream_status_upsert")
    _run(jobs.upsert_statuses(stream_table(spark, root, "status_lines", spread_rows=True), out, ckpt, CATCH_UP))
    return jobs.current_table(spark, out)


def tracked_feed_capture(spark: SparkSession, root: str) -> DataFrame:
    """Original feed lines of statuses matching a tracked term, archived per batch."""
    out, ckpt = _folders(spark, "tracked_feed_capture")
    _run(jobs.capture_tracked_lines(stream_table(spark, root, "status_lines", spread_rows=True, one_file=True),
                                    _terms(spark, root), out, ckpt, CATCH_UP))
    return read_batches(spark, os.path.join(out, "index")).drop("batch_id")


def tracked_feed_capture_typed(spark: SparkSession, root: str) -> DataFrame:
    """Declared fields of matching feed records, archived as JSON lines."""
    out, ckpt = _folders(spark, "tracked_feed_capture_typed")
    _run(jobs.capture_tracked_typed(stream_table(spark, root, "status_lines", spread_rows=True, one_file=True),
                                    _terms(spark, root), out, ckpt, CATCH_UP))
    return jobs.read_json_archive(spark, out, jobs.TYPED_SCHEMA)


def flat_feed_capture(spark: SparkSession, root: str) -> DataFrame:
    """Every feed record as a flat tweet, archived as JSON lines."""
    out, ckpt = _folders(spark, "flat_feed_capture")
    _run(jobs.capture_flat(stream_table(spark, root, "status_lines", spread_rows=True), out, ckpt, CATCH_UP))
    return jobs.read_json_archive(spark, out, jobs.FLAT_SCHEMA)


def stream_archive_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Statuses archived as JSON lines, one file per batch folder."""
    out, ckpt = _folders(spark, "stream_archive_statuses")
    _run(jobs.archive_statuses(stream_table(spark, root, "statuses", one_file=True), out, ckpt, CATCH_UP))
    lines = spark.read.text(os.path.join(out, "batch_id=*"))
    return lines.select(F.get_json_object("value", "$.status_id").cast("bigint").alias("status_id"),
                        "value")


def stream_track_filter(spark: SparkSession, root: str) -> DataFrame:
    """Statuses whose text matches a tracked term, filtered as a stream."""
    out, ckpt = _folders(spark, "stream_track_filter")
    _run(jobs.filter_tracked_statuses(stream_table(spark, root, "statuses", spread_rows=True),
                                      _terms(spark, root), out, ckpt, CATCH_UP))
    return read_batches(spark, out).drop("batch_id")


def stream_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running status counts per language."""
    out, ckpt = _folders(spark, "stream_language_counts")
    _run(jobs.running_counts(stream_table(spark, root, "statuses").select("lang"), "lang",
                             out, ckpt, CATCH_UP))
    return jobs.current_counts(spark, out, "lang")


def stream_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running occurrence counts per mention token."""
    out, ckpt = _folders(spark, "stream_mention_counts")
    mentions = mention_tokens(stream_table(spark, root, "statuses", spread_rows=True))
    _run(jobs.running_counts(mentions, "mention", out, ckpt, CATCH_UP))
    return jobs.current_counts(spark, out, "mention")


def stream_top_mentions(spark: SparkSession, root: str) -> DataFrame:
    """The ten most mentioned tokens, maintained over the stream."""
    out, ckpt = _folders(spark, "stream_top_mentions")
    _run(jobs.running_top_mentions(stream_table(spark, root, "statuses", spread_rows=True), out, ckpt,
                                   trigger=CATCH_UP))
    return jobs.current_ranking(spark, out)


def stream_trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten hashtags that most statuses of each hour have."""
    out, ckpt = _folders(spark, "stream_trending_hashtags")
    _run(jobs.trending_hashtags(stream_table(spark, root, "statuses", spread_rows=True), out, ckpt, trigger=CATCH_UP))
    return jobs.current_trends(spark, out)


def watched_mentions(lines: DataFrame, statuses: DataFrame) -> DataFrame:
    """Feed records (a stream of lines) that mention an account of the archive."""
    spark = lines.sparkSession
    out, ckpt = _folders(spark, "stream_account_watch")
    handles = os.path.join(os.path.dirname(out), "handles")
    archive_handles(statuses).write.parquet(handles)
    _run(jobs.watch_accounts(lines, spark.read.parquet(handles), out, ckpt, CATCH_UP))
    return read_batches(spark, out).drop("batch_id")


def stream_tracked_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running per-language counts of statuses matching tracked terms: one
    stream keeps the matching statuses, a second one counts what it kept."""
    kept, kept_ckpt = _folders(spark, "stream_tracked_language_counts")
    _run(jobs.filter_tracked_statuses(stream_table(spark, root, "statuses", spread_rows=True),
                                      _terms(spark, root), kept, kept_ckpt, CATCH_UP, keep_all_when_empty=False))
    out, ckpt = _folders(spark, "stream_tracked_language_counts")
    tracked = spark.readStream.schema(spark.read.parquet(kept).schema).parquet(kept)
    _run(jobs.running_counts(tracked.select("lang"), "lang", out, ckpt, CATCH_UP))
    return jobs.current_counts(spark, out, "lang")


def stream_cluster_scoring(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Statuses scored as a stream with a saved language-clustering model
    (by default the one saved for this archive by ``language_clustering``)."""
    out, ckpt = _folders(spark, "stream_cluster_scoring")
    model_path = model_path or language_model(spark, root)
    _run(jobs.score_statuses(stream_table(spark, root, "statuses", spread_rows=True), model_path, out, ckpt, CATCH_UP))
    return spark.read.parquet(out)


def stream_language_prediction(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predicted language of each long en/es/ja status, scored as a stream
    with a saved labelled model (fitted and labelled first when no path is
    given, as ``language_prediction`` does)."""
    out, ckpt = _folders(spark, "stream_language_prediction")
    if model_path is None:
        model_path = os.path.join(os.path.dirname(out), "model")
        labelled_model(spark, root, 3, 20, 42, 5, model_path)
    labels = load_labels(spark, model_path)
    query = jobs.predict_languages(stream_table(spark, root, "statuses", spread_rows=True),
                                   model_path, predicted_language(labels), out, ckpt, CATCH_UP)
    _run(query)
    return spark.read.parquet(out)


# ---- the same results in DuckDB SQL (tables as views under their names) -----

INGESTED_STATUSES_SQL = f"""
WITH {FEED_CTE}
SELECT path, line_no, status_id, created_at, lang, text, user_id, screen_name FROM records
"""

FLAT_FEED_SQL = f"""
WITH {FEED_CTE}
SELECT path AS source_path, line_no AS source_line_no, user_id AS id, user_name AS name, text, lang
FROM records
"""

UPSERTED_STATUSES_SQL = f"""
WITH {FEED_CTE},
valid AS (
  SELECT *, make_timestamp(CAST(regexp_extract(path, '-([0-9]+)\\.stream', 1) AS BIGINT) * 1000)
              AS batch_time
  FROM records WHERE status_id IS NOT NULL),
winners AS (
  SELECT status_id,
         arg_max({{'batch_time': batch_time, 'path': path, 'line_no': line_no, 'lang': lang,
                  'text': text, 'screen_name': screen_name}}, (batch_time, path, line_no)) AS w
  FROM valid GROUP BY status_id)
SELECT status_id, w.batch_time, w.path, w.line_no, w.lang, w.text, w.screen_name FROM winners
"""

TRENDING_HASHTAGS_SQL = r"""
WITH tags AS (
  SELECT DISTINCT time_bucket(INTERVAL 1 hour, created_at) AS hour, status_id,
         unnest(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1)) AS hashtag
  FROM statuses),
counts AS (SELECT hour, hashtag, count(*) AS statuses FROM tags GROUP BY ALL)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY statuses DESC, hashtag)::INT AS rank, hashtag, statuses
FROM counts QUALIFY rank <= 10
"""

WATCHED_MENTIONS_SQL = f"""
WITH {FEED_CTE},
handles AS (SELECT DISTINCT lower("user".screen_name) AS handle FROM statuses WHERE "user".screen_name <> ''),
said AS (
  SELECT DISTINCT path, line_no, lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS handle, text
  FROM records WHERE text_is_string)
SELECT * FROM said SEMI JOIN handles USING (handle)
"""

# Term matching over arbitrary rows ``src(rid, text, ...)``.
_TERMS_CTE = r"""
norm AS (
  SELECT lower(regexp_replace(regexp_replace(term, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                              '[ \t\n\x0B\f\r]+', ' ', 'g')) AS term
  FROM track_terms),
terms AS (SELECT DISTINCT term, list_distinct(string_split(term, ' ')) AS words FROM norm WHERE term <> ''),
found AS (SELECT rid, regexp_extract_all(lower(text), '[#@]?[\p{L}\p{N}_]+') AS f FROM src),
toks AS (
  SELECT rid, list_concat(f, list_transform(f, lambda t: regexp_replace(t, '^[#@]', ''))) AS toks
  FROM found),
hits AS (SELECT DISTINCT toks.rid FROM toks JOIN terms ON list_has_all(toks.toks, terms.words))
"""

TRACKED_STATUSES_SQL = f"""
WITH src AS (SELECT row_number() OVER () AS rid, * FROM statuses WHERE text IS NOT NULL),
{_TERMS_CTE}
SELECT status_id, captured_at, lang, text FROM src JOIN hits USING (rid)
"""

TRACKED_FEED_LINES_SQL = f"""
WITH {FEED_CTE},
src AS (SELECT row_number() OVER () AS rid, * FROM records WHERE text_is_string),
{_TERMS_CTE}
SELECT path AS source_path, line_no AS source_line_no, value FROM src JOIN hits USING (rid)
"""

TRACKED_FEED_TYPED_SQL = f"""
WITH {FEED_CTE},
src AS (SELECT row_number() OVER () AS rid, * FROM records WHERE text_is_string),
{_TERMS_CTE}
SELECT path AS source_path, line_no AS source_line_no, status_id, created_at, lang, text,
       user_id, screen_name
FROM src JOIN hits USING (rid)
"""
