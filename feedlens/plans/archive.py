"""Jobs over the status archive table ``statuses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import archive as arc
from feedlens.operators import languages as lg
from feedlens.operators import mentions as mn
from feedlens.operators import tracking as tr
from feedlens.plans.common import log, reuse_small
from feedlens.session import shared_root, work_path
from feedlens.sources.tables import read_table


def _statuses(spark: SparkSession, root: str, spread_rows: bool = False) -> DataFrame:
    return read_table(spark, root, "statuses", spread_rows)


# ---- mentions ---------------------------------------------------------------

def mention_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Every mention token of every status text with its token position."""
    return mn.mention_occurrences(_statuses(spark, root, True))


def archive_top_mentions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned tokens across all archived statuses."""
    rows = mn.mention_tokens(_statuses(spark, root, True))
    return mn.top_mentions(mn.mention_counts(rows), k)


def top_mentions_by_language(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned tokens within each language (null included)."""
    rows = mn.mention_tokens(_statuses(spark, root, True), keep=("lang",))
    return mn.top_mentions_by(mn.mention_counts(rows, by=("lang",)), "lang", k)


def approx_distinct_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Exact mention occurrences and an estimate of distinct mentions."""
    return mn.approx_distinct_mentions(mn.mention_tokens(_statuses(spark, root, True)))


def approx_distinct_mentions_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language with mentions: occurrences and estimated distinct mentions."""
    rows = mn.mention_tokens(_statuses(spark, root, True), keep=("lang",))
    return mn.approx_distinct_mentions(rows, by=("lang",))


def approx_mention_heavy_hitters(spark: SparkSession, root: str,
                                 support: float = 0.005, error: float = 0.0005) -> DataFrame:
    """Mentions holding at least ``support`` of all occurrences, counted
    within ``error`` of the total, from mergeable frequent-item summaries."""
    return mn.approx_heavy_hitters(mn.mention_tokens(_statuses(spark, root, True)), support, error)


# ---- languages --------------------------------------------------------------

def japanese_statuses(spark: SparkSession, root: str, lang: str = "ja") -> DataFrame:
    """Statuses labelled exactly ``lang``: id, author handle and text."""
    return (lg.filter_languages(_statuses(spark, root), [lang])
            .select("status_id", F.col("user.screen_name").alias("screen_name"), "text"))


def language_census(spark: SparkSession, root: str) -> DataFrame:
    """Statuses per language, most frequent first; logs the number of groups
    and shows the Japanese statuses."""
    counts = reuse_small(lg.language_counts(_statuses(spark, root)))
    log.info("language groups (null included): %d", counts.count())
    japanese_statuses(spark, root).show(20, truncate=40)
    return lg.languages_ranked(counts)


def rarest_languages(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` rarest languages with their status counts."""
    return lg.rarest_languages(lg.language_counts(_statuses(spark, root)), k)


# ---- tracked terms ------------------------------------------------------------

def tracked_term_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised tracked term: its ids and the number of matching statuses."""
    return tr.term_hits(_statuses(spark, root, True).select("text"),
                        read_table(spark, root, "track_terms"))


def tracked_statuses_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Statuses matching any tracked term, per language, with each share."""
    rows = tr.tracked_rows(_statuses(spark, root, True).select("lang", "text"),
                           read_table(spark, root, "track_terms"))
    return lg.language_shares(reuse_small(lg.language_counts(rows)))


def track_term_suggestions(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Tokens that go together with the tracked terms but also occur without them."""
    return tr.suggested_terms(_statuses(spark, root, True), read_table(spark, root, "track_terms"), k)


# ---- archive maintenance -------------------------------------------------------

def flatten_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Statuses reduced to the flat shape: author id and name, text, language."""
    return arc.flatten_statuses(_statuses(spark, root))


def encode_status_json(spark: SparkSession, root: str) -> DataFrame:
    """Each status as one JSON line with every column and nulls written."""
    return arc.encode_json(_statuses(spark, root), keep=("status_id",))


def status_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """The archive's schema as rows, nested fields included."""
    return arc.schema_rows(spark, _statuses(spark, root).schema)


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Statuses delivered more than once, for auditing restarts and replays."""
    return arc.redeliveries(_statuses(spark, root))


def write_keyed_table(df: DataFrame, path: str, key: str, partitions: int | None = None) -> None:
    """Write ``df`` as a table hash-partitioned and sorted by ``key``.

    Overwriting replaces every older version of each key.  Without an
    explicit count, adaptive execution sizes the files from the data.
    """
    spread = df.repartition(partitions, key) if partitions else df.repartition(key)
    spread.sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def status_archive_dedup(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One current row per status (latest capture wins), written as a table
    keyed by status_id and returned from that table."""
    shared_root(spark)
    output = output or work_path(spark, "status_archive_dedup", "current")
    write_keyed_table(arc.current_statuses(_statuses(spark, root)), output, "status_id")
    return spark.read.parquet(output)


# ---- the same results in DuckDB SQL (tables as views under their names) -----

MENTIONS_CTE = """
tokens AS (
  SELECT status_id, lang,
         unnest(string_split(text, ' ')) AS mention,
         unnest(range(len(string_split(text, ' ')))) AS pos
  FROM statuses),
mentions AS (
  SELECT * FROM tokens WHERE starts_with(mention, '@') AND length(mention) > 1)
"""

TOP_MENTIONS_SQL = f"""
WITH {MENTIONS_CTE},
counts AS (SELECT mention, count(*) AS cnt FROM mentions GROUP BY mention)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, mention) AS INTEGER) AS rank, mention, cnt
FROM counts ORDER BY rank LIMIT 10
"""

TOP_MENTIONS_BY_LANGUAGE_SQL = f"""
WITH {MENTIONS_CTE},
counts AS (SELECT lang, mention, count(*) AS cnt FROM mentions GROUP BY lang, mention)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, mention) AS INTEGER) AS rank,
       mention, cnt
FROM counts QUALIFY rank <= 10
"""

MENTION_COUNTS_SQL = f"""
WITH {MENTIONS_CTE}
SELECT mention, count(*) AS cnt FROM mentions GROUP BY mention
"""

LANGUAGE_COUNTS_SQL = """
SELECT lang, count(*) AS cnt FROM statuses GROUP BY lang
"""

MENTION_OCCURRENCES_SQL = f"""
WITH {MENTIONS_CTE}
SELECT status_id, CAST(pos AS INTEGER) AS pos, mention FROM mentions
"""

JAPANESE_STATUSES_SQL = """
SELECT status_id, "user".screen_name AS screen_name, text FROM statuses WHERE lang = 'ja'
"""

LANGUAGE_CENSUS_SQL = """
WITH counts AS (SELECT lang, count(*) AS cnt FROM statuses GROUP BY lang)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, lang ASC NULLS LAST) AS INTEGER) AS rank, lang, cnt
FROM counts
"""

RAREST_LANGUAGES_SQL = """
WITH counts AS (SELECT lang, count(*) AS cnt FROM statuses GROUP BY lang)
SELECT CAST(row_number() OVER (ORDER BY cnt ASC, lang ASC NULLS LAST) AS INTEGER) AS rank, lang, cnt
FROM counts ORDER BY rank LIMIT 50
"""

FLAT_STATUSES_SQL = """
SELECT "user".id AS id, "user".name AS name, text, lang FROM statuses
"""

REDELIVERIES_SQL = """
WITH versions AS (
  SELECT status_id, captured_at, count(*) AS n FROM statuses
  GROUP BY status_id, created_at, captured_at, lang, text, "user", retweet_count,
           favorite_count, in_reply_to_status_id, source, place)
SELECT status_id, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS versions,
       min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at
FROM versions GROUP BY status_id HAVING sum(n) > 1
"""

CURRENT_STATUSES_SQL = """
WITH winners AS (
  SELECT status_id,
         arg_max({'created_at': created_at, 'captured_at': captured_at, 'lang': lang, 'text': text,
                  'user_id': "user".id, 'screen_name': "user".screen_name,
                  'retweet_count': retweet_count, 'favorite_count': favorite_count},
                 (captured_at, retweet_count, favorite_count,
                  "user" IS NOT NULL, text IS NOT NULL, lang IS NOT NULL)) AS w,
         count(*) AS deliveries
  FROM statuses GROUP BY status_id)
SELECT status_id, w.created_at, w.captured_at, w.lang, w.text, w.user_id, w.screen_name,
       w.retweet_count, w.favorite_count, deliveries
FROM winners
"""

# Text tokens and normalised terms for tracked-term matching.
TRACKING_CTE = r"""
norm AS (
  SELECT lower(regexp_replace(regexp_replace(term, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                              '[ \t\n\x0B\f\r]+', ' ', 'g')) AS term, term_id
  FROM track_terms),
terms AS (
  SELECT term, list_sort(list(term_id)) AS term_ids, list_distinct(string_split(term, ' ')) AS words
  FROM norm WHERE term <> '' GROUP BY term),
rows AS (
  SELECT row_number() OVER () AS rid, lang,
         regexp_extract_all(lower(text), '[#@]?[\p{L}\p{N}_]+') AS found
  FROM statuses WHERE text IS NOT NULL),
tokens AS (
  SELECT rid, lang,
         list_distinct(list_concat(found, list_transform(found, lambda t: regexp_replace(t, '^[#@]', ''))))
           AS toks
  FROM rows)
"""

TERM_HITS_SQL = f"""
WITH {TRACKING_CTE}
SELECT term, term_ids,
       (SELECT count(*) FROM tokens WHERE list_has_all(tokens.toks, terms.words)) AS statuses
FROM terms
"""

TRACKED_BY_LANGUAGE_SQL = f"""
WITH {TRACKING_CTE},
tracked AS (
  SELECT DISTINCT tokens.rid, tokens.lang FROM tokens JOIN terms ON list_has_all(tokens.toks, terms.words))
SELECT lang, count(*) AS cnt, count(*) / sum(count(*)) OVER () AS share
FROM tracked GROUP BY lang
"""

TRACKED_LANGUAGE_COUNTS_SQL = f"""
WITH {TRACKING_CTE},
tracked AS (
  SELECT DISTINCT tokens.rid, tokens.lang FROM tokens JOIN terms ON list_has_all(tokens.toks, terms.words))
SELECT lang, count(*) AS cnt FROM tracked GROUP BY lang
"""

TERM_SUGGESTIONS_SQL = rf"""
WITH {TRACKING_CTE},
ids AS (SELECT row_number() OVER () AS rid, status_id, text FROM statuses WHERE text IS NOT NULL),
hits AS (
  SELECT DISTINCT status_id FROM ids JOIN tokens USING (rid) JOIN terms ON list_has_all(toks, words)),
seen AS (SELECT DISTINCT status_id, unnest(toks) AS token FROM ids JOIN tokens USING (rid)),
totals AS (SELECT count(DISTINCT status_id)::DOUBLE AS n, (SELECT count(*) FROM hits)::DOUBLE AS t FROM statuses),
counts AS (
  SELECT token, count(*) FILTER (status_id IN (FROM hits)) AS tracked,
         count(*) FILTER (status_id NOT IN (FROM hits)) AS untracked
  FROM seen GROUP BY token),
cells AS (
  SELECT token, tracked, untracked, n, t, unnest([
    {{'o': tracked, 'e': t * (tracked + untracked) / n}},
    {{'o': untracked, 'e': (n - t) * (tracked + untracked) / n}},
    {{'o': t - tracked, 'e': t * (n - tracked - untracked) / n}},
    {{'o': n - t - untracked, 'e': (n - t) * (n - tracked - untracked) / n}}]) AS c
  FROM counts, totals WHERE untracked > 0 AND tracked * n > t * (tracked + untracked)),
scored AS (
  SELECT token, tracked, untracked, 2 * sum(CASE WHEN c.o > 0 THEN c.o * ln(c.o / c.e) ELSE 0 END) AS score
  FROM cells GROUP BY token, tracked, untracked)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, token) AS INTEGER) AS rank, token, tracked, untracked, score
FROM scored ORDER BY rank LIMIT 50
"""
