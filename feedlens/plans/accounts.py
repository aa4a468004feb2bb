"""Jobs on the archive's accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import accounts as ac
from feedlens.operators import threads
from feedlens.sources.tables import read_table


def account_influence(spark: SparkSession, root: str) -> DataFrame:
    """Influence of every account in the network of who mentions whom."""
    statuses = read_table(spark, root, "statuses", spread_rows=True)
    accounts = statuses.select(F.col("user.id").alias("user_id")).where("user_id IS NOT NULL").distinct()
    return ac.influence(accounts, ac.mention_links(statuses))


def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """The thread of every status, with the thread's statuses and accounts."""
    return threads.reply_threads(read_table(spark, root, "statuses"))


MENTIONED_BY_SQL = r"""
WITH handles AS (
  SELECT lower("user".screen_name) AS handle, min("user".id) AS id FROM statuses
  WHERE "user".id IS NOT NULL AND regexp_full_match("user".screen_name, '[A-Za-z0-9_]+') GROUP BY 1),
said AS (
  SELECT DISTINCT "user".id AS a, lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS handle
  FROM statuses WHERE "user".id IS NOT NULL),
links AS (SELECT DISTINCT a, id AS b FROM said JOIN handles USING (handle) WHERE a <> id)
SELECT DISTINCT "user".id AS user_id, (SELECT count(*) FROM links WHERE b = "user".id) AS mentioned_by
FROM statuses WHERE "user".id IS NOT NULL
"""

# Every post with all posts that it reaches.
REPLY_THREADS_SQL = """
WITH RECURSIVE replies AS (
  SELECT status_id AS a, in_reply_to_status_id AS b FROM statuses WHERE in_reply_to_status_id IS NOT NULL),
links AS (SELECT a, b FROM replies UNION SELECT b, a FROM replies),
reached AS (
  SELECT DISTINCT status_id AS post, status_id AS other FROM statuses
  UNION SELECT post, b FROM reached JOIN links ON other = a),
threads AS (SELECT post, min(other) AS thread_id FROM reached GROUP BY post)
SELECT post AS status_id, thread_id, statuses, accounts
FROM threads JOIN (
  SELECT thread_id, count(DISTINCT status_id) AS statuses, count(DISTINCT "user".id) AS accounts
  FROM statuses JOIN threads ON post = status_id GROUP BY thread_id) USING (thread_id)
"""

ACCOUNT_DIRECTORY_SQL = r"""
WITH lines AS (
  SELECT 'feed' AS source, path, regexp_replace(value, '^\x{FEFF}?\s*|\s+$', '', 'g') AS v FROM status_lines
  UNION ALL SELECT 'flat', path, regexp_replace(value, '^\x{FEFF}?\s*|\s+$', '', 'g') FROM tweet_lines),
objects AS (
  SELECT source, path, CASE WHEN source = 'feed' THEN v::JSON -> '$.user' ELSE v::JSON END AS account
  FROM lines WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
named AS (
  SELECT source, account ->> '$.id' AS id,
         coalesce(make_timestamp(1000 * nullif(regexp_extract(path, '([0-9]+)\.stream', 1), '')::BIGINT),
                  nullif(regexp_extract(path, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '')::TIMESTAMP) AS time,
         CASE WHEN source = 'feed' AND json_type(account, '$.screenName') = 'VARCHAR'
              THEN account ->> '$.screenName' END AS screen_name,
         CASE WHEN json_type(account, '$.name') = 'VARCHAR' THEN account ->> '$.name' END AS name
  FROM objects),
seen AS (
  SELECT source, CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS user_id,
         time, screen_name, name FROM named
  UNION ALL SELECT 'archive', "user".id, captured_at::TIMESTAMP, "user".screen_name, "user".name FROM statuses)
SELECT user_id, arg_max(screen_name, (time, screen_name)) FILTER (screen_name IS NOT NULL) AS screen_name,
       arg_max(name, (time, name)) FILTER (name IS NOT NULL) AS name,
       count(*) FILTER (source = 'archive') AS archive_rows, count(*) FILTER (source = 'feed') AS feed_lines,
       count(*) FILTER (source = 'flat') AS flat_lines
FROM seen WHERE user_id IS NOT NULL GROUP BY user_id
"""
