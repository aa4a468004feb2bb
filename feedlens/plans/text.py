"""Text-cleaning and text-feature jobs over ``statuses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import clean_text, strip_urls
from feedlens.operators import features as ft
from feedlens.sources.tables import read_table


def _statuses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "statuses", spread_rows=True)


def clean_status_text(spark: SparkSession, root: str) -> DataFrame:
    """Every status text through the ordered cleaner."""
    return _statuses(spark, root).select("status_id", clean_text("text").alias("clean_text"))


def strip_urls_only(spark: SparkSession, root: str) -> DataFrame:
    """Raw status text with URLs deleted by the four URL rules alone."""
    return _statuses(spark, root).select("status_id", strip_urls("text").alias("text_without_urls"))


def clean_long_texts(spark: SparkSession, root: str) -> DataFrame:
    """The clustering training set: long cleaned en/es/ja texts."""
    return ft.clean_long_texts(_statuses(spark, root))


def clustering_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after loading, language selection, text presence and length."""
    return ft.clustering_stage_counts(_statuses(spark, root))


def status_char_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Sliding character bigrams of each training text, by position."""
    return ft.char_bigrams(ft.clean_long_texts(_statuses(spark, root)))


def char_ngram_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-language 1-, 2- and 3-gram frequency profiles of the training texts."""
    return ft.ngram_profile(ft.clean_long_texts(_statuses(spark, root)))


def hashed_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bucket counts of each training text's bigrams under Spark's term hash."""
    vectors = ft.hashed_vectors(ft.clean_long_texts(_statuses(spark, root)))
    return ft.vector_entries(vectors)


def hashed_bigram_counts_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Bucket counts of each training text's bigrams under the Java string hash."""
    sparse = ft.legacy_sparse(ft.clean_long_texts(_statuses(spark, root)).select("status_id", "clean_text"))
    return sparse.select("status_id", F.inline(F.arrays_zip(F.col("idx").alias("bucket"),
                                                          F.col("cnt").alias("c")))) \
        .select("status_id", "bucket", F.col("c").cast("bigint").alias("cnt"))




# ---- the same results in DuckDB SQL (tables as views under their names) -----
# RE2's \s lacks the vertical tab, so whitespace is spelled out; \w is ASCII.

def _cleaner_sql(column: str) -> str:
    ws = r"[ \t\n\x0B\f\r]"
    steps = [r"rt" + ws + "+", ":", "!", ",", ws + r"+#\w+", r"#\w+",
             r"(https?|http?)://[\w/%.-]+", r"(https?|http?)://[\w/%.-]+" + ws + "+",
             r"(https?|http?)//[\w/%.-]+" + ws + "+", r"(https?|http?)//[\w/%.-]+",
             ws + r"+@\w+", r"@\w+"]
    # Lower-casing maps a capital sigma that ends a word to the final form.
    out = f"lower(regexp_replace({column}, '(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g'))"
    for pattern in steps:
        out = f"regexp_replace({out}, '{pattern}', '', 'g')"
    return f"regexp_replace({out}, '{ws}+', '')"


CLEAN_TEXT_SQL = f"""
SELECT status_id, {_cleaner_sql('text')} AS clean_text FROM statuses
"""

STRIP_URLS_SQL = r"""
SELECT status_id,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(text,
    '(https?|http?)://[\w/%.-]+', '', 'g'),
    '(https?|http?)://[\w/%.-]+[ \t\n\x0B\f\r]+', '', 'g'),
    '(https?|http?)//[\w/%.-]+[ \t\n\x0B\f\r]+', '', 'g'),
    '(https?|http?)//[\w/%.-]+', '', 'g') AS text_without_urls
FROM statuses
"""

LONG_TEXTS_CTE = f"""
cleaned AS (
  SELECT row_number() OVER () AS rid, status_id, lang, {_cleaner_sql('text')} AS c
  FROM statuses WHERE lang IN ('en', 'es', 'ja') AND text IS NOT NULL),
long_texts AS (
  SELECT rid, status_id, lang, c AS clean_text,
         CAST(length(c) + length(regexp_replace(c, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER)
           AS utf16_length
  FROM cleaned)
"""

CLEAN_LONG_TEXTS_SQL = f"""
WITH {LONG_TEXTS_CTE}
SELECT status_id, lang, clean_text, utf16_length FROM long_texts WHERE utf16_length > 80
"""

CLUSTERING_STAGE_COUNTS_SQL = f"""
WITH {LONG_TEXTS_CTE}
SELECT (SELECT count(*) FROM statuses) AS loaded,
       (SELECT count(*) FROM statuses WHERE lang IN ('en', 'es', 'ja')) AS selected,
       (SELECT count(*) FROM statuses WHERE lang IN ('en', 'es', 'ja') AND text IS NOT NULL) AS with_text,
       (SELECT count(*) FROM long_texts WHERE utf16_length > 80) AS long_enough
"""

BIGRAMS_CTE = f"""
{LONG_TEXTS_CTE},
training AS (SELECT * FROM long_texts WHERE utf16_length > 80),
bigrams AS (
  SELECT rid, status_id, lang, i AS pos,
         substring(clean_text, i + 1, 1) AS a, substring(clean_text, i + 2, 1) AS b
  FROM (SELECT *, unnest(range(length(clean_text) - 1)) AS i FROM training))
"""

CHAR_BIGRAMS_SQL = f"""
WITH {BIGRAMS_CTE}
SELECT status_id, CAST(pos AS INTEGER) AS pos, a || ' ' || b AS gram FROM bigrams
"""

NGRAM_PROFILE_SQL = f"""
WITH {LONG_TEXTS_CTE},
training AS (SELECT * FROM long_texts WHERE utf16_length > 80),
sizes AS (SELECT unnest([1, 2, 3]) AS n),
grams AS (
  SELECT rid, lang, n,
         CASE n WHEN 1 THEN substring(clean_text, i + 1, 1)
                WHEN 2 THEN substring(clean_text, i + 1, 1) || ' ' || substring(clean_text, i + 2, 1)
                ELSE substring(clean_text, i + 1, 1) || ' ' || substring(clean_text, i + 2, 1)
                     || ' ' || substring(clean_text, i + 3, 1) END AS gram
  FROM (SELECT t.*, s.n, unnest(range(greatest(length(clean_text) - s.n + 1, 0))) AS i
        FROM training t, sizes s))
SELECT lang, CAST(n AS INTEGER) AS n, gram, count(*) AS cnt, count(DISTINCT rid) AS texts
FROM grams GROUP BY lang, n, gram
"""

LEGACY_BUCKETS_CTE = f"""
{BIGRAMS_CTE},
buckets AS (
  SELECT rid, status_id, lang, (961 * unicode(a) + 992 + unicode(b)) % 1000 AS bucket FROM bigrams)
"""

LEGACY_BUCKET_COUNTS_SQL = f"""
WITH {LEGACY_BUCKETS_CTE}
SELECT status_id, CAST(bucket AS INTEGER) AS bucket, count(*) AS cnt
FROM buckets GROUP BY rid, status_id, bucket
"""
