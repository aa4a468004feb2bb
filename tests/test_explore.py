"""Exploration helpers and the single cleaner steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.functions import text as tx
from feedlens.operators import explore as ex
from feedlens.operators.mentions import mention_tokens
from feedlens.sources.tables import read_table
from tests.conftest import data_dir


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_single_cleaner_steps(spark):
    assert _apply(spark, tx.strip_retweet, ["RT @a: x", "start now"]) == ["RT @a: x", "stanow"]
    assert _apply(spark, tx.strip_punctuation, ["a:b!c,d.e"]) == ["abcd.e"]
    assert _apply(spark, tx.strip_hashtags, ["a #b c#d #日本"]) == ["a c #日本"]
    assert _apply(spark, tx.strip_mentions, ["hi @bob x@y.z"]) == ["hi x.z"]
    assert _apply(spark, tx.strip_first_space, ["a b c", "  a b"]) == ["ab c", "a b"]
    assert _apply(spark, tx.lowercase, ["ÀB"]) == ["àb"]


def test_totals_and_projections(spark):
    statuses = read_table(spark, data_dir("sf0.001"), "statuses")
    assert ex.language_total(statuses) == statuses.groupBy("lang").count().count()
    assert ex.mention_total(mention_tokens(statuses)) == mention_tokens(statuses).count()
    nested = ex.drop_incomplete(ex.project_nested(statuses))
    assert nested.where(F.col("screen_name").isNull() | F.col("text").isNull()
                        | F.col("lang").isNull()).count() == 0
    assert ex.project_text(statuses).columns == ["lang", "text"]
    counts = ex.row_counts(statuses, {"ja": F.col("lang") == "ja"}).first()
    assert counts["loaded"] == statuses.count()
    assert counts["ja"] == statuses.where(F.col("lang") == "ja").count()


def test_tokenize_drops_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), (None,)], "text string")
    assert [r["token"] for r in ex.tokenize(df).collect()] == ["a", "b"]


def test_sql_view_take_and_preview(spark):
    statuses = read_table(spark, data_dir("sf0.001"), "statuses")
    got = ex.sql_view(spark, statuses, "SELECT count(*) AS n FROM posts WHERE lang = 'ja'").first()
    assert got["n"] == statuses.where(F.col("lang") == "ja").count()
    first = ex.take_rows(statuses, 3, [F.col("status_id")]).collect()
    assert [r["status_id"] for r in first] == sorted(r["status_id"] for r in statuses.collect())[:3]
    shown = ex.preview(statuses.select("text"), 5, 20).collect()
    assert len(shown) == 5 and all(len(r["text"] or "") <= 20 for r in shown)
