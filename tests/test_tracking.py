"""Tracked-term matching: rules, lists of any length and empty lists."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from feedlens.operators import tracking as tr
from feedlens.plans import archive
from feedlens.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

# Made-up texts and terms for matching rules.
TEXTS = ["Love #Java and Spark", "sparkle at home", "open SOURCE wins", "source open",
         "#berlin calling", "berlin", None, "", "C'est l'été #été"]
TERMS = [(1, " Spark "), (2, "java"), (3, "open  source"), (4, "#Berlin"), (5, ""),
         (6, "SPARK"), (7, "#été")]


def _tokens(text):
    found = regex.findall(r"[#@]?[\p{L}\p{N}_]+", (text or "").lower())
    return {*found, *(t.lstrip("#@") for t in found)}


def _frames(spark):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    terms = spark.createDataFrame([(i, t, None) for i, t in TERMS],
                                  "term_id long, term string, added_at timestamp")
    return texts, terms


def test_term_hits_rules(spark):
    texts, terms = _frames(spark)
    got = {r["term"]: (list(r["term_ids"]), r["statuses"]) for r in tr.term_hits(texts, terms).collect()}
    assert got == {"spark": ([1, 6], 1), "java": ([2], 1), "open source": ([3], 2),
                   "#berlin": ([4], 1), "#été": ([7], 1)}


def test_empty_term_list(spark):
    texts, terms = _frames(spark)
    empty = terms.where(F.col("term") == "")
    assert tr.tracked_rows(texts, empty).count() == 0
    assert tr.filter_tracked(texts, tr.normalized_terms(empty)).count() == len(TEXTS)
    assert tr.term_hits(texts, empty).count() == 0


@pytest.mark.parametrize("n_terms", [10, 1000])
def test_long_lists_match_like_a_plain_search(spark, n_terms):
    statuses = read_table(spark, data_dir("sf0.01"), "statuses").select("lang", "text")
    rows = [(r["lang"], _tokens(r["text"])) for r in statuses.collect()]
    common = [w for w, _ in Counter(w for _, tokens in rows for w in tokens).most_common(n_terms + 40)][40:]
    # Every third term has two words.
    listed = [w if i % 3 else f"{w} {common[i // 2]}" for i, w in enumerate(common)]
    terms = spark.createDataFrame(list(enumerate(listed)), "term_id long, term string")
    wanted = {t: set(t.split(" ")) for t in listed}
    hits = {r["term"]: r["statuses"] for r in tr.term_hits(statuses, terms).collect()}
    assert hits == {t: sum(words <= tokens for _, tokens in rows) for t, words in wanted.items()}
    found = Counter(r["lang"] for r in tr.tracked_rows(statuses, terms).collect())
    assert found == Counter(lang for lang, tokens in rows if any(w <= tokens for w in wanted.values()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_match_sql(spark, scale):
    root = data_dir(scale)
    got, want = archive.track_term_suggestions(spark, root), archive.TERM_SUGGESTIONS_SQL
    assert_same_rows(spark_rows(got), duck_rows(duck(root), want), ordered=True)


def test_suggestions_of_made_up_statuses(spark):
    # Made-up posts: status 1 is tracked by its second row only, and counts once.
    rows = [(1, "lake"), (1, "spark lake"), (1, "spark lake"), (2, "Spark #lake"), (3, "lake view"), (4, "view"),
            (5, "view"), (6, None), (7, "")]
    statuses = spark.createDataFrame(rows, "status_id long, text string")
    terms = spark.createDataFrame([(1, "SPARK")], "term_id long, term string")
    got = [tuple(r) for r in tr.suggested_terms(statuses, terms).collect()]
    # 7 statuses, 2 tracked; "lake" is in both of these and in one more.
    score = 2 * (2 * math.log(2 / (2 * 3 / 7)) + math.log(1 / (5 * 3 / 7)) + 4 * math.log(4 / (5 * 4 / 7)))
    assert got == [(1, "lake", 2, 1, pytest.approx(score))]
    assert tr.suggested_terms(statuses, terms.limit(0)).count() == 0
    assert tr.suggested_terms(statuses.limit(0), terms).count() == 0
