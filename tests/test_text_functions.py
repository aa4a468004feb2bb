"""Golden cases for the cleaner, URL rules, n-grams, mentions and lengths."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions.ngrams import char_ngrams, code_points, legacy_bigram_buckets
from feedlens.functions.terms import normalize_term, text_tokens
from feedlens.functions.text import clean_text, mentions, strip_urls, utf16_length

# Made-up post texts for the test.
CLEANER_CASES = [
    ("RT @bob: Hello, World! #spark http://t.co/x1 bye", "hello world bye"),
    ("This is my car.", "thisis my car."),
    ("  two words", "two words"),
    ("@bob hi there", "hi there"),
    ("#tag hi there", "hi there"),
    ("start now please", "stanowplease"),
    ("see http://t.co/a?b=1 ok", "see?b=1 ok"),
    ("a b htt://x.y z", "ab z"),
    ("mail a@b.com now", "maila.com now"),
    ("#日本 #café ok", "#日本éok"),
    ("a #x:y b", "ab"),
    ("a b\tc\nd", "ab\tc\nd"),
    ("", ""),
    (None, None),
]


def _one(spark, column, values, schema="t string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(column).collect()]


def test_cleaner_golden_cases(spark):
    got = _one(spark, clean_text("t"), [c[0] for c in CLEANER_CASES])
    assert got == [c[1] for c in CLEANER_CASES]


def test_cleaner_lower_cases_without_locale(spark):
    # Final capital sigma becomes the final form; dotted capital I keeps its dot.
    assert _one(spark, clean_text("t"), ["ΟΔΟΣ ΚΑΙ", "İSTANBUL"]) == ["οδοςκαι", "i̇stanbul"]


def test_url_rules_alone(spark):
    cases = [("go http://a.b/c now", "go  now"), ("HTTP://A.B stays", "HTTP://A.B stays"),
             ("x https://t.example/p?s=1 y", "x ?s=1 y"), ("htt//a.b c", "c"),
             ("tail http//a.b", "tail "), (None, None)]
    assert _one(spark, strip_urls("t"), [c[0] for c in cases]) == [c[1] for c in cases]


def test_utf16_length_counts_supplementary_twice(spark):
    assert _one(spark, utf16_length("t"), ["abc", "a😀", "", None]) == [3, 3, 0, None]


def test_char_bigrams(spark):
    df = spark.createDataFrame([("abc",), ("a b",), ("a",), ("",), ("a😀b",)], "t string")
    got = [r[0] for r in df.select(code_points("t").alias("c")).select(char_ngrams("c", 2)).collect()]
    assert got == [["a b", "b c"], ["a  ", "  b"], [], [], ["a 😀", "😀 b"]]


def test_ngram_sizes(spark):
    df = spark.createDataFrame([("This is my car.",), ("",)], "t string").select(code_points("t").alias("c"))
    for n, count, first in [(1, 15, "T"), (2, 14, "T h"), (3, 13, "T h i")]:
        rows = df.select(char_ngrams("c", n)).collect()
        assert len(rows[0][0]) == count and rows[0][0][0] == first
        assert rows[1][0] == []


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=8), st.integers(min_value=1, max_value=3))
def test_gram_count_property(spark, texts, n):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", code_points("t").alias("c"))
    for t, grams in df.select("t", char_ngrams("c", n)).collect():
        assert len(grams) == max(0, len(t) - n + 1)


def test_legacy_bucket_of_bigram(spark):
    df = spark.createDataFrame([("ab",)], "t string").select(code_points("t").alias("c"))
    expected = (961 * ord("a") + 992 + ord("b")) % 1000
    assert df.select(legacy_bigram_buckets("c")).first()[0] == [expected]


def test_mentions_golden(spark):
    cases = [("@bob @Bob @bob: @bob", ["@bob", "@Bob", "@bob:", "@bob"]),
             ("@ a@b.com (@bob)", []), ("hi\n@bob", []), ("@a\t@b  @@", ["@a\t@b", "@@"])]
    assert _one(spark, mentions("t"), [c[0] for c in cases]) == [c[1] for c in cases]


@pytest.mark.parametrize("text,tokens", [
    ("Love #Java and spark!", {"love", "#java", "java", "and", "spark"}),
    ("sparkle @Bob_1", {"sparkle", "@bob_1", "bob_1"}),
    ("##x a#b", {"#x", "x", "a", "#b", "b"}),
])
def test_text_tokens(spark, text, tokens):
    assert set(_one(spark, text_tokens("t"), [text])[0]) == tokens


def test_term_normalisation(spark):
    got = _one(spark, normalize_term("t"), ["  Open   Source ", "Kafka", "", "\t#Été\n"])
    assert got == ["open source", "kafka", "", "#été"]
