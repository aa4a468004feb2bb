"""Conservation laws between related results."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.operators import features as ft
from feedlens.operators import languages as lg
from feedlens.operators import mentions as mn
from feedlens.plans import archive, text
from feedlens.sources.tables import read_table
from tests.conftest import data_dir


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=60), min_size=1, max_size=6))
def test_bucket_counts_sum_to_bigram_count(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "status_id long, clean_text string")
    legacy = {r["status_id"]: sum(r["cnt"]) for r in ft.legacy_sparse(rows).collect()}
    vectors = ft.hashed_vectors(rows).select("status_id", F.col("features")).collect()
    hashed = {r["status_id"]: float(r["features"].toArray().sum()) for r in vectors}
    for i, t in enumerate(texts):
        assert legacy[i] == max(0, len(t) - 1)
        assert hashed[i] == max(0, len(t) - 1)


def test_counts_sum_to_totals(spark):
    root = data_dir("odd")
    statuses = read_table(spark, root, "statuses")
    tokens = mn.mention_tokens(statuses)
    counts = mn.mention_counts(tokens).agg(F.sum("cnt")).first()[0]
    assert counts == tokens.count() == archive.approx_distinct_mentions(spark, root).first()["occurrences"]
    assert lg.language_counts(statuses).agg(F.sum("cnt")).first()[0] == statuses.count()
    profile = text.char_ngram_profile(spark, root)
    texts = text.clean_long_texts(spark, root)
    for n in (1, 2, 3):
        want = (texts.groupBy("lang").agg(F.sum(F.length("clean_text") - n + 1).alias("w"))
                .collect())
        got = {r["lang"]: r["s"] for r in profile.where(F.col("n") == n)
               .groupBy("lang").agg(F.sum("cnt").alias("s")).collect()}
        assert {r["lang"]: r["w"] for r in want} == got
