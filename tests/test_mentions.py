"""Mention ranking helpers and the approximate mention queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.operators import mentions as mn
from feedlens.plans import archive
from tests.conftest import data_dir


def test_top_k_per_group_is_exact_with_a_dominant_group(spark):
    # One group holds most rows; the spread ranking must still be exact.
    rows = [("big", f"@m{i}", i % 37) for i in range(3000)] + [("small", "@a", 5), ("small", "@b", 5)]
    counts = spark.createDataFrame(rows, "lang string, mention string, cnt long")
    got = mn.top_mentions_by(counts, "lang", 10).orderBy("lang", "rank").collect()
    expected_big = sorted([r for r in rows if r[0] == "big"], key=lambda r: (-r[2], r[1]))[:10]
    assert [(r["mention"], r["cnt"]) for r in got if r["lang"] == "big"] == [(m, c) for _, m, c in expected_big]
    assert [(r["rank"], r["mention"]) for r in got if r["lang"] == "small"] == [(1, "@a"), (2, "@b")]


def _exact(spark, root):
    rows = mn.mention_tokens(spark.read.parquet(f"{root}/statuses.parquet"), keep=("lang",))
    return rows


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("sf0.01")
    rows = _exact(spark, root)
    exact_total = rows.count()
    exact_distinct = rows.select("mention").distinct().count()
    got = archive.approx_distinct_mentions(spark, root).first()
    assert got["occurrences"] == exact_total
    assert abs(got["distinct_estimate"] - exact_distinct) <= 0.05 * exact_distinct
    per_lang = {r["lang"]: r for r in archive.approx_distinct_mentions_by_language(spark, root).collect()}
    exact = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"),
                                     F.count_distinct("mention").alias("d")).collect()
    assert len(per_lang) == len(exact)
    for r in exact:
        est = per_lang[r["lang"]]
        assert est["occurrences"] == r["n"]
        assert abs(est["distinct_estimate"] - r["d"]) <= 0.05 * r["d"]


def test_heavy_hitters_bounds(spark):
    root = data_dir("sf0.01")
    rows = _exact(spark, root)
    n = rows.count()
    exact = {r["mention"]: r["cnt"] for r in mn.mention_counts(rows).collect()}
    got = {r["mention"]: r["est_cnt"] for r in archive.approx_mention_heavy_hitters(spark, root).collect()}
    for m, c in exact.items():
        if c >= 0.005 * n:
            assert m in got
    for m, est in got.items():
        assert exact[m] >= 0.0025 * n
        assert abs(est - exact[m]) <= 0.0005 * n


def test_heavy_hitter_bounds_with_more_mentions_than_counters(spark):
    # 20,000 rare mentions against 350 counters.
    values = [f"@k{i % 20000}" for i in range(40000)] + ["@hot"] * 3000 + ["@warm"] * 1500 + ["@cool"] * 900
    df = spark.createDataFrame([(v,) for v in values], "mention string").repartition(5)
    n = len(values)
    got = {r["mention"]: r["est_cnt"] for r in mn.approx_heavy_hitters(df, support=0.03, error=0.01).collect()}
    assert {"@hot", "@warm"} <= set(got) <= {"@hot", "@warm", "@cool"}
    assert all(0 <= got[m] - values.count(m) <= 0.01 * n for m in got)
    assert mn.approx_heavy_hitters(df.where("false")).count() == 0
