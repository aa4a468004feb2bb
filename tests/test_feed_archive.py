"""Feed files, their daily archive and the language classifier."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators.compaction import compact_feed
from feedlens.plans import feed
from feedlens.sources.json_archive import feed_file_lines
from feedlens.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def test_large_files_are_numbered_across_tasks(spark, tmp_dir):
    """A file of several parts, one without a last line feed and one with a
    byte-order mark; lines have carriage returns and other scripts."""
    texts = {"a": [f'{{"id":{i},"text":"żó{"x" * (i % 90)}"}}' + "\r" * (i % 3 == 0) for i in range(5000)],
             "b": ["", "one", ""], "c": ["﻿marked", "żółć"], "d": ["﻿marked too"]}
    for name, lines in texts.items():
        os.makedirs(os.path.join(tmp_dir, name))
        with open(os.path.join(tmp_dir, name, "part-0"), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + ("" if name in "cd" else "\n"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        glob = os.path.join(tmp_dir, "*", "part-0")
        assert spark.read.text(glob).rdd.getNumPartitions() > 5
        rows = feed_file_lines(spark, glob, root=tmp_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(tuple, rows)) == sorted(
        (f"{name}/part-0", i, line) for name, lines in texts.items() for i, line in enumerate(lines))


def files_below(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compaction_matches_sql_and_repeats_safely(spark, tmp_dir, scale):
    root, archive = data_dir(scale), os.path.join(tmp_dir, "archive")
    lines = read_table(spark, root, "status_lines")
    result = compact_feed(lines, archive).withColumn("day", F.col("day").cast("string"))
    want = duck_rows(duck(root), f"SELECT * REPLACE (day::VARCHAR AS day) FROM ({feed.COMPACTED_FEED_SQL})")
    assert_same_rows(spark_rows(result), want)
    files = files_below(archive)
    assert len(files) < lines.select("path").distinct().count() / 5
    compact_feed(lines, archive)
    again = compact_feed(result.drop("day"), archive).withColumn("day", F.col("day").cast("string"))
    assert_same_rows(spark_rows(again), want)
    assert files_below(archive) == files


def test_compaction_in_two_runs(spark, tmp_dir):
    """Files that arrive later are added; what is stored stays as it is."""
    lines = read_table(spark, data_dir("sf0.01"), "status_lines")
    early = F.regexp_extract("path", r"-([0-9]+)\.stream", 1) < "1773000000000"
    archive = os.path.join(tmp_dir, "archive")
    compact_feed(lines.where(early), archive)
    first = set(files_below(archive))
    both = compact_feed(lines, archive)
    assert first < set(files_below(archive))
    assert_same_rows(spark_rows(both.drop("day")), spark_rows(compact_feed(lines, os.path.join(tmp_dir, "x")).drop("day")))


def test_language_labelling(spark, tmp_dir):
    from pyspark.ml import PipelineModel
    root, model = data_dir("sf0.01"), os.path.join(tmp_dir, "model")
    lines, statuses = read_table(spark, root, "status_lines"), read_table(spark, root, "statuses")
    labelled = feed.language_labelling(lines, statuses, model).cache()
    assert labelled.count() == statuses.where("text IS NOT NULL").count()
    assert labelled.where("predicted_lang IS NULL OR predicted_lang = 'und'").count() == 0
    labels = [r[0] for r in labelled.select("predicted_lang").distinct().collect()]
    known = labelled.where(F.col("lang").isin(labels))
    assert known.where("lang = predicted_lang").count() >= 0.95 * known.count()
    # Equal texts get equal labels, whatever their recorded language, also later.
    texts = statuses.where("text IS NOT NULL").select("text").distinct()
    twice = texts.withColumns({"status_id": F.lit(1), "lang": F.lit("xx")}).union(
        texts.withColumns({"status_id": F.lit(2), "lang": F.lit(None).cast("string")}))
    scored = PipelineModel.load(model).transform(twice)
    assert scored.groupBy("text").agg(F.count_distinct("predicted_lang").alias("n")).where("n > 1").count() == 0


def test_language_labelling_with_one_or_no_language(spark):
    # Made-up lines; the second states no language, the third is no record.
    lines = spark.createDataFrame([("p", 0, '{"text":"hallo","lang":"de"}'), ("p", 1, '{"text":"x","lang":"und"}'),
                                   ("p", 2, "[1]")], "path string, line_no int, value string")
    statuses = spark.createDataFrame([(1, "en", "hello"), (2, None, ""), (3, "en", None)],
                                     "status_id long, lang string, text string")
    assert feed.language_labelling(lines.where("line_no > 0"), statuses).count() == 0
    got = feed.language_labelling(lines, statuses).orderBy("status_id").collect()
    assert [tuple(r) for r in got] == [(1, "en", "de"), (2, None, "de")]
