"""The command line runs a job by name and writes or shows its result."""

from __future__ import annotations

import os

from feedlens.__main__ import main
from feedlens.plans.catalog import JOBS
from tests.conftest import data_dir


def test_catalog_names_every_job_once():
    assert len(JOBS) == len(set(JOBS)) >= 55
    assert all(callable(f) for f in JOBS.values())


def test_run_writes_output(spark, tmp_dir):
    out = os.path.join(tmp_dir, "census")
    main(["run", "rarest_languages", data_dir("sf0.001"), "--output", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_run_shows_result(spark, capsys):
    main(["run", "clustering_stage_counts", data_dir("sf0.001"), "--show", "1"])
    assert "long_enough" in capsys.readouterr().out


def test_capture_once_archives_matching_lines(spark, tmp_dir):
    # Made-up feed: one matching status and one other.
    folder = os.path.join(tmp_dir, "landing", "posts-1000.stream")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000"), "w", encoding="utf-8") as f:
        f.write('{"id":1,"text":"rust is here"}\n{"id":2,"text":"nothing"}\n')
    terms = os.path.join(tmp_dir, "terms")
    spark.createDataFrame([(1, "Rust", None)], "term_id long, term string, added_at timestamp") \
        .write.parquet(terms)
    archive = os.path.join(tmp_dir, "archive")
    main(["capture", "--feed", os.path.join(tmp_dir, "landing", "*", "part-*"), "--terms", terms,
          "--archive", archive, "--checkpoint", os.path.join(tmp_dir, "ckpt"), "--once"])
    kept = spark.read.text(os.path.join(archive, "lines", "batch_id=*")).collect()
    assert [r["value"] for r in kept] == ['{"id":1,"text":"rust is here"}']
