"""File sources and the console preview sink."""

from __future__ import annotations

import json
import os

from feedlens.sources.json_archive import json_scan, json_scan_sampled, text_scan
from feedlens.streaming.sinks import console_preview


def _archive(tmp_dir):
    """Two batch folders of made-up flat records; one field appears once."""
    for batch, rows in (("posts-1000.stream", [{"id": 1, "lang": "en", "text": "a"},
                                                {"id": 2, "lang": "ja", "text": "b"}]),
                        ("posts-3000.stream", [{"id": 3, "lang": None, "text": "c", "extra": 1}])):
        folder = os.path.join(tmp_dir, "archive", batch)
        os.makedirs(folder)
        with open(os.path.join(folder, "part-00000"), "w", encoding="utf-8") as f:
            f.write("\n".join(json.dumps(r) for r in rows) + "\n")
    return os.path.join(tmp_dir, "archive", "*", "part-*")


def test_json_scans_return_every_row(spark, tmp_dir):
    glob = _archive(tmp_dir)
    full = json_scan(spark, glob)
    assert full.count() == 3 and "extra" in full.columns


def test_sampled_scan_keeps_unsampled_rows(spark, tmp_dir):
    # Enough made-up rows that a 10% sample is not empty.
    folder = os.path.join(tmp_dir, "big", "posts-1000.stream")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000"), "w", encoding="utf-8") as f:
        for i in range(500):
            f.write(json.dumps({"id": i, "lang": "en", "text": f"t{i}"}) + "\n")
    sampled = json_scan_sampled(spark, os.path.join(tmp_dir, "big", "*", "part-*"), ratio=0.1)
    assert sampled.count() == 500
    assert sampled.select("id").distinct().count() == 500


def test_text_scan_one_row_per_line(spark, tmp_dir):
    lines = text_scan(spark, _archive(tmp_dir)).collect()
    assert len(lines) == 3 and all(r["value"].startswith("{") for r in lines)


def test_console_preview_runs(spark, tmp_dir, capsys):
    stream = spark.readStream.schema("id long, lang string, text string").json(
        os.path.dirname(os.path.dirname(_archive(tmp_dir))) + "/*")
    query = console_preview(stream, 2, os.path.join(tmp_dir, "ckpt"))
    query.processAllAvailable()
    query.stop()
    assert query.exception() is None


def test_table_signature_changes_when_rewritten(spark, tmp_dir):
    import time

    from feedlens.sources.tables import table_signature
    path = os.path.join(tmp_dir, "statuses.parquet")
    spark.range(5).write.parquet(path)
    first = table_signature(spark, tmp_dir, "statuses")
    assert first == table_signature(spark, tmp_dir, "statuses")
    time.sleep(1.1)
    spark.range(6).write.mode("overwrite").parquet(path)
    assert table_signature(spark, tmp_dir, "statuses") != first
