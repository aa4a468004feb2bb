"""Jobs without SQL: JSON encoding round trip, schema rows, sampled scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.plans import archive, feed
from feedlens.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, spark_rows


def test_encode_status_json_round_trip(spark):
    root = data_dir("odd")
    statuses = read_table(spark, root, "statuses")
    encoded = archive.encode_status_json(spark, root)
    parsed = encoded.select("status_id", F.from_json("value", statuses.schema).alias("r"))
    assert parsed.where(~F.col("status_id").eqNullSafe(F.col("r.status_id"))).count() == 0
    assert_same_rows(spark_rows(parsed.select("r.*")), spark_rows(statuses))
    first = encoded.first()["value"]
    keys = list(spark.range(1).select(F.json_object_keys(F.lit(first))).first()[0])
    assert keys == statuses.columns
    assert '"place":null' in first.replace(" ", "") or '"place":{' in first.replace(" ", "")
    assert "Z\"" in first


def test_schema_report_rows(spark):
    rows = archive.status_schema_report(spark, data_dir("sf0.01")).collect()
    paths = [r["path"] for r in rows]
    assert [r["ordinal"] for r in rows] == list(range(1, len(rows) + 1))
    assert paths[:6] == ["status_id", "created_at", "captured_at", "lang", "text", "user"]
    assert paths[6:10] == ["user.id", "user.name", "user.screen_name", "user.followers_count"]
    types = {r["path"]: r["data_type"] for r in rows}
    assert types["created_at"] == "timestamp" and types["retweet_count"] == "int"
    assert types["place"] == "struct<country_code:string,full_name:string>"


def test_sampled_scan_returns_every_line(spark):
    root = data_dir("sf0.01")
    scanned = feed.sampled_schema_scan(spark, root)
    counts = feed.exploration_stage_counts(spark, root).first()
    assert scanned.count() == counts["lines"]
    assert scanned.where("is_record").count() == counts["records"]
    assert {"lang", "text", "user"} <= set(scanned.columns)


def test_quarantine_and_decoded_rows_cover_every_line_once(spark, tmp_dir):
    import os
    root = data_dir("odd")
    out = os.path.join(tmp_dir, "q")
    quarantined = feed.status_line_quarantine(spark, root, output=out)
    decoded = spark.read.parquet(os.path.join(out, "decoded"))
    keys = (quarantined.select("path", "line_no")
            .unionByName(decoded.select("path", "line_no")))
    lines = read_table(spark, root, "status_lines").select("path", "line_no")
    assert keys.count() == lines.count()
    assert keys.distinct().count() == keys.count()
    assert keys.exceptAll(lines).count() == 0
    assert decoded.where(F.col("status_id").isNull()).count() == 0
