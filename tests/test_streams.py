"""Stream jobs: final results equal their DuckDB SQL over the same table,
and a restart on the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedlens.plans import archive, streams
from feedlens.sources.tables import read_table, stream_table
from feedlens.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (streams.stream_status_ingest, streams.INGESTED_STATUSES_SQL),
    (streams.stream_status_upsert, streams.UPSERTED_STATUSES_SQL),
    (streams.flat_feed_capture, streams.FLAT_FEED_SQL),
    (streams.tracked_feed_capture, streams.TRACKED_FEED_LINES_SQL),
    (streams.tracked_feed_capture_typed, streams.TRACKED_FEED_TYPED_SQL),
    (streams.stream_track_filter, streams.TRACKED_STATUSES_SQL),
    (streams.stream_language_counts, archive.LANGUAGE_COUNTS_SQL),
    (streams.stream_mention_counts, archive.MENTION_COUNTS_SQL),
    (streams.stream_trending_hashtags, streams.TRENDING_HASHTAGS_SQL),
    (streams.stream_top_mentions, archive.TOP_MENTIONS_SQL),
    (streams.stream_tracked_language_counts, archive.TRACKED_LANGUAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_duckdb_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), sql))


def test_archive_round_trip(spark):
    root = data_dir("odd")
    archived = streams.stream_archive_statuses(spark, root)
    statuses = read_table(spark, root, "statuses")
    parsed = archived.select(F.from_json("value", statuses.schema).alias("r")).select("r.*")
    assert_same_rows(spark_rows(parsed), spark_rows(statuses))


def _split_statuses(spark, root, out, parts):
    """Write the statuses table as ``parts`` files, to feed several batches."""
    rows = read_table(spark, root, "statuses")
    rows.repartition(parts).write.mode("overwrite").parquet(out)


def test_restart_resumes_counts(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    _split_statuses(spark, data_dir("sf0.01"), src, 4)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    feed = os.path.join(tmp_dir, "feed")
    os.makedirs(feed)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    schema = spark.read.parquet(src).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)
        q = jobs.running_counts(stream.select("lang"), "lang", out, ckpt, {"availableNow": True})
        q.awaitTermination()

    for name in files[:2]:
        os.link(os.path.join(src, name), os.path.join(feed, name))
    run()
    run()  # a restart with no new input adds nothing
    for name in files[2:]:
        os.link(os.path.join(src, name), os.path.join(feed, name))
    run()
    got = spark_rows(jobs.current_counts(spark, out, "lang"))
    want = spark_rows(read_table(spark, data_dir("sf0.01"), "statuses")
                      .groupBy("lang").agg(F.count(F.lit(1)).alias("cnt")))
    assert_same_rows(got, want)
    assert len(os.listdir(os.path.join(out, "current"))) == 4


def test_top_mentions_over_several_batches(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    _split_statuses(spark, data_dir("sf0.01"), src, 5)
    schema = spark.read.parquet(src).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    jobs.running_top_mentions(stream, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    root = data_dir("sf0.01")
    assert_same_rows(spark_rows(jobs.current_ranking(spark, out)),
                     duck_rows(duck(root), archive.TOP_MENTIONS_SQL))


def test_stream_table_reads_single_file(spark):
    stream = stream_table(spark, data_dir("sf0.001"), "track_terms")
    assert stream.isStreaming


def test_capture_from_feed_files_survives_restart(spark, tmp_dir):
    """Raw feed files in, original lines of tracked statuses out, once each."""
    from feedlens.operators.tracking import normalized_terms
    from feedlens.sources.json_archive import feed_file_lines
    landing = os.path.join(tmp_dir, "landing")
    terms = normalized_terms(spark.createDataFrame([(1, "Kafka", None)],
                                               "term_id long, term string, added_at timestamp"))
    # Made-up feed lines: two matching statuses, one other, one broken line.
    batches = {
        "posts-1000.stream": ['{"id":1,"text":"kafka rocks"}', '{"id":2,"text":"nothing"}'],
        "posts-3000.stream": ['{"id":3,"text":"#KAFKA"}', '{"id":4,"text":"kaf'],
    }
    archive, ckpt = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "ckpt")

    def arrive(name):
        folder = os.path.join(landing, name)
        os.makedirs(folder)
        with open(os.path.join(folder, "part-00000"), "w", encoding="utf-8") as f:
            f.write("\n".join(batches[name]) + "\n")

    def run():
        lines = feed_file_lines(spark, os.path.join(landing, "*", "part-*"), stream=True)
        jobs.capture_tracked_lines(lines, terms, archive, ckpt, {"availableNow": True}).awaitTermination()

    arrive("posts-1000.stream")
    run()
    arrive("posts-3000.stream")
    run()
    run()
    kept = spark.read.parquet(os.path.join(archive, "index")).orderBy("source_path").collect()
    assert [r["value"] for r in kept] == ['{"id":1,"text":"kafka rocks"}', '{"id":3,"text":"#KAFKA"}']
    assert [r["source_line_no"] for r in kept] == [0, 0]
    archived = spark.read.text(os.path.join(archive, "lines", "batch_id=*")).collect()
    assert sorted(r["value"] for r in archived) == sorted(r["value"] for r in kept)


def test_replayed_batch_replaces_its_output(spark, tmp_dir):
    """A crash after writing a batch but before its commit: the restarted
    query replays the batch into the same folder, so nothing is doubled."""
    from feedlens.operators.archive import encode_json
    from feedlens.streaming import sinks
    src = os.path.join(tmp_dir, "src")
    _split_statuses(spark, data_dir("sf0.01"), src, 3)
    schema = spark.read.parquet(src).schema
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    write = sinks.foreach_batch_dirs(out, fmt="text", files=1, transform=encode_json)

    def crash_after_batch_1(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up crash for the test")

    def run(fn):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
        try:
            q.awaitTermination()
        except Exception:
            pass

    run(crash_after_batch_1)
    run(write)
    lines = spark.read.text(os.path.join(out, "batch_id=*"))
    assert lines.count() == spark.read.parquet(src).count()
    assert sorted(d for d in os.listdir(out) if d.startswith("batch_id=")) == \
        ["batch_id=0", "batch_id=1", "batch_id=2"]


def _run(query):
    query.awaitTermination()


def _arriving(spark, src, feed, names):
    """Link some files of a stored table into the folder that a stream reads."""
    os.makedirs(feed, exist_ok=True)
    for name in names:
        os.link(os.path.join(src, name), os.path.join(feed, name))
    return spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", 1).parquet(feed)


@pytest.mark.parametrize("backwards", [False, True])
def test_trending_hashtags_in_any_order_with_a_restart(spark, tmp_dir, backwards):
    root, src, feed = data_dir("odd"), os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "feed")
    ordered = read_table(spark, root, "statuses").repartitionByRange(4, "created_at")
    ordered.write.parquet(src)
    names = sorted((f for f in os.listdir(src) if f.endswith(".parquet")), reverse=backwards)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    for some in (names[:2], [], names[2:]):
        _run(jobs.trending_hashtags(_arriving(spark, src, feed, some), out, ckpt, trigger={"availableNow": True}))
    assert_same_rows(spark_rows(jobs.current_trends(spark, out)), duck_rows(duck(root), streams.TRENDING_HASHTAGS_SQL))


def test_upserts_over_batches_and_a_replay(spark, tmp_dir):
    """One stored row per status id after several batches, the last of which
    comes again after a crash."""
    from feedlens.streaming.tables import KeyedTable
    root, src, out = data_dir("sf0.01"), os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    read_table(spark, root, "status_lines").repartition(4).write.parquet(src)
    names = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    stream = _arriving(spark, src, os.path.join(tmp_dir, "feed"), names)
    update, ckpt = KeyedTable.update, os.path.join(tmp_dir, "ckpt")

    def crash_after_the_third(self, changes, batch_id):
        update(self, changes, batch_id)
        if batch_id == 2:
            raise RuntimeError("made-up crash for the test")

    KeyedTable.update = crash_after_the_third
    try:
        with pytest.raises(Exception, match="made-up crash"):
            _run(jobs.upsert_statuses(stream, out, ckpt, {"availableNow": True}))
    finally:
        KeyedTable.update = update
    _run(jobs.upsert_statuses(stream, out, ckpt, {"availableNow": True}))
    current = jobs.current_table(spark, out)
    assert_same_rows(spark_rows(current), duck_rows(duck(root), streams.UPSERTED_STATUSES_SQL))
    assert current.select("status_id").distinct().count() == current.count()


def test_a_batch_rewrites_only_its_buckets(spark, tmp_dir):
    from feedlens.streaming import sinks
    from feedlens.streaming.tables import KeyedTable
    table = KeyedTable(tmp_dir, ["k"], lambda rows: sinks.latest_per_key(rows, ["k"], ["v"]), buckets=8)
    assert table.read(spark, "k long, v long").count() == 0
    table.update(spark.range(100).selectExpr("id AS k", "0L AS v"), 0)
    table.update(spark.createDataFrame([(7, 1), (None, 5)], "k long, v long"), 1)
    assert len([d for d in os.listdir(os.path.join(tmp_dir, "version=1")) if d.startswith("bucket=")]) <= 2
    table.update(spark.range(0).selectExpr("id AS k", "0L AS v"), 2)
    table.update(spark.createDataFrame([(7, 2)], "k long, v long"), 3)
    rows = {r["k"]: r["v"] for r in table.read(spark, "k long, v long").collect()}
    assert rows == {k: 0 for k in range(100)} | {7: 2, None: 5}


def test_account_watch_equals_the_batch_result(spark, tmp_dir):
    """Feed lines in several files; the stream stops and starts in between."""
    from feedlens.operators.accounts import archive_handles
    root, src, out = data_dir("odd"), os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    read_table(spark, root, "status_lines").repartition(3).write.parquet(src)
    names = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    handles = archive_handles(read_table(spark, root, "statuses"))
    for some in (names[:2], names[2:], []):
        stream = _arriving(spark, src, os.path.join(tmp_dir, "feed"), some)
        _run(jobs.watch_accounts(stream, handles, out, os.path.join(tmp_dir, "ckpt"), {"availableNow": True}))
    assert_same_rows(spark_rows(spark.read.parquet(out).drop("batch_id")), duck_rows(duck(root), streams.WATCHED_MENTIONS_SQL))


def test_streams_take_many_files_in_bounded_batches(spark, tmp_dir, monkeypatch):
    from feedlens.sources import tables
    path = os.path.join(tmp_dir, "statuses.parquet")
    _split_statuses(spark, data_dir("sf0.01"), path, 12)
    monkeypatch.setattr(tables, "BATCH_BYTES", 4 * max(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)))
    out = os.path.join(tmp_dir, "out")
    _run(jobs.archive_statuses(stream_table(spark, tmp_dir, "statuses"), out, os.path.join(tmp_dir, "ckpt"), {"availableNow": True}))
    assert len([d for d in os.listdir(out) if d.startswith("batch_id=")]) >= 3
    assert spark.read.text(os.path.join(out, "batch_id=*")).count() == spark.read.parquet(path).count()


def test_batches_gathered_into_one_file_are_smaller(spark, tmp_dir, monkeypatch):
    from feedlens.sources import tables
    path, done = os.path.join(tmp_dir, "statuses.parquet"), []
    _split_statuses(spark, data_dir("sf0.01"), path, 12)
    size = max(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))
    monkeypatch.setattr(tables, "ONE_FILE_BATCH_BYTES", 4 * size, raising=False)
    archive = jobs.archive_statuses
    monkeypatch.setattr(jobs, "archive_statuses", lambda rows, out, *rest: done.append(out) or archive(rows, out, *rest))
    archived = streams.stream_archive_statuses(spark, tmp_dir)
    assert len([d for d in os.listdir(done[0]) if d.startswith("batch_id=")]) >= 3
    assert archived.count() == spark.read.parquet(path).count()
