"""Streaming jobs.  Each takes a streaming DataFrame and output folders and
returns the started ``StreamingQuery``.

``trigger`` is passed to ``DataStreamWriter.trigger``: the default runs
2-second micro-batches until stopped; ``{"availableNow": True}`` processes
what has arrived and stops.  Every job checkpoints to ``checkpoint``; a
restart on the same checkpoint resumes from the recorded offsets and state.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.logs import log
from feedlens.operators import clustering as cl
from feedlens.operators import tracking as tr
from feedlens.operators.accounts import mentioned_handles
from feedlens.operators.archive import ISO_INSTANT, encode_json
from feedlens.operators.mentions import hour_hashtags, mention_order, mention_tokens
from feedlens.sources.json_archive import number_lines
from feedlens.sources.lines import batch_time, id_is_valid, parse_status_lines
from feedlens.streaming import sinks
from feedlens.streaming.tables import KeyedTable

EVERY_2_SECONDS = {"processingTime": "2 seconds"}

INGEST_COLUMNS = ("path", "line_no", "status_id", "created_at", "lang", "text",
                  "user_id", "screen_name")


def _start(writer, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_2_SECONDS))
    query = writer.start()
    log.info("started %s (checkpoint %s)", name, checkpoint)
    return query


def ingest_statuses(lines: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Feed lines -> typed statuses in ``output/records``; lines that are not
    JSON objects go to ``output/quarantine`` with the line unchanged."""
    records_base = os.path.join(output, "records")
    quarantine_base = os.path.join(output, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_status_lines(number_lines(batch), keep_value=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sinks.write_batch(parsed.where("is_record").select(*INGEST_COLUMNS),
                              records_base, batch_id)
            sinks.write_batch(parsed.where(~F.col("is_record"))
                              .select("path", "line_no", "value", F.lit("not_object").alias("reason")),
                              quarantine_base, batch_id)
        finally:
            parsed.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger, "ingest_statuses")


UPSERT_SCHEMA = ("status_id bigint, batch_time timestamp, path string, line_no int, lang string, "
                 "text string, screen_name string")


def _current_statuses(output: str) -> KeyedTable:
    return KeyedTable(output, ["status_id"], lambda rows: sinks.latest_per_key(
        rows, ["status_id"], ["batch_time", "path", "line_no"]))


def upsert_statuses(lines: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep one current row per status id from the feed in a table at ``output``.

    The newest record wins: latest batch time from the path, then greatest
    path, then line.  Replayed batches change nothing."""
    table = _current_statuses(output)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_status_lines(number_lines(batch)).where(F.col("is_record") & id_is_valid(F.col("raw_id")))
        rows = parsed.select("status_id", batch_time(F.col("path")).alias("batch_time"), "path",
                             "line_no", "lang", "text", "screen_name")
        table.update(table.merge(rows), batch_id)

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger, "upsert_statuses")


def current_table(spark, output: str) -> DataFrame:
    """The upserted table: the newest row per status id."""
    return _current_statuses(output).read(spark, UPSERT_SCHEMA)


def _tracked_records(lines: DataFrame, terms: DataFrame) -> DataFrame:
    parsed = parse_status_lines(lines, keep_value=True)
    strings = parsed.where(F.col("is_record") & F.coalesce(F.col("text_is_string"), F.lit(False)))
    return tr.filter_tracked(strings, terms)


def capture_tracked_lines(lines: DataFrame, terms: DataFrame, archive: str, checkpoint: str,
                          trigger: dict | None = None, show: int = 10) -> StreamingQuery:
    """Keep feed records whose text matches a tracked term and archive their
    original lines, one JSON-lines file per micro-batch in its own folder
    (``archive/lines/batch_id=<n>``).  ``archive/index`` records where each
    archived line came from."""
    lines_base = os.path.join(archive, "lines")
    index_base = os.path.join(archive, "index")

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = (_tracked_records(number_lines(batch), terms)
                .select(F.col("path").alias("source_path"), F.col("line_no").alias("source_line_no"),
                        "value")
                .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            sinks.write_batch(kept.select("value"), lines_base, batch_id, fmt="text", files=1)
            sinks.write_batch(kept, index_base, batch_id)
            sinks.preview(kept.select("value"), show, f"tracked batch {batch_id}")
        finally:
            kept.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger, "capture_tracked_lines")


TYPED_COLUMNS = ("source_path", "source_line_no", "status_id", "created_at", "lang", "text",
                 "user_id", "screen_name")
TYPED_SCHEMA = ("source_path string, source_line_no int, status_id bigint, created_at timestamp, "
                "lang string, text string, user_id bigint, screen_name string")


def _json_lines(df: DataFrame) -> DataFrame:
    return df.select(F.to_json(F.struct(*df.columns),
                               {"ignoreNullFields": "false", "timestampFormat": ISO_INSTANT})
                     .alias("value"))


def capture_tracked_typed(lines: DataFrame, terms: DataFrame, archive: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep matching records through the declared status fields and archive
    only those fields as JSON lines (nulls written), one file per batch."""
    def typed(batch: DataFrame) -> DataFrame:
        kept = _tracked_records(number_lines(batch), terms).select(
            F.col("path").alias("source_path"), F.col("line_no").alias("source_line_no"),
            "status_id", "created_at", "lang", "text", "user_id", "screen_name")
        return _json_lines(kept)

    writer = lines.writeStream.foreachBatch(
        sinks.foreach_batch_dirs(archive, fmt="text", files=1, transform=typed))
    return _start(writer, checkpoint, trigger, "capture_tracked_typed")


FLAT_SCHEMA = ("source_path string, source_line_no int, id bigint, name string, "
               "text string, lang string")


def capture_flat(lines: DataFrame, archive: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Every feed record as a flat tweet keyed by author, as JSON lines."""
    def flat(batch: DataFrame) -> DataFrame:
        records = parse_status_lines(number_lines(batch)).where("is_record").select(
            F.col("path").alias("source_path"), F.col("line_no").alias("source_line_no"),
            F.col("user_id").alias("id"), F.col("user_name").alias("name"), "text", "lang")
        return _json_lines(records)

    writer = lines.writeStream.foreachBatch(
        sinks.foreach_batch_dirs(archive, fmt="text", transform=flat))
    return _start(writer, checkpoint, trigger, "capture_flat")


def read_json_archive(spark, archive: str, schema: str) -> DataFrame:
    """All batch files of a JSON-lines archive, read with the given schema."""
    return spark.read.schema(schema).option("timestampFormat", ISO_INSTANT).json(
        os.path.join(archive, f"{sinks.BATCH_COLUMN}=*"))


def archive_statuses(statuses: DataFrame, archive: str, checkpoint: str,
                     trigger: dict | None = None, show: int = 10) -> StreamingQuery:
    """Each micro-batch of statuses as JSON lines in one file per batch folder."""
    writer = statuses.writeStream.foreachBatch(sinks.foreach_batch_dirs(
        archive, fmt="text", files=1, transform=lambda b: encode_json(b), show=show))
    return _start(writer, checkpoint, trigger, "archive_statuses")


def filter_tracked_statuses(statuses: DataFrame, terms: DataFrame, output: str, checkpoint: str,
                            trigger: dict | None = None, keep_all_when_empty: bool = True) -> StreamingQuery:
    """Statuses whose text matches a tracked term, in one folder per micro-batch."""
    def tracked(batch: DataFrame) -> DataFrame:
        return tr.filter_tracked(batch.select("status_id", "captured_at", "lang", "text"), terms,
                                 keep_all_when_empty=keep_all_when_empty)

    writer = statuses.writeStream.foreachBatch(sinks.foreach_batch_dirs(output, transform=tracked))
    return _start(writer, checkpoint, trigger, "filter_tracked_statuses")


def _counts_table(output: str, key: str) -> KeyedTable:
    return KeyedTable(output, [key], lambda rows: sinks.latest_per_key(rows, [key], ["cnt"]))


def running_counts(rows: DataFrame, key: str, output: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Running row counts per ``key`` (null is a key).  Each micro-batch merges
    the counts that it changed into a table at ``output``."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_counts_table(output, key).update)
    return _start(writer, checkpoint, trigger, f"running_counts({key})")


def current_counts(spark, output: str, key: str) -> DataFrame:
    """The counts per key as of the last micro-batch."""
    return _counts_table(output, key).read(spark, f"{key} string, cnt bigint")


TRENDING_SCHEMA = "hour timestamp, rank int, hashtag string, statuses bigint"


def _trending_table(output: str, k: int) -> KeyedTable:
    def top(rows: DataFrame) -> DataFrame:
        best = Window.partitionBy("hour").orderBy(F.desc("statuses"), "hashtag")
        newest = rows.groupBy("hour", "hashtag").agg(F.max("statuses").alias("statuses"))
        return (newest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                .select("hour", "rank", "hashtag", "statuses"))
    return KeyedTable(output, ["hour"], top)


def trending_hashtags(statuses: DataFrame, output: str, checkpoint: str, k: int = 10,
                      trigger: dict | None = None) -> StreamingQuery:
    """Maintain the ``k`` hashtags that most statuses of each hour have.

    A status counts once per hour and hashtag, however often it is delivered
    and however late.  So the state holds every such status, and there is no
    limit to lateness.  Counts only grow: an hour's new ranking lies within its
    last one and the hashtags whose counts a micro-batch changed."""
    counts = (hour_hashtags(statuses).dropDuplicates(["hour", "hashtag", "status_id"])
              .groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("statuses")))
    table = _trending_table(output, k)

    def write(changed: DataFrame, batch_id: int) -> None:
        table.update(changed.select("hour", F.lit(0).alias("rank"), "hashtag", "statuses"), batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, trigger, "trending_hashtags")


def current_trends(spark, output: str, k: int = 10) -> DataFrame:
    """The ranking of every hour as of the last micro-batch."""
    return _trending_table(output, k).read(spark, TRENDING_SCHEMA)


def watch_accounts(lines: DataFrame, handles: DataFrame, output: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Feed records that mention any of ``handles`` (handle, lower-cased), a row
    per record and handle, in one folder per micro-batch.

    The list may be as long as an archive's list of authors: mentions meet it
    in a join by handle, which Spark sends to every task only if it is small."""
    def mentions(batch: DataFrame) -> DataFrame:
        records = parse_status_lines(number_lines(batch)).where("is_record AND text_is_string")
        said = records.select("path", "line_no", "text", F.explode(mentioned_handles(F.col("text"))).alias("handle"))
        return said.join(handles, "handle", "left_semi").select("path", "line_no", "handle", "text")

    writer = lines.writeStream.foreachBatch(sinks.foreach_batch_dirs(output, transform=mentions))
    return _start(writer, checkpoint, trigger, "watch_accounts")


def running_top_mentions(statuses: DataFrame, output: str, checkpoint: str, k: int = 10,
                         trigger: dict | None = None) -> StreamingQuery:
    """Maintain the ``k`` most mentioned tokens.

    Counts only grow, so after a micro-batch the new top ``k`` lies within
    the previous top ``k`` plus the mentions whose counts that batch
    changed; each batch ranks just those rows and writes the ranking to
    its own folder.
    """
    counts = mention_tokens(statuses).groupBy("mention").agg(F.count(F.lit(1)).alias("cnt"))

    # The last written batch, known after the first batch of this run; the
    # folder listing is needed only once after a start or restart.
    last = {"id": None}

    def write(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        known = last["id"]
        prev_id = known if known is not None and known < batch_id else \
            sinks.previous_batch(spark, output, batch_id)
        pool = updates.select("mention", "cnt")
        if prev_id is not None:
            prev = spark.read.parquet(sinks.batch_dir(output, prev_id)).select("mention", "cnt")
            pool = pool.unionByName(prev).groupBy("mention").agg(F.max("cnt").alias("cnt"))
        top = pool.orderBy(*mention_order()).limit(k).withColumn(
            "rank", F.row_number().over(_rank_window()))
        sinks.write_batch(top.select("rank", "mention", "cnt"), output, batch_id, files=1)
        last["id"] = batch_id

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, trigger, "running_top_mentions")


def _rank_window() -> Window:
    return Window.orderBy(*mention_order())


def current_ranking(spark, output: str) -> DataFrame:
    """The ranking written by the last completed batch."""
    last = sinks.previous_batch(spark, output, 2 ** 62)
    if last is None:
        return spark.createDataFrame([], "rank int, mention string, cnt bigint")
    return spark.read.parquet(sinks.batch_dir(output, last)).select("rank", "mention", "cnt")


def score_statuses(statuses: DataFrame, model_path: str, output: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Score each long en/es/ja status with a saved clustering pipeline."""
    model = PipelineModel.load(model_path)
    scored = cl.score(model, statuses).select("status_id", "lang", "cluster")
    return _start(scored.writeStream.format("parquet").option("path", output),
                  checkpoint, trigger, "score_statuses")


def predict_languages(statuses: DataFrame, model_path: str, predicted, output: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Score statuses with a saved pipeline and name each cluster's language."""
    model = PipelineModel.load(model_path)
    scored = cl.score(model, statuses).select("status_id", "lang", "cluster",
                                             predicted.alias("predicted_lang"))
    return _start(scored.writeStream.format("parquet").option("path", output),
                  checkpoint, trigger, "predict_languages")
