"""WARC archives of web pages, with an index that comes first.

Writing makes gzip members, one per record, and an index row for each
(archive, offset, length, URL, digest).  Reading takes any selection of index
rows, sorts them by place and merges neighbouring byte ranges into one read.
Archives lie on storage that every executor reaches: a local or mounted path,
or any scheme that ``pyarrow.fs`` opens (``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import materialize_small, work_path
from feedlens.sources.tables import read_table

INDEX_SCHEMA = ("page_id long, url string, payload_digest string, payload_bytes long, "
                "record_type string, refers_to long, archive string, offset long, length long")
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, "
                 "payload_digest string, payload_bytes long, payload binary")


def _record(row: dict, date: str) -> bytes:
    """One record: the WARC header, then the HTTP response it holds."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    body = http if row["record_type"] == "revisit" else http + row["payload"].encode("utf-8")
    url = "".join((row["url"] or "").split())
    name = uuid.uuid4().urn if row["page_id"] is None else f"urn:page:{row['page_id']}"
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}",
             f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if row["record_type"] == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100,
                   archive_bytes: int = 1 << 30) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and return the stored index.

    Of pages with the same payload of at least ``min_revisit_bytes``, the one
    with the smallest page_id is a ``response`` and the others ``revisit`` it.
    A null html is an empty payload; a page without an id is a response; rows
    that repeat the smallest id are responses as well.  Each attempt of a task
    writes files of its own name and the index names those of the attempts
    that counted, so lost executors leave no wrong records.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                        F.sha2(payload, 256).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    # Only payloads that occur again are joined back: a small side that skew
    # handling can meet, however many copies one payload has.
    repeated = materialize_small(
        rows.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1").drop("n"))
    revisits = F.col("page_id") > F.col("first_id")
    typed = (rows.join(repeated, "payload_digest", "left")
             .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
             .withColumn("refers_to", F.when(revisits, F.col("first_id")))
             .withColumn("payload", F.when(~F.coalesce(revisits, F.lit(False)), F.col("payload")))
             .drop("first_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = f"{folder}/archives"

    def write(batches):
        store, root = fs.FileSystem.from_uri(archives)
        store.create_dir(root)
        out, name, at = None, "", 0
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                if out is None or at >= archive_bytes:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                member = packer.compress(_record(row, date)) + packer.flush()
                out.write(member)
                places.append((f"{archives}/{name}", at, len(member)))
                at += len(member)
            kept = [batch.column(c) for c in ("page_id", "url", "payload_digest", "payload_bytes",
                                              "record_type", "refers_to")]
            where = [pa.array([p[k] for p in places], t)
                     for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                kept + where, names=["page_id", "url", "payload_digest", "payload_bytes",
                                     "record_type", "refers_to", "archive", "offset", "length"])
        if out is not None:
            out.close()

    typed.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _parse(member: bytes) -> tuple[dict, int, bytes]:
    """Header fields, the HTTP payload's full length, and the payload held."""
    record = zlib.decompress(member, 31)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b": ")[2]), payload


def read_records(index: DataFrame, gap: int = 1 << 16, max_read: int = 1 << 23) -> DataFrame:
    """Read the records that ``index`` selects.

    Ranges at most ``gap`` bytes apart become one read of up to ``max_read``
    bytes (more only for a single larger record).  A revisit has an empty
    payload and the digest and length of the full one.
    """
    placed = (index.select("page_id", "url", "refers_to", "archive", "offset", "length")
              .repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset"))

    def runs(rows: list[dict]):
        run = []
        for row in rows:
            if run and (row["archive"] != run[0]["archive"]
                        or row["offset"] - run[-1]["offset"] - run[-1]["length"] > gap
                        or row["offset"] + row["length"] - run[0]["offset"] > max_read):
                yield run
                run = []
            run.append(row)
        if run:
            yield run

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches):
        opened, source = None, None
        for batch in batches:
            for run in runs(batch.to_pylist()):
                if opened != run[0]["archive"]:
                    store, path = fs.FileSystem.from_uri(run[0]["archive"])
                    opened, source = run[0]["archive"], store.open_input_file(path)
                start = run[0]["offset"]
                block = source.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
                out = []
                for row in run:
                    at = row["offset"] - start
                    fields, size, payload = _parse(block[at:at + row["length"]])
                    out.append({"page_id": row["page_id"], "url": row["url"],
                                "record_type": fields["WARC-Type"], "refers_to": row["refers_to"],
                                "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
                                "payload_bytes": size, "payload": payload})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return placed.mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and report each as read back: the digest and length
    of responses are taken from the payload that was read."""
    index = write_archives(read_table(spark, root, "pages"), work_path(spark, "warc"))
    response = F.col("record_type") == "response"
    return read_records(index).select(
        "page_id",
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes"))
        .cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        "record_type", "refers_to")
