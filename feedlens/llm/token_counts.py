"""Token totals by source, language and tokenizer, kept up by signed changes.

A store is a folder of versions, one per committed batch.  Each holds all
totals up to its batch, so a reader opens the latest and a batch costs the
same however many came before.  Committing a batch again changes nothing.
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import work_path
from feedlens.sources.fs import child_names, exists
from feedlens.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer"]
TOTALS = ["n_docs", "n_tokens"]
#: How the rank files' vocabularies split a text into words.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def count_tokens(docs: DataFrame, ranks_path: str, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and n_tokens of every whole text.

    Null and empty texts have no tokens.
    """
    with open(ranks_path, "rb") as file:
        lines = file.read()

    def count(batches):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        coder = tiktoken.Encoding(tokenizer, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                  special_tokens={})
        for batch in batches:
            sizes = [len(coder.encode_ordinary(t.as_py() or "")) for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int64())],
                                             names=["doc_id", "source", "lang", "n_tokens"])

    counted = docs.select(docs["doc_id"].cast("long"), docs["source"].cast("string"),
                          docs["lang"].cast("string"), docs["text"]).mapInArrow(
        count, "doc_id long, source string, lang string, n_tokens long")
    return counted.withColumn("tokenizer", F.lit(tokenizer))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of ``counts``."""
    return counts.select(*KEYS, F.lit(1).alias("n_docs"), "n_tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take away documents, given their counts as committed."""
    return counts.select(*KEYS, F.lit(-1).alias("n_docs"), (-F.col("n_tokens")).alias("n_tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts ``before`` by those of ``after``."""
    return deleted(before).union(inserted(after))


def _versions(spark: SparkSession, store: str) -> list[int]:
    names = [n.partition("=")[2] for n in child_names(spark, store) if n.startswith("batch=")]
    return sorted(int(n) for n in names if exists(spark, f"{store}/batch={n}/_SUCCESS"))


def commit_batch(spark: SparkSession, store: str, batch: int, changes: DataFrame) -> bool:
    """Add ``changes`` to the totals as batch number ``batch``.

    Returns False, and changes nothing, when the batch is in already; batches
    before the latest one must be.  A batch that failed half-way left no
    version and can be committed again.
    """
    versions = _versions(spark, store)
    if batch in versions:
        return False
    if versions and batch < versions[-1]:
        raise ValueError(f"batch {batch} comes after {versions[-1]} was committed")
    summed = changes.groupBy(*KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in TOTALS])
    if versions:
        before = spark.read.parquet(f"{store}/batch={versions[-1]}")
        summed = (before.unionByName(summed).groupBy(*KEYS)
                  .agg(*[F.sum(c).cast("long").alias(c) for c in TOTALS]))
    summed.where("n_docs != 0 or n_tokens != 0").write.mode("overwrite").parquet(f"{store}/batch={batch}")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """The totals after the latest committed batch."""
    return spark.read.parquet(f"{store}/batch={_versions(spark, store)[-1]}").select(*KEYS, *TOTALS)


def document_token_counts(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of all documents, written to the shared folder, so that
    changes made from them agree.  ``ranks_path`` defaults to
    byte_bpe_50k.tiktoken in ``$TOKENIZER_DIR``."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = os.path.basename(ranks_path).partition(".")[0]
    path = work_path(spark, "token_counts")
    count_tokens(read_table(spark, root, "documents"), ranks_path, tokenizer).write.parquet(path)
    return spark.read.parquet(path)
