"""From raw documents to token ids, in five stages.

Each stage gets the documents that the one before kept.  ``run`` writes every
stage's result to the shared folder and reads it again, so a lost executor
costs at most the stage at hand.

The first stage numbers the rows (``row_id``), and every stage applies its
decisions by that number: rows may lack a doc_id or share one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.contamination import find_passages
from feedlens.llm.near_duplicates import link_documents
from feedlens.llm.quality_rules import apply_quality_rules
from feedlens.llm.repeated_text import remove_repeats
from feedlens.llm.selection import by_row, with_row_ids, without_rows
from feedlens.llm.subwords import encode_documents
from feedlens.session import materialize_small, work_path
from feedlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the rows and drop documents that fail the quality rules."""
    docs = with_row_ids(docs)
    failed = apply_quality_rules(by_row(docs)).where("not kept")
    return without_rows(docs, failed.select(F.col("doc_id").alias("row_id")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates and repeated rows, keep the one with the smallest doc_id."""
    groups = link_documents(by_row(docs)).select(F.col("doc_id").alias("row_id"), "component_id")
    groups = materialize_small(groups.join(docs.select("row_id", "doc_id"), "row_id"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_id"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row_id")
    return without_rows(docs, groups.join(kept, "row_id", "left_anti"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that occur more than once out of the texts."""
    left = remove_repeats(by_row(docs)).where("n_removed > 0").select(
        F.col("doc_id").alias("row_id"), F.col("text").alias("left"))
    text = F.coalesce("left", "text")
    return (docs.join(left, "row_id", "left")
            .withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    found = find_passages(by_row(docs), read_table(spark, sf_dir, "benchmark"))
    return without_rows(docs, found.select(F.col("doc_id").alias("row_id")).distinct())


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, model, keep_ids=True).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_benchmark_documents),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
