"""Accounts and who mentions whom."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.logs import log
from feedlens.session import work_path
from feedlens.sources.lines import batch_time, line_accounts

_HANDLE = "[A-Za-z0-9_]+"


def mentioned_handles(text: Column) -> Column:
    """The lower-cased handles that a text mentions, each once: the longest run
    of ASCII letters, digits and ``_`` after every ``@``."""
    found = F.regexp_extract_all(text, F.lit(f"@({_HANDLE})"), F.lit(1))
    return F.array_distinct(F.transform(found, F.lower))


def handle_owners(statuses: DataFrame) -> DataFrame:
    """``handle`` (lower-cased) and the lowest ``user_id`` that used it."""
    return (statuses.select(F.lower("user.screen_name").alias("handle"), F.col("user.id").alias("user_id"))
            .where(F.col("user_id").isNotNull() & F.col("user.screen_name").rlike(f"\\A{_HANDLE}\\z"))
            .groupBy("handle").agg(F.min("user_id").alias("user_id")))


def archive_handles(statuses: DataFrame) -> DataFrame:
    """All handles of the archive's authors in lower case, each once."""
    return statuses.select(F.lower("user.screen_name").alias("handle")).where("handle != ''").distinct()


def mention_links(statuses: DataFrame) -> DataFrame:
    """``a, b``: account ``a`` has mentioned a handle of account ``b``, another one."""
    said = (statuses.where("user.id IS NOT NULL")
            .select(F.col("user.id").alias("a"), F.explode(mentioned_handles(F.col("text"))).alias("handle"))
            .distinct())
    return (said.join(handle_owners(statuses), "handle").where("a != user_id")
            .select("a", F.col("user_id").alias("b")).distinct())


def influence(accounts: DataFrame, links: DataFrame, damping: float = 0.85,
              precision: float = 1e-13, rounds: int = 8) -> DataFrame:
    """``user_id, mentioned_by, influence`` for every account (user_id).

    An account passes on a ``damping`` part of its influence in equal shares to
    those it links to (``links``: a, b); what accounts without links would pass
    on goes to all alike, as does the rest.  So influence is proportional to one
    unit for each account plus all that these units pass on, step by step, and
    is scaled to a sum of 1.  The steps end when the last one adds less than
    ``precision`` of the whole.

    A step is a join of the accounts with their links and a grouped sum, which
    leaves the accounts where the next step needs them.  ``rounds`` steps run as
    one job; then the scores are written to the shared folder.
    """
    spark, folder = accounts.sparkSession, work_path(accounts.sparkSession, "influence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = stored(links, "links")
    shares = links.join(links.groupBy("a").agg((damping / F.count("b")).alias("share")), "a")
    # The link without a share takes an account's own total to the next step.
    own = accounts.select(F.col("user_id").alias("a"), F.col("user_id").alias("b"),
                          F.lit(None).cast("double").alias("share"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = shares.unionByName(own).repartition(partitions, "a").persist(StorageLevel.MEMORY_AND_DISK)
    scores = accounts.select("user_id", F.lit(1.0).alias("passed"), F.lit(1.0).alias("total"))
    step, left = 0, 1.0
    try:
        while left > precision:
            for _ in range(rounds):
                passed = F.coalesce(F.sum(F.col("passed") * F.col("share")), F.lit(0.0))
                total = F.sum(F.when(F.col("share").isNull(), F.col("total")))
                scores = (scores.join(edges, scores["user_id"] == edges["a"])
                          .groupBy(F.col("b").alias("user_id"))
                          .agg(passed.alias("passed"), (total + passed).alias("total")))
            step += rounds
            scores = stored(scores, f"scores_{step}")
            last, whole = scores.agg(F.sum("passed"), F.sum("total")).first()
            left = last / whole if whole else 0.0
            log.info("influence: %d steps, the last added %.1e of the whole", step, left)
    finally:
        edges.unpersist()
    mentioned = links.groupBy(F.col("b").alias("user_id")).agg(F.count("a").alias("mentioned_by"))
    return scores.join(mentioned, "user_id", "left").select(
        "user_id", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"),
        (F.col("total") / F.lit(whole)).alias("influence"))


def account_directory(statuses: DataFrame, feed_lines: DataFrame, flat_lines: DataFrame,
                      output: str) -> DataFrame:
    """Write a table of all accounts to ``output`` and return it.

    One row per ``user_id``, with its latest ``screen_name`` and ``name`` in the
    archive, the feed's status lines and the flat post lines (both path, value),
    and ``archive_rows``, ``feed_lines`` and ``flat_lines``, how often each has
    it.  Archive rows are as old as their capture, lines as the batch time or
    day in their path.  Of names of the same time the greatest stays.
    """
    spark = statuses.sparkSession
    day = F.regexp_extract("path", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("timestamp")
    columns = ["user_id", "screen_name", "name", "time"]
    seen = {
        "archive_rows": statuses.select(F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name"),
                                        F.col("user.name").alias("name"), F.col("captured_at").alias("time")),
        **{source: line_accounts(lines, nested).withColumn("time", F.coalesce(batch_time(F.col("path")), day))
           for source, lines, nested in (("feed_lines", feed_lines, True), ("flat_lines", flat_lines, False))}}
    rows = reduce(DataFrame.unionByName, [df.select(*columns, F.lit(s).alias("source")) for s, df in seen.items()])

    def latest(name: str):
        return F.max(F.when(F.col(name).isNotNull(), F.struct("time", name)))[name].alias(name)

    counts = [F.count_if(F.col("source") == s).alias(s) for s in seen]
    folder = work_path(spark, "account_directory")
    rows.groupBy("user_id").agg(latest("screen_name"), latest("name"), *counts).write.parquet(folder)
    found = spark.read.parquet(folder)
    nameless = found.where("user_id IS NULL").first()
    log.info("lines without a valid account: %d of the feed, %d of the flat posts",
             *((nameless["feed_lines"], nameless["flat_lines"]) if nameless else (0, 0)))
    found.where("user_id IS NOT NULL").write.parquet(output)
    return spark.read.parquet(output)
