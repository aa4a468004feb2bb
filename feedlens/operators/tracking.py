"""Matching statuses against a tracked-term list of any length.

Terms are normalised (trimmed, lower-cased, inner whitespace collapsed);
empty terms are ignored and terms equal after normalising are one term.

A text's tokens meet the longest word of each term in a hash join, and the
term's other words are looked up among the tokens of the joined row.  Spark
sends a short list to every task and shuffles a long one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.terms import normalize_term, term_words, text_tokens
from feedlens.operators.ranking import top_k
from feedlens.session import materialize_small


def normalized_terms(track_terms: DataFrame) -> DataFrame:
    """One row per usable term: term, term_ids (ascending) and words."""
    norm = track_terms.select(normalize_term("term").alias("term"), "term_id")
    return (norm.where(F.col("term") != "")
            .groupBy("term").agg(F.array_sort(F.collect_set("term_id")).alias("term_ids"))
            .withColumn("words", term_words("term")))


def matches(df: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` once for each term they match, with the term as
    ``_term`` and a number per row as ``_row``.  Null text matches nothing.

    ``terms`` comes from :func:`normalized_terms`.
    """
    # A generator keeps the token array evaluated once per row.
    rows = df.select("*", F.monotonically_increasing_id().alias("_row"),
                     F.explode(F.array(text_tokens(text))).alias("_tokens"))
    by_length = F.transform("words", lambda w: F.struct(F.length(w).alias("length"), w.alias("word")))
    keys = terms.select(F.col("term").alias("_term"), F.col("words").alias("_words"),
                        F.array_max(by_length)["word"].alias("_word"))
    return (rows.select("*", F.explode("_tokens").alias("_word")).join(keys, "_word")
            .where(F.size(F.array_except("_words", "_tokens")) == 0)
            .select(*df.columns, "_row", "_term"))


def filter_tracked(df: DataFrame, terms: DataFrame, text: str = "text",
                   keep_all_when_empty: bool = True) -> DataFrame:
    """Rows of ``df`` whose text matches any term.

    With an empty list a capture keeps every row (``keep_all_when_empty``),
    while a count of tracked rows finds none.  On a stream, call it per
    micro-batch.
    """
    if keep_all_when_empty and terms.isEmpty():
        return df
    return matches(df, terms, text).dropDuplicates(["_row"]).select(*df.columns)


def term_hits(df: DataFrame, track_terms: DataFrame, text: str = "text") -> DataFrame:
    """Per normalised term: term, term_ids and the number of matching rows (0 if none)."""
    terms = normalized_terms(track_terms)
    hits = (matches(df.select(text), terms, text).groupBy(F.col("_term").alias("term"))
            .agg(F.count(F.lit(1)).alias("statuses")))
    return (terms.select("term", "term_ids").join(hits, "term", "left")
            .select("term", "term_ids", F.coalesce("statuses", F.lit(0)).cast("bigint").alias("statuses")))


def tracked_rows(df: DataFrame, track_terms: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``df`` whose text matches any tracked term (none if no term)."""
    return filter_tracked(df, normalized_terms(track_terms), text, keep_all_when_empty=False)


def suggested_terms(statuses: DataFrame, track_terms: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` tokens that most go together with the tracked terms, but that
    other statuses have as well: ``rank, token, tracked, untracked, score``.

    A status (status_id) has the tokens of all its rows, and is tracked if one of
    them matches a term.  ``tracked`` and ``untracked`` count the statuses with
    the token.  ``score`` is the log-likelihood ratio (G²) of token and tracking
    being independent; only tokens more frequent among tracked statuses count.
    """
    rows = statuses.select("status_id", "text").distinct()
    hits = materialize_small(matches(rows, normalized_terms(track_terms)).select("status_id").distinct())
    n_all, n_tracked = statuses.agg(F.count_distinct("status_id")).first()[0], hits.count()
    # Flags meet whole texts, before these fall into tokens; the join leaves a
    # status's rows together, where its tokens are made distinct.
    flagged = (rows.where("text IS NOT NULL").join(hits.withColumn("hit", F.lit(True)), "status_id", "left")
               .select("status_id", "hit", F.explode(text_tokens("text")).alias("token")).distinct())
    counts = flagged.groupBy("token").agg(F.count("hit").alias("tracked"),
                                          F.count_if(F.col("hit").isNull()).alias("untracked"))
    tracked, untracked = F.col("tracked"), F.col("untracked")
    both = tracked + untracked

    def part(seen, row, column):
        expected = row.cast("double") * column / n_all
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    hit, missed = F.lit(n_tracked), F.lit(n_all - n_tracked)
    score = 2 * (part(tracked, hit, both) + part(untracked, missed, both)
                 + part(hit - tracked, hit, n_all - both) + part(missed - untracked, missed, n_all - both))
    # The products may pass 64 bits.
    wide = "decimal(18,0)"
    more_often = tracked.cast(wide) * F.lit(n_all).cast(wide) > both.cast(wide) * hit.cast(wide)
    scored = counts.where((untracked > 0) & more_often).withColumn("score", score)
    return top_k(scored, [F.desc("score"), F.asc("token")], k).select("rank", "token", "tracked", "untracked", "score")
