"""How far the sources of a language differ in the words they use.

Every group (language and source) gives each common term a share of its words.
Two groups differ by the sum of the gaps between their shares.  That sum needs
only the joint table of two groups: how many terms stand at level i (a count)
in one and at level j in the other.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import work_path
from feedlens.sources.tables import read_table

_TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_GAP = re.compile(rb"[\x00-\x40]")
_UNIT, _EXTRA = 1_000_000_000, 5


def _pieces(text: bytes, size: int = 1 << 20):
    """A text in parts of about ``size``, cut between terms."""
    begin = 0
    while begin < len(text):
        gap = _GAP.search(text, begin + size)
        end = gap.start() if gap else len(text)
        yield text[begin:end]
        begin = end


def count_terms(docs: DataFrame, held: int = 400_000) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of every term in each group
    and the documents that have it.  Tasks add up their own rows first, holding
    about ``held`` terms."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("n", pa.int64()), ("docs", pa.int64())])

    def flushed(groups):
        for (lang, source), (counts, having) in groups.items():
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms,
                 pa.array(list(counts.values()), pa.int64()),
                 pa.array([having[t] for t in counts], pa.int64())], schema=schema)
        groups.clear()

    def count(batches):
        groups, size = {}, 0
        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for key, text in zip(zip(langs, sources), batch.column(2)):
                counts, having = groups.setdefault(key, (Counter(), Counter()))
                size -= len(counts)
                found = set()
                for piece in _pieces(text.as_py().encode("utf-8").lower()):
                    terms = _TERM.findall(piece)
                    counts.update(terms)
                    found.update(terms)
                having.update(found)
                size += len(counts)
                if size > held:
                    yield from flushed(groups)
                    size = 0
        yield from flushed(groups)

    return (docs.select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share of a group in parts of a billion, rounded down, plus one."""
    parts = F.lit(_UNIT).cast("decimal(10,0)") * (count + _EXTRA)
    return F.call_function("div", parts, (total + _EXTRA * terms).cast("decimal(20,0)")) + 1


def _one_hot(counts: np.ndarray, totals: list[int], n_terms: int):
    """Indicator columns of some terms (rows) for each level of each group
    (columns of ``counts``), the levels' shares and where each group begins."""
    step = int(counts.max()) + 1
    levels, place = np.unique(counts + step * np.arange(counts.shape[1]), return_inverse=True)
    hot = np.zeros((len(counts), len(levels)), np.float32)
    hot[np.arange(len(counts))[:, None], place.reshape(counts.shape)] = 1
    shares = [1 + _UNIT * (c + _EXTRA) // (totals[g] + _EXTRA * n_terms)
              for g, c in zip((levels // step).tolist(), (levels % step).tolist())]
    return hot, np.array(shares), np.searchsorted(levels, step * np.arange(counts.shape[1]))


def _gaps(one, other) -> np.ndarray:
    """The summed gaps between all groups of two blocks, from the product of
    their indicator columns: every joint table at once."""
    (hot, shares, starts), (other_hot, other_shares, other_starts) = one, other
    joint = (hot.T @ other_hot).astype(np.int64)
    priced = joint * np.abs(shares[:, None] - other_shares)
    return np.add.reduceat(np.add.reduceat(priced, starts, 0), other_starts, 1)


def level_products(terms: DataFrame, groups: dict[str, list[tuple[str, int]]], n_terms: dict[str, int],
                   rows: int = 32, columns: int = 32) -> DataFrame:
    """``lang, a, b, value``: the summed gaps between the groups number ``a``
    and ``b`` of a language, for a <= b.

    ``terms`` has a row for each term: lang, total, and ``by_source`` (source,
    n) where it occurs; ``groups`` lists the sources of each language with their
    totals.  Blocks hold ``rows`` terms of like frequency, so they have few
    levels, and ``columns`` groups.
    """
    schema = pa.schema([("lang", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("value", pa.int64())])

    def products(lang: str, cells: pa.ListArray):
        names, totals = zip(*groups[lang])
        sizes = cells.value_lengths().to_numpy()
        row, flat = np.repeat(np.arange(len(cells)), sizes), cells.flatten()
        column = pc.index_in(flat.field(0), value_set=pa.array(names)).to_numpy()
        n = flat.field(1).to_numpy()

        def blocks(first: int):
            counts = np.zeros((len(cells), min(columns, len(totals) - first)), np.int64)
            own = (column >= first) & (column < first + columns)
            counts[row[own], column[own] - first] = n[own]
            return [_one_hot(counts[k:k + rows], totals[first:first + columns], n_terms[lang])
                    for k in range(0, len(cells), rows)]

        for first in range(0, len(totals), columns):
            left = blocks(first)
            for second in range(first, len(totals), columns):
                value = sum(map(_gaps, left, left if second == first else blocks(second)))
                a, b = np.indices(value.shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, a.size), pa.array(a.ravel() + first, pa.int32()),
                     pa.array(b.ravel() + second, pa.int32()), pa.array(value.ravel())], schema=schema)

    def run(batches):
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1).tolist(), len(langs)]
            for begin, end in zip(edges, edges[1:]):
                if end > begin:
                    yield from products(langs[begin], batch.column(1).slice(begin, end - begin))

    return (terms.sortWithinPartitions("lang", "total").select("lang", "by_source")
            .mapInArrow(run, "lang string, a int, b int, value long").where("a <= b")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Differences between the sources of each language of ``docs`` (lang,
    source, text), in whole parts of a billion.

    Terms are runs of letters, A-Z in lower case; a language keeps those in at
    least ``min_docs`` of its documents.  Returns lang, source, part, item,
    value and rank: in part ``pair`` the other sources of the language and how
    far they are; in part ``term`` the ``top`` terms that the source uses more
    than its language does.  Null lang, source and text count as empty; without
    kept terms all sources are 0 apart; without documents there are no rows.

    The list of groups goes to every task.  It is small, as the result has a
    row for each two groups of a language.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "source_divergence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(*(F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = stored(count_terms(docs).groupBy("lang", "term")
                  .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                       F.collect_list(F.struct("source", "n")).alias("by_source"))
                  .where(F.col("docs") >= min_docs), "terms")
    cells = kept.select("lang", "term", "total", F.inline("by_source"))
    languages = kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("total").alias("lang_total"))
    groups = stored(
        docs.select("lang", "source").distinct()
        .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("source_total")), ["lang", "source"], "left")
        .join(languages, "lang", "left").fillna(0, ["source_total", "terms", "lang_total"])
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "groups")

    listed, n_terms = {}, {}
    for row in groups.orderBy("lang", "number").toLocalIterator():
        listed.setdefault(row["lang"], []).append((row["source"], row["source_total"]))
        n_terms[row["lang"]] = row["terms"]
    apart = level_products(kept, listed, n_terms)

    one, other = (groups.select("lang", F.col("source").alias(s), F.col("number").alias(n))
                  for s, n in (("source", "i"), ("item", "j")))
    pairs = (one.join(other, "lang").where("i != j")
             .withColumns({"a": F.least("i", "j"), "b": F.greatest("i", "j")})
             .join(apart, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value")))
    terms = (cells.join(groups, ["lang", "source"])
             .withColumn("value", _share(F.col("n"), F.col("source_total"), F.col("terms"))
                         - _share(F.col("total"), F.col("lang_total"), F.col("terms")))
             .where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return audit_sources(read_table(spark, root, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
sizes AS (SELECT lang, count(*)::HUGEINT AS v, sum(total)::HUGEINT AS lang_n FROM kept GROUP BY lang),
found AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
grps AS (SELECT DISTINCT lang, source FROM docs),
totals AS (
  SELECT g.lang, g.source, coalesce(sum(n), 0)::HUGEINT AS n FROM grps g LEFT JOIN found USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT lang, source, term, coalesce(found.n, 0) AS n,
         1 + 1000000000 * (coalesce(found.n, 0) + 5) // (totals.n + 5 * v) AS p,
         1 + 1000000000 * (total + 5) // (lang_n + 5 * v) AS q
  FROM totals JOIN kept USING (lang) JOIN sizes USING (lang) LEFT JOIN found USING (lang, source, term)),
gaps AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM grps a JOIN grps b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN gaps ON gaps.lang = a.lang AND gaps.source = a.source AND gaps.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
