"""Quality rules: fixed limits, then robust outliers per language and source.

Everything is a DataFrame expression or aggregation.  The second rule fits a
minimum-covariance-determinant estimate to the documents of each (language,
source) pair: start from medians, keep the most central share of the
documents, take their mean and covariance, and repeat.  Sources with few
documents borrow from the estimate of their language.  Documents at a large
Mahalanobis distance from the result are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import materialize_small
from feedlens.sources.tables import read_table

#: Bits of a packed trigram that hold its position.
_INDEX_BITS = 24
#: The statistics that are judged, each with the least spread to assume, in
#: its own unit: shares that are nearly always 0 have no spread to estimate.
FEATURES = {"word_length": 0.06, "symbols": 0.10, "duplicate_lines": 0.15, "repeated_words": 0.12}
#: Share of documents that an estimate rests on, and the factor that makes
#: their covariance that of all of them (four normal variables).  Half of them
#: is the least share that outliers cannot make up as long as they are fewer.
CENTRAL_SHARE, CONSISTENCY = 0.5, 2.109
#: A source's estimate counts by its documents, that of its language as so many.
LANGUAGE_WEIGHT = 20
#: At most so many groups are sent to every task.
_FEW_GROUPS = 100_000


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur at least twice in the text.

    Each window becomes one number, hash above position, so that sorting
    brings equal windows together; the words themselves confirm equality.
    """
    def packed(i: Column) -> Column:
        code = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.shiftleft(F.shiftright(code, _INDEX_BITS), _INDEX_BITS).bitwiseOR(i.cast("long"))

    windows = F.size(words) - 2
    return F.when(windows >= 2, F.sort_array(F.transform(F.sequence(F.lit(0), windows - 1), packed)))


def _covered(words: Column, ordered: Column) -> Column:
    def start(k: Column) -> Column:
        return F.get(ordered, k).bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)).cast("int")

    def same(a: Column, b: Column) -> Column:
        hashes = F.shiftright(F.get(ordered, a), _INDEX_BITS) == F.shiftright(F.get(ordered, b), _INDEX_BITS)
        texts = [F.get(words, start(a) + j) == F.get(words, start(b) + j) for j in range(3)]
        return reduce(lambda x, y: x & y, texts, hashes)

    last = F.size(ordered) - 1
    repeated = F.filter(F.sequence(F.lit(0), last),
                        lambda k: F.coalesce((k > 0) & same(k, k - 1), F.lit(False))
                        | F.coalesce((k < last) & same(k, k + 1), F.lit(False)))
    starts = F.sort_array(F.transform(repeated, start))
    seen = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct((acc["n"] + s + 3 - F.greatest(s, acc["end"])).alias("n"),
                                (s + 3).alias("end")))
    return F.coalesce(seen["n"], F.lit(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every whole text.

    A null text has no words.  Positions are exact for texts of up to 2^24
    words.
    """
    space = r"[ \t\n\x0B\f\r]+"
    text = docs.select(docs["doc_id"], docs["lang"], docs["source"],
                       F.coalesce(docs["text"], F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    parts = text.select("doc_id", "lang", "source",
                        F.filter(F.split("text", space), lambda w: w != "").alias("words"),
                        lines.alias("lines"),
                        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    ordered = parts.withColumn("ordered", _repeated_words(F.col("words")))
    return ordered.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("words"), F.col("ordered")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"))


def _features(stats: DataFrame) -> DataFrame:
    """Transform the counts to values that are about normal in plain prose."""
    words = F.greatest("n_words", F.lit(1))
    values = {"word_length": F.log(F.greatest("word_chars", F.lit(1)) / words),
              "symbols": F.sqrt(F.col("n_symbols") / words),
              "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
              "repeated_words": F.col("n_repeat_words") / words}
    return stats.withColumns(values)


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky
    factor ``l_ij`` that stands on the row."""
    z: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}{j}") * z[j]
        z.append(rest / F.col(f"l_{i}{i}"))
    return reduce(lambda a, b: a + b, [v * v for v in z])


def _factored(groups: DataFrame, floors: list[float]) -> DataFrame:
    """Add the Cholesky factor of each group's covariance ``c_ij``, whose
    diagonal gets the least spread on top, so it is never singular."""
    for i in range(len(floors)):
        for j in range(i + 1):
            value = F.coalesce(F.col(f"c_{i}{j}"), F.lit(0.0)) * CONSISTENCY
            value = value + floors[i] ** 2 if i == j else value
            for k in range(j):
                value = value - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
            groups = groups.withColumn(
                f"l_{i}{j}", F.sqrt(F.greatest(value, F.lit(floors[i] ** 2 / 4))) if i == j
                else value / F.col(f"l_{j}{j}"))
    return groups.drop(*[f"c_{i}{j}" for i in range(len(floors)) for j in range(i + 1)])


def _with_groups(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the estimate of their group."""
    return rows.join(F.broadcast(groups) if groups.count() <= _FEW_GROUPS else groups, "group", how)


def robust_estimates(rows: DataFrame, features: dict[str, float], steps: int = 4) -> DataFrame:
    """Centre ``m_i``, covariance ``c_ij`` of the central documents and number
    of documents ``n`` for each value of ``group`` in ``rows``."""
    names, floors = list(features), list(features.values())
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    groups = materialize_small(rows.groupBy("group").agg(
        *[F.percentile_approx(n, 0.5).alias(f"m_{i}") for i, n in enumerate(names)],
        *[F.lit(0.0).alias(f"c_{i}{j}") for i, j in pairs], F.count("*").alias("n")))
    for _ in range(steps):
        placed = _with_groups(rows, groups.transform(_factored, floors)).withColumn("distance", _distance(names))
        cuts = materialize_small(placed.groupBy("group").agg(
            F.percentile_approx("distance", CENTRAL_SHARE).alias("cut"), F.count("*").alias("total")))
        central = _with_groups(placed.drop("n"), cuts).where("distance <= cut")
        groups = materialize_small(central.groupBy("group").agg(
            *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"c_{i}{j}") for i, j in pairs],
            F.first("total").alias("n")))
    return groups


def _source_estimates(rows: DataFrame) -> DataFrame:
    """Estimates for each ``group`` of ``rows``, drawn towards that of its
    ``language`` the more, the fewer documents it has."""
    both = rows.withColumn("group", F.explode(F.array("group", "language")))
    found = robust_estimates(both, FEATURES)
    values = [c for c in found.columns if c[:2] in ("m_", "c_")]
    wider = found.select(F.col("group").alias("language"), *[F.col(c).alias(f"language_{c}") for c in values])
    own = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    drawn = (found.join(rows.select("group", "language").distinct(), "group").join(wider, "language")
             .select("group", *[(own * F.col(c) + (1 - own) * F.col(f"language_{c}")).alias(c) for c in values]))
    return materialize_small(_factored(drawn, list(FEATURES.values())))


def apply_quality_rules(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50,
                        max_distance: float = 20.0) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, lang, source).

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated three-word windows.  The
    others are rejected when their squared distance from the estimate for
    their language and source exceeds ``max_distance``.  Null languages and
    sources form groups of their own.  A kind of text that makes up more than
    half of a large source is what that source is measured by.
    """
    stats = materialize_small(text_statistics(docs))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    rows = _features(stats.withColumn("base_failed", failed)
                     .withColumns({"group": F.to_json(F.struct("lang", "source")),
                                   "language": F.to_json(F.array("lang"))}))
    groups = _source_estimates(rows.where("not base_failed"))
    judged = _with_groups(rows, groups, "left").withColumn("distance", _distance(list(FEATURES)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= max_distance)).alias("kept"), "distance")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return apply_quality_rules(read_table(spark, root, "documents"))
