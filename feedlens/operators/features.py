"""The clustering training set and its text features.

The training set is the statuses labelled exactly en, es or ja whose text,
once cleaned, is longer than 80 UTF-16 units.  Features are counts of
character bigrams hashed into a fixed number of buckets.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.ngrams import char_ngrams, code_points, legacy_bigram_buckets
from feedlens.functions.text import clean_text, utf16_length

CLUSTER_LANGS = ("en", "es", "ja")
MIN_UTF16_LENGTH = 80
NUM_BUCKETS = 1000


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name`` behind a generator.

    A filter on a derived column is otherwise pushed below its projection
    with the expression copied in, so an expensive value (the cleaner) would
    run twice.  Exploding a one-element array keeps a single evaluation.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def clean_long_texts(statuses: DataFrame, langs=CLUSTER_LANGS,
                     longer_than: int = MIN_UTF16_LENGTH,
                     keep: tuple[str, ...] = ("status_id",)) -> DataFrame:
    """Selected-language rows with a cleaned text longer than ``longer_than``.

    Output: ``keep`` columns, lang, clean_text, utf16_length.
    """
    selected = statuses.where(F.col("lang").isin(list(langs)) & F.col("text").isNotNull())
    cleaned = computed_once(selected.select(*keep, "lang", "text"), "clean_text",
                            clean_text("text"))
    return (cleaned.select(*keep, "lang", "clean_text",
                           utf16_length("clean_text").alias("utf16_length"))
            .where(F.col("utf16_length") > longer_than))


def clustering_stage_counts(statuses: DataFrame, langs=CLUSTER_LANGS,
                            longer_than: int = MIN_UTF16_LENGTH) -> DataFrame:
    """Row counts at each stage of the clustering job, in one pass."""
    selected = F.col("lang").isin(list(langs))
    with_text = selected & F.col("text").isNotNull()
    staged = computed_once(statuses.select("lang", "text"), "clean_text",
                           F.when(with_text, clean_text("text")))
    long_enough = with_text & (utf16_length("clean_text") > longer_than)
    return staged.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(selected).alias("selected"),
        F.count_if(with_text).alias("with_text"),
        F.count_if(long_enough).alias("long_enough"))


def char_bigrams(texts: DataFrame, keep: tuple[str, ...] = ("status_id",)) -> DataFrame:
    """One row per bigram position: ``keep`` columns, pos and gram."""
    chars = texts.select(*keep, code_points("clean_text").alias("_chars"))
    return chars.select(*keep, F.posexplode(char_ngrams("_chars", 2)).alias("pos", "gram"))


def ngram_profile(texts: DataFrame, sizes=(1, 2, 3)) -> DataFrame:
    """Per (lang, n, gram): occurrences and the number of texts holding it.

    Each text's grams are sorted once; a gram's first position in the sorted
    array marks the text as containing it, so both counts come from a single
    exploded pass and one shuffle, with partial sums map-side.
    """
    chars = texts.select("lang", code_points("clean_text").alias("_chars"))
    per_size = chars.select("lang", F.inline(F.array(*[
        F.struct(F.lit(n).alias("n"), F.array_sort(char_ngrams("_chars", n)).alias("g"))
        for n in sizes])))
    firsts = per_size.select(
        "lang", "n", "g",
        F.transform("g", lambda x, i: F.when(i == 0, F.lit(True))
                    .otherwise(x != F.element_at(F.col("g"), i))).alias("first"))
    exploded = firsts.select("lang", "n", F.inline(F.arrays_zip(
        F.col("g").alias("gram"), F.col("first").alias("first"))))
    return exploded.groupBy("lang", "n", "gram").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if("first").alias("texts"))


def with_bigrams(texts: DataFrame) -> DataFrame:
    chars = texts.withColumn("_chars", code_points("clean_text"))
    return chars.withColumn("bigrams", char_ngrams("_chars", 2)).drop("_chars")


def hashed_vectors(texts: DataFrame, num_buckets: int = NUM_BUCKETS,
                   output: str = "features") -> DataFrame:
    """Bigram counts hashed with Spark's term hash (MurmurHash3, seed 42)."""
    tf = HashingTF(numFeatures=num_buckets, inputCol="bigrams", outputCol=output)
    return tf.transform(with_bigrams(texts)).drop("bigrams")



def legacy_sparse(texts: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Sparse bigram counts under the Java string hash, as SQL arrays.

    Adds ``idx`` (ascending buckets), ``cnt`` (their counts, as doubles) and
    ``norm2`` (the squared length).  A text's buckets are sorted once and
    counted by runs, so the work per text is linear after the sort.
    """
    sorted_b = texts.withColumn("_chars", code_points("clean_text")).select(
        *texts.columns, F.array_sort(legacy_bigram_buckets("_chars", num_buckets)).alias("_b"))
    n = F.size("_b")
    # Run starts: position 0 and every position whose bucket differs from the
    # one before it (CASE keeps index 0 from being read as a previous element).
    starts = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                      lambda i: (i < n) & F.when(i == 0, F.lit(True)).otherwise(
                          F.element_at(F.col("_b"), i + 1) != F.element_at(F.col("_b"), i)))
    runs = sorted_b.select(*texts.columns, "_b", n.alias("_n"), starts.alias("_s"))
    # Each run ends where the next starts; the last one at the end of the array.
    ends = F.when(F.size("_s") > 0,
                  F.concat(F.slice("_s", 2, F.greatest(F.size("_s") - 1, F.lit(0))),
                           F.array(F.col("_n")))).otherwise(F.array().cast("array<int>"))
    sparse = runs.select(
        *texts.columns,
        F.transform("_s", lambda i: F.element_at(F.col("_b"), i + 1)).alias("idx"),
        F.zip_with("_s", ends, lambda a, b: (b - a).cast("double")).alias("cnt"))
    return sparse.withColumn("norm2", F.aggregate("cnt", F.lit(0.0), lambda acc, v: acc + v * v))


def vector_entries(vectors: DataFrame, keep: tuple[str, ...] = ("status_id",),
                   features: str = "features") -> DataFrame:
    """One row per non-zero entry: ``keep`` columns, bucket and cnt."""
    dense = vectors.select(*keep, F.posexplode(vector_to_array(features)).alias("bucket", "v"))
    return (dense.where(F.col("v") != 0)
            .select(*keep, F.col("bucket").cast("int"), F.col("v").cast("bigint").alias("cnt")))
