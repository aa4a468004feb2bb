"""Character n-grams and the bigram bucket hash.

Texts are split once into an array of code points; grams are then built from
that array in one linear pass.  Callers should give the split array its own
column (see :func:`code_points`) before calling :func:`char_ngrams`, so the
split is not repeated inside the per-element lambda.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_points(c) -> Column:
    """The text as an array of one-code-point strings; ``""`` gives ``[]``.

    ``split`` on the empty pattern cuts between code points but turns the
    empty string into ``[""]``, hence the guard.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(c) == 0, F.array().cast("array<string>")).otherwise(F.split(c, ""))


def char_ngrams(chars, n: int) -> Column:
    """Sliding n-grams over a code-point array, characters joined by a space.

    A text of L code points gives ``max(0, L - n + 1)`` grams, in order, with
    duplicates and without padding.
    """
    chars = F.col(chars) if isinstance(chars, str) else chars
    count = F.greatest(F.size(chars) - F.lit(n - 1), F.lit(0))

    def gram(first, i):
        parts = [first] + [F.element_at(chars, i + F.lit(k + 1)) for k in range(1, n)]
        return F.concat_ws(" ", *parts)

    return F.transform(F.slice(chars, 1, count), gram)


# Bucket of the bigram "a b" under the Java string hash (String.hashCode):
# 31*31*a + 31*' ' + b = 961*a + 992 + b, taken non-negative modulo the width.
LEGACY_BIGRAM_FACTOR = 961
LEGACY_BIGRAM_OFFSET = 992


def legacy_bigram_buckets(chars, num_buckets: int = 1000) -> Column:
    """Buckets of consecutive code-point pairs under the Java string hash."""
    chars = F.col(chars) if isinstance(chars, str) else chars
    count = F.greatest(F.size(chars) - F.lit(1), F.lit(0))
    return F.zip_with(
        F.slice(chars, 1, count), F.slice(chars, 2, count),
        lambda a, b: F.pmod(F.lit(LEGACY_BIGRAM_FACTOR) * F.ascii(a)
                            + F.lit(LEGACY_BIGRAM_OFFSET) + F.ascii(b),
                            F.lit(num_buckets)))
