"""Tracked-term matching.

A term is one or more words; it matches a text when every word is one of the
text's tokens, in any order.  Tokens are the lower-cased maximal runs of
Unicode letters, digits and ``_``, each also kept with a directly preceding
``#`` or ``@``.  So ``java`` matches ``#java``, ``#spark`` does not match
``spark`` and ``spark`` does not match ``sparkle``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = r"[#@]?[\p{L}\p{N}_]+"


def normalize_term(c) -> Column:
    """Trim, lower-case and collapse inner whitespace runs to one space."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def term_words(c) -> Column:
    """The distinct space-separated words of a normalised term."""
    return F.array_distinct(F.split(c, " "))


def text_tokens(c) -> Column:
    """The distinct tokens of a text; null text gives null."""
    c = F.col(c) if isinstance(c, str) else c
    found = F.regexp_extract_all(F.lower(c), F.lit(_TOKEN), 0)
    bare = F.transform(found, lambda t: F.regexp_replace(t, r"^[#@]", ""))
    return F.array_distinct(F.concat(found, bare))
