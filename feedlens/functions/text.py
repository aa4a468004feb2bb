"""Text functions: the post cleaner, URL stripping, lengths and mentions.

Everything here is a Spark SQL expression, so it runs inside whole-stage
code generation and works the same on batch and streaming DataFrames.
Regular expressions use Java semantics: ``\\w`` is ``[A-Za-z0-9_]`` and
``\\s`` is ``[ \\t\\n\\x0B\\f\\r]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cleaner's deletions, in the order they run.  Each pattern deletes every
# match, left to right, working on the previous step's result.
#   rt\s+                 retweet marker and the whitespace after it (anywhere)
#   : ! ,                 three punctuation marks, one at a time
#   \s+#\w+ then #\w+     hashtags, first with the whitespace before them
#   four URL patterns     scheme with "://", then scheme with "//" (the colon
#                         is gone by then), with and without trailing space
#   \s+@\w+ then @\w+     mentions, first with the whitespace before them
# A final step deletes only the first run of whitespace.
RETWEET_MARKER = r"rt\s+"
PUNCTUATION = ":!,"
HASHTAG_STEPS = (r"\s+#\w+", r"#\w+")
URL_STEPS = (
    r"(https?|http?)://[\w/%.-]+",
    r"(https?|http?)://[\w/%.-]+\s+",
    r"(https?|http?)//[\w/%.-]+\s+",
    r"(https?|http?)//[\w/%.-]+",
)
MENTION_STEPS = (r"\s+@\w+", r"@\w+")
FIRST_WHITESPACE = (r"^(\S*)\s+", "$1")

# Code points above the Basic Multilingual Plane take two UTF-16 units.
_SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _delete(c: Column, pattern: str) -> Column:
    return F.regexp_replace(c, F.lit(pattern), F.lit(""))


def lowercase(c) -> Column:
    """Lower-case by Unicode rules, independent of locale."""
    return F.lower(_col(c))


def strip_retweet(c) -> Column:
    """Delete ``rt`` and the whitespace after it, anywhere (no word boundary)."""
    return _delete(_col(c), RETWEET_MARKER)


def strip_punctuation(c) -> Column:
    """Delete colons, exclamation marks and commas only."""
    return F.translate(_col(c), PUNCTUATION, "")


def strip_hashtags(c) -> Column:
    """Delete hashtags, first together with the whitespace before them."""
    out = _col(c)
    for pattern in HASHTAG_STEPS:
        out = _delete(out, pattern)
    return out


def strip_urls(c, with_colon: bool = True) -> Column:
    """Delete URLs by the four URL rules, in order, case-sensitively.

    ``with_colon=False`` runs only the two rules for ``scheme//`` URLs, the
    ones that can still match once colons are gone.
    """
    out = _col(c)
    for pattern in (URL_STEPS if with_colon else URL_STEPS[2:]):
        out = _delete(out, pattern)
    return out


def strip_mentions(c) -> Column:
    """Delete ``@word`` mentions (e-mail domains too), first with the
    whitespace before them."""
    out = _col(c)
    for pattern in MENTION_STEPS:
        out = _delete(out, pattern)
    return out


def strip_first_space(c) -> Column:
    """Delete only the first run of whitespace, wherever it is."""
    pattern, replacement = FIRST_WHITESPACE
    return F.regexp_replace(_col(c), F.lit(pattern), F.lit(replacement))


def clean_text(c) -> Column:
    """The post cleaner: the steps above, in order.

    The first two URL rules need a colon, and the punctuation step has
    removed every colon before they would run, so they can never match
    inside the cleaner and are left out of it.  Null stays null and empty
    stays empty.
    """
    out = strip_punctuation(strip_retweet(lowercase(c)))
    out = strip_urls(strip_hashtags(out), with_colon=False)
    return strip_first_space(strip_mentions(out))


def _sql_literal(text: str) -> str:
    """A raw SQL string literal; the patterns here hold no quote."""
    assert "'" not in text
    return "r'" + text + "'"


def clean_text_sql(column_sql: str) -> str:
    """The same cleaner as a SQL expression over ``column_sql``.

    Used where a pipeline stage needs SQL text (a saved ``SQLTransformer``).
    """
    out = f"lower({column_sql})"
    out = f"regexp_replace({out}, {_sql_literal(RETWEET_MARKER)}, '')"
    out = f"translate({out}, '{PUNCTUATION}', '')"
    for pattern in HASHTAG_STEPS + URL_STEPS[2:] + MENTION_STEPS:
        out = f"regexp_replace({out}, {_sql_literal(pattern)}, '')"
    pattern, replacement = FIRST_WHITESPACE
    return f"regexp_replace({out}, {_sql_literal(pattern)}, '{replacement}')"


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts 2."""
    c = _col(c)
    return (F.length(c) + F.regexp_count(c, F.lit(_SUPPLEMENTARY))).cast("int")


def utf16_length_sql(column_sql: str) -> str:
    return (f"cast(length({column_sql}) + regexp_count({column_sql}, "
            f"{_sql_literal(_SUPPLEMENTARY)}) as int)")


def space_tokens(c) -> Column:
    """Split on the ASCII space only; empty pieces are kept."""
    return F.split(_col(c), " ")


def is_mention(token: Column) -> Column:
    """A mention is a whole token starting with ``@`` and longer than one character."""
    return token.startswith("@") & (F.length(token) > 1)


def mentions(c) -> Column:
    """The mention tokens of a text, in order, repeats kept."""
    return F.filter(space_tokens(c), is_mention)
