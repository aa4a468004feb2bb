"""Decoding of JSON lines: full status objects and flat tweet records.

Lines come as rows of ``(path, line_no, value)``.  A line is a *record* when,
after dropping a leading byte-order mark and surrounding whitespace, it
parses as one JSON object.  Fields are read through declared schemas whose
fields are strings, so a field of an unexpected JSON type never
turns a well-formed object into a bad line; typed values are derived after.

Ids are valid when they are a JSON integer or a string of decimal digits with
an optional minus, within the signed 64-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# Fields of a full status object that the jobs use.  All are strings, so a
# quoted or numeric value is kept as text and ``user`` may be null or of any
# shape; it is parsed by itself.
STATUS_FIELDS = (
    "createdAt string, id string, text string, lang string, "
    "inReplyToStatusId string, retweetCount string, favoriteCount string, "
    "user string"
)
STATUS_SCHEMA = f"{STATUS_FIELDS}, {CORRUPT} string"

# The flat tweet record: author id and name, text and language.
FLAT_FIELDS = ("id", "name", "text", "lang")
FLAT_SCHEMA = f"id string, name string, text string, lang string, {CORRUPT} string"

_BOM_AND_SPACE = r"^\x{FEFF}?\s*|\s+$"
_SPACE = r"^\s+|\s+$"
_INTEGER = r"\A-?[0-9]+\z"


def trimmed(value: Column, drop_bom: bool = True) -> Column:
    return F.regexp_replace(value, _BOM_AND_SPACE if drop_bom else _SPACE, "")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one well-formed JSON object, whatever its fields.

    The parser stops after the first value, so the text is read as an array's
    first item: what follows the object would spoil the second.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":1}]')), "array<struct<_end: int>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(text.startswith("{") & (F.size(items) == 2) & (F.get(items, F.lit(1))["_end"] == 1),
                      F.lit(False))


def parse_object(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``; null unless it is one JSON object."""
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE",
                                        "columnNameOfCorruptRecord": CORRUPT})
    # ``text`` and the parse are read through ``when``; callers give ``text``
    # its own column so the trimming is not repeated.
    return F.when(is_json_object(text), parsed).alias("_p")


def valid_id(raw: Column) -> Column:
    """The id as bigint when valid, else null (raw null stays null)."""
    return F.when(raw.rlike(_INTEGER), raw.try_cast("bigint"))


def id_is_valid(raw: Column) -> Column:
    return raw.isNotNull() & raw.rlike(_INTEGER) & raw.try_cast("bigint").isNotNull()


def is_string(line: Column, text: Column, field: str = "text") -> Column:
    """Whether ``field``, read as ``text``, is a JSON string in the object
    ``line``.  Only a text that could be another value has its type looked up."""
    other = text.rlike(r"\A(?:-?[0-9]|true\z|false\z|[\[{])")
    typed = F.schema_of_variant(F.from_json(line, f"{field} variant")[field]) == "STRING"
    return F.when(text.isNotNull(), ~other | F.coalesce(typed, F.lit(False)))


def _number_as_written(line: Column, number: Column) -> Column:
    """The field text, a number, with the digits that ``line`` has: parsing
    turns 1.10 into 1.1."""
    written = F.regexp_extract_all(line, F.lit(r'(?<!\\)"text"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda x: x.try_cast("double") == number.try_cast("double"))
    return F.coalesce(F.get(same, F.lit(0)), number)


def _parsed_stage(lines: DataFrame, schema: str, keep: list[str], drop_bom: bool) -> DataFrame:
    """Trim once, parse once: columns ``keep``, ``_t`` (trimmed) and ``_j``.

    The parse is produced by a generator: filters on decoded fields are then
    not pushed below it with the parse copied into them, so it runs once
    per line whatever the caller filters on.
    """
    staged = lines.select(*keep, trimmed(F.col("value"), drop_bom).alias("_t"))
    parsed = staged.select(*keep, "_t",
                           F.explode(F.array(parse_object(F.col("_t"), schema))).alias("_p"))
    record = F.col("_p").isNotNull() & F.col("_p").getField(CORRUPT).isNull()
    return parsed.select(*keep, "_t", F.when(record, F.col("_p")).alias("_j"))


def parse_status_lines(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per line with ``is_record`` and the decoded status fields.

    Output columns: path, line_no, [value], is_record, raw_id, status_id,
    created_at, lang, text, text_is_string, user_id, user_name,
    screen_name, in_reply_to_status_id, retweet_count, favorite_count.
    Fields are null for lines that are not records.
    """
    keep = ["path", "line_no", *(["value"] if keep_value else [])]
    base = _parsed_stage(lines, STATUS_SCHEMA, keep, drop_bom=True)
    user = F.from_json("_j.user", "id string, name string, screenName string")
    base = base.select("*", user.alias("_user"), is_string(F.col("_t"), F.col("_j.text")).alias("_is_string"))
    text = F.col("_j.text")
    reply = F.col("_j.inReplyToStatusId").try_cast("bigint")
    cols = [
        *keep,
        F.col("_j").isNotNull().alias("is_record"),
        F.col("_j.id").alias("raw_id"),
        valid_id(F.col("_j.id")).alias("status_id"),
        F.timestamp_millis(F.col("_j.createdAt").try_cast("bigint")).alias("created_at"),
        F.col("_j.lang").alias("lang"),
        F.when(~F.col("_is_string") & text.rlike(r"\A-?[0-9]"), _number_as_written(F.col("_t"), text))
        .otherwise(text).alias("text"),
        F.col("_is_string").alias("text_is_string"),
        F.col("_user.id").try_cast("bigint").alias("user_id"),
        F.col("_user.name").alias("user_name"),
        F.col("_user.screenName").alias("screen_name"),
        F.when(reply != F.lit(-1), reply).alias("in_reply_to_status_id"),
        F.col("_j.retweetCount").try_cast("bigint").alias("retweet_count"),
        F.col("_j.favoriteCount").try_cast("bigint").alias("favorite_count"),
    ]
    return base.select(*cols)


def decode_flat_posts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Decode flat tweet lines: one row per line, bad lines flagged.

    Lenient (default): unknown fields are ignored and a missing id is null.
    Strict: any field other than id, name, text and lang makes the line bad,
    and a missing id reads as 0.  In both modes an id that is present but
    not valid makes the line bad, and a bad line has null fields.
    """
    base = _parsed_stage(lines, FLAT_SCHEMA, ["path", "line_no"], drop_bom=False)
    j = F.col("_j")
    raw = j["id"]
    bad = j.isNull() | (raw.isNotNull() & ~id_is_valid(raw))
    if strict:
        extra = F.array_except(F.json_object_keys("_t"), F.array(*map(F.lit, FLAT_FIELDS)))
        bad = bad | (F.size(extra) > 0)
        ident = F.coalesce(valid_id(raw), F.lit(0).cast("bigint"))
    else:
        ident = valid_id(raw)
    flagged = base.select("path", "line_no", "_j", ident.alias("_id"),
                          F.coalesce(bad, F.lit(True)).alias("bad"))

    def keep(c: Column) -> Column:
        return F.when(~F.col("bad"), c)

    return flagged.select(
        "path", "line_no",
        keep(F.col("_id")).alias("id"), keep(F.col("_j.name")).alias("name"),
        keep(F.col("_j.text")).alias("text"), keep(F.col("_j.lang")).alias("lang"),
        "bad")


def line_accounts(lines: DataFrame, nested: bool) -> DataFrame:
    """``path, user_id, screen_name, name`` of each line (path, value).

    The account is that of a status object's ``user`` (``nested``) or of a flat
    record.  Lines that are no record, or have no valid id, give null; so do
    names that are not JSON strings.
    """
    parsed = _parsed_stage(lines, f"{'user' if nested else 'id'} string, name string, {CORRUPT} string", ["path"],
                           drop_bom=True)
    account = F.when(F.col("_j").isNotNull(), F.col("_j.user") if nested else F.col("_t")).alias("_account")
    fields = F.from_json("_account", "id string, name string, screenName string")
    base = parsed.select("path", account).select("path", "_account", fields.alias("_f"))

    def name(field: str) -> Column:
        value = F.col("_f")[field]
        return F.when(is_string(F.col("_account"), value, field), value)

    return base.select("path", valid_id(F.col("_f.id")).alias("user_id"),
                       (name("screenName") if nested else F.lit(None).cast("string")).alias("screen_name"),
                       name("name").alias("name"))


def batch_time(path: Column) -> Column:
    """The epoch-millisecond batch time in ``<prefix>-<ms>.stream`` paths."""
    ms = F.regexp_extract(path, r"-([0-9]+)\.stream", 1)
    return F.timestamp_millis(F.when(ms != "", ms.cast("bigint")))
