"""Decoding of flat tweet lines and full status lines, including bad lines."""

from __future__ import annotations

from feedlens.operators.feed import quarantine
from feedlens.sources.json_archive import (_variant_type_to_ddl, feed_file_lines, infer_line_schema,
                                           parse_with_schema)
from feedlens.sources.lines import decode_flat_posts, parse_status_lines

# Made-up flat tweet lines for the test, some deliberately broken.
FLAT_CASES = [
    # line, lenient (id, text, bad), strict (id, text, bad)
    ('{"id":"900000000000000001","text":"t"}', (900000000000000001, "t", False), (900000000000000001, "t", False)),
    ('{"id":2,"text":5}', (2, "5", False), (2, "5", False)),
    ('{"id":1,"text":"t","x":2}', (1, "t", False), (None, None, True)),
    ('{"text":"t"}', (None, "t", False), (0, "t", False)),
    ('{"id":"abc","text":"t"}', (None, None, True), (None, None, True)),
    ('{"id":"","text":"t"}', (None, None, True), (None, None, True)),
    ('{"id":"1e5","text":"t"}', (None, None, True), (None, None, True)),
    ('{"id":12345678901234567890,"text":"t"}', (None, None, True), (None, None, True)),
    ('  {"id":"-7","text":"t"}\r', (-7, "t", False), (-7, "t", False)),
    ('{bad', (None, None, True), (None, None, True)),
    ("null", (None, None, True), (None, None, True)),
    ("", (None, None, True), (None, None, True)),
    ("[1,2]", (None, None, True), (None, None, True)),
]


def _lines(spark, values):
    return spark.createDataFrame([("p", i, v) for i, v in enumerate(values)],
                                 "path string, line_no int, value string")


def test_flat_decoding_lenient_and_strict(spark):
    lines = _lines(spark, [c[0] for c in FLAT_CASES])
    for strict, idx in ((False, 1), (True, 2)):
        rows = decode_flat_posts(lines, strict=strict).orderBy("line_no").collect()
        got = [(r["id"], r["text"], r["bad"]) for r in rows]
        assert got == [c[idx] for c in FLAT_CASES], f"strict={strict}"


def test_status_lines_records_and_quarantine(spark):
    # Made-up status lines for the test: a byte-order mark, a numeric text,
    # bad ids, a truncated object and non-objects.
    values = [
        '﻿{"id":"5","createdAt":1000,"text":"a","user":{"id":3,"screenName":"s"}}',
        '{"id":6,"text":7,"inReplyToStatusId":-1,"user":null}',
        '{"id":"x","text":"b"}',
        '{"text":"no id"}',
        '{"id":1,"text":"trunc',
        '"a string"',
        "   ",
    ]
    parsed = parse_status_lines(_lines(spark, values), keep_value=True).orderBy("line_no").collect()
    assert [r["is_record"] for r in parsed] == [True, True, True, True, False, False, False]
    first, second = parsed[0], parsed[1]
    assert (first["status_id"], first["user_id"], first["screen_name"]) == (5, 3, "s")
    assert first["created_at"].timestamp() == 1.0
    assert (second["status_id"], second["text"], second["text_is_string"]) == (6, "7", False)
    assert second["in_reply_to_status_id"] is None and second["user_id"] is None
    bad = quarantine(parse_status_lines(_lines(spark, values), keep_value=True)).orderBy("line_no").collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [
        (2, "bad_id"), (3, "bad_id"), (4, "not_object"), (5, "not_object"), (6, "not_object")]
    assert bad[0]["value"] == values[2]


def test_feed_files_are_numbered_by_line(spark, tmp_dir):
    import os
    folder = os.path.join(tmp_dir, "feed", "posts-1000.stream")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000"), "w", encoding="utf-8") as f:
        # A made-up feed file: an empty line and a carriage return.
        f.write('{"id":1}\n\n{"id":2}\r\n')
    rows = feed_file_lines(spark, os.path.join(tmp_dir, "feed", "*", "part-*")).orderBy("line_no").collect()
    assert [(r["line_no"], r["value"]) for r in rows] == [(0, '{"id":1}'), (1, ""), (2, '{"id":2}\r')]
    assert rows[0]["path"].endswith("posts-1000.stream/part-00000")


def test_variant_schema_to_ddl():
    ddl = _variant_type_to_ddl("OBJECT<a: BIGINT, b: OBJECT<c: STRING, d: VOID>, e: ARRAY<VARIANT>>")
    assert ddl == "STRUCT<`a`: BIGINT, `b`: STRUCT<`c`: STRING, `d`: STRING>, `e`: ARRAY<VARIANT>>"


def test_a_sample_without_objects_still_returns_every_line(spark):
    lines = _lines(spark, ['{"id":1,"text":"a","user":{"screenName":"s"}}', "null"])
    ddl = infer_line_schema(lines, ratio=0.0001)
    assert ddl == "STRUCT<>"
    rows = parse_with_schema(lines, ddl).orderBy("line_no").collect()
    assert [r["is_record"] for r in rows] == [True, False]


def test_numbers_and_repeated_keys_are_kept_as_written(spark):
    # Made-up lines: numbers as texts, quoted numbers, other texts further down.
    cases = [('{"text":1.10}', "1.10", False), ('{"text": 1e5,"id":3}', "1e5", False), ('{"text":-0.50}', "-0.50", False),
             ('{"text":"1.10"}', "1.10", True), ('{"text":12345678901234567890123}', "12345678901234567890123", False),
             ('{"of":{"text":7.0},"text":2.0}', "2.0", False), ('{"text":"5","of":{"text":5}}', "5", True),
             ('{"text":"{x"}', "{x", True), ('{"text":true}', "true", False), ('{"text":"say \\"text\\":1.5"}', 'say "text":1.5', True),
             ('{"text":"a","user":{"id":1,"id":2,"screenName":"s"}}', "a", True)]
    rows = parse_status_lines(_lines(spark, [c[0] for c in cases])).orderBy("line_no").collect()
    assert [(r["is_record"], r["text"], r["text_is_string"]) for r in rows] == [(True, *c[1:]) for c in cases]
    assert (rows[-1]["user_id"], rows[-1]["screen_name"]) == (2, "s")


def test_only_one_whole_object_is_a_record(spark):
    # Made-up lines, most of them deliberately malformed.
    lines = ['{"id":1}', ' {"id":2,"x":{"a":[1,2]}} ', '{"id":1} trailing', '{"id":1}{"id":2}', "{'id':1}",
             '{"id":1,"x":NaN}', '{"id":1},{"id":2}', '{"id":1', "[1]", "null", "", '{"id":"5\\n"}']
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, value string").selectExpr(
        "'p' AS path", "line_no", "value")
    got = {r["line_no"]: (r["is_record"], r["status_id"]) for r in parse_status_lines(rows).collect()}
    assert {k: v for k, v in got.items() if v[0]} == {0: (True, 1), 1: (True, 2), 11: (True, None)}
