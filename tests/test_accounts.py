"""Account influence against an exact solution of its equations."""

from __future__ import annotations

import numpy as np
import pytest

from feedlens.operators import accounts as ac
from feedlens.plans import accounts
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

STATUSES = "user struct<id: long, screen_name: string>, text string"


def solved(ids, links):
    """Influence from the linear equations: shares of links, the accounts that
    link to none giving to all alike."""
    n, place = len(ids), {u: k for k, u in enumerate(ids)}
    out = {u: [b for a, b in links if a == u] for u in ids}
    given = np.array([[1 / len(out[a]) if b in out[a] else 0.0 if out[a] else 1 / n for a in ids] for b in ids])
    scores = np.linalg.solve(np.eye(n) - 0.85 * given, np.full(n, 0.15 / n))
    return {u: scores[k] for u, k in place.items()}


def test_influence_of_made_up_accounts(spark):
    # Made-up posts: other spellings of a handle, a handle of two accounts, an
    # account that changed its handle, self-mentions, an address and null parts.
    rows = [((1, "Ann"), "hi @BOB, @bob and @cy_1!"), ((1, "ann2"), "again @bob"), ((2, "bob"), "thanks @ANN @ann2"),
            ((3, "Cy_1"), "@nobody @cy_1 me@dee.com"), ((4, "dee"), None), ((5, "Dee"), "@ann2x @"), ((6, None), "@Dee"),
            ((7, ""), "no one"), ((None, "eve"), "@ann"), (None, "@ann"), ((8, "ünï"), "@ünï @annÜ")]
    statuses = spark.createDataFrame(rows, STATUSES)
    links = {(1, 2), (1, 3), (2, 1), (3, 4), (6, 4), (8, 1)}
    assert {tuple(r) for r in ac.mention_links(statuses).collect()} == links
    ids = spark.range(1, 9).withColumnRenamed("id", "user_id")
    got = {r["user_id"]: r for r in ac.influence(ids, ac.mention_links(statuses)).collect()}
    want = solved(range(1, 9), links)
    assert {u: r["influence"] for u, r in got.items()} == pytest.approx(want, rel=1e-11)
    assert {u: r["mentioned_by"] for u, r in got.items()} == {u: sum(b == u for _, b in links) for u in want}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_influence(spark, scale):
    root = data_dir(scale)
    result = accounts.account_influence(spark, root)
    assert_same_rows(spark_rows(result.select("user_id", "mentioned_by")), duck_rows(duck(root), accounts.MENTIONED_BY_SQL))
    links = [tuple(r) for r in ac.mention_links(spark.read.parquet(f"{root}/statuses.parquet")).collect()]
    got = {r["user_id"]: r["influence"] for r in result.collect()}
    assert got == pytest.approx(solved(sorted(got), links), rel=1e-10)
    assert sum(got.values()) == pytest.approx(1, abs=1e-12)


def test_influence_of_no_accounts(spark):
    none = spark.createDataFrame([], STATUSES)
    ids = spark.range(0).withColumnRenamed("id", "user_id")
    assert ac.influence(ids, ac.mention_links(none)).count() == 0


def test_directory_of_made_up_lines(spark, tmp_dir):
    # Made-up lines: odd ids and names, lines that are no record, equal times.
    feed = [("feed/t-1772409600000.stream/part-0", v) for v in (
        '﻿ {"user":{"id":1,"name":"Ann","screenName":"ann"}} \r', '{"user":{"id":"1","name":"Anna","screenName":null}}',
        '{"user":{"id":2,"name":7,"screenName":"7"}}', '{"user":{"id":1.0}}', '{"user":null}', '[1]', "", '{"user":{"id":3}')]
    flat = [("reduced/2026-03-03/part-0.json", v) for v in (
        '{"id":"-4","name":"Dee","x":1}', '{"id":"1","name":"Annie"}', '{"id":"1e5","name":"no"}', '{"name":"no"}', "null",
        '{"id":99999999999999999999}')]
    rows = [("2026-03-01 00:00:00", (1, "ann_old", "Old")), ("2026-03-09 00:00:00", (2, None, None)),
            ("2026-03-09 00:00:00", None)]
    statuses = spark.createDataFrame(rows, "captured_at string, user struct<id: long, screen_name: string, name: string>")
    lines = [spark.createDataFrame(r, "path string, value string") for r in (feed, flat)]
    result = ac.account_directory(statuses.withColumn("captured_at", statuses["captured_at"].cast("timestamp")),
                                  *lines, f"{tmp_dir}/accounts")
    assert sorted(tuple(r) for r in result.collect()) == [
        (-4, None, "Dee", 0, 0, 1), (1, "ann", "Annie", 1, 2, 1), (2, "7", None, 1, 1, 0)]
