"""Reply threads and connected components."""

from __future__ import annotations

import random

import pytest

from feedlens.operators.components import connected_components
from feedlens.operators.threads import reply_threads
from feedlens.plans import accounts
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

STATUSES = "status_id long, in_reply_to_status_id long, user struct<id: long>"


def brute_components(links):
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_circles_and_random_links(spark):
    rng = random.Random(5)
    links = [(k, k + 1) for k in range(1, 400)]
    links += [(1000, k) for k in range(1001, 1200)]
    links += [(2000 + k, 2000 + (k + 1) % 30) for k in range(30)] + [(2000, 2000)] + links[:20]
    links += [(rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(170)]
    real = [(a, b) for a, b in links if a != b]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["component"] for r in got} == brute_components(real)


def test_threads_of_made_up_statuses(spark):
    # Made-up posts: 5 and 6 reply to 2, which was never captured; 10 to 13 form
    # a chain with a repeated row; 20 and 21 reply to each other and 22 to itself.
    rows = [(5, 2, (1,)), (6, 2, (2,)), (10, None, (1,)), (11, 10, (3,)), (11, 10, (3,)), (12, 11, None),
            (13, 12, (1,)), (20, 21, (4,)), (21, 20, (4,)), (22, 22, (None,)), (30, None, (7,)), (30, None, (8,))]
    want = {(5, 2, 2, 2), (6, 2, 2, 2), *((k, 10, 4, 2) for k in range(10, 14)), (20, 20, 2, 1), (21, 20, 2, 1),
            (22, 22, 1, 0), (30, 30, 1, 2)}
    got = [tuple(r) for r in reply_threads(spark.createDataFrame(rows, STATUSES)).collect()]
    assert set(got) == want and len(got) == len(want)


def test_threads_without_statuses_or_replies(spark):
    assert reply_threads(spark.createDataFrame([], STATUSES)).count() == 0
    alone = spark.createDataFrame([(4, None, (1,))], STATUSES)
    assert [tuple(r) for r in reply_threads(alone).collect()] == [(4, 4, 1, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_threads(spark, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(accounts.reply_threads(spark, root)), duck_rows(duck(root), accounts.REPLY_THREADS_SQL))
