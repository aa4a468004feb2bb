"""Token alignment, source audit and vector search against plain computations.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tokenizers

from feedlens.llm import source_divergence, token_alignment, vector_search
from tests.conftest import assert_same_rows, duck_rows, spark_rows

DOCS = "doc_id long, text string, lang string, source string, term string"
ODD = [None, "", " ", "a", "a", "  two  spaces ", "<|endoftext|> </s>", "x▁y", "<0x41>\n\n", "żółć 中文 😀👍🏽", "\x00\t\r\n",
       "z" * 3000, "word " * 3000, "Ünïcode mixes: don't, 3.14 & café"]


@pytest.fixture(scope="module")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", "rb") as v, open(f"{folder}/piece_bpe_32k.model", "rb") as m:
        return token_alignment.TokenizerPair(v.read(), m.read())


def sentences(rng: random.Random, n: int) -> list[str]:
    vocabulary = ["".join(rng.choice("aeiourstlnk") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(3, 60))) for _ in range(n)]


def aligned_plainly(pair, texts):
    """The same columns from both libraries and sets of ends."""
    first = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    rows, links = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.second.encode(text) if text else []
        parts = [[table.joined(np.array([i])).tobytes() for i in ids]
                 for table, ids in ((pair.first_bytes, a), (pair.second_bytes, b))]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        ends_a, ends_b = (np.cumsum(list(map(len, p))).tolist() for p in parts)
        groups, cut = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if cut < e <= end)
                                   for ids, ends in ((a, ends_a), (b, ends_b))))
            cut = end
        own = [(i, j) for i, e, p in zip(a, ends_a, parts[0]) for j, f, q in zip(b, ends_b, parts[1])
               if e > f - len(q) and f > e - len(p)] if len(a) < 500 else None
        rows.append((len(a), len(b), len(groups), len(set(ends_a) | set(ends_b)),
                     hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    return rows, links


def test_alignment_matches_both_libraries(spark, pair):
    texts = [t for t in ODD if t is None or len(t) < 3000] + sentences(random.Random(2), 40)
    rows, links = aligned_plainly(pair, texts)
    count = Counter(link for own in links for link in set(own))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    want = [(i, *r[:4], sum(count[x] == highest[x[0]] for x in own), sum(count[x] for x in own), r[4])
            for i, (r, own) in enumerate(zip(rows, links))]
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], DOCS).repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    for at_once in (1 << 22, 50):
        got = token_alignment.align_documents(docs, *paths, links_at_once=at_once).orderBy("doc_id").collect()
        assert [tuple(r) for r in got] == want
    assert token_alignment.align_documents(docs.where("false"), *paths).count() == 0


def test_links_travel_in_short_batches(spark, monkeypatch):
    lengths, count_links = [], token_alignment.link_counts

    def measured(aligned):
        def rows(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"rows": [len(batch)]})

        lengths.extend(r["rows"] for r in aligned.coalesce(1).mapInArrow(rows, "rows long").collect())
        return count_links(aligned)

    monkeypatch.setattr(token_alignment, "link_counts", measured)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, folder = spark.conf.get(setting), os.environ["TOKENIZER_DIR"]
    docs = spark.range(3500).selectExpr("id AS doc_id", "'made up' AS text").coalesce(1)
    got = token_alignment.align_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert got.count() == sum(lengths) == 3500 and max(lengths) <= 1000
    assert spark.conf.get(setting) == before


def test_long_texts_align_like_short_ones(pair):
    texts = [t for t in ODD if t and len(t) >= 3000] + sentences(random.Random(3), 3)
    rows, _ = aligned_plainly(pair, texts)
    assert [tuple(r[:5]) for r in token_alignment.align(pair, texts)] == rows
    for text in texts:
        assert all(map(np.array_equal, pair.encode(text, piece=20), pair.encode(text)))


def test_shared_cuts_are_the_common_ends():
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 60, 3000):
        for share in (0.01, 0.3, 0.9):
            a, b = (np.append(np.flatnonzero(rng.random(size) < share), size) for _ in range(2))
            assert np.array_equal(token_alignment.shared_cuts(a, b), np.intersect1d(a, b))


def audit_rows():
    rng, rows = random.Random(7), []
    for lang, sources in (("en", ["web", "News", "ünï", None]), ("de", ["web"]), (None, ["a", "b"]), ("xx", ["p", "q"])):
        common = sentences(rng, 1)[0].split()
        for k in range(4 if lang == "xx" else 240):
            text = " ".join(rng.choice(common) for _ in range(rng.randint(0, 40))) + " Ärger, ÄRGER1tail"
            rows.append((k, None if k % 50 == 7 else text.title() if k % 3 else text, lang, sources[k % len(sources)], "x"))
    return rows


@pytest.mark.parametrize("held", [400_000, 20])
def test_source_audit_matches_sql(spark, monkeypatch, held):
    rows = audit_rows()
    documents = pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source", "term"])
    con = duckdb.connect()
    con.register("documents", documents)
    monkeypatch.setattr(source_divergence.count_terms, "__defaults__", (held,))
    got = source_divergence.audit_sources(spark.createDataFrame(rows, DOCS).repartition(4))
    assert_same_rows(spark_rows(got), duck_rows(con, source_divergence.SOURCE_DIVERGENCE_SQL))


def test_level_products_of_several_blocks(spark):
    """More groups than a block has columns give the same gaps as direct sums."""
    rng = random.Random(8)
    names = [f"s{i}" for i in range(11)]
    counts = [{s: rng.choice([1, 1, 2, 9, 70]) for s in names if rng.random() < 0.7} for _ in range(90)]
    totals = {s: sum(c.get(s, 0) for c in counts) for s in names}
    terms = spark.createDataFrame([("en", sum(c.values()), list(c.items())) for c in counts if c],
                                  "lang string, total long, by_source array<struct<source: string, n: long>>")
    got = source_divergence.level_products(terms, {"en": list(totals.items())}, {"en": 90}, rows=7, columns=4)
    share = {s: [1 + 10**9 * (c.get(s, 0) + 5) // (totals[s] + 450) for c in counts if c] for s in names}
    assert {(r["a"], r["b"]): r["value"] for r in got.collect() if r["a"] != r["b"]} == {
        (i, j): sum(abs(p - q) for p, q in zip(share[names[i]], share[names[j]]))
        for i, j in combinations(range(11), 2)}


def test_source_audit_of_no_documents(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], DOCS)).count() == 0


VECTORS = "vec_id long, embedding array<float>, score double"


def searched_plainly(rows, k):
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows}
    width = max(map(len, whole.values()))
    whole = {i: np.pad(v, (0, width - len(v))) for i, v in whole.items()}
    return sorted((q, rank + 1, i, -s) for q in whole if q % 5 == 0 for rank, (s, i) in enumerate(
        sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]))


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_vector_search_matches_all_pairs(spark, spread):
    """Tight clusters, where bounds rule out most pairs, and loose ones; some
    vectors are equal, so scores tie."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, 20))
    rows = [(i, (centres[i % 12] + spread * rng.normal(size=20)).round(1).tolist()) for i in range(500)]
    rows += [(500 + i, rows[i][1]) for i in range(40)] + [(600, [1.0, 2.0]), (601, [])]
    odd = [(605, None), (610, [float("nan")] * 20), (615, [1.0, None]), (620, [float("inf")]), (None, [1.0] * 20)]
    vectors = spark.createDataFrame([(*r, 0.0) for r in rows + odd], VECTORS).repartition(5)
    want = searched_plainly(rows, 5)
    for at_once in (1 << 16, 40):
        found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 5 = 0"), 5, at_once, sample_rows=10)
        assert sorted(map(tuple, found.collect())) == want


def test_vector_search_with_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(5, [1.0], 0.0), (6, [2.0], 0.0)], VECTORS)
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id = 5"), 5)
    assert [tuple(r) for r in found.collect()] == [(5, 1, 6, 256 * 512)]
    assert vector_search.nearest_vectors(vectors, vectors.where("false")).count() == 0
    assert vector_search.nearest_vectors(vectors.where("false"), vectors.where("false")).count() == 0


def test_segment_bounds_hold():
    rng = np.random.default_rng(12)
    a, b = rng.normal(size=(2, 50, 30))
    for segments in (1, 4, 16, 30):
        bound = vector_search.segment_statistics(a, segments) @ vector_search.segment_statistics(b, segments).T
        assert (bound >= a @ b.T - 1e-9).all()
