"""The corpus operators against brute force, round trips and held-out rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from feedlens.llm import (contamination, licenses, main_text, near_duplicates, quality_model, quality_rules,
                          repeated_text, selection, subwords, token_counts, warc)
from feedlens.llm.components import connected_components
from feedlens.llm.suffix_runs import front_coded, merge_runs, prefix_lengths

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Plain texts, copies with a few changes, shared passages and odd rows."""
    rng = random.Random(4)
    out: list[str | None] = [None, "", " \n\t", "one", "one", "Two words", "a" * 700, "żółć 中文 " * 60]
    for _ in range(25):
        base = words(rng, rng.randint(60, 200))
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            out.append(" ".join(copy[rng.randint(0, 3):]).upper() if rng.random() < 0.2 else " ".join(copy))
    passage = " ".join(words(rng, 60))
    return out + [" ".join([*words(rng, 30), passage, *words(rng, 20)]) for _ in range(8)]


@pytest.fixture
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", "s", len(t or ""), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch):
    sets = []
    for t in texts:
        w = WORDS.findall((t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    parent = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    want = {i: (len(s), parent[i]) for i, s in enumerate(sets)}
    assert len(set(parent)) < len(parent) - 10
    for few in (64, 2):  # by pairs, and by clusters dealt to several trees
        monkeypatch.setattr(near_duplicates, "FEW", few)
        monkeypatch.setattr(near_duplicates, "PART_ROWS", 3)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
               for r in near_duplicates.link_documents(docs).collect()}
        assert got == want


def test_near_duplicates_take_texts_in_short_batches(spark, monkeypatch):
    lengths, profiles = [], near_duplicates._profiles

    def measured(docs):
        def rows(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"rows": [len(batch)]})

        lengths.extend(r["rows"] for r in docs.coalesce(1).mapInArrow(rows, "rows long").collect())
        return profiles(docs)

    monkeypatch.setattr(near_duplicates, "_profiles", measured)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs = spark.range(2500).selectExpr("id AS doc_id", "concat('made up ', id) AS text").coalesce(1)
    assert near_duplicates.link_documents(docs).count() == sum(lengths) == 2500 and max(lengths) <= 1000
    assert spark.conf.get(setting) == before


def test_frequent_shingles_count_to_255_in_each_task(spark):
    docs = spark.range(0, 600, 1, 2).selectExpr("'the same five words here' AS text")
    found = near_duplicates._frequencies(docs)
    assert found[found > 0].tolist() == [int(4 * np.log2(2 * 255 + 1))]


def test_repeats_match_all_windows(docs, texts, monkeypatch):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + 200] for r in raws for i in range(len(r) - 199))
    want = {}
    for k, raw in enumerate(raws):
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 199):
            if seen[raw[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        want[k] = (len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert sum(w[1] > 0 for w in want.values()) > 20
    # Suffixes at shared parts and single windows; short lists and joined ones.
    for group, few in ((256, 2_000_000), (2, 2_000_000), (2, 300)):
        monkeypatch.setattr(repeated_text, "GROUP", group)
        monkeypatch.setattr(selection, "FEW", few)
        got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
               for r in repeated_text.remove_repeats(docs).collect()}
        assert got == want


def test_merge_of_front_coded_runs_is_a_sort():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab\0", k=6)) for _ in range(rng.randint(1, 40))) for _ in range(5)]
    coded = [(prefix_lengths(r).tolist(), front_coded(r, prefix_lengths(r))) for r in runs]
    merged = [(runs[r][i], shared) for r, i, shared in merge_runs(6, coded)]
    assert [m[0] for m in merged] == sorted(x for r in runs for x in r)
    assert [m[1] for m in merged] == prefix_lengths([m[0] for m in merged]).tolist()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(50, 60)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 50 for i in [*range(50, 60), 100]}}


def test_quality_statistics_match_a_count(docs, texts):
    got = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = WORDS.findall(text or "")
        threes = list(zip(w, w[1:], w[2:]))
        twice = {k + j for k, t in enumerate(threes) if threes.count(t) > 1 for j in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(twice))
        assert got[i]["base_failed"] == (len(w) < 50 or 2 * len(twice) > len(w))


def test_outliers_are_rejected_and_plain_text_stays(spark):
    rng = random.Random(2)
    plain = [(i, " ".join(words(rng, 120)), "en", "s", 0, 1) for i in range(60)]
    junk = [(100 + i, " ".join(w + "###" for w in words(rng, 120)), "en", "s", 0, 1) for i in range(5)]
    kept = quality_rules.apply_quality_rules(spark.createDataFrame(plain + junk, DOCS)).where("kept")
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))


def test_junk_is_rejected_in_spam_heavy_and_in_tiny_sources(spark):
    rng = random.Random(5)

    def rows(first: int, n: int, source: str, mark: str = "") -> list[tuple]:
        return [(first + i, " ".join(w + mark for w in words(rng, 120)), "en", source, 0, 1) for i in range(n)]

    plain = rows(0, 60, "spam") + rows(100, 60, "mixed spam") + rows(200, 1, "tiny") + rows(300, 40, "clean")
    junk = (rows(1000, 40, "spam", "###") + rows(1100, 20, "mixed spam", "###")
            + rows(1200, 20, "mixed spam", "abcdefgh") + rows(1300, 2, "tiny", "###"))
    kept = quality_rules.apply_quality_rules(spark.createDataFrame(plain + junk, DOCS)).where("kept")
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in plain}


def test_subwords_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in subwords.encode_documents(docs, path, keep_ids=True).collect():
        ids = model.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == model.decode(ids)


def test_passages_are_found_despite_edits(spark):
    rng = random.Random(3)
    item = " ".join(words(rng, 40))
    edited = item[:50] + "x" + item[51:120] + item[122:]
    rows = [(1, f"start {item.upper()} end"), (2, f"a {edited} b"), (3, " ".join(words(rng, 90))), (4, None)]
    found = contamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                        spark.createDataFrame([(9, item), (8, None)], "item_id long, text string"))
    assert {r["doc_id"]: r["distance"] for r in found.collect()} == {1: 0, 2: 3}


def test_license_phrases_and_notices(spark):
    notice = licenses.TEMPLATES["bsd"].replace("modification", "changes").upper()
    rows = [(1, "The MIT License. See: mit  license"), (2, f"word {notice}, word"), (3, None), (4, "license mit")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["labels"]) == (2, 1, 4, "mit")
    assert (got[2]["base_labels"], got[2]["labels"]) == ("", "bsd") and 0.85 <= got[2]["score"] < 1
    assert got[3]["n_words"] == 0 and got[4]["labels"] == "" and got[4]["first_word"] is None


def test_license_blocks_match_all_windows(spark):
    rng = random.Random(6)
    templates = {"x": "a b c d e f g h", "y": "f g h i j k"}
    texts = [" ".join(rng.choice("abcdefghijklmnopq") for _ in range(rng.randint(0, 120))) for _ in range(60)]
    texts += ["q " * 30 + templates["x"] + " q" * 30 + " h g f e d c b", "a " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.scan_licenses(docs, threshold=0.8, templates=templates).collect()
    total = 0
    for row in rows:
        own, want = texts[row["doc_id"]].split(), []
        for label, template in templates.items():
            known = set(template.split())
            span = -(-3 * len(known) // 2)
            for i in range(len(own)):
                first = max(0, i - span + 1)
                share = len(known & set(own[first:i + 1])) / len(known)
                if own[i] in known and share >= 0.8:
                    first = next(k for k in range(first, i + 1) if own[k] in known)
                    if want and want[-1][0] == label and first <= want[-1][2]:
                        want[-1] = (label, want[-1][1], i, max(share, want[-1][3]))
                    else:
                        want.append((label, first, i, share))
        assert [tuple(b) for b in row["notices"]] == want
        total += len(want)
    assert total > 20


def test_archives_give_back_every_page(spark, tmp_dir):
    html = "<p>é</p>" * 30
    rows = [(3, "http://a/3", html), (1, "http://a/1", html), (2, None, None), (4, "http://a/4", "x"), (5, "", "x")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), tmp_dir)
    got = {r["page_id"]: r for r in warc.read_records(index).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)}
    assert bytes(got[1]["payload"]).decode() == html and got[3]["payload_bytes"] == len(html.encode())
    assert [r["page_id"] for r in warc.read_records(index.where("page_id = 4")).collect()] == [4]


def test_token_totals_follow_changes_once(spark, tmp_dir):
    schema = "source string, lang string, tokenizer string, n_tokens long"
    first = spark.createDataFrame([("a", "en", "t", 5), ("a", "en", "t", 7), ("b", None, "t", 1)], schema)
    old, new = (spark.createDataFrame([("a", "en", "t", n)], schema) for n in (7, 9))
    store = f"{tmp_dir}/totals"
    assert token_counts.commit_batch(spark, store, 0, token_counts.inserted(first))
    for expected in (True, False):
        assert token_counts.commit_batch(spark, store, 1, token_counts.revised(old, new)) is expected
    token_counts.commit_batch(spark, store, 2, token_counts.deleted(first.where("source = 'b'")))
    assert [tuple(r) for r in token_counts.totals(spark, store).collect()] == [("a", "en", "t", 2, 14)]


def test_main_text_of_unseen_layouts():
    rng = random.Random(6)

    def page(article: str, extra: str) -> str:
        return (f"<html><body><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav>{article}"
                f"{extra}<footer>about us</footer></body></html>")

    def paragraphs(n: int) -> str:
        return "".join(f"<p>{' '.join(words(rng, 40))}. Yes, so.</p>" for _ in range(n))

    trees = [main_text.read_page(page(f"<article><h1>Head line</h1>{paragraphs(4)}</article>", ""))[0]
             for _ in range(60)]
    model = main_text.train(trees, [main_text.landmark_labels(t) for t in trees])
    story = paragraphs(4)
    other = page(f'<div class="content"><h2>A &lt; B</h2>{story}</div>',
                 f'<section class="comments">{paragraphs(2)}</section><script>var a = "<p>no</p>";</script>')
    want = "A < B " + " ".join(re.findall("<p>(.*?)</p>", story))
    assert model.extract([other, None, ""]) == [want, "", ""]


def test_main_text_where_no_page_marks_its_article(spark):
    story = "".join(f"<p>The {' '.join(words(random.Random(k), 40))} and so it is.</p>" for k in range(5))
    html = (f"<html><body><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav>"
            f'<div class="content"><h1>Head line</h1>{story}</div><footer>about us</footer></body></html>')
    want = "Head line " + " ".join(re.findall("<p>(.*?)</p>", story))
    for rows in ([], [(1, "u", html), (2, "v", None)]):
        pages = spark.createDataFrame(rows, "page_id long, url string, html string")
        got = main_text.extract_main_text(pages, main_text.train_on_pages(pages)).collect()
        assert {r["page_id"]: r["text"] for r in got} == ({1: want, 2: ""} if rows else {})


def test_tree_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    parent, depth = np.array([-1, 0, 0, 1, 1]), np.array([0, 1, 1, 2, 2])
    unary, pair = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    weights = {}
    for code in range(32):
        s = [code >> k & 1 for k in range(5)]
        weights[tuple(s)] = np.exp(sum(unary[k, s[k]] for k in range(5)) + sum(pair[s[parent[k]], s[k]] for k in range(1, 5)))
    total = sum(weights.values())
    want = [sum(w for s, w in weights.items() if s[k]) / total for k in range(5)]
    assert np.allclose(main_text.tree_marginals(unary, pair, parent, depth)[0], want)


def test_quality_model_on_held_out_documents(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(words(rng, 60)) + (" rubbish" if i % 3 == 0 else " fine"), "en", f"s{i % 4}", 0, 1)
            for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)], "doc_id long, label int")
    features = quality_model.document_features(docs)
    scores = quality_model.fit_cotrained(features, labels, rounds=1).score(docs).where("doc_id >= 600").collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in scores) >= 285
    # Two labels are too few to hold any back.
    few = quality_model.fit_cotrained(features, labels.where("doc_id < 2")).score(docs)
    assert few.where("score between 0 and 1").count() == 900


def test_either_view_teaches_the_other(spark):
    # The text tells half of the documents apart, their source the others.
    rng = random.Random(9)
    rows = []
    for i in range(1200):
        good, by_text = i % 3 != 0, i % 2 == 0
        word = ("fine" if good else "rubbish") if by_text else "plain"
        rows.append((i, " ".join([*words(rng, 40), word]), "en", "mixed" if by_text else "press" if good else "spam", 0, 1))
    features = quality_model.document_features(spark.createDataFrame(rows, DOCS))
    known = features.where("doc_id < 300").withColumn("label", (features["doc_id"] % 3 != 0).cast("double"))
    models = [quality_model._fit(known, v) for v in quality_model.VIEWS]
    lessons = quality_model._lessons(features.where("doc_id >= 300"), models, 900, 0.1, 0.8, 20_000).collect()
    for view in quality_model.VIEWS:
        given = [(r[f"{view}_label"], r["doc_id"] % 3 != 0) for r in lessons if r[f"{view}_label"] is not None]
        assert len(given) >= 100 and sum(a == b for a, b in given) >= 0.95 * len(given)


def test_subwords_keep_only_short_words_in_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        codec = subwords.PieceCodec(file.read(), memo_words=20)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(50):  # made-up words, some too long to come again
        text = f"word{i} " + f"long{i}" * 40
        assert codec.encode(text) == model.encode(text, add_eos=True)
        assert len(codec.chunks) <= 20 and max(map(len, codec.chunks)) < 40


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert near_duplicates.link_documents(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert quality_rules.apply_quality_rules(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert subwords.encode_documents(none, path).count() == 0


def test_quality_scores_without_two_kinds_of_labels(spark, docs):
    kinds = spark.createDataFrame([(1, 1), (2, None), (None, 0), (10**9, 0)], "doc_id long, label int")
    for labels, score in ((kinds, 1.0), (kinds.where("label = 0"), 0.5), (kinds.where("false"), 0.5)):
        scored = quality_model.score_documents(docs, labels)
        assert scored.columns == ["doc_id", *(f"{v}_score" for v in quality_model.VIEWS), "score"]
        assert {r["score"] for r in scored.collect()} == {score} and scored.count() == docs.count()
    assert quality_model.score_documents(docs.where("false"), kinds).count() == 0
