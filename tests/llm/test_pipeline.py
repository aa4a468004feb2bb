"""The whole corpus pipeline on small tables.  All texts are made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

import corpus_pipeline

ROW = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int = 120) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture
def run(spark, tmp_dir):
    """Run all stages on (doc_id, text) rows; returns the sorted (doc_id, decoded text) that are left."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def result(rows: list[tuple], passages: list[str]) -> list[tuple]:
        docs = [(i, t, "en", "s", len(t)) for i, t in rows]
        spark.createDataFrame(docs, ROW).repartition(3).write.parquet(f"{tmp_dir}/documents.parquet")
        spark.createDataFrame(list(enumerate(passages)), "item_id long, text string").write.parquet(
            f"{tmp_dir}/benchmark.parquet")
        left = corpus_pipeline.run(spark, tmp_dir).collect()
        return sorted(((r["doc_id"], model.decode(r["ids"])) for r in left), key=str)
    return result


def test_repeated_rows_leave_one_whole_document(run):
    rng = random.Random(11)
    rows = [(i, prose(rng)) for i in range(30)]
    assert run(rows + rows[:5] + rows[:2], [prose(rng, 30)]) == sorted(rows, key=str)


def test_rows_without_or_with_clashing_ids_are_judged_one_by_one(run):
    rng = random.Random(12)
    passage, shared = prose(rng, 30), prose(rng, 50)
    rows = [(i, prose(rng)) for i in range(30)]
    lone, twin = prose(rng), prose(rng)
    junk = " ".join(w + "###" for w in prose(rng).split())
    leaked = f"{prose(rng)} {passage} {prose(rng)}"
    heads = [prose(rng), prose(rng)]
    odd = [(None, lone), (None, junk), (None, leaked), (None, rows[3][1]),
           (None, f"{heads[0]} {shared}"), (None, f"{heads[1]} {shared}"),
           (1, junk + " x"), (2, leaked + " x"), (4, rows[5][1]), (6, twin)]
    left = run(rows + odd, [passage])
    whole = [(i, t) for i, t in rows if i != 5] + [(4, rows[5][1]), (None, lone), (6, twin)]
    cut = [t for t in left if t not in whole]
    assert sorted((t for t in left if t in whole), key=str) == sorted(whole, key=str)
    assert [i for i, _ in cut] == [None, None]
    assert sorted(t.split()[:100] for _, t in cut) == sorted(h.split()[:100] for h in heads)
    assert not any(shared[50:150] in t for _, t in cut)
