"""Clustering: brute-force checks of Lloyd iterations and the term hash,
and the laws of the fitted language model."""

from __future__ import annotations

import os
import struct

import numpy as np
from feedlens.operators import features as ft
from feedlens.plans import text
from feedlens.sources.tables import read_table
from tests.conftest import data_dir


def _legacy_matrix(rows):
    out = np.zeros((len(rows), 1000))
    for i, t in enumerate(rows):
        cps = [ord(ch) for ch in t]
        for a, b in zip(cps, cps[1:]):
            out[i, (961 * a + 992 + b) % 1000] += 1
    return out


def _lloyd(x, centres, max_moves=20):
    ids = sorted(centres)
    c = np.array([centres[i] for i in ids])
    prev, moves = None, 0
    while True:
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if (prev is not None and (assign == prev).all()) or moves == max_moves:
            return {ids[j]: c[j] for j in range(len(ids))}, {ids[j]: int((assign == j).sum()) for j in range(len(ids))}, moves
        for j in range(len(ids)):
            if (assign == j).any():
                c[j] = x[assign == j].mean(axis=0)
        prev, moves = assign, moves + 1


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, written from the published algorithm."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    def rotl(v, r):
        return ((v << r) | (v >> (32 - r))) & 0xFFFFFFFF

    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: 4 * n]):
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[4 * n:], 0
    for i, byte in enumerate(tail):
        k |= byte << (8 * i)
    if tail:
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_counts_use_murmur3_seed_42(spark):
    root = data_dir("sf0.001")
    texts = {r["status_id"]: r["clean_text"]
             for r in ft.clean_long_texts(read_table(spark, root, "statuses")).collect()}
    got = {}
    for r in text.hashed_bigram_counts(spark, root).collect():
        got.setdefault(r["status_id"], {})[r["bucket"]] = r["cnt"]
    for sid, t in texts.items():
        want = {}
        for a, b in zip(t, t[1:]):
            bucket = _murmur3_32(f"{a} {b}".encode("utf-8")) % 1000
            want[bucket] = want.get(bucket, 0) + 1
        assert got[sid] == want


def test_term_hash_on_supplementary_characters(spark):
    # Made-up texts mixing BMP and supplementary characters.
    texts = ["a😀b c", "日本語テキスト", "x\U0001F600\U0001F601y", "ab"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "status_id long, clean_text string")
    got = {}
    for r in ft.vector_entries(ft.hashed_vectors(rows)).collect():
        got.setdefault(r["status_id"], {})[r["bucket"]] = r["cnt"]
    for i, t in enumerate(texts):
        want = {}
        for a, b in zip(t, t[1:]):
            bucket = _murmur3_32(f"{a} {b}".encode("utf-8")) % 1000
            want[bucket] = want.get(bucket, 0) + 1
        assert got.get(i, {}) == want
