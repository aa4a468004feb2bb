"""Alignment of two tokenizers over the same texts.

A byte-level BPE (A) and a SentencePiece model (B) cut each text differently.
Where a token of each ends at the same byte, the text can be cut for both: the
tokens between two such cuts form a group, and tokens whose bytes overlap are
linked.  Links that most documents show tell which token of B stands for a
token of A.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.words import slices
from feedlens.session import short_batches, work_path
from feedlens.sources.tables import read_table

#: Words, numbers and signs with the space before them, as byte-level BPE splits a text.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Both tokenizers start anew at a single space between words.
_FRESH_START = re.compile(r"(?<=\S) (?=\S)")


def _bytes_by_letter() -> dict[str, int]:
    """The letter that byte-level BPE writes for each byte: visible Latin-1
    characters stand for themselves, the others for the letters from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenBytes:
    """The bytes of every token, one after the other."""

    def __init__(self, tokens: dict[int, bytes]):
        listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array(list(map(len, listed)))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(listed), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        shift = self.starts[ids] - np.cumsum(sizes) + sizes
        return self.data[np.repeat(shift, sizes) + np.arange(sizes.sum())]


class TokenizerPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, vocabulary: bytes, model: bytes):
        letters, described = _bytes_by_letter(), json.loads(vocabulary)
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items()
                 if token not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n_second = self.second.get_piece_size()
        self.n_second = self.second.get_piece_size()
        self.first_bytes = TokenBytes({i: token for token, i in ranks.items()})
        self.second_bytes = TokenBytes({i: self._second_token(i) for i in range(self.n_second)})
        self.size = max(len(self.first_bytes.sizes), self.n_second)
        self.printed = [f"{i}{mark}" for mark in ",|;" for i in range(self.size)]

    def _second_token(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode("utf-8")

    def encode(self, text: str, piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both for a whole text.  Very long texts go in pieces."""
        a, b, begin = [], [], 0
        while begin < len(text):
            cut = _FRESH_START.search(text, begin + piece) if begin + piece < len(text) else None
            end = cut.start() if cut else len(text)
            a.append(self.first.encode_to_numpy(" " + text[begin:end]))
            b += self.second.encode(text[begin:end], num_threads=1)
            begin = end + 1
        return np.concatenate(a or [b]).astype(np.int64), np.array(b, np.int64)

    def both(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both; none when the tokens' bytes are not those of the text
        after a space."""
        a, b = self.encode(text)
        whole = np.frombuffer(b" " + text.encode("utf-8"), np.uint8)
        if len(a) and np.array_equal(self.first_bytes.joined(a), whole) \
                and np.array_equal(self.second_bytes.joined(b), whole):
            return a, b
        return a[:0], b[:0]


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ends that two ascending lists share, both closing with the same one.

    Divide and conquer: each interval is cut at a shared end near its middle,
    which bisection in ``b`` confirms, and both halves follow.  The search
    around a middle widens until a shared end is found or the interval has
    none.  All intervals of one depth are handled together.
    """
    cuts = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])
    while len(low := low[keep := high > low]):
        high = high[keep]
        middle, found = (low + high) // 2, np.full(len(low), -1)
        open_, width = np.arange(len(low)), 1
        while len(open_):
            begin = np.maximum(low[open_], middle[open_] - width + 1)
            end = np.minimum(high[open_], middle[open_] + width)
            starts = np.cumsum(end - begin) - (end - begin)
            at = np.repeat(begin - starts, end - begin) + np.arange((end - begin).sum())
            shared = b[np.searchsorted(b, a[at])] == a[at]
            found[open_] = np.maximum.reduceat(np.where(shared, at, -1), starts)
            none = (begin == low[open_]) & (end == high[open_])
            open_, width = open_[(found[open_] < 0) & ~none], 4 * width
        cut = found >= 0
        cuts.append(found[cut])
        low = np.stack([low[cut], found[cut] + 1], 1).ravel()
        high = np.stack([found[cut], high[cut]], 1).ravel()
    return a[np.sort(np.concatenate(cuts))]


def _counted(ends: np.ndarray, size: int) -> np.ndarray:
    """For each byte from 0 to ``size``, how many of the ends lie there or before."""
    marks = np.zeros(size + 1, np.int32)
    marks[ends] = 1
    return np.cumsum(marks, out=marks)


def align(pair: TokenizerPair, texts: list[str]) -> list[tuple]:
    """Per text: numbers of A tokens, B tokens, groups and links, the groups'
    digest, and the links as ``id in A * size of B + id in B``."""
    encoded = [pair.both(t) for t in texts]
    a, b = (np.concatenate([ids[k] for ids in encoded]) for k in (0, 1))
    if not len(a):
        return [(0, 0, 0, 0, "", a)] * len(texts)
    ends_a, ends_b = np.cumsum(pair.first_bytes.sizes[a]), np.cumsum(pair.second_bytes.sizes[b])
    cuts, size = shared_cuts(ends_a, ends_b), int(ends_a[-1])
    upto_a, upto_b, groups = (_counted(e, size) for e in (ends_a, ends_b, cuts))

    # Groups are printed in order, the A tokens of each before its B tokens.
    group_a, group_b = groups[ends_a - 1], groups[ends_b - 1]
    printed = np.empty(len(a) + len(b), np.int64)
    printed[np.arange(len(a)) + upto_b[np.concatenate([[0], cuts])][group_a]] = \
        a + pair.size * (ends_a == cuts[group_a])
    printed[np.arange(len(b)) + upto_a[cuts][group_b]] = b + 2 * pair.size * (ends_b == cuts[group_b])
    printed = list(map(pair.printed.__getitem__, printed.tolist()))

    # Between neighbouring ends of either tokenizer lies one link.
    marks = np.zeros(size + 1, bool)
    marks[ends_a] = marks[ends_b] = True
    ends = np.flatnonzero(marks)
    links = a[upto_a[ends - 1]] * pair.n_second + b[upto_b[ends - 1]]

    closed = np.concatenate([[0], ends_a])[np.cumsum([0, *(len(ids) for ids, _ in encoded)])]
    linked, tokens, out = np.searchsorted(ends, closed, "right"), upto_a[closed] + upto_b[closed], []
    for k, (begin, end) in enumerate(zip(closed, closed[1:])):
        text = "".join(printed[tokens[k]:tokens[k + 1]])[:-1]
        out.append((upto_a[end] - upto_a[begin], upto_b[end] - upto_b[begin], groups[end] - groups[begin],
                    linked[k + 1] - linked[k], hashlib.sha256(text.encode()).hexdigest() if text else "",
                    links[linked[k]:linked[k + 1]]))
    return out


_PAIRS: dict[str, TokenizerPair] = {}


def _pair_for(vocabulary: bytes, model: bytes) -> TokenizerPair:
    key = hashlib.sha1(vocabulary + model).hexdigest()
    if key not in _PAIRS:
        _PAIRS[key] = TokenizerPair(vocabulary, model)
    return _PAIRS[key]


def link_tokens(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """Groups and links of every text of ``docs`` (doc_id, text), a row each:
    doc_id, n_a, n_b, n_groups, n_links, groups_sha256 and links (see
    :func:`align`).  Null and empty texts, and texts that a tokenizer doesn't
    give back byte for byte, have no tokens."""
    with open(vocabulary_path, "rb") as v, open(model_path, "rb") as m:
        vocabulary, model = v.read(), m.read()
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups_sha256", pa.string()), ("links", pa.list_(pa.int64()))])

    def run(batches):
        pair = _pair_for(vocabulary, model)
        for batch in batches:
            for begin, texts in slices(batch.column(1), 1 << 18):
                columns = zip(*align(pair, [t.decode("utf-8") for t in texts]))
                ids = batch.column(0).slice(begin, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>")


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(place, np.concatenate(counts), len(unique)).astype(np.int64)


def _cut(batches, column: int, values: int = 1 << 19):
    """The batches in runs of rows whose lists hold about so many values."""
    for batch in batches:
        bounds, begin = batch.column(column).offsets.to_numpy(), 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + values, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and where each row's begin and end."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]], offsets - offsets[0]


def link_counts(aligned: DataFrame, held: int = 1 << 20) -> DataFrame:
    """``link`` and ``docs``: the number of documents that have it.  Tasks add
    up their documents first, holding about ``held`` links at most."""
    schema = pa.schema([("link", pa.int64()), ("docs", pa.int64())])

    def count(batches):
        keys, counts, size = [], [], 0

        def total():
            return pa.RecordBatch.from_arrays(list(map(pa.array, _summed(keys, counts))), schema=schema)

        for batch in _cut(batches, 0):
            values, bounds = _lists(batch.column(0))
            for begin, end in zip(bounds, bounds[1:]):
                own = np.unique(values[begin:end])
                keys.append(own)
                counts.append(np.ones(len(own), np.int64))
                size += len(own)
                if size > held:
                    merged = _summed(keys, counts)
                    if len(merged[0]) > held // 2:
                        yield total()
                        merged = np.array([], np.int64), np.array([], np.int64)
                    keys, counts, size = [merged[0]], [merged[1]], len(merged[0])
        if size:
            yield total()

    return aligned.select("links").mapInArrow(count, "link long, docs long").groupBy("link").agg(
        F.sum("docs").alias("docs"))


def _rated(aligned: DataFrame, links: np.ndarray, docs: np.ndarray, n_second: int, keep: list[str]) -> DataFrame:
    """Add to each document's n_best and count_sum what its links among
    ``links`` (ascending) are worth; the columns ``keep`` remain."""
    highest = np.zeros(int(links.max(initial=0)) // n_second + 1, np.int64)
    np.maximum.at(highest, links // n_second, docs)
    shared = aligned.sparkSession.sparkContext.broadcast((links, docs, docs == highest[links // n_second]))
    names = aligned.columns
    n_best, count_sum, at = names.index("n_best"), names.index("count_sum"), names.index("links")

    def rate(batches):
        links, docs, best = shared.value
        for batch in _cut(batches, at):
            values, bounds = _lists(batch.column(at))
            columns = batch.columns
            if len(links):
                place = np.minimum(np.searchsorted(links, values), len(links) - 1)
                known = links[place] == values
                for column, worth in ((n_best, best[place] & known), (count_sum, docs[place] * known)):
                    sums = np.concatenate([[0], np.cumsum(worth, dtype=np.int64)])[bounds]
                    columns[column] = pa.array(columns[column].to_numpy() + np.diff(sums))
            yield pa.RecordBatch.from_arrays(columns, names=names).select(keep)

    return aligned.mapInArrow(rate, aligned.select(keep).schema)


def align_documents(docs: DataFrame, vocabulary_path: str, model_path: str,
                    links_at_once: int = 1 << 22) -> DataFrame:
    """Alignment of every text of ``docs`` (doc_id, text), a row each.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that no other
    link of the same A token exceeds in documents), count_sum (documents of
    all its links, added up) and groups_sha256.  Texts without tokens have
    zeros and no digest; rows with equal or missing doc_ids count one by one.
    The links' counts are sent to the tasks in parts of about
    ``links_at_once``, one pass over the stored links for each.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "token_alignment")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    result = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    with short_batches(spark):
        aligned = stored(link_tokens(docs, vocabulary_path, model_path), "links")
        counts = stored(link_counts(aligned), "counts")
        n_second = sentencepiece.SentencePieceProcessor(model_file=model_path).get_piece_size()
        parts = max(1, -(-counts.count() // links_at_once))
        aligned = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
        for part in range(parts):
            # All links of an A token are in one part, so its highest count is known there.
            chosen = counts.where(F.expr(f"link div {n_second} % {parts} = {part}")).orderBy("link").toArrow()
            keep = result if part == parts - 1 else [*result, "links"]
            aligned = stored(_rated(aligned, *(chosen[c].to_numpy() for c in ("link", "docs")), n_second, keep),
                             f"rated_{part}")
    return aligned


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of the two tokenizers in the folder ``tokenizers`` (default
    ``$TOKENIZER_DIR``) over every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
