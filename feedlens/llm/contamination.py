"""Benchmark passages in documents, found despite a few edits.

An item that occurs with at most k edits has one of its k + 1 pieces intact.
So an automaton finds exact piece hits in every text, and only the stretch
around a hit is measured with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import math

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import read_table

MATCH_SCHEMA = "doc_id long, item_id long, distance long, item_chars long, end long"


def normalise(text: str | None) -> str:
    """Lower case with single spaces; null is empty."""
    return " ".join((text or "").lower().split())


class Item:
    """A passage to look for, with its edit budget and character masks."""

    def __init__(self, item_id: int, text: str, error_rate: float):
        self.item_id, self.text, self.size = item_id, text, len(text)
        self.budget = int(len(text) * error_rate)
        self.masks: dict[str, int] = {}
        for i, char in enumerate(text):
            self.masks[char] = self.masks.get(char, 0) | 1 << i

    def pieces(self) -> list[tuple[int, str]]:
        """Cut into budget + 1 pieces of about equal length."""
        n = self.budget + 1
        cuts = [self.size * i // n for i in range(n + 1)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]

    def closest(self, window: str) -> tuple[int, int]:
        """Least edit distance of the item to any part of ``window``, and the
        end of that part (Myers 1999, one step per character)."""
        at = window.find(self.text)
        if at >= 0:
            return 0, at + self.size
        full, top = (1 << self.size) - 1, 1 << (self.size - 1)
        plus, minus, score = full, 0, self.size
        best = (score, 0)
        for j, char in enumerate(window, 1):
            equal = self.masks.get(char, 0)
            vertical = equal | minus
            across = (((equal & plus) + plus) ^ plus) | equal
            up, down = minus | (full & ~(across | plus)), plus & across
            score += bool(up & top) - bool(down & top)
            up, down = up << 1 & full, down << 1 & full
            plus, minus = down | (full & ~(vertical | up)), up & vertical
            if score < best[0]:
                best = (score, j)
        return best


class Matcher:
    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [Item(i, t, error_rate) for i, t in items if t]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, item in enumerate(self.items):
            for offset, piece in item.pieces():
                pieces.setdefault(piece, []).append((k, offset + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def matches(self, text: str):
        """(item, distance, end) for each item within its budget in ``text``."""
        if not self.items:
            return
        starts: dict[int, list[int]] = {}
        for end, places in self.automaton.iter(text):
            for k, piece_end in places:
                starts.setdefault(k, []).append(end + 1 - piece_end)
        for k, found in starts.items():
            item = self.items[k]
            best = (item.budget + 1, 0)
            begin = stop = None
            for start in [*sorted(found), None]:  # windows that overlap are read as one
                if begin is not None and (start is None or start - item.budget > stop):
                    distance, end = item.closest(text[begin:stop])
                    best = min(best, (distance, begin + end))
                    begin = None
                if start is not None:
                    begin = max(0, start - item.budget) if begin is None else begin
                    stop = start + item.size + item.budget
            if best[0] <= item.budget:
                yield item, *best


def find_passages(docs: DataFrame, items: DataFrame, error_rate: float = 0.05,
                  block_chars: int = 1 << 23) -> DataFrame:
    """Occurrences of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    An item occurs when some part of the text, lower-cased and with white
    space collapsed, is within ``error_rate`` edits per item character.
    Returns one row per document row and item with the least distance.  Items
    are sent to the tasks in blocks of about ``block_chars`` characters, each
    block against all documents.  Null or blank texts match nothing.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    docs = docs.select(docs["doc_id"].cast("long"), docs["text"])
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        part = [(r["item_id"], normalise(r["text"])) for r in part.collect()]
        one = docs.mapInArrow(_search(part, error_rate), MATCH_SCHEMA)
        found = one if found is None else found.union(one)
    return found


def _search(items: list[tuple[int, str]], error_rate: float):
    def search(batches):
        matcher = Matcher(items, error_rate)
        for batch in batches:
            out = [(doc_id, item.item_id, distance, item.size, end)
                   for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                   for item, distance, end in matcher.matches(normalise(text.as_py()))]
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                names=["doc_id", "item_id", "distance", "item_chars", "end"])
    return search


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
