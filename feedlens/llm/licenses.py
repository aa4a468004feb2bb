"""License notices in documents: named phrases, and notices that a block of
text contains for the most part.

The second part is an exact containment join between word sets.  A template
matches a block (a run of consecutive words, one and a half times as long as
the template) that holds at least ``threshold`` of its distinct words.  With
the template's words ordered from the rarest in the whole corpus, such a block
holds one of the first few (prefix filter), so only places of those are looked
at; texts with too few words are passed over (length filter), and so is a place
around which too few words of its own or a later rank stand (positional filter).
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.words import ALNUM, Words, slices
from feedlens.sources.tables import read_table

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Usual wordings of notices, by label: whole license texts, and short notices or openings.
TEMPLATES = {
    "mit-text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
        WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
        OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    "bsd-text": """
        Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE
        IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
        INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
        DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
        TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
        INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
        TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
        ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "isc-text": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR
        BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
        RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
        TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "apache-notice": "licensed under the apache license version 2 0 you may not use this file except "
                     "in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are "
           "permitted provided that the following conditions are met",
    "cc-by": "this work is licensed under a creative commons attribution license",
    "cc-by-nc": "licensed under cc by nc",
    "cc-by-sa": "licensed under cc by sa",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the "
                  "terms of the gnu general public license",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or "
           "without fee is hereby granted",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this "
                  "software and associated documentation files",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "proprietary": "all rights reserved no part of this publication may be reproduced without "
                   "permission",
}
SCAN_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
               "base_labels string, labels string, score double, "
               "notices array<struct<label: string, first_word: long, last_word: long, share: double>>")


def _hashes(text: str) -> np.ndarray:
    return Words([text.encode("utf-8")], ALNUM).hashes


class Template:
    """Distinct words of a notice, the rarest first."""

    def __init__(self, label: str, text: str, counts: dict[int, int], threshold: float):
        words = _hashes(text)
        self.label, self.span = label, math.ceil(1.5 * len(words))
        ordered = sorted({int(w) for w in words}, key=lambda w: (counts.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(ordered)}
        self.size = len(ordered)
        self.needed = math.ceil(threshold * self.size - 1e-9)
        self.prefix = ordered[:self.size - self.needed + 1]

    def blocks(self, words: np.ndarray, places: np.ndarray) -> list[tuple[int, int, float]]:
        """First word, last word and share of the template's words for every
        block that meets the threshold.  ``places`` are those of prefix words;
        blocks that overlap are one, with the largest share."""
        found, done = [], 0  # Blocks that end before ``done`` have been judged.
        for place in places.tolist():
            first_end, end = max(place, done), min(len(words), place + self.span)
            begin = max(0, place - self.span + 1)
            ranks = [self.rank.get(w) for w in words[begin:end].tolist()]
            own = ranks[place - begin]
            if first_end >= end or len({r for r in ranks if r is not None and r >= own}) < self.needed:
                continue
            done, held, inside = end, Counter(), 0
            start = max(begin, first_end - self.span + 1)
            for i in range(start, end):
                if i - self.span >= start and (old := ranks[i - self.span - begin]) is not None:
                    held[old] -= 1
                    inside -= held[old] == 0
                if (rank := ranks[i - begin]) is None:
                    continue
                held[rank] += 1
                inside += held[rank] == 1
                if i >= first_end and inside >= self.needed:
                    first = max(start, i - self.span + 1)
                    while ranks[first - begin] is None:
                        first += 1
                    if found and first <= found[-1][1]:
                        found[-1] = (min(first, found[-1][0]), i, max(found[-1][2], inside / self.size))
                    else:
                        found.append((first, i, inside / self.size))
        return found


def template_word_counts(docs: DataFrame, templates: dict[str, str]) -> dict[int, int]:
    """How often each template word occurs in all texts (one small row each)."""
    known = np.unique(np.concatenate([_hashes(t) for t in templates.values()]))

    def count(batches):
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                words = Words(texts, ALNUM).hashes
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                total += np.bincount(at[known[at] == words], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(known)), pa.int64()), pa.array(total)],
                                         names=["word", "n"])

    counted = docs.select(docs["text"]).mapInArrow(count, "word long, n long")
    return {int(known[r["word"]]): r["n"]
            for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame, threshold: float = 0.85, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None) -> DataFrame:
    """License phrases and notices of every text of ``docs`` (doc_id, text).

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z in lower case.  n_base counts the places of ``phrases``, first_word
    and last_word are the smallest and largest (null when there is none).
    ``notices`` are all blocks that match one of ``templates``, whose labels
    ``labels`` adds.  ``score`` is 1 with a phrase, else the best share of a
    template found, else 0.  Null text has no words.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    counts = template_word_counts(docs, templates)
    named = [(_hashes(p), label) for p, label in phrases.items()]
    notices = [Template(label, text, counts, threshold) for label, text in templates.items()]
    rare = np.unique(np.array([w for t in notices for w in t.prefix], np.uint64))

    def places_of(phrase: np.ndarray, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Places where the phrase's words follow each other in one text."""
        at = np.flatnonzero(words == phrase[0])
        for k in range(1, len(phrase)):
            at = at[~last[at + k - 1]]
            at = at[words[at + k] == phrase[k]]
        return at

    def scan_slice(texts: list[bytes]) -> list[tuple]:
        found = Words(texts, ALNUM)
        words, bounds = found.hashes, found.bounds
        sizes = np.diff(bounds)
        last = np.zeros(len(words) + 1, bool)
        last[bounds[1:][sizes > 0] - 1] = True
        base = [{} for _ in texts]
        for phrase, label in named:
            at = places_of(phrase, words, last)
            for place, doc in zip(at.tolist(), (np.searchsorted(bounds, at, "right") - 1).tolist()):
                base[doc].setdefault(label, []).append(place - int(bounds[doc]))
        hits = {}
        if len(rare):
            near = np.minimum(np.searchsorted(rare, words), len(rare) - 1)
            at = np.flatnonzero(rare[near] == words)
            for place, doc in zip(at.tolist(), (np.searchsorted(bounds, at, "right") - 1).tolist()):
                hits.setdefault(doc, []).append(place - int(bounds[doc]))
        out = []
        for doc, size in enumerate(sizes.tolist()):
            blocks = []
            if doc in hits:
                own = words[bounds[doc]:bounds[doc + 1]]
                at = np.array(hits[doc])
                for notice in notices:
                    if size >= notice.needed:
                        blocks += [dict(zip(("label", "first_word", "last_word", "share"), (notice.label, *block)))
                                   for block in notice.blocks(own, at[np.isin(own[at], notice.prefix)])]
            places = sorted(p for ps in base[doc].values() for p in ps)
            out.append((size, len(places), places[0] if places else None,
                        places[-1] if places else None, ",".join(sorted(base[doc])),
                        ",".join(sorted({*base[doc], *(b["label"] for b in blocks)})),
                        1.0 if places else max((b["share"] for b in blocks), default=0.0), blocks))
        return out

    block = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                       ("share", pa.float64())])
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(block)]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]

    def scan(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for begin, texts in slices(batch.column(1)):
                columns = [ids[begin:begin + len(texts)], *zip(*scan_slice(texts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(scan, SCAN_SCHEMA)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, root, "documents"))
