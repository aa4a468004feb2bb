"""SentencePiece BPE encoding by a table of last tokens, and decoding.

A BPE encoding is valid exactly when every two neighbouring tokens are: merged
on their own, the pair stays two tokens.  So each prefix of a word has one
possible last token, the one that fits the last token of the prefix before it.
An automaton lists the tokens that end at each character, the pair test picks
the right one, and the ids are read off the table backwards.
"""

from __future__ import annotations

import hashlib
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from feedlens.llm.words import slices
from feedlens.sources.tables import read_table

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")
_NEVER = float("inf")


#: Longer runs of characters seldom come again, and would fill the memory.
_WORD_CHARS = 24


class _Memo(dict):
    """A dictionary that computes missing values and starts anew when full."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if isinstance(key, str) and len(key) > _WORD_CHARS:
            return self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback, identity
    normalisation and a leading space, as ``sentencepiece`` applies it."""

    def __init__(self, model: bytes, memo_words: int = 400_000):
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(model.get_piece_size())
        self.end_id = model.eos_id()
        self.surface = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.surface[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i)
                                         or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.surface[i]: i for i in normal}
        self.score = {i: model.get_score(i) if len(self.surface[i]) > 1 else _NEVER for i in normal}
        self.automaton = ahocorasick.Automaton()
        for i in normal:
            if self.surface[i].strip(SPACE) or self.surface[i] == SPACE:
                self.automaton.add_word(self.surface[i], (i, len(self.surface[i])))
        self.automaton.make_automaton()
        self.halves = _Memo(self._halves, 1 << 20)
        self.fits = _Memo(self._fits, 1 << 21)
        self.chunks = _Memo(self._chunk, memo_words)

    def merged(self, text: str, until: int = 1) -> list[str]:
        """Merge the characters of a short text one pair at a time, the best
        score first and the leftmost of equals, down to ``until`` parts."""
        parts = list(text)
        while len(parts) > until:
            pairs = [(self.score[self.ids[a + b]], -k) for k, (a, b)
                     in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not pairs:
                break
            k = -max(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge made ``token``."""
        left, right = self.merged(self.surface[token], until=2)
        return self.ids[left], self.ids[right]

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbours stay apart: take back their merges, latest
        first, and see if the pieces that then face each other would have
        merged before that."""
        left, right = pair
        latest, by_left = -_NEVER, True
        while True:
            joint = self.ids.get(self.surface[left] + self.surface[right])
            if joint is not None:
                score = self.score[joint]
                if score > latest or (score == latest and not by_left):
                    return False
            by_left = self.score[left] < self.score[right]
            latest = min(self.score[left], self.score[right])
            if latest == _NEVER:
                return True
            if by_left:
                left = self.halves[left][1]
            else:
                right = self.halves[right][0]

    def _known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces."""
        last = [None] * (len(text) + 1)
        fits = self.fits
        for end, found in self.automaton.iter(text):
            if last[end + 1] is None:
                start = end + 1 - found[1]
                if start == 0 or fits[last[start][0], found[0]]:
                    last[end + 1] = found
        out, at = [], len(text)
        while at:
            token, size = last[at]
            out.append(token)
            at -= size
        return out[::-1]

    def _word(self, text: str) -> list[int]:
        out, begin = [], 0
        for k, char in enumerate(text):
            if char not in self.ids:
                out += self._known(text[begin:k]) if k > begin else []
                out += [self.bytes[b] for b in char.encode("utf-8")]
                begin = k + 1
        return out + (self._known(text[begin:]) if begin < len(text) else [])

    def _chunk(self, chunk: str) -> tuple[str, str]:
        """Ids (as text) and decoded text of a run of spaces and the word after
        it.  Pieces of several spaces merge last, from what the word leaves."""
        word = chunk.lstrip(SPACE)
        spaces = len(chunk) - len(word)
        ids = self._word(SPACE + word) if word else []
        if word and ids[0] != self.ids[SPACE]:
            spaces -= 1
        else:
            ids = ids[1:]
        ids = [self.ids[p] for p in self.merged(SPACE * spaces)] + ids
        return " ".join(map(str, ids)), self.pieces_text(ids)

    def pieces_text(self, ids: list[int]) -> str:
        out, raw = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                raw.append(self.byte_of[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            out.append(self.surface[i].replace(SPACE, " "))
        return "".join(out) + raw.decode("utf-8", "replace")

    def _parts(self, text: str) -> list[tuple[str, str]]:
        if not text:
            return []
        return list(map(self.chunks.__getitem__,
                        _CHUNK.findall(SPACE + text.replace(" ", SPACE))))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, the end id last."""
        return [int(i) for ids, _ in self._parts(text) for i in ids.split()] + [self.end_id]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` without the leading space that encoding adds."""
        return self.pieces_text([i for i in ids if i != self.end_id]).removeprefix(" ")

    def round_trip(self, text: str) -> tuple[str, str]:
        """Ids as decimal text and the text that they decode to."""
        parts = self._parts(text)
        return (" ".join([ids for ids, _ in parts] + [str(self.end_id)]),
                "".join([back for _, back in parts]).removeprefix(" "))


_CODECS: dict[str, PieceCodec] = {}


def codec_for(model: bytes) -> PieceCodec:
    """One codec per process and model, so its memory of words is shared by
    the tasks that a worker runs."""
    key = hashlib.sha1(model).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def encode_documents(docs: DataFrame, model_path: str, keep_ids: bool = False) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256, with ``keep_ids``
    also ids and decoded.  Null text counts as empty: its only id is the end.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
              ("decoded_sha256", pa.string())]
    names = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        fields += [("ids", pa.list_(pa.int32())), ("decoded", pa.string())]
        names += ", ids array<int>, decoded string"
    schema = pa.schema(fields)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    def encode(batches):
        codec = codec_for(model)
        for batch in batches:
            for begin, texts in slices(batch.column(1), 1 << 20):
                out = []
                for doc_id, text in zip(batch.column(0).slice(begin, len(texts)).to_pylist(), texts):
                    ids, decoded = codec.round_trip(text.decode("utf-8"))
                    row = (doc_id, ids.count(" ") + 1, digest(ids), digest(decoded))
                    out.append(row + ((np.array(ids.split(" "), np.int32), decoded) if keep_ids else ()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(encode, names)


def encoded_documents(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to.
    ``model_path`` defaults to piece_bpe_32k.model in ``$TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, root, "documents"), model_path)
