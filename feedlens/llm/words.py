"""Vectorised word hashing over batches of texts.

Texts are handled as UTF-8 bytes.  A word is a maximal run of word bytes; its
64-bit hash depends on its bytes alone, so equal words hash equally in every
task.  Distinct words share a hash with a chance of about 2^-57 per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Words are runs of anything but ASCII white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Words are runs of ASCII digits, lower-case letters and non-ASCII characters.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2^64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 1 << 23:
            _POWERS[base] = have
    return have[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; see :func:`span_hashes`."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span, independent of where the span lies."""
    inverse = powers(pow(_BASE, -1, 2**64), len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


class Words:
    """The words of several texts: ``hashes`` of all, and per text
    ``bounds[i]:bounds[i + 1]`` as its slice."""

    def __init__(self, texts: list[bytes], word_bytes: np.ndarray):
        joined = b"\n".join(texts).lower()
        data = np.frombuffer(joined, np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = word_bytes[data]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.hashes = span_hashes(prefix_hashes(data), starts, ends)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
        self.bounds = np.searchsorted(starts, offsets)


def slices(texts: Iterable, max_bytes: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch (strings or an Arrow column) into runs of whole texts of about
    ``max_bytes``, so memory follows the slice and not the batch.  Null counts
    as empty."""
    begin, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text.as_py() if isinstance(text, pa.Scalar) else text
        raw = b"" if text is None else text.encode("utf-8", "replace")
        if run and size + len(raw) > max_bytes:
            yield begin, run
            begin, size, run = i, 0, []
        run.append(raw)
        size += len(raw)
    if run:
        yield begin, run
