"""Sorted runs of equally long byte strings, front-coded, and their merge.

A run keeps for each string only the length of the prefix it shares with the
one before, and the rest.  The merge is a tournament (loser tree) that knows for
every waiting string how much it shares with the last winner: the one sharing
more comes first, and only equal lengths need a look at the bytes behind them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are given."""
    differ = int.from_bytes(a[known:], "big") ^ int.from_bytes(b[known:], "big")
    return len(a) - (differ.bit_length() + 7) // 8


def prefix_lengths(ordered: list[bytes]) -> np.ndarray:
    """What each string shares with the one before it."""
    width = len(ordered[0])
    table = np.frombuffer(b"".join(ordered), np.uint8).reshape(-1, width)
    differ = table[1:] != table[:-1]
    return np.concatenate([[0], np.where(differ.any(1), differ.argmax(1), width)])


def front_coded(ordered: list[bytes], shared: np.ndarray) -> bytes:
    return b"".join([s[k:] for s, k in zip(ordered, shared.tolist())])


class _Run:
    """A run's strings one by one."""

    def __init__(self, width: int, shared: list[int], rest: bytes):
        self.width, self.shared, self.rest = width, shared, rest
        self.index, self.at, self.head, self.known = -1, 0, b"", 0
        self.advance()

    def advance(self) -> None:
        self.index += 1
        if self.index == len(self.shared):
            self.head = None
            return
        self.known = self.shared[self.index]
        end = self.at + self.width - self.known
        self.head = self.head[:self.known] + self.rest[self.at:end]
        self.at = end


def merge_runs(width: int, runs: list[tuple[list[int], bytes]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs: (run, index in it, bytes shared with the string
    that came before) in the order of the strings."""
    players = [_Run(width, shared, rest) for shared, rest in runs]
    size = 1 << max(0, len(players) - 1).bit_length()
    losers: list[int | None] = [None] * size

    def play(a: int | None, b: int | None) -> tuple[int | None, int | None]:
        """(winner, loser); both know what they share with the last winner."""
        if a is None or players[a].head is None:
            return b, a
        if b is None or players[b].head is None:
            return a, b
        one, two = players[a], players[b]
        if one.known != two.known:
            return (a, b) if one.known > two.known else (b, a)
        common = shared_prefix(one.head, two.head, one.known)
        if common == width or one.head[common] < two.head[common]:
            two.known = common
            return a, b
        one.known = common
        return b, a

    def first(node: int) -> int | None:
        if node >= size:
            return node - size if node - size < len(players) else None
        winner, losers[node] = play(first(2 * node), first(2 * node + 1))
        return winner

    winner = first(1)
    while winner is not None and players[winner].head is not None:
        player = players[winner]
        yield winner, player.index, player.known
        player.advance()
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
