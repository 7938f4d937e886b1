"""Sorted runs of strings that are never compared twice where they are known to agree.

A run is front-coded: every string is stored as the length it shares with the one before it and the bytes after
that. A loser tree merges runs and keeps, for each string that waits, the length it shares with the last one given
out. Of two waiting strings the one that shares more comes first; only if they share equally much are their next
bytes looked at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

END = None


def shared_length(a: bytes, b: bytes, start: int = 0) -> int:
    """How many first bytes two strings share, when the first ``start`` are known to agree."""
    limit, step = min(len(a), len(b)), 16
    while start < limit and a[start:start + step] == b[start:start + step]:
        start = min(start + step, limit)
        step *= 2
    while start < limit and a[start] == b[start]:
        step = max(1, step // 2)
        while step > 1 and a[start:start + step] != b[start:start + step]:
            step //= 2
        start = min(start + step, limit)
    return start


def front_code(strings: Iterable[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared lengths and remaining bytes of sorted strings."""
    shared, rest, last = [], [], b""
    for string in strings:
        length = shared_length(last, string)
        shared.append(length)
        rest.append(string[length:])
        last = string
    return shared, rest


def decode(shared: Iterable[int], rest: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Every string of a run with the length it shares with the one before it."""
    last = b""
    for length, tail in zip(shared, rest):
        last = last[:length] + tail
        yield length, last


def merge(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """All strings of sorted runs in order, each with the length it shares with the one before it and the number of
    its run."""
    width = 1 << max(len(runs) - 1, 0).bit_length()
    runs = runs + [iter(())] * (width - len(runs))

    def following(run):
        length, string = next(runs[run], (0, END))
        return length, string, run

    def play(one, other):
        """The winner, and the loser with what it shares with the winner."""
        if one[1] is END or other[1] is END:
            return (other, one) if one[1] is END else (one, other)
        if one[0] != other[0]:
            return (one, other) if one[0] > other[0] else (other, one)
        length = shared_length(one[1], other[1], one[0])
        if one[1][length:length + 1] > other[1][length:length + 1]:
            one, other = other, one
        return one, (length, other[1], other[2])

    losers = [None] * width
    level = [following(run) for run in range(width)]
    while len(level) > 1:
        half = len(level) // 2
        matches = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [loser for _, loser in matches]
        level = [winner for winner, _ in matches]
    best = level[0]
    while best[1] is not END:
        yield best
        best = following(best[2])
        at = (best[2] + width) // 2
        while at:
            best, losers[at] = play(best, losers[at])
            at //= 2
