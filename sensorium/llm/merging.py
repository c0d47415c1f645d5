"""Byte-pair merging of many short sequences at once, in flat numpy arrays.

All sequences lie end to end in one array of symbol numbers. Each round finds the
best-ranked pair of every sequence, merges it in all of them together, and closes
the gaps. Sequences without a mergeable pair leave the arrays, so late rounds touch
only what still changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import chain
from typing import TypeVar

import numpy as np

NO_RANK = np.iinfo(np.int32).max
#: New words are merged together for so many words of text; the arrays then still fit the processor's cache.
WORDS_AT_ONCE = 300_000
#: Longer sequences are merged on their own, and longer words are not remembered.
LONG = 1_000
#: Words whose result a task remembers; a full table is emptied, which costs time but no result.
REMEMBERED = 400_000

T = TypeVar("T")


@dataclass
class PairTable:
    """Which neighbouring symbols merge, into what and in which order.

    ``keys`` holds ``left * base + right`` in rising order, ``rank`` and ``merged``
    belong to it and end with an entry for "no such pair". ``together`` marks pairs
    whose occurrences in one sequence can all merge in the same round: merging one
    never makes a pair that would come before the others.
    """

    base: int
    keys: np.ndarray
    rank: np.ndarray
    merged: np.ndarray
    together: np.ndarray
    #: Entry of each key, filled when a long sequence asks for it.
    entries: dict[int, int] = field(default_factory=dict)

    @classmethod
    def build(cls, left, right, merged, rank, base: int) -> PairTable:
        left, right, merged, rank = (np.asarray(x, dtype=np.int64) for x in (left, right, merged, rank))
        made_at = np.full(base, -1, dtype=np.int64)
        made_at[merged] = rank
        upset = np.zeros(base, dtype=bool)
        for part in (left, right):
            upset[part[rank <= made_at[part]]] = True
        pieces = np.unique(np.stack([rank, merged]), axis=1)
        tied = np.unique(pieces[0], return_counts=True)
        shared = np.isin(rank, tied[0][tied[1] > 1])
        keys = left * base + right
        order = np.argsort(keys, kind="stable")
        return cls(base, np.append(keys[order], np.iinfo(np.int64).max),
                   np.append(rank[order], NO_RANK).astype(np.int32),
                   np.append(merged[order], -1), np.append((~(upset[merged] | shared))[order], False))

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Entry of each pair; the last entry stands for pairs that never merge."""
        none = len(self.keys) - 1
        known = (left < self.base) & (right < self.base)
        keys = np.where(known, left * self.base + right, -1)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, at, none)


def merge(symbols: np.ndarray, sequence: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge until no sequence has a known pair; returns the surviving symbols and their sequences.

    ``sequence`` numbers the sequence of each symbol in rising order. In each round a
    sequence merges its best-ranked pair: every occurrence from the left where the table
    allows them together, else only the leftmost one.
    """
    none = len(table.keys) - 1
    done: list[tuple[np.ndarray, np.ndarray]] = []
    sizes = np.bincount(sequence, minlength=1)
    for which in np.flatnonzero(sizes > LONG).tolist():
        own = sequence == which
        left = merge_long(symbols[own].tolist(), table)
        done.append((np.array(left), np.full(len(left), which)))
        symbols, sequence = symbols[~own], sequence[~own]
    pair = np.full(len(symbols), none)
    inner = np.flatnonzero(sequence[1:] == sequence[:-1])
    pair[inner] = table.find(symbols[inner], symbols[inner + 1])
    while len(symbols):
        rank = table.rank[pair]
        starts = np.append(0, np.flatnonzero(sequence[1:] != sequence[:-1]) + 1)
        lengths = np.diff(np.append(starts, len(symbols)))
        best = np.minimum.reduceat(rank, starts)
        going = best < NO_RANK
        if not going.all():
            keep = np.repeat(going, lengths)
            done.append((symbols[~keep], sequence[~keep]))
            symbols, sequence, pair, rank = symbols[keep], sequence[keep], pair[keep], rank[keep]
            best, lengths = best[going], lengths[going]
            if not len(symbols):
                break
        hits = np.flatnonzero(rank == np.repeat(best, lengths))
        first = np.append(True, sequence[hits[1:]] != sequence[hits[:-1]])
        if len(hits) > len(lengths):
            apart = np.append(True, np.diff(hits) > 1) | first
            run = np.flatnonzero(apart)
            place = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
            hits = hits[first | (table.together[pair[hits]] & (place % 2 == 0))]
        symbols[hits] = table.merged[pair[hits]]
        alive = np.ones(len(symbols), dtype=bool)
        alive[hits + 1] = False
        symbols, sequence, pair = symbols[alive], sequence[alive], pair[alive]
        at = hits - np.arange(len(hits))
        changed = np.concatenate([at, at[at > 0] - 1])
        pair[changed] = none
        changed = changed[changed + 1 < len(symbols)]
        changed = changed[sequence[changed] == sequence[changed + 1]]
        pair[changed] = table.find(symbols[changed], symbols[changed + 1])
    if not done:
        return symbols, sequence
    symbols, sequence = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(sequence, kind="stable")
    return symbols[order], sequence[order]


def merge_long(symbols: list[int], table: PairTable) -> list[int]:
    """What :func:`merge` gives for one long sequence, merged pair by pair.

    Rounds over a sequence cost its length each, and a long one can need as many rounds. Here a
    heap names the next pair, so time grows with the length alone, but for a logarithm.
    """
    if not table.entries:
        table.entries.update({key: i for i, key in enumerate(table.keys[:-1].tolist())})
    base, entries, ranks, merged = table.base, table.entries, table.rank, table.merged
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    heap: list[tuple[int, int, int]] = []

    def note(at: int) -> None:
        if at >= 0 and after[at] < len(symbols):
            left, right = symbols[at], symbols[after[at]]
            entry = entries.get(left * base + right) if left < base and right < base else None
            if entry is not None:
                heappush(heap, (int(ranks[entry]), at, entry))

    for at in range(len(symbols)):
        note(at)
    while heap:
        _, at, entry = heappop(heap)
        other = after[at]
        if symbols[at] < 0 or other >= len(symbols) or table.keys[entry] != symbols[at] * base + symbols[other]:
            continue  # one of the two has been merged since
        symbols[at], symbols[other] = int(merged[entry]), -1
        after[at] = after[other]
        if after[at] < len(symbols):
            before[after[at]] = at
        note(before[at])
        note(at)
    return [s for s in symbols if s >= 0]


def with_learned(lists: Iterable[tuple[int, list[str]]], known: dict[str, T],
                 learn: Callable[[list[str], dict[str, T]], None]) -> Iterator[tuple[int, list[str]]]:
    """Yield numbered word lists once ``known`` has all their words, learning the new words of many lists at once."""
    held: list[tuple[int, list[str]]] = []
    size = 0
    long: list[str] = []

    def settle() -> None:
        words = dict.fromkeys(chain.from_iterable(w for _, w in held))
        new = [w for w in words if w not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(words)
        if new:
            learn(new, known)
            long.extend(w for w in new if len(w) > LONG)

    for item in lists:
        held.append(item)
        size += len(item[1])
        if size >= WORDS_AT_ONCE:
            settle()
            yield from held
            held, size = [], 0
            while long:
                known.pop(long.pop(), None)
    settle()
    yield from held
    for word in long:
        known.pop(word, None)
