"""The perfect binary Golay code of length 23, as a fuzzy hash of 23-bit numbers.

Every number lies within three bits of exactly one codeword. It also lies within four bits of
five more codewords if it is three bits from its own. Two numbers that differ in at most one
bit therefore meet: the codeword of either is among the near codewords of the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS, CHECK_BITS = 23, 11
#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


@cache
def near_patterns() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error patterns of at most four bits, lightest first, and how many there are."""
    errors = np.array([sum(1 << b for b in bits) for weight in range(5) for bits in combinations(range(BITS), weight)])
    patterns: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, at in zip(errors.tolist(), syndrome(errors).tolist(), strict=True):
        patterns[at].append(pattern)
    width = max(map(len, patterns))
    return (np.array([p + [0] * (width - len(p)) for p in patterns]), np.array([len(p) for p in patterns]))


def syndrome(numbers: np.ndarray) -> np.ndarray:
    """Remainder of each number modulo the generator; codewords have none."""
    rest = numbers.astype(np.int64)
    for bit in range(BITS - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


def codeword(numbers: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword within three bits of each number."""
    patterns, _ = near_patterns()
    return (numbers ^ patterns[syndrome(numbers), 0]) >> CHECK_BITS


def near_codewords(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``numbers``, codeword index) for all codewords within four bits."""
    patterns, counts = near_patterns()
    found = syndrome(numbers)
    at = np.repeat(np.arange(len(numbers)), counts[found])
    place = np.arange(len(at)) - np.repeat(np.cumsum(counts[found]) - counts[found], counts[found])
    return at, (numbers[at] ^ patterns[found[at], place]) >> CHECK_BITS
