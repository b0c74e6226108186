"""The binary Golay code of 23 bits: the 12-bit index of the nearest codeword, and of those nearby.

Every 23-bit word lies within 3 bits of exactly one of the 4096 codewords.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS = 23
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each word, as a polynomial over bits, by the generator."""
    words = words.copy()
    for bit in range(BITS - 1, 10, -1):
        words ^= np.where(words >> bit & 1, _GENERATOR << (bit - 11), 0)
    return words


def _error_patterns() -> np.ndarray:
    """The error of up to 3 bits behind each of the 2048 remainders."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(BITS), n)], np.int64)
    table = np.zeros(2048, np.int64)
    table[_remainders(errors)] = errors
    return table


_ERRORS = _error_patterns()


def nearest(words: np.ndarray) -> np.ndarray:
    """The index of the codeword nearest to each 23-bit word."""
    return (words ^ _ERRORS[_remainders(words)]) >> 11


def nearby(words: np.ndarray) -> np.ndarray:
    """For each word, the indices nearest to it and to the 23 words one bit away, with repeats.

    Two words that differ in up to 2 bits have a word between them that is at most one bit
    from both, so their lists share an index. A list holds one or six different indices.
    """
    flips = np.concatenate(([0], 1 << np.arange(BITS, dtype=np.int64)))
    return nearest((words[:, None] ^ flips).ravel()).reshape(-1, BITS + 1)
