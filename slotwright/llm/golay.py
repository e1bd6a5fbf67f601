"""Fuzzy hashing with the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords.
If two words differ in ``e`` bits, searching a radius of ``3 + e`` around one therefore finds the other's codeword.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

from slotwright.llm.arrays import expand_ranges

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
COVERING_RADIUS = 3
# The generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b1010_1110_0011


def nearby_codewords(words: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Find all codewords within Hamming distance ``radius`` of each word, as arrays of word and codeword indices.

    Radius 3 returns exactly one codeword per word, and radius 4 returns one or six.
    """
    errors, offsets = _errors_by_syndrome(radius)
    syndromes = _syndromes(words)
    word_idx, error_idx = expand_ranges(offsets[syndromes], np.diff(offsets)[syndromes])
    return word_idx, (words[word_idx] ^ errors[error_idx]) >> CHECK_BITS


def bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    ]


def _syndromes(words: np.ndarray) -> np.ndarray:
    remainder = words.copy()
    for shift in reversed(range(INDEX_BITS)):
        remainder ^= (remainder >> (shift + CHECK_BITS) & 1) * (GENERATOR << shift)
    return remainder


@cache
def _errors_by_syndrome(radius: int) -> tuple[np.ndarray, np.ndarray]:
    errors = np.array(bit_flip_masks(WORD_BITS, radius))
    errors = errors[np.argsort(_syndromes(errors), kind="stable")]
    return errors, np.searchsorted(_syndromes(errors), np.arange(2**CHECK_BITS + 1))
