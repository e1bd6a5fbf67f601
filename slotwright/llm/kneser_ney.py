"""Interpolated Kneser-Ney character models (Chen and Goodman 1999), stored in sorted hash arrays.

Each character is hashed to ``64 // order`` bits, and an n-gram hash concatenates its character hashes.
Right-shifting an n-gram hash therefore gives its context hash, and masking it gives a lower-order suffix hash.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotwright.llm.arrays import sizes_to_offsets, lookup_sorted, flatten_bytes

WORD_SEPARATOR = 0
# The first four Unicode planes cover all relevant letters and marks.
CODE_POINTS = 0x40000
DISCOUNTS = (0.1, 0.9)


def ngram_hashes(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each character, and each text's offsets into those hashes.

    Letters are lowercased. Any characters between words or after the last word collapse to one separator.
    """
    padded = pc.binary_join_element_wise(
        " " * (order - 1), texts.cast(pa.string()), " ", ""
    )
    code_points = np.frombuffer(
        str(flatten_bytes(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    char_hashes = _character_hashes(64 // order).take(code_points, mode="clip")
    starts = sizes_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
    padding = np.arange(order - 1)

    keep_mask = char_hashes != WORD_SEPARATOR
    keep_mask[1:] |= char_hashes[:-1] != WORD_SEPARATOR
    sizes = np.add.reduceat(keep_mask, starts, dtype=np.int32)
    keep_mask[starts[:, None] + padding] = True
    char_hashes = char_hashes[keep_mask]

    hashes = char_hashes[: len(char_hashes) - order + 1].astype(np.uint64)
    for offset in range(1, order):
        hashes <<= np.uint64(64 // order)
        hashes |= char_hashes[offset:][: len(hashes)]
    ends_in_text = np.ones(len(char_hashes), bool)
    ends_in_text[sizes_to_offsets(sizes + order - 1)[:-1, None] + padding] = False
    return hashes[ends_in_text[order - 1 :]], sizes_to_offsets(sizes)


@dataclass(frozen=True)
class NgramLevel:
    """Observed n-grams of one order with their costs, and observed contexts with their backoff costs."""

    ngrams: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


class CharacterModel:
    """Character model for one language, estimated from highest-order n-gram counts. Costs are in bits."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.bits = 64 // order
        sort_indices = np.argsort(ngrams)
        count_tables = [(ngrams[sort_indices], counts[sort_indices])]
        for length in reversed(range(1, order)):
            # Lower orders use continuation counts: the number of distinct preceding characters.
            count_tables.insert(
                0, np.unique(self._last(count_tables[0][0], length), return_counts=True)
            )

        self.levels: list[NgramLevel] = []
        for length, (ngrams, counts) in enumerate(count_tables, start=1):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = np.clip(n1 / max(1, n1 + 2 * n2), *DISCOUNTS)
            contexts, context_ids, n_successors = np.unique(
                self._context(ngrams), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, counts)
            backoff_weights = discount * n_successors / totals
            lower_order_probs = np.exp2(-self.costs(self._last(ngrams, length - 1)))
            probs = (counts - discount) / totals[context_ids] + backoff_weights[
                context_ids
            ] * lower_order_probs
            self.levels.append(
                NgramLevel(
                    ngrams,
                    np.float32(-np.log2(probs)),
                    contexts,
                    np.float32(-np.log2(backoff_weights)),
                )
            )

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        costs = np.zeros(len(ngrams))
        unmatched = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels, start=1))):
            hashes = self._last(ngrams[unmatched], length)
            found, indices = lookup_sorted(level.ngrams, hashes)
            costs[unmatched[found]] += level.costs[indices]
            unmatched = unmatched[~found]
            has_context, indices = lookup_sorted(
                level.contexts, self._context(hashes[~found])
            )
            costs[unmatched[has_context]] += level.backoffs[indices]
        costs[unmatched] += self.bits
        return costs

    def _last(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        return ngrams & np.uint64(2 ** (self.bits * length) - 1)

    def _context(self, ngrams: np.ndarray) -> np.ndarray:
        return ngrams >> np.uint64(self.bits)


@cache
def _character_hashes(bits: int) -> np.ndarray:
    """Build a code point lookup table: a hash of the lowercase form for letters and marks, else ``WORD_SEPARATOR``."""
    hashes = np.full(
        CODE_POINTS, WORD_SEPARATOR, np.uint16 if bits <= 16 else np.uint32
    )
    letters = [
        code_point
        for code_point in range(CODE_POINTS)
        if unicodedata.category(chr(code_point))[0] in "LM"
    ]
    hashes[letters] = [
        1 + ord(chr(code_point).lower()[0]) % (2**bits - 1) for code_point in letters
    ]
    return hashes
