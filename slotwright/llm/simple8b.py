"""Simple-8b codec (Anh and Moffat 2010), which packs as many integers as fit into each 64-bit word.

The top four bits of a word select the layout of the other sixty. One large id would force wide slots on its
neighbours, so ids of ``2**escape_bits - 1`` or more are escaped: their slot stores 0 instead of the usual
id plus one, and the excess over that limit is stored after the block's last slot. Blocks are word-aligned,
so given their offsets they can be decoded independently or in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from slotwright.llm.arrays import sizes_to_offsets

WORD_TYPE = np.dtype("<u8")
SELECTOR_SHIFT = 60
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60]
_UNUSED = len(BITS)
_DENSEST_FOR_ROOM = np.searchsorted(-COUNTS, -np.arange(COUNTS[0] + 1)).astype(np.uint8)


@dataclass(frozen=True)
class Simple8b:
    """Codec for unsigned 32-bit ids in blocks of ``block_ids``; only the last block may be shorter."""

    block_ids: int = 1000
    escape_bits: int = 15

    def __post_init__(self) -> None:
        if self.block_ids < 1 or not 1 <= self.escape_bits <= 32:
            raise ValueError(
                "a block holds at least one id, and escapes begin at 1 to 32 bits"
            )

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ids and return the packed words and the word offsets of the blocks."""
        escape_indices = np.flatnonzero(ids >= self._limit)
        slots = ids + np.uint32(1)
        slots[escape_indices] = 0
        block_sizes = self._block_sizes(len(ids))
        escape_counts = np.bincount(
            escape_indices // self.block_ids, minlength=len(block_sizes)
        )
        is_slot = _slot_mask(block_sizes, escape_counts)
        values = np.empty(len(is_slot), np.uint32)
        values[is_slot] = slots
        values[~is_slot] = ids[escape_indices] - self._limit
        return pack(values, sizes_to_offsets(block_sizes + escape_counts))

    def decode(
        self, words: np.ndarray, word_offsets: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode ``count`` ids from consecutive blocks."""
        values, value_offsets = unpack(words)
        block_sizes = self._block_sizes(count)
        is_slot = _slot_mask(
            block_sizes, np.diff(value_offsets[word_offsets]) - block_sizes
        )
        slots = values[is_slot]
        ids = slots - np.uint32(1)
        ids[np.flatnonzero(slots == 0)] = values[~is_slot] + self._limit
        return ids

    @property
    def _limit(self) -> np.uint32:
        return np.uint32(2**self.escape_bits - 1)

    def _block_sizes(self, count: int) -> np.ndarray:
        return np.diff(np.append(np.arange(0, count, self.block_ids), count))


def pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack each block's values. Return the packed words and the word offsets of the blocks."""
    densest_selectors = _densest_selectors(values)
    chosen_selectors = np.full(len(values), _UNUSED, np.uint8)
    # Each word's start depends on the previous word, so vectorize across blocks, one word per iteration.
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        chosen_selectors[cursors] = step_selectors = np.maximum(
            densest_selectors[cursors],
            _DENSEST_FOR_ROOM.take(ends - cursors, mode="clip"),
        )
        cursors = cursors + COUNTS[step_selectors]

    word_starts = np.flatnonzero(chosen_selectors != _UNUSED)
    selectors = chosen_selectors[word_starts]
    words = np.empty(len(word_starts), WORD_TYPE)
    for selector, word_indices in _by_selector(selectors):
        starts = word_starts[word_indices]
        packed = np.full(len(word_indices), selector << SELECTOR_SHIFT, WORD_TYPE)
        for slot in range(COUNTS[selector]):
            packed |= values[slot:][starts].astype(WORD_TYPE) << np.uint64(
                slot * BITS[selector]
            )
        words[word_indices] = packed
    return words, np.searchsorted(word_starts, block_offsets)


def unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked values and each word's offsets into them."""
    selectors = (words >> np.uint64(SELECTOR_SHIFT)).astype(np.uint8)
    offsets = sizes_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], np.uint32)
    for selector, word_indices in _by_selector(selectors):
        starts = offsets[word_indices]
        packed = words[word_indices]
        mask = np.uint64(2 ** BITS[selector] - 1)
        for slot in range(COUNTS[selector]):
            values[slot:][starts] = (
                packed >> np.uint64(slot * BITS[selector]) & mask
            ).astype(np.uint32)
    return values, offsets


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position."""
    selectors = np.full(len(values), len(BITS) - 1, np.uint8)
    rolling_max = values
    for selector in reversed(range(len(BITS) - 1)):
        extra_slots = COUNTS[selector] - COUNTS[selector + 1]
        rolling_max = np.maximum(rolling_max[:-extra_slots], rolling_max[extra_slots:])
        fits = rolling_max < 2 ** BITS[selector]
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in np.flatnonzero(np.bincount(selectors)).tolist()
    ]


def _slot_mask(block_sizes: np.ndarray, escape_counts: np.ndarray) -> np.ndarray:
    return np.repeat(
        np.tile([True, False], len(block_sizes)),
        np.column_stack([block_sizes, escape_counts]).ravel(),
    )
