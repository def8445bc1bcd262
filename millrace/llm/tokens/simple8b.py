"""Simple-8b encoding of unsigned integers into 64-bit words (Anh and Moffat, 2010).

The top 4 bits of a word are its selector, which gives the count and bit width of the values in the
60-bit payload, stored from the least significant bits up. A value wider than 60 bits is followed by
an escape word holding its high bits. Words are always full and never span blocks, so decoding can
start at any block boundary.
"""

from __future__ import annotations

import numpy as np

from millrace.llm.common.words import lengths_to_offsets

BLOCK_VALUES = 1024

# Value count and bit width for each selector. The last selector marks an escape word, which adds no values.
COUNTS = np.array([120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0])
SINGLE, ESCAPE = 14, 15

_PAYLOAD_BITS = 60


def pack(
    values: np.ndarray, block_size: int = BLOCK_VALUES
) -> tuple[np.ndarray, np.ndarray]:
    """Encode values and return the packed words and the word offsets of the block boundaries."""
    best_selectors = _densest_selectors(values, block_size)
    values = values.astype(np.uint64)

    # Each word's start depends on the previous word, so vectorize across blocks and advance one word at a time.
    is_start = np.zeros(len(values), bool)
    cursors = block_starts = np.arange(0, len(values), block_size)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        cursors = cursors[(cursors % block_size != 0) & (cursors < len(values))]
    starts = np.flatnonzero(is_start)

    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        value_offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[value_offsets + slot] << (slot * width)
        words[word_indices] |= payload & _low_bits_mask(_PAYLOAD_BITS)

    high_bits = values[starts] >> _PAYLOAD_BITS
    overflow_idx = np.flatnonzero(high_bits)
    block_offsets = np.append(np.searchsorted(starts, block_starts), len(starts))
    escapes = high_bits[overflow_idx] | np.uint64(ESCAPE << _PAYLOAD_BITS)
    return np.insert(words, overflow_idx + 1, escapes), block_offsets + np.searchsorted(
        overflow_idx, block_offsets
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode one or more complete blocks. Words with the same selector are decoded together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        value_offsets = starts[word_indices]
        payload = words[word_indices]
        for slot in range(COUNTS[selector]):
            values[value_offsets + slot] = (payload >> (slot * width)) & _low_bits_mask(
                width
            )
        if selector == ESCAPE:
            values[value_offsets - 1] |= payload << _PAYLOAD_BITS
    return values


def _low_bits_mask(num_bits: int) -> int:
    return (1 << num_bits) - 1


def _densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    # Find the lowest selector wide enough for each value, one block per row. Pad so nothing fits past a block's end.
    min_selectors = np.zeros(len(values), np.uint8)
    for width in WIDTHS[:SINGLE].tolist():
        min_selectors += values > _low_bits_mask(width)
    min_selectors = np.pad(
        min_selectors, (0, -len(values) % block_size), constant_values=ESCAPE
    ).reshape(-1, block_size)
    min_selectors = np.pad(
        min_selectors, ((0, 0), (0, COUNTS[0])), constant_values=ESCAPE
    )

    best_selectors = np.full((len(min_selectors), block_size), SINGLE, np.uint8)
    for selector in reversed(range(SINGLE)):
        extra_slots = COUNTS[selector] - COUNTS[selector + 1]
        min_selectors = np.maximum(
            min_selectors[:, :-extra_slots], min_selectors[:, extra_slots:]
        )
        best_selectors -= min_selectors[:, :block_size] <= selector
    return best_selectors.ravel()
