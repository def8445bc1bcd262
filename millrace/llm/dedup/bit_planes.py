"""Bit-sliced comparison of 64-bit fingerprints.

Fingerprints are transposed into bit planes in blocks of 64: word ``p`` of a block holds bit ``p`` of
each fingerprint. A single XOR then compares one bit of a probe against 64 fingerprints, and 64 Hamming
distances are accumulated in parallel in bit-sliced counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from millrace.llm.common.words import lengths_to_run_ids, concat_ranges

LANES = 64

_ALL_LANES = np.uint64((1 << LANES) - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < stops[i]`` with a Hamming distance of at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        stops > starts, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    all_probes = lengths_to_run_ids(block_counts)
    all_blocks = concat_ranges(starts // LANES, block_counts)
    for offset in range(0, len(all_probes), _COMPARISON_BATCH_SIZE):
        probes, blocks = (
            values[offset : offset + _COMPARISON_BATCH_SIZE]
            for values in (all_probes, all_blocks)
        )
        lane_masks = _lane_mask_from(probes + 1 - blocks * LANES) & ~_lane_mask_from(
            stops[probes] - blocks * LANES
        )
        matched, lane_masks = _within_radius(
            fingerprints[probes], planes, blocks, lane_masks, radius
        )
        mask_indices, lanes = np.nonzero(_bits(lane_masks))
        yield probes[matched[mask_indices]], blocks[
            matched[mask_indices]
        ] * LANES + lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into a matrix whose entry ``[p, b]`` holds bit ``p`` of each fingerprint in block ``b``."""
    bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe against the lanes of its block selected by ``lane_masks``.

    Return the indices of the comparisons with at least one match, and the masks of their matching lanes.
    """
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    bias = (1 << counter_width) - radius - 1
    counters = np.array(
        [
            np.full(len(probes), _ALL_LANES * np.uint64(bias >> bit & 1))
            for bit in range(counter_width)
        ]
    )
    indices = np.arange(len(probes))
    for plane in range(0, 64, 2):
        first_diff, second_diff = (
            planes[bit][blocks] ^ (probes >> bit & 1) * _ALL_LANES
            for bit in (plane, plane + 1)
        )
        # A carry-save adder sums two planes into the lowest counter bit, so only one carry has to propagate.
        partial_sum = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for counter_bit in counters[1:]:
            counter_bit ^= carry
            carry &= ~counter_bit
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counters = counters.take(active, axis=1)
            if not len(active):
                break
    return indices, lane_masks


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < LANES,
        _ALL_LANES << np.clip(lane, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
