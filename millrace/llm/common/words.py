"""Vectorised word splitting and hashing for blocks of text, using flat NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB

_BYTES = pa.large_binary()


class WordSpans:
    """Byte offsets of the words in an array of texts.

    ``data`` holds the concatenated texts as bytes, each terminated by a newline. Text ``t`` starts at
    ``text_starts[t]``. Word ``w`` is ``data[starts[w]:ends[w]]`` and belongs to text ``owner[w]``.
    Text ``t`` contains ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(_BYTES), pa.scalar(b"", _BYTES), pa.scalar(b"\n", _BYTES)
        )
        self.data, self.text_starts = to_byte_buffer(terminated)
        self._solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self._solid, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.owner = lengths_to_run_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets into it."""
        keep_mask = self._solid.copy()
        keep_mask[self.ends] = True
        buffer = self.data[keep_mask]
        word_offsets = lengths_to_offsets(self.ends - self.starts + 1)
        buffer[word_offsets[1:] - 1] = 0x20
        return buffer, word_offsets


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    values = values.cast(_BYTES)
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(_BYTES, len(offsets) - 1, buffers).cast(pa.binary())


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Return a copy of each byte span. Spans may overlap."""
    buffer = data.tobytes()
    return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, from 0 to the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_starts(word_counts: np.ndarray, length: int) -> np.ndarray:
    """Return the start index of every sliding window of ``length`` words that fits within a single text."""
    return concat_ranges(
        lengths_to_offsets(word_counts)[:-1], np.maximum(word_counts - length + 1, 0)
    )


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every sliding window of ``length`` word hashes in O(log length) passes."""
    if length == 1:
        return hashes
    suffix_len = 1 if length % 2 else length // 2
    prefixes = window_hashes(hashes, length - suffix_len)
    suffixes = hashes if length % 2 else prefixes
    return (
        prefixes[:-suffix_len] * np.uint64(pow(_GOLDEN, suffix_len, 1 << 64))
        + suffixes[length - suffix_len :]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)

    def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = uint64_view[start] << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return _mix_bits(chunk + remaining.view(np.uint64) * np.uint64(_GOLDEN))

    lengths = ends - starts
    hashes = hash_chunk(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunks = (lengths[long_spans] - 1) // 8
        span = np.repeat(long_spans, extra_chunks)
        offset = 8 * concat_ranges(1, extra_chunks)
        hashes[long_spans] += np.add.reduceat(
            hash_chunk(starts[span] + offset, lengths[span] - offset),
            lengths_to_offsets(extra_chunks)[:-1],
        )
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIXER)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIXER)
    return values ^ (values >> 31)
