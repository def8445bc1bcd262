"""Language-agnostic, document-level text features for quality models."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from millrace.llm.common.words import (
    WordSpans,
    hash_spans,
    window_hashes,
    window_starts,
)

# Byte classes whose relative frequency in a text is used as a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "other_punctuation": b"\"'()+-/=@[\\]^_`{}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "line_length",
    "repeated_lines",
    "closed_lines",
)

_SHORT_BYTES, _LONG_BYTES = 3, 20


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. All features are 0 for a text without words."""
    words, n_texts = WordSpans(texts), len(texts)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    text_idx = words.owner

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=n_texts)

    def count_duplicates(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Count the duplicate hashes in each text, excluding first occurrences."""
        hash_bits = 64 - n_texts.bit_length()
        keys = np.sort(
            text_indices.view(np.uint64) << hash_bits | values >> n_texts.bit_length()
        )
        return sum_by_text(
            (keys[1:][keys[1:] == keys[:-1]] >> hash_bits).view(np.int64)
        )

    line_offsets = np.unique(
        np.r_[0, np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))]
    )
    line_starts = words.starts[line_offsets[:-1]]
    line_ends = words.ends[line_offsets[1:] - 1]
    line_text_idx = text_idx[line_offsets[:-1]]
    has_terminal_punctuation = np.isin(words.data[line_ends - 1], list(b".!?\"'"))
    trigram_starts = window_starts(words.counts, 3)

    word_bytes = sum_by_text(text_idx, lengths)
    n_bytes, n_words, n_lines = (
        np.maximum(n, 1) for n in (word_bytes, words.counts, sum_by_text(line_text_idx))
    )
    return np.column_stack(
        [
            _count_byte_classes(words) / n_bytes[:, None],
            np.log1p(words.counts),
            word_bytes / n_words,
            sum_by_text(text_idx, lengths <= _SHORT_BYTES) / n_words,
            sum_by_text(text_idx[lengths >= _LONG_BYTES]) / n_words,
            sum_by_text(
                text_idx[1:][
                    (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
                ]
            )
            / n_words,
            count_duplicates(text_idx, hashes) / n_words,
            count_duplicates(
                text_idx[trigram_starts], window_hashes(hashes, 3)[trigram_starts]
            )
            / n_words,
            words.counts / n_lines,
            count_duplicates(
                line_text_idx, hash_spans(words.data, line_starts, line_ends)
            )
            / n_lines,
            sum_by_text(line_text_idx[has_terminal_punctuation]) / n_lines,
        ]
    )


def _count_byte_classes(words: WordSpans) -> np.ndarray:
    """Count the bytes of each class in each text."""
    n_classes = len(_BYTE_CLASSES) + 1
    n_texts = len(words.counts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    bin_ids = np.repeat(np.arange(n_texts) * n_classes, np.diff(words.text_starts))
    bin_ids += np.frombuffer(
        words.data.tobytes().translate(byte_to_class.tobytes()), np.uint8
    )
    return np.bincount(bin_ids, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )[:, :-1]
