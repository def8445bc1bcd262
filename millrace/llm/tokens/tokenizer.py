"""Batch text encoding with the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
import string
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from millrace.llm.common.words import from_byte_buffer, to_byte_buffer

_ID_BYTES = 4
_MAX_KNOWN_WORDS, _MAX_KNOWN_BYTES = 1_000_000, 32
_TEXT_BATCH_SIZE = _WORDS_AT_ONCE = 128
_PROBE_TEXT = " One  two,\tthree\n\n4 5 "

# Latin-1 letters, which are unaffected by Unicode normalisation, with optional trailing punctuation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"


class SharedTokenizer:
    """A tokenizer loaded from a file on the driver and broadcast to the executors.

    Set ``by_word`` for tokenizers that discard whitespace and encode each word independently. Each
    distinct word in a block is then encoded once, and each worker caches up to a million short words
    across blocks and tasks. If the tokenizer is also found to ignore case and split off punctuation,
    variants such as "Word," and "word ," are treated as the same word.
    """

    def __init__(self, spark: SparkSession, path: str | Path, by_word: bool = False):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        encoded_text, *encoded_words = _encode_each(
            tokenizer, pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
        ).to_pylist()
        if by_word and encoded_text != b"".join(encoded_words):
            raise ValueError(f"{path} doesn't encode a text word by word")
        variants = pa.array(
            [
                f"{word}{mark * 2}"
                for word in ("The", "ÉTÉ", "groß")
                for mark in string.punctuation
            ]
        )
        self._by_word = by_word
        self._folds = _encode_each(tokenizer, variants) == _encode_each(
            tokenizer, _normalise_words(variants)
        )
        self._per_worker = spark.sparkContext.broadcast(
            {"definition": definition, "known": {}}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts without special tokens and return the concatenated ids and text boundary offsets."""
        state = self._per_worker.value
        if "tokenizer" not in state:
            # Each task has one core, so stop the library from starting a thread for every core on the machine.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = _load_tokenizer(state["definition"])
        encode_cached = partial(
            _encode_by_word,
            encode=partial(_encode_words, state["tokenizer"], state["known"]),
        )
        if not self._by_word:
            encoded = _encode_each(state["tokenizer"], texts)
        elif self._folds:
            encoded = _encode_by_word(
                texts, lambda words: encode_cached(_normalise_words(words))
            )
        else:
            encoded = encode_cached(texts)
        data, byte_offsets = to_byte_buffer(encoded)
        return data.view(np.uint32), byte_offsets // _ID_BYTES


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and insert a space before their punctuation. Leave other words unchanged."""
    spaced = pc.replace_substring_regex(words, "[[:punct:]]+", r" \0")
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    return pc.coalesce(pc.utf8_lower(pc.if_else(is_plain, spaced, None)), words)


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``encode`` to the deduplicated words, then concatenate the word encodings for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.values.dictionary_encode()
    data, byte_offsets = to_byte_buffer(
        encode(dict_array.dictionary).take(dict_array.indices)
    )
    return from_byte_buffer(data, byte_offsets[words.offsets.to_numpy()])


def _encode_words(
    tokenizer: Tokenizer, known: dict[bytes, bytes], distinct: pa.Array
) -> pa.Array:
    words = _as_bytes(distinct)
    encoded = list(map(known.get, words))
    cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
    for i, ids in zip(
        cache_misses, _encode_concatenated(tokenizer, [words[i] for i in cache_misses])
    ):
        encoded[i] = ids
        if len(known) < _MAX_KNOWN_WORDS and len(words[i]) <= _MAX_KNOWN_BYTES:
            known[words[i]] = ids
    return pa.array(encoded, pa.large_binary())


def _encode_concatenated(tokenizer: Tokenizer, words: list[bytes]) -> Iterator[bytes]:
    """Encode words as one text and split the ids by token offset. Matches ``_encode_each`` at half the cost."""
    for start in range(0, len(words), _WORDS_AT_ONCE):
        batch = [
            word.decode(errors="replace")
            for word in words[start : start + _WORDS_AT_ONCE]
        ]
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        ids, char_offsets = array("I", encoding.ids).tobytes(), encoding.offsets
        word_starts = itertools.accumulate([len(word) + 1 for word in batch], initial=0)
        byte_offsets = [
            _ID_BYTES * bisect_left(char_offsets, (word_start,))
            for word_start in word_starts
        ]
        yield from [ids[low:high] for low, high in itertools.pairwise(byte_offsets)]


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Encode each text as a byte string of 32-bit token ids."""
    encoded = []
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = [
            text.decode(errors="replace")
            for text in _as_bytes(texts.slice(start, _TEXT_BATCH_SIZE))
        ]
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        encoded += [array("I", encoding.ids).tobytes() for encoding in encodings]
    return pa.array(encoded, pa.large_binary())
