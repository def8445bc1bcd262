"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Each task reads its partition in blocks of thousands of documents, deduplicates the words in each
block, and applies the merges once to the distinct words. No shuffle is required.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from millrace.llm.common.blocks import (
    map_text_blocks,
    configure_arrow_batch_size,
    release_memory,
    iter_text_blocks,
)
from millrace.llm.common.columns import doc_id, doc_text
from millrace.llm.common.words import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
)
from millrace.llm.tokens.merge_replay import MergeReplay, Vocabulary
from millrace.llm.tokens.splitting import portable_split_pattern

# A worker needs about twenty times this much memory for a merge replay.
REPLAY_BYTES = 6 << 20

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_CHUNK_BATCH_SIZE = 1 << 12


def encode(
    text: Column, vocabulary: Vocabulary, replay_bytes: int = REPLAY_BYTES
) -> Column:
    """Encode text as token ids, matching tiktoken without special tokens. Null text yields an empty array."""
    return map_text_blocks(text, _make_encoder(vocabulary), "array<int>", replay_bytes)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array yields empty bytes; a null or unknown id yields U+FFFD."""

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, vocabulary)

    return decode_ids(ids)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, replay_bytes: int = REPLAY_BYTES
) -> DataFrame:
    """Encode and decode every row in one pass, returning ``doc_id``, the token ``ids`` and the ``decoded`` bytes.

    Null or empty text yields empty ids and bytes. Duplicate rows and rows with a null ``doc_id`` are encoded as usual.
    """
    encode_block = _make_encoder(vocabulary)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, replay_bytes):
            encoded = block.append_column("ids", encode_block(block["text"]))
            for batch in iter_text_blocks([encoded]):
                yield batch.select(["doc_id", "ids"]).append_column(
                    "decoded", _decode(batch["ids"], vocabulary)
                )
        release_memory()

    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(doc_id(), doc_text()).mapInArrow(
        encode_and_decode, "doc_id bigint, ids array<int>, decoded binary"
    )


def _make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.ListArray]:
    return partial(_encode, vocabulary=vocabulary, pattern=portable_split_pattern())


def _encode(texts: pa.Array, vocabulary: Vocabulary, pattern: str) -> pa.ListArray:
    release_memory()
    chunks, text_offsets = _split_text_chunks(texts)
    release_memory()
    words, chunk_offsets = _words(chunks.dictionary, pattern)
    release_memory()
    word_token_ids = MergeReplay(vocabulary, words.dictionary).token_ids()
    chunk_token_ids = _concat_lists(word_token_ids.take(words.indices), chunk_offsets)
    return _concat_lists(chunk_token_ids.take(chunks.indices), text_offsets)


def _split_text_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character. Return the chunks and per-text offsets.

    The split pattern always splits at these positions too, so it only needs to run on the distinct chunks.
    """
    data, offsets = to_byte_buffer(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[1:-2] |= (data[1:-1] == 0x20) & (
        is_visible[:-2] | (is_visible[2:] & ~is_boundary[2:-1])
    )
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _words(chunks: pa.Array, pattern: str) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pre-tokenize chunks with the split pattern. Return the dictionary-encoded matches and per-chunk offsets."""
    split = regex.compile(pattern).findall
    words, counts = [pa.array([], pa.binary())], []
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        batch = chunks.slice(start, _CHUNK_BATCH_SIZE).to_numpy(zero_copy_only=False)
        matches = [
            split(chunk.decode(errors="replace"), concurrent=False) for chunk in batch
        ]
        words.append(
            pa.array(list(itertools.chain.from_iterable(matches)), pa.binary())
        )
        counts.extend(map(len, matches))
    return pa.concat_arrays(words).dictionary_encode(), lengths_to_offsets(
        np.array(counts, np.int64)
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.to_numpy()[offsets], lists.values)


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten()
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.tokens)))
    data, offsets = to_byte_buffer(
        vocabulary.tokens.take(pc.if_else(is_known, ids, None)).fill_null(_REPLACEMENT)
    )
    return from_byte_buffer(
        data,
        offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ],
    )
