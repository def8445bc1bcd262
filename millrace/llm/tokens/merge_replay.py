"""Vectorized byte-level BPE encoding that applies merges in rank order to a batch of words."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.common.words import lengths_to_run_ids, to_byte_buffer

_NO_TOKEN = -1
_NO_MERGE = np.iinfo(np.int32).max

# Positions per batch when building the initial index. Limits the size of temporary arrays.
_POSITION_BATCH_SIZE = 1 << 19


class Vocabulary:
    """A byte-level BPE vocabulary. Ranks are token ids, and two tokens merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs every byte, but lacks {len(missing)} of them"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pair_keys, merge_ranks = np.array(
            [*sorted(merges), (np.iinfo(np.int64).max, _NO_MERGE)], np.int64
        ).T
        self._pairs = pair_keys.copy()
        self._merged = merge_ranks.astype(np.int32)

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken rank file, which has one Base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[0::2], fields[1::2])
            }
        )

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_MERGE`` (above every rank) if it can't merge."""
        pair_keys = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_MERGE
        )


class MergeReplay:
    """A BPE encoder for non-empty words, using linked lists over byte positions and an inverted index of pairs.

    The index maps each merge rank to the positions of the token pairs it applies to. Merges run in
    rank order across all words at once. Each merge visits only its own positions and reindexes only
    the affected pairs. Stale index entries are skipped on read.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self._bounds = to_byte_buffer(words)
        self._vocabulary, self._word = vocabulary, lengths_to_run_ids(
            np.diff(self._bounds)
        ).astype(np.int32)

        # A sentinel position with no token terminates both ends of every word's linked list.
        sentinel = len(data)
        self._token = np.append(vocabulary.byte_ids[data], np.int32(_NO_TOKEN))
        self._left = np.arange(-1, sentinel)
        self._right = np.arange(1, sentinel + 2)
        self._left[self._bounds] = self._right[self._bounds - 1] = sentinel

        # A word in the vocabulary is encoded as a single token, even if no merge sequence produces it.
        word_token_ids = (
            pc.index_in(words, vocabulary.tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        in_vocabulary = word_token_ids != _NO_TOKEN
        self._token[:-1][in_vocabulary[self._word]] = _NO_TOKEN
        self._token[self._bounds[:-1][in_vocabulary]] = word_token_ids[in_vocabulary]

        self._rank = np.full(sentinel + 1, _NO_MERGE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for start in range(0, sentinel, _POSITION_BATCH_SIZE):
            self._file(np.arange(start, min(start + _POSITION_BATCH_SIZE, sentinel)))

    def token_ids(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._index.pop(rank), dtype=np.int64)
            if len(
                valid_positions := np.sort(positions[self._rank[positions] == rank])
            ):
                self._merge(
                    rank, valid_positions[_first_occurrence_mask(valid_positions)]
                )
        token_positions = np.flatnonzero(self._token != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, self._bounds), self._token[token_positions]
        )

    def _file(self, positions: np.ndarray) -> None:
        """Index the token pairs that currently start at the given positions."""
        ranks = self._vocabulary.merged(
            self._token[positions], self._token[self._right[positions]]
        )
        self._rank[positions] = ranks
        entries = np.sort(
            (ranks.astype(np.int64) << 32 | positions)[ranks != _NO_MERGE]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = _first_occurrence_mask(ranks).nonzero()[0].tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._index:
                heapq.heappush(self._due, rank)
            self._index.setdefault(rank, []).append(positions[start:stop])

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        word_ids = self._word[candidates]
        positions = (
            self._in_reading_order(rank, candidates)
            if (word_ids[1:] == word_ids[:-1]).any()
            else candidates
        )
        removed = self._right[positions]
        successors = self._right[removed]
        self._token[positions], self._token[removed], self._rank[removed] = (
            rank,
            _NO_TOKEN,
            _NO_MERGE,
        )
        self._right[positions], self._left[successors] = successors, positions
        self._file(np.concatenate([candidates, self._left[positions]]))

    def _in_reading_order(self, rank: int, starts: np.ndarray) -> np.ndarray:
        """Filter sorted pair positions to those that would merge now if each word were processed left to right."""
        # In a run of overlapping pairs, as in "aaaa", only every other pair merges.
        idx = np.arange(len(starts))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, self._right[starts[:-1]] == starts[1:]), 0, idx)
        )
        starts = starts[(idx - run_start) % 2 == 0]

        # A merge can create a lower-ranked pair, which takes priority over the word's later pairs of this rank.
        merge_rank = self._vocabulary.merged
        word_ids = self._word[starts]
        non_last = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        left = self._token[self._left[starts[non_last]]]
        right = self._token[self._right[self._right[starts[non_last]]]]
        min_rank = np.minimum(
            np.minimum(merge_rank(left, rank), merge_rank(rank, right)),
            merge_rank(rank, rank),
        )
        deferred_word_ids = np.full(len(starts), -1)
        deferred_word_ids[non_last + 1] = np.where(
            min_rank < rank, word_ids[non_last], -1
        )
        return starts[np.maximum.accumulate(deferred_word_ids) != word_ids]


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first
