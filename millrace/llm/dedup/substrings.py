"""Remove repeated passages using super-k-mer partitioning.

A window's minimiser is the lowest hash among its word n-grams, so identical windows share a
minimiser, as do most adjacent windows. Each run of windows with the same minimiser is shuffled to
that minimiser's bucket as one compressed string. A word is therefore shuffled about three times, rather
than once per window that covers it. Each bucket sorts its windows and finds duplicates by byte comparison.

Three optimisations limit bucket skew without changing the result. N-grams that are frequent in a sample
rank last as minimisers. Identical strings are deduplicated within each block before the shuffle. A bucket
that is still too large is counted in chunks, whose distinct windows are compared in a later pass.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from millrace.llm.common.blocks import configure_arrow_batch_size, iter_text_blocks
from millrace.llm.common.columns import doc_id, doc_key, doc_text, sample_by_key
from millrace.llm.common.key_filter import KeyBloomFilter
from millrace.llm.common.words import (
    WordSpans,
    byte_slices,
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
    window_starts,
)
from millrace.operators.common.frames import union_all
from millrace.scratch import TemporaryFolder, releasing_shuffles

WINDOW_WORDS = 35
BUCKET_BYTES = 1 << 20

_MINIMISER_WORDS = 4
_MAX_RUN_WINDOWS = 256
_BLOCK_BYTES = 2 << 20

_SAMPLE_DOCS, _SAMPLE_SHARE = 1000, 0.001
_COMMON_DOCS, _MAX_COMMON = 16, 1 << 18
_SNIPPETS = 8000
_SNIPPET_CHARS = 320
_DICTIONARY_BYTES = 112 << 10

# Each row is the word range [``first``, ``end``) of a document. If ``packed`` is set (``size`` bytes uncompressed), its
# windows still need counting, and ``twice`` marks them as known duplicates. If it is null, the range is a confirmed repeat.
_RUNS_SCHEMA = (
    "bucket bigint, doc_key struct<doc_id:bigint,text_hash:bigint>, "
    "first int, end int, twice boolean, size int, packed binary"
)
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<first:int,end:int>>, text binary"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges and the remaining ``text`` for each row.

    A word is removed if it falls in a window of ``window_words`` words that also occurs at another position
    in any document. Every occurrence is removed, so duplicate rows lose all their windows. The remaining words
    are joined with single spaces. A text shorter than one window keeps all its words. Each task processes about
    ``bucket_bytes`` of text at a time.
    """
    configure_arrow_batch_size(docs.sparkSession)
    spans_dir = TemporaryFolder(docs.sparkSession, "spans")
    keyed_df = docs.select(doc_id(), doc_key(), doc_text())
    spans_df = _find_repeated_spans(
        keyed_df, _fit_window_counter(keyed_df, window_words, bucket_bytes), spans_dir
    )
    candidate_df, unmatched_df = KeyBloomFilter(
        spans_df, col("doc_key.doc_id"), spans_dir
    ).split(keyed_df, doc_id())
    return (
        candidate_df.join(spans_df, "doc_key", "left")
        .unionByName(unmatched_df, allowMissingColumns=True)
        .select("doc_id", "text", "spans")
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
        .withColumn("text", col("text").cast("string"))
    )


def _find_repeated_spans(
    docs: DataFrame, counter: _WindowCounter, output_dir: TemporaryFolder
) -> DataFrame:
    """Materialize the repeated word ``spans``, which may overlap, for each ``doc_key`` that has any."""
    spark = docs.sparkSession
    is_pending = col("packed").isNotNull()
    runs_df = docs.select("doc_key", "text").mapInArrow(counter.pack_runs, _RUNS_SCHEMA)
    repeated_dfs = []
    with TemporaryFolder(spark, "buckets") as temp_dir, releasing_shuffles(spark):
        while not repeated_dfs or not runs_df.isEmpty():
            bucketed_df = runs_df.repartition("bucket").sortWithinPartitions("bucket")
            counted_df = temp_dir.save(
                bucketed_df.mapInArrow(
                    partial(counter.count, seed=len(repeated_dfs)), _RUNS_SCHEMA
                )
            )
            repeated_dfs.append(counted_df.filter(~is_pending))
            runs_df = counted_df.filter(is_pending)
        spans = collect_set(struct("first", "end")).alias("spans")
        return output_dir.save(union_all(repeated_dfs).groupBy("doc_key").agg(spans))


@dataclass(frozen=True)
class _WindowCounter:
    """Packs windows of ``length`` words into compressed runs and detects duplicate windows."""

    length: int
    bucket_bytes: int
    common: np.ndarray
    dictionary: bytes

    def pack_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split documents into runs of windows that share a minimiser, packing each distinct run once per block."""
        compress = self._compressor().compress
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words = WordSpans(block["text"])
            starts = window_starts(words.counts, self.length)
            if not len(starts):
                continue
            minimisers = self._minimisers(words.hashes())[starts]
            is_run_start = np.r_[
                True,
                (minimisers[1:] != minimisers[:-1])
                | (np.diff(words.owner[starts]) != 0),
            ]
            run_starts = np.flatnonzero(
                concat_ranges(0, _run_lengths(is_run_start)) % _MAX_RUN_WINDOWS == 0
            )
            first = starts[run_starts]
            end = starts[np.r_[run_starts[1:], len(starts)] - 1] + self.length
            spaced_bytes, byte_offsets = words.spaced()
            strings = byte_slices(
                spaced_bytes, byte_offsets[first], byte_offsets[end] - 1
            )
            distinct_idx, is_duplicate = _find_distinct_and_duplicates(strings)

            spans = _to_document_spans(
                block["doc_key"], -words.offsets[:-1], words.owner[first], first, end
            )
            yield _build_repeated_runs(spans.filter(is_duplicate))
            yield _build_candidate_runs(
                spans.take(distinct_idx),
                minimisers[run_starts[distinct_idx]],
                is_duplicate[distinct_idx],
                [strings[i] for i in distinct_idx],
                compress,
            )

    def count(
        self, batches: Iterator[pa.RecordBatch], seed: int
    ) -> Iterator[pa.RecordBatch]:
        """Find duplicate windows in runs. The input must be sorted by bucket."""
        compress = self._compressor().compress
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        ).decompress
        for chunk, is_complete in _rebatch_by_bucket(batches, self.bucket_bytes):
            yield _build_repeated_runs(
                chunk.filter(chunk["packed"].is_null()).select(
                    ["doc_key", "first", "end"]
                )
            )
            runs = chunk.filter(chunk["packed"].is_valid())
            if not len(runs):
                continue
            words = WordSpans(
                pa.array(
                    map(decompress, runs["packed"].to_numpy(zero_copy_only=False)),
                    pa.large_binary(),
                )
            )
            starts = window_starts(words.counts, self.length)
            if is_complete:
                # A window with a unique hash has no duplicate, so only the rest need a bytewise sort.
                starts = starts[
                    _is_duplicated(window_hashes(words.hashes(), self.length)[starts])
                ]
            strings = byte_slices(
                words.data, words.starts[starts], words.ends[starts + self.length - 1]
            )
            distinct_idx, is_duplicate = _find_distinct_and_duplicates(strings)

            to_spans = partial(
                _to_document_spans,
                runs["doc_key"],
                runs["first"].to_numpy() - words.offsets[:-1],
            )
            is_known_duplicate = runs["twice"].to_numpy(zero_copy_only=False)[
                words.owner[starts]
            ]
            first, last = _find_consecutive_runs(
                starts[is_duplicate & ~is_known_duplicate], words.owner
            )
            yield _build_repeated_runs(
                to_spans(words.owner[first], first, last + self.length)
            )
            if not is_complete:
                distinct_strings, first = [strings[i] for i in distinct_idx], starts[
                    distinct_idx
                ]
                buckets = np.array(
                    [
                        xxhash.xxh3_64_intdigest(string, seed)
                        for string in distinct_strings
                    ],
                    np.uint64,
                )
                spans = to_spans(words.owner[first], first, first + self.length)
                yield _build_candidate_runs(
                    spans,
                    buckets,
                    (is_duplicate | is_known_duplicate)[distinct_idx],
                    distinct_strings,
                    compress,
                )

    def _minimisers(self, word_hashes: np.ndarray) -> np.ndarray:
        ngram_size = min(_MINIMISER_WORDS, self.length)
        ngram_hashes = window_hashes(word_hashes, ngram_size)
        is_common = pc.is_in(ngram_hashes, pa.array(self.common)).to_numpy(
            zero_copy_only=False
        )
        min_hashes = ngram_hashes >> 1 | is_common.astype(np.uint64) << 63
        covered = 1
        ngrams_per_window = self.length - ngram_size + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes

    def _compressor(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary),
            write_dict_id=False,
        )


def _fit_window_counter(
    docs: DataFrame, length: int, bucket_bytes: int
) -> _WindowCounter:
    """Find frequent n-grams and train a compression dictionary on a sample. Both are capped in size."""
    with TemporaryFolder(docs.sparkSession, "sample") as temp_dir:
        sample_df = temp_dir.save(
            sample_by_key(docs, _SAMPLE_DOCS, col("doc_key"), _SAMPLE_SHARE).select(
                "text"
            )
        )
        common_ngrams = (
            sample_df.mapInArrow(
                partial(_hash_ngrams, length=min(_MINIMISER_WORDS, length)),
                "hash bigint",
            )
            .groupBy("hash")
            .count()
            .filter(col("count") >= _COMMON_DOCS)
            .orderBy(desc("count"), "hash")
            .limit(_MAX_COMMON)
            .toArrow()
        )
        snippet = explode(
            regexp_extract_all("text", lit(f"(?s).{{1,{_SNIPPET_CHARS}}}"), 0)
        )
        snippets = sample_by_key(
            sample_df.select(snippet.alias("text")), _SNIPPETS, col("text")
        )
        snippets = snippets.orderBy(xxhash64("text")).limit(_SNIPPETS).toArrow()
    hashes = common_ngrams["hash"].to_numpy().view(np.uint64)
    return _WindowCounter(
        length,
        bucket_bytes,
        hashes,
        _train_dictionary(snippets["text"].cast(pa.binary()).to_pylist()),
    )


def _hash_ngrams(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield word n-gram hashes, deduplicated within each document."""
    for block in iter_text_blocks(batches):
        words = WordSpans(block["text"])
        starts = window_starts(words.counts, length)
        hashes = window_hashes(words.hashes(), length)[starts]
        _, distinct_idx = np.unique(
            hashes + words.owner[starts].view(np.uint64), return_index=True
        )
        yield pa.record_batch({"hash": hashes[distinct_idx].view(np.int64)})


def _train_dictionary(snippets: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, or return an empty one if there are too few snippets."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, snippets, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    tie_idx = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[tie_idx]] = is_duplicate[order[tie_idx + 1]] = True
    return is_duplicate


def _find_distinct_and_duplicates(
    strings: list[bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct string, in sorted order, and a duplicate mask over all the strings."""
    ranks = (
        pc.rank(pa.array(strings, pa.large_binary()), tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
        - 1
    )
    counts = np.bincount(ranks)
    distinct_idx = np.empty(len(counts), np.int64)
    distinct_idx[ranks] = np.arange(len(ranks))
    return distinct_idx, counts[ranks] > 1


def _find_consecutive_runs(
    positions: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each run of consecutive words in a text. ``positions`` must be ascending."""
    is_run_start = (np.diff(positions, prepend=-2) != 1) | (
        np.diff(text_idx[positions], prepend=-1) != 0
    )
    return (
        positions[is_run_start],
        positions[is_run_start] + _run_lengths(is_run_start) - 1,
    )


def _to_document_spans(
    keys: pa.Array,
    shifts: np.ndarray,
    text: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
) -> pa.RecordBatch:
    """Convert block-relative word ranges to document-relative ones by adding each text's offset in ``shifts``."""
    first, end = (
        (positions + shifts[text]).astype(np.int32) for positions in (first, end)
    )
    return pa.record_batch({"doc_key": keys.take(text), "first": first, "end": end})


def _build_repeated_runs(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Build rows for confirmed repeats. They can go to any bucket, so they are distributed evenly."""
    keys, num_rows = spans["doc_key"], len(spans)
    buckets = pc.bit_wise_xor(
        keys.field("doc_id").fill_null(0), keys.field("text_hash")
    )
    return _build_runs_batch(
        spans,
        buckets,
        np.ones(num_rows, bool),
        np.zeros(num_rows, np.int32),
        pa.nulls(num_rows, pa.binary()),
    )


def _build_candidate_runs(
    spans: pa.RecordBatch,
    buckets: np.ndarray,
    is_duplicate: np.ndarray,
    strings: list[bytes],
    compress,
) -> pa.RecordBatch:
    """Build rows for strings whose windows still need counting."""
    sizes = np.fromiter(map(len, strings), np.int32, len(strings))
    return _build_runs_batch(
        spans,
        buckets.view(np.int64),
        is_duplicate,
        sizes,
        pa.array(map(compress, strings), pa.binary()),
    )


def _build_runs_batch(
    spans: pa.RecordBatch, buckets, is_duplicate, sizes, packed
) -> pa.RecordBatch:
    names = ["bucket", *spans.column_names, "twice", "size", "packed"]
    return pa.record_batch(
        [buckets, *spans.columns, is_duplicate, sizes, packed], names=names
    )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Rebatch sorted runs into chunks of about ``target_bytes``, flagged True for complete buckets or False for a partial one."""
    buffer, split_bucket = [], None
    for batch in itertools.chain(batches, [None]):
        buffer = buffer if batch is None else [pa.concat_batches([*buffer, batch])]
        while buffer and len(rows := buffer[0]):
            buckets = rows["bucket"].to_numpy()
            # Allow at least two rows, so that every pass reduces the number of copies of a window.
            max_rows = max(
                int(
                    np.searchsorted(
                        np.cumsum(rows["size"].to_numpy() + 1), target_bytes
                    )
                ),
                2,
            )
            if max_rows >= len(rows) and batch is not None:
                break
            stop = (
                len(rows)
                if max_rows >= len(rows)
                else int(np.searchsorted(buckets, buckets[max_rows]))
            )
            is_complete = stop > 0 and buckets[0] != split_bucket
            if not is_complete:
                split_bucket = buckets[0]
                stop = min(
                    max_rows, int(np.searchsorted(buckets, split_bucket, "right"))
                )
            yield rows.slice(0, stop), is_complete
            buffer = [rows.slice(stop)]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words, spans = WordSpans(block["text"]), block["spans"].flatten()
        shifts, num_words = (
            words.offsets[pc.list_parent_indices(block["spans"]).to_numpy()],
            words.offsets[-1],
        )
        start_counts, end_counts = (
            np.bincount(bound.to_numpy() + shifts, minlength=num_words + 1)
            for bound in spans.flatten()
        )
        is_removed = np.cumsum(start_counts - end_counts)[:num_words] > 0
        removed_idx = np.flatnonzero(is_removed)
        n_removed = np.diff(np.searchsorted(removed_idx, words.offsets))
        first, last = _find_consecutive_runs(removed_idx, words.owner)
        merged_spans = _to_document_spans(
            block["doc_id"], -words.offsets[:-1], words.owner[first], first, last + 1
        )

        spaced_bytes, byte_offsets = words.spaced()
        widths = np.diff(byte_offsets)
        cleaned_text = from_byte_buffer(
            spaced_bytes[np.repeat(~is_removed, widths)],
            lengths_to_offsets(widths * ~is_removed)[words.offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(first, words.offsets),
                    merged_spans.select(["first", "end"]).to_struct_array(),
                ),
                "text": pc.binary_slice(cleaned_text, 0, -1),
            }
        )
