"""Language model scoring with stupid backoff (Brants, Popat, Xu, Och and Dean, 2007), using aggregations and joins.

Documents are stored in blocks. For each n-gram length, the blocks are exploded into n-grams, which are
aggregated into a hash-partitioned count table, and the table is joined back to the n-grams.
The last step joins the counts to their blocks and sums the scores per document. The model is never held
on a single node, and no pruning that could change a score is applied. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from millrace.llm.common.blocks import (
    LARGE_ROW_WRITE_OPTIONS,
    configure_arrow_batch_size,
    iter_text_blocks,
)
from millrace.llm.common.columns import doc_id, doc_text
from millrace.llm.common.words import (
    WordSpans,
    lengths_to_run_ids,
    window_hashes,
    window_starts,
)
from millrace.llm.quality.ngram_counts import (
    FAN_OUT,
    SortedKeys,
    unpack_total_counts,
    is_run_start,
    pack,
    pack_keys,
    assign_run_ids,
    compute_total_counts,
    unpack,
    unpack_keys,
)
from millrace.operators.common.frames import union_all
from millrace.scratch import TemporaryFolder, materialize, releasing_shuffles

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4
BLOCK_BYTES = 6 << 20

# A block's words are dictionary-encoded: ``codes`` index into its ``vocabulary`` of word hashes.
_BLOCKS_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, n_words bigint, vocabulary binary, codes binary"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, log_score double"

# Most n-grams occur once, so the stored counts compress well.
_COMPRESSED_WRITE_OPTIONS = {
    **LARGE_ROW_WRITE_OPTIONS,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def compute_backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = NGRAM_ORDER,
    backoff_factor: float = BACKOFF_FACTOR,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` and ``perplexity`` for every row.

    A word's score is its relative frequency given a context of up to ``order - 1`` preceding words.
    If that n-gram is unseen, the first context word is dropped and the score is multiplied by ``backoff_factor``.
    A unigram's score is its frequency among all words, and an unseen word counts as ``backoff_factor`` occurrences.
    ``log_score`` is the sum of the natural logs; for a document without words it is 0 and the perplexity is null.

    Counts come from all ``training`` documents. If ``training`` is omitted, scoring is leave-one-out:
    a document's own n-grams are excluded from the counts, but those of any duplicate rows are not.
    """
    spark = docs.sparkSession
    leave_one_out = training is None
    configure_arrow_batch_size(spark)
    blocks = _build_blocks(docs, block_bytes, scored=True, counted=leave_one_out)
    if not leave_one_out:
        blocks = blocks.union(
            _build_blocks(training, block_bytes, scored=False, counted=True)
        )

    with TemporaryFolder(spark, "ngrams") as temp_dir, releasing_shuffles(spark):
        blocks = temp_dir.save(
            blocks.withColumn("owner", monotonically_increasing_id()),
            LARGE_ROW_WRITE_OPTIONS,
        )
        n_blocks, n_words = blocks.agg(
            count("*"), F.sum(when(col("counted"), col("n_words")))
        ).first()
        count_dfs = []
        for length in range(1, order + 1):
            totals = compute_total_counts(
                blocks.drop("doc_ids"),
                partial(_explode, length=length),
                n_blocks,
                fan_out,
            )
            count_dfs.append(
                temp_dir.save(
                    totals.withColumn("length", lit(length)), _COMPRESSED_WRITE_OPTIONS
                )
            )

        def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
            return _score_block(block, counts, order, backoff_factor, n_words or 0)

        cogrouped = (
            blocks.filter("scored")
            .groupBy("owner")
            .cogroup(union_all(count_dfs).groupBy("owner"))
        )
        scores = materialize(
            cogrouped.applyInArrow(score_group, _SCORES_SCHEMA), "scores"
        )
    return scores.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def _build_blocks(
    docs: DataFrame, block_bytes: int, scored: bool, counted: bool
) -> DataFrame:
    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            word_spans = (
                WordSpans(sub_block["text"]) for sub_block in iter_text_blocks([block])
            )
            lengths, hashes = map(
                np.concatenate,
                zip(*[(words.counts, words.hashes()) for words in word_spans]),
            )
            keys = SortedKeys(hashes)
            vocabulary = keys.distinct
            codes = keys.spread(np.arange(len(keys.distinct)))
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "lengths": pa.ListArray.from_arrays([0, len(block)], lengths),
                    "n_words": [len(hashes)],
                    "vocabulary": [pack_keys(vocabulary)],
                    "codes": [pack(codes)],
                }
            )

    blocks = docs.select(doc_id(), doc_text()).mapInArrow(encode_blocks, _BLOCKS_SCHEMA)
    return blocks.withColumns({"scored": lit(scored), "counted": lit(counted)})


def _decode_word_hashes(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word hashes and the word count of each document."""
    vocabulary = unpack_keys(block["vocabulary"].as_py())
    codes = unpack(block["codes"].as_py())
    return vocabulary[codes.view(np.int64)], block["lengths"].values.to_numpy()


def _explode(block: pa.StructScalar, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-gram hashes and their counts, which are zero unless the block is ``counted``."""
    hashes, lengths = _decode_word_hashes(block)
    keys, counts = np.unique(
        window_hashes(hashes, length)[window_starts(lengths, length)],
        return_counts=True,
    )
    return keys, counts * block["counted"].as_py()


def _score_block(
    blocks: pa.Table,
    total_counts: pa.Table,
    order: int,
    backoff_factor: float,
    n_words: int,
) -> pa.Table:
    if not len(blocks):
        return pa.table(
            {
                "doc_id": np.empty(0, np.int64),
                "n_words": np.empty(0, np.int64),
                "log_score": np.empty(0),
            }
        )
    (block,) = blocks.to_struct_array()
    (hashes, lengths), is_counted = _decode_word_hashes(block), block["counted"].as_py()
    doc_idx = lengths_to_run_ids(lengths).astype(np.min_scalar_type(len(lengths)))

    def lookup_ngram_counts(length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram end positions and, per word, the count in other documents of the n-gram ending there."""
        starts = window_starts(lengths, length)
        keys = SortedKeys(window_hashes(hashes, length)[starts])
        totals = unpack_total_counts(
            total_counts.filter(pc.equal(total_counts["length"], length))
        ).view(np.int64)
        ends = starts + length - 1
        counts = np.zeros(len(hashes))
        key_idx = assign_run_ids(keys.is_first)
        # In a counted block, a total of 1 is the document's own occurrence, so the n-gram is treated as unseen.
        seen = (totals > int(is_counted))[key_idx]
        seen_ends = ends[keys.order[seen]]
        key_idx = key_idx[seen]
        totals = totals[key_idx]
        if is_counted:
            # The sort is stable, so a document's own occurrences of an n-gram are contiguous.
            doc_run_ids = assign_run_ids(
                keys.is_first[seen] | is_run_start(doc_idx[seen_ends])
            )
            totals -= np.bincount(doc_run_ids)[doc_run_ids]
        counts[seen_ends] = totals
        return ends, counts

    _, prev_counts = lookup_ngram_counts(1)
    scores = (
        np.where(prev_counts > 0, prev_counts, backoff_factor)
        / np.maximum(n_words - lengths * is_counted, 1)[doc_idx]
    )
    for length in range(2, order + 1):
        ends, counts = lookup_ngram_counts(length)
        scores[ends] *= backoff_factor
        seen = np.flatnonzero(counts)
        scores[seen] = counts[seen] / np.maximum(prev_counts[seen - 1], counts[seen])
        prev_counts = counts
    log_scores = np.bincount(doc_idx, np.log(scores), len(lengths)).astype(np.float64)
    return pa.table(
        {"doc_id": block["doc_ids"].values, "n_words": lengths, "log_score": log_scores}
    )
