"""Storage for a corpus as a single Simple-8b encoded stream of token ids, sorted by ascending ``doc_id``.

The stream is split into one shard per write task, and each shard into segments of whole documents.
Parquet is only a container format, used for atomic commits on any file system Spark can write to:

``segments``
    ``shard``; ``offset`` and ``n_ids``, the segment's token range within its shard; ``doc_ids`` and
    ``doc_lengths``; ``words``, little-endian Simple-8b words; ``block_offsets``, the word offset of
    each 1,024-token block, followed by the total word count.
``shards``
    ``shard`` and ``base``, the token count of all preceding shards. Written last to mark the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from millrace.files import escape_glob
from millrace.llm.common.blocks import (
    LARGE_ROW_WRITE_OPTIONS,
    configure_arrow_batch_size,
    iter_text_blocks,
)
from millrace.llm.common.columns import doc_id, doc_text
from millrace.llm.common.words import from_byte_buffer, lengths_to_offsets
from millrace.llm.tokens.simple8b import BLOCK_VALUES, pack, unpack
from millrace.llm.tokens.tokenizer import SharedTokenizer
from millrace.operators.common.skew import broadcast_if_small
from millrace.scratch import save_table

SEGMENT_BYTES = 2 << 20

_SEGMENTS_SCHEMA = (
    "shard int, offset bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "words binary, block_offsets array<bigint>"
)
_SHARDS_SCHEMA = "shard int, base bigint"
_ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in the directory ``path``."""

    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: SharedTokenizer,
        end_id: int,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> None:
        """Tokenize each document, append ``end_id`` and write a new store. Never overwrites an existing store.

        Null or empty text is stored as just ``end_id``. Null document ids sort first, and rows with the
        same id are ordered by text hash. ``segment_bytes`` is the target amount of input text per segment.
        """
        configure_arrow_batch_size(docs.sparkSession)
        sort_keys = col("doc_id"), xxhash64("text")
        packed = (
            docs.select(doc_id(), doc_text())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("shard", spark_partition_id())
            .mapInArrow(
                partial(
                    _segments, tokenizer=tokenizer, end_id=end_id, size=segment_bytes
                ),
                _SEGMENTS_SCHEMA,
            )
        )
        segments = save_table(
            packed, f"{self.path}/segments", options=LARGE_ROW_WRITE_OPTIONS
        )
        shard_sizes = segments.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
        base_offset = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
        save_table(
            shard_sizes.select("shard", base_offset.alias("base")),
            f"{self.path}/shards",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32)."""
        segments = self._segments(spark).select(
            "start", "doc_ids", "doc_lengths", "words"
        )
        return segments.mapInArrow(
            _decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def read_range(self, spark: SparkSession, start: int, end: int) -> DataFrame:
        """Read the token range ``[start, end)`` as chunks with ``start`` and ``ids`` columns.

        Only blocks that overlap the range are decoded.
        """
        low = greatest(start - col("start"), lit(0))
        high = least(end - col("start"), "n_ids")
        segments = self._segments(spark).filter(low < high)
        ranges = segments.select(
            "start", low.alias("low"), high.alias("high"), "words", "block_offsets"
        )
        return ranges.mapInArrow(_decode_token_ranges, "start bigint, ids binary")

    def _segments(self, spark: SparkSession) -> DataFrame:
        segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(
            escape_glob(f"{self.path}/segments")
        )
        shards = spark.read.schema(_SHARDS_SCHEMA).parquet(
            escape_glob(f"{self.path}/shards")
        )
        return segments.join(broadcast_if_small(shards), "shard").withColumn(
            "start", col("base") + col("offset")
        )


def _segments(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    end_id: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for block in iter_text_blocks(batches, size):
        ids, doc_offsets = tokenizer.encode(block["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        words, block_offsets = pack(ids)
        yield pa.record_batch(
            {
                "shard": block["shard"][:1],
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": _to_single_list_array(block["doc_id"]),
                "doc_lengths": _to_single_list_array(np.diff(doc_offsets) + 1),
                "words": [words.astype("<u8").tobytes()],
                "block_offsets": _to_single_list_array(block_offsets),
            }
        )
        offset += len(ids)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, words in zip(*batch.columns):
            doc_offsets = lengths_to_offsets(lengths.values.to_numpy())
            ids = unpack(np.frombuffer(words.as_buffer(), "<u8")).astype(_ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + doc_offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": from_byte_buffer(
                        ids.view(np.uint8), doc_offsets * _ID_TYPE.itemsize
                    ),
                }
            )


def _decode_token_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, low, high, words, block_offsets in zip(*batch.to_pydict().values()):
            (first_block, offset_in_block), last_block = (
                divmod(low, BLOCK_VALUES),
                (high - 1) // BLOCK_VALUES,
            )
            ids = unpack(
                np.frombuffer(words, "<u8")[
                    block_offsets[first_block] : block_offsets[last_block + 1]
                ]
            )
            range_ids = ids[offset_in_block : offset_in_block + high - low].astype(
                _ID_TYPE
            )
            yield pa.record_batch(
                {"start": [start + low], "ids": [range_ids.tobytes()]}
            )


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
