"""Process a task's documents in blocks of bounded size."""

from collections.abc import Callable, Iterable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct

# Small enough for the arrays derived from a block to fit in a CPU core's cache.
BLOCK_BYTES = 512 << 10

# Parquet writer options for multi-megabyte rows. By default, the writer buffers 100 rows before its first size check.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "2",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 32

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    A default batch is tens of megabytes, and each task holds several copies off-heap. Spark reads
    the setting at execution time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS.

    Otherwise Arrow's allocator retains it, even while the worker is idle, and NumPy cannot reuse it.
    """
    pa.default_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each block with the row that brings its ``text`` size to ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = consumed_bytes = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes))
                + 1,
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= cumulative_bytes[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = cumulative_bytes[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)


def map_text_blocks(
    text: Column,
    func: Callable[..., pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
    **extra_cols: Column
) -> Column:
    """Apply ``func`` to each block of ``text`` and any ``extra_cols`` in an Arrow UDF.

    Null text is passed to ``func`` as an empty string.
    """

    @arrow_udf(result_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(
            map(pa.RecordBatch.from_struct_array, batches), block_bytes
        ):
            yield func(*block.columns)
        release_memory()

    configure_arrow_batch_size(SparkSession.active())
    inputs = {"text": coalesce(text, lit("")), **extra_cols}
    # Mark the UDF nondeterministic so Catalyst doesn't inline it into every expression that uses its result.
    return process_blocks.asNondeterministic()(
        struct(*[column.alias(name) for name, column in inputs.items()])
    )
