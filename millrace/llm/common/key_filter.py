"""A Bloom filter that cheaply prunes rows by key, so their texts need not be read or shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from millrace.scratch import TemporaryFolder

_SLOT_BITS = 20
_BITS_PER_KEY = 3


class KeyBloomFilter:
    """A Bloom filter over a DataFrame's keys, stored as a table of at most 2^20 64-bit words.

    The size limit makes it safe to broadcast. There are no false negatives. The false positive rate
    rises beyond a few tens of millions of keys, which slows callers down but does not affect their results.
    """

    def __init__(self, rows: DataFrame, key: Column, folder: TemporaryFolder):
        bitset = rows.groupBy(_slot(key).alias("_slot")).agg(
            bit_or(_bits(key)).alias("_bits")
        )
        self._words = broadcast(folder.save(bitset))

    def mark(self, rows: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row's key might be in the set."""
        might_contain = coalesce("_bits", lit(0)).bitwiseAND(_bits(key)) == _bits(key)
        joined = rows.withColumn("_slot", _slot(key)).join(self._words, "_slot", "left")
        return joined.withColumn(output_col, might_contain).drop("_slot", "_bits")

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key might be in the set and those whose key definitely is not."""
        marked = self.mark(rows, key, "_found")
        might_contain = col("_found")
        return marked.filter(might_contain).drop("_found"), marked.filter(
            ~might_contain
        ).drop("_found")


def _slot(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - _SLOT_BITS)


def _bits(key: Column) -> Column:
    positions = [
        shiftright(xxhash64(key), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
