"""Key hashing compatible with the Kafka producer's default partitioner."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    lit,
    octet_length,
    regexp_replace,
    rpad,
    sequence,
    shiftright,
    substring,
    when,
)

# The 32-bit MurmurHash2 multiplier and the seed used by Kafka producers.
_MULTIPLIER = 0x5BD1E995
_SEED = 0x9747B28C


def murmur2(data: Column) -> Column:
    """Compute the 32-bit MurmurHash2 of a binary column as an unsigned integer."""
    length = octet_length(data)

    def mix_block(acc: Column, offset: Column) -> Column:
        block = _decode_little_endian(substring(data, offset + 1, 4))
        block_hash = _multiply_uint32(acc).bitwiseXOR(
            _multiply_uint32(_xor_shift(_multiply_uint32(block), 24))
        )
        tail_hash = when(
            offset < length, _multiply_uint32(acc.bitwiseXOR(block))
        ).otherwise(acc)
        return when(offset + 4 <= length, block_hash).otherwise(tail_hash)

    def finalize(acc: Column) -> Column:
        return _xor_shift(_multiply_uint32(_xor_shift(acc, 13)), 15)

    return aggregate(
        sequence(lit(0), length, lit(4)),
        length.cast("bigint").bitwiseXOR(_SEED),
        mix_block,
        finalize,
    )


def partition_for_key(key: Column, num_partitions: int) -> Column:
    """Return the partition that a Kafka producer assigns to a record with this string key."""
    return (murmur2(key.cast("binary")).bitwiseAND(0x7FFF_FFFF) % num_partitions).cast(
        "int"
    )


def _decode_little_endian(block: Column) -> Column:
    big_endian_hex = regexp_replace(
        rpad(F.hex(block), 8, "0"), "(..)(..)(..)(..)", "$4$3$2$1"
    )
    return conv(big_endian_hex, 16, 10).cast("bigint")


def _multiply_uint32(value: Column) -> Column:
    return (value * _MULTIPLIER).bitwiseAND(0xFFFF_FFFF)


def _xor_shift(value: Column, shift: int) -> Column:
    return value.bitwiseXOR(shiftright(value, shift))
