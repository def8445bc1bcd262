"""Column expressions and small transforms for document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Any whitespace run except a single space, which is by far the most common case and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"

_DRAW_BITS = 53


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return struct(doc_id(), xxhash64(doc_text()).alias("text_hash")).alias("doc_key")


def id_sort_key(id_col: Column, *tiebreakers: Column) -> Column:
    """Return a sort key that orders ids ascending, nulls last."""
    return struct(id_col.isNull(), id_col, *tiebreakers)


def split_words(text: Column) -> Column:
    """Split text on whitespace into an array of words."""
    # Java's \s matches exactly WHITESPACE_CHARS, and the shorthand class is faster.
    return regexp_extract_all(text, lit(r"\S+"), 0)


def normalise_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to a single space, without trimming the text."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def draw(seed: int, *keys: Column) -> Column:
    """Hash the seed and keys to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _DRAW_BITS) / float(
        1 << _DRAW_BITS
    )


def sample_by_key(
    df: DataFrame, size: int, key: Column, min_fraction: float = 0.0
) -> DataFrame:
    """Deterministically sample about ``size`` rows by key, or ``min_fraction`` of the rows if that is larger."""
    return df.filter(draw(0, key) < max(size / max(df.count(), 1), min_fraction))
