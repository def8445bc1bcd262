"""String helpers for blank value handling and UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8, when

# Sentinel stored in replication targets when the source sets a column to null or blank.
NULL_MARKER = "\\N"


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(raw_bytes.cast("string"))


def has_text(text: Column) -> Column:
    """Check whether a string is neither null nor empty. Whitespace-only strings count as non-empty."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or whitespace-only. Non-breaking spaces do not count as whitespace."""
    # Fast path: this character range contains no whitespace, so two comparisons skip the regex for most values.
    starts_with_non_whitespace = text.between("!", "\u167f")
    return text.isNull() | (
        ~starts_with_non_whitespace & text.rlike(r"\A\p{javaWhitespace}*+\z")
    )


def mark_blank(text: Column) -> Column:
    """Replace blank values with ``NULL_MARKER``, leaving other values untrimmed."""
    return when(is_blank(text), NULL_MARKER).otherwise(text)


def blank_to_null(text: Column) -> Column:
    """Convert blank values and ``NULL_MARKER`` to null."""
    return when(~is_blank(text) & (text != NULL_MARKER), text)
