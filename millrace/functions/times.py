"""Timestamp formatting, parsing and truncation. The time zone is always an argument, never read from the session."""

from __future__ import annotations

import calendar
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    expr,
    lit,
    regexp_replace,
    struct,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from millrace.functions.numbers import floor_div, floor_to

# Datetime patterns used by upstream producers.
PATTERNS = {
    "day_dashed": "yyyy-MM-dd",
    "day_compact": "yyyyMMdd",
    "second_compact": "yyyyMMddHHmmss",
    "second_dashed": "yyyy-MM-dd HH:mm:ss",
    "second_dot_zero": "yyyy-MM-dd HH:mm:ss.0",
    "minute_dashed": "yyyy-MM-dd HH:mm",
    "second_slashed": "yyyy/MM/dd HH:mm:ss",
}
DAY_PATTERN = PATTERNS["day_dashed"]
SECOND_PATTERN = PATTERNS["second_dashed"]

# Default time zone for formatting epoch milliseconds and business dates.
DEFAULT_ZONE = "Asia/Shanghai"

# Each pattern field's 1-based position in an ISO timestamp string, and its default when a pattern omits it.
_FIELDS = {
    "yyyy": (1, "1970"),
    "MM": (6, "1"),
    "dd": (9, "1"),
    "HH": (12, "0"),
    "mm": (15, "0"),
    "ss": (18, "0"),
}


def wall_clock(instant: Column, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    utc = timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return utc if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc)


def day_of(instant: Column, zone: str = "UTC") -> Column:
    """Return a timestamp's calendar date in ``zone``."""
    return wall_clock(instant, zone).cast("date")


def window_start(instant: Column, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains a timestamp."""
    return timestamp_micros(floor_to(unix_micros(instant), window_seconds * 1_000_000))


def add_seconds(instant: Column, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("bigint") * 1_000_000
    )


def whole_second_millis(instant: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, floored to a whole second."""
    return unix_seconds(instant) * 1000


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)


def millis_in_years(millis: Column, start_year: int, end_year: int) -> Column:
    """Check whether epoch milliseconds fall within an inclusive range of UTC years."""
    start = calendar.timegm((start_year, 1, 1, 0, 0, 0))
    end = calendar.timegm((end_year, 12, 31, 24, 0, 0))
    return (millis >= start * 1000) & (millis < end * 1000)


def format_time(
    instant: Column, pattern: str = SECOND_PATTERN, zone: str = "UTC"
) -> Column:
    """Format a timestamp in ``zone``, truncated to the pattern's precision. Return null outside years 1 to 9999."""
    return _format_local_time(wall_clock(instant, zone), pattern)


def format_millis(
    millis: Column, pattern: str = SECOND_PATTERN, zone: str = DEFAULT_ZONE
) -> Column:
    """Format epoch milliseconds in ``zone``. Return null before 1902 or after 9998, where zone rules are unreliable."""
    return format_time(
        timestamp_millis(when(millis_in_years(millis, 1902, 9998), millis)),
        pattern,
        zone,
    )


def day_bounds(
    instant: Column, pattern: str = SECOND_PATTERN, zone: str = "UTC"
) -> tuple[Column, Column]:
    """Return the first and last second of a timestamp's local day as formatted strings."""
    midnight = day_of(instant, zone).cast("timestamp_ntz")
    return _format_local_time(midnight, pattern), _format_local_time(
        midnight + expr("INTERVAL '23:59:59' HOUR TO SECOND"), pattern
    )


def parse_time(
    text: Column, pattern: str = SECOND_PATTERN, zone: str = "UTC"
) -> Column:
    """Parse a timestamp. Return null if ``text`` does not fully match ``pattern`` or is not a valid datetime.

    Years must have four digits. Other fields may omit a leading zero unless directly adjacent to another field.
    """
    is_match, instant = _match_and_parse(text, pattern, zone)
    return when(is_match, instant)


def parse_any_time(
    text: Column, patterns: Sequence[str] = tuple(PATTERNS.values()), zone: str = "UTC"
) -> Column:
    """Return a struct of the first matching ``pattern`` and the parsed ``instant`` (null for an invalid datetime)."""
    candidates = []
    for pattern in patterns:
        is_match, instant = _match_and_parse(text, pattern, zone)
        candidates.append(
            when(
                is_match,
                struct(lit(pattern).alias("pattern"), instant.alias("instant")),
            )
        )
    return coalesce(*candidates)


def _tokenize_pattern(pattern: str) -> list[str]:
    tokens = [token for token in re.split(f"({'|'.join(_FIELDS)})", pattern) if token]
    invalid_tokens = [
        token
        for token in tokens
        if token not in _FIELDS and re.search("[A-Za-z']", token)
    ]
    if invalid_tokens or not tokens:
        raise ValueError(
            f"time pattern {pattern!r} may hold only {', '.join(_FIELDS)} and separators"
        )
    return tokens


def _format_local_time(local_time: Column, pattern: str) -> Column:
    # Avoid date_format: it converts through the session time zone, shifting times that fall in a DST gap.
    iso = when(year(local_time).between(1, 9999), local_time).cast("string")
    return concat(
        *[
            (
                substring(iso, _FIELDS[token][0], len(token))
                if token in _FIELDS
                else lit(token)
            )
            for token in _tokenize_pattern(pattern)
        ]
    )


def _match_and_parse(text: Column, pattern: str, zone: str) -> tuple[Column, Column]:
    """Return whether ``text`` matches ``pattern``, and the parsed timestamp (only meaningful on a match)."""
    tokens = _tokenize_pattern(pattern)
    regex = ""
    for index, token in enumerate(tokens):
        if token not in _FIELDS:
            regex += re.escape(token)
        elif token == "yyyy":
            regex += "((?!0000)[0-9]{4})"
        else:
            has_adjacent_field = (
                sum(
                    neighbor in _FIELDS
                    for neighbor in tokens[max(index - 1, 0) : index + 2]
                )
                > 1
            )
            regex += "([0-9]{2})" if has_adjacent_field else "([0-9]{1,2})"
    regex = rf"\A{regex}\z"

    captured = [token for token in tokens if token in _FIELDS]
    fields = [
        f"${captured.index(name) + 1}" if name in captured else default
        for name, (_, default) in _FIELDS.items()
    ]
    iso_template = "{}-{}-{} {}:{}:{} {}".format(*fields, zone)
    return text.rlike(regex), regexp_replace(text, regex, iso_template).try_cast(
        "timestamp_ltz"
    )
