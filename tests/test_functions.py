"""Tests for the string, numeric, cell encoding and timestamp column functions."""

import math
import struct
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col, concat_ws, current_timestamp

from millrace.functions import times
from millrace.functions.cell_bytes import from_cell_bytes, to_cell_bytes
from millrace.functions.numbers import floor_div, parse_integer
from millrace.functions.text import is_blank, mark_blank
from millrace.operators.common.frames import with_range_bucket
from tests.building import make_df, collect_sorted


def evaluate(spark, function, values, value_type="string"):
    df = make_df(spark, enumerate(values), f"place int, value {value_type}")
    return [result for _, result in collect_sorted(df, "place", function(col("value")))]


def assert_evaluates_to(spark, function, cases: dict, value_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, value_type))) == cases


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def test_mark_blank_replaces_only_blank_values_with_null_marker(spark):
    blank_cases = dict.fromkeys([None, "", " ", "\t\r\n", "\u3000"], "\\N")
    assert_evaluates_to(
        spark,
        mark_blank,
        blank_cases | {text: text for text in ["\u00a0", " a ", "a\n", "\\N"]},
    )


def test_is_blank_matches_only_breaking_whitespace(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    blank_chars = [
        char
        for char in characters
        if char.isspace() and char not in "\x85\u00a0\u2007\u202f"
    ]
    assert_evaluates_to(
        spark, is_blank, {char: char in blank_chars for char in characters}
    )


def test_parse_integer_accepts_only_digits_with_optional_minus(spark):
    invalid_cases = dict.fromkeys(
        [None, "", " 1", "1\n", "+1", "1.0", "1e3", "١", str(2**63)]
    )
    assert_evaluates_to(
        spark,
        parse_integer,
        invalid_cases | {"007": 7, "-0": 0, str(-(2**63)): -(2**63)},
    )


def test_floor_div_is_exact_for_large_and_negative_values(spark):
    assert_evaluates_to(
        spark,
        lambda n: floor_div(n, 1000),
        {n: n // 1000 for n in [0, -1, 999, -1000, 2**63 - 1]},
        "bigint",
    )


@pytest.mark.parametrize(
    "cuts", [[], [3], [1, 2, 3, 4], [0, 2, 2, 5, 7, 8, 9], list(range(8))]
)
def test_range_bucket_counts_boundaries_below_value(spark, cuts):
    expected = [
        (None, 0),
        *[(n, sum(boundary < n for boundary in cuts)) for n in range(-1, 11)],
    ]
    numbers_df = make_df(spark, [row[:1] for row in expected], "n int")
    assert (
        collect_sorted(with_range_bucket(numbers_df, "range", col("n"), cuts))
        == expected
    )


@pytest.mark.parametrize(
    "plain_type, layout, values",
    [
        ("int", ">i", [0, -1, 2**31 - 1, -(2**31)]),
        ("bigint", ">q", [0, -1, 2**63 - 1, -(2**63)]),
        ("float", ">f", [0.0, -0.0, 1.5, 0.1, math.inf, math.nan]),
        ("double", ">d", [0.0, -0.0, 5e-324, 0.1, -math.inf, math.nan]),
    ],
)
def test_cell_bytes_are_big_endian_and_round_trip(spark, plain_type, layout, values):
    expected = [struct.pack(layout, value) for value in values]
    assert evaluate(
        spark, lambda v: to_cell_bytes(v, plain_type), [*values, None], plain_type
    ) == [*expected, None]
    *decoded, decoded_null = evaluate(
        spark,
        lambda cell: from_cell_bytes(cell, plain_type),
        [*expected, None],
        "binary",
    )
    assert [
        struct.pack(layout, value) for value in decoded
    ] == expected and decoded_null is None


def test_format_time_uses_utc_during_session_timezone_dst_gap(spark):
    def format_with_all_patterns(timestamp):
        return array(
            *[
                times.format_time(timestamp, pattern)
                for pattern in times.PATTERNS.values()
            ]
        )

    expected = (
        "2025-03-09|20250309|20250309023059|2025-03-09 02:30:59|"
        "2025-03-09 02:30:59.0|2025-03-09 02:30|2025/03/09 02:30:59"
    )
    assert_evaluates_to(
        spark,
        format_with_all_patterns,
        {utc(2025, 3, 9, 2, 30, 59, 999_999): expected.split("|")},
        "timestamp",
    )


def test_format_millis_applies_dst_and_rounds_down(spark):
    cases = {
        1741503599999: "2025-03-09 01:59:59",
        1741503600000: "2025-03-09 03:00:00",
        -1: "1969-12-31 18:59:59",
        2**63 - 1: None,
    }
    assert_evaluates_to(
        spark,
        lambda ms: times.format_millis(ms, zone="America/New_York"),
        cases,
        "bigint",
    )


def test_parse_any_time_parses_supported_patterns_strictly(spark):
    valid_cases = {
        "2025-3-6": utc(2025, 3, 6),
        "20240229": utc(2024, 2, 29),
        "20250309023000": utc(2025, 3, 9, 2, 30),
        "2025-03-09 2:3:4.0": utc(2025, 3, 9, 2, 3, 4),
        "2025-03-09 23:59": utc(2025, 3, 9, 23, 59),
        "1582/10/10 00:00:01": utc(1582, 10, 10, 0, 0, 1),
    }
    invalid_inputs = [
        None,
        "",
        "2025-02-30",
        "0000-01-01",
        "2025036",
        " 2025-03-06",
        "2025-03-06\n",
        "2025-03-06 24:00",
        "2025-03-06 23:59:60",
    ]
    assert_evaluates_to(
        spark,
        lambda text: times.parse_any_time(text)["instant"],
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_time_uses_given_timezone(spark):
    assert_evaluates_to(
        spark,
        lambda text: times.parse_time(text, zone="Asia/Shanghai"),
        {"2025-03-09 08:00:00": utc(2025, 3, 9)},
    )


def test_day_bounds_start_at_local_midnight(spark):
    def format_day_bounds(timestamp):
        return concat_ws("|", *times.day_bounds(timestamp, zone="Asia/Shanghai"))

    cases = {
        utc(2025, 3, 8, 16): "2025-03-09 00:00:00|2025-03-09 23:59:59",
        utc(2025, 3, 8, 15, 59, 59, 999_999): "2025-03-08 00:00:00|2025-03-08 23:59:59",
    }
    assert_evaluates_to(spark, format_day_bounds, cases, "timestamp")


def test_pre_epoch_timestamps_round_down(spark):
    timestamp = utc(1969, 12, 31, 23, 59, 59, 500_000)
    assert_evaluates_to(
        spark, times.whole_second_millis, {timestamp: -1000, None: None}, "timestamp"
    )
    assert_evaluates_to(
        spark, times.day_of, {timestamp: date(1969, 12, 31)}, "timestamp"
    )


def test_format_time_rejects_unsupported_pattern_letters(spark):
    with pytest.raises(ValueError, match="may hold only"):
        times.format_time(current_timestamp(), "yyyy-ww")
