"""Tests for wide-column store loads and scans, and for typed JSON documents."""

import json
import math
import struct
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from millrace.jobs.loading import DelimitedLoadJob
from millrace.operators.common.frames import initial_seq
from millrace.operators.common.json_rows import to_json_document
from millrace.operators.common.rejects import REJECT_REASON_COLUMN, accepted
from millrace.operators.store.cells import filter_key_range, encode_typed_cells
from millrace.operators.store.loaders import (
    validate_lines,
    validate_students,
    lines_to_cells,
    students_to_cells,
)
from millrace.plans.archive.rows import row_json_documents
from millrace.plans.store.loads import store_typed_load
from millrace.plans.times.columns import time_day_bounds
from millrace.sources.schemas import NUMBERED_TEXT_SCHEMA
from millrace.streaming.targets import Quarantine
from tests.building import FileBackedTopic, add_data_file, at, make_df, collect_sorted

CHECK_SCHEMA = (
    "archive_id bigint, seq_no string, attempts int, bytes_read bigint, "
    "score float, exposure double, remark string, checked_at timestamp"
)
CHECKS = [
    (3, "k", None, 2**63 - 1, -0.0, None, "", at(16 * 3600)),
    (1, "k", -(2**31), 5, 1.5, math.nan, 'é"\t', at(16 * 3600 - 1)),
    (2, " k", None, None, 0.1, 5e-324, "12", None),
    (4, "", 1, 1, None, -math.inf, None, None),
    (5, None, 1, 1, None, 1e300, None, None),
]


@pytest.fixture
def checks(spark, tmp_path):
    add_data_file(tmp_path / "archive_rows.parquet", CHECKS, CHECK_SCHEMA)
    return str(tmp_path)


def test_typed_load_matches_python_reference_and_skips_nulls(spark, checks):
    struct_formats = {
        "seq_no": None,
        "attempts": ">i",
        "bytes_read": ">q",
        "score": ">f",
        "exposure": ">d",
        "remark": None,
    }
    expected_cells = {}
    for _, *values in sorted(CHECKS):
        for (name, fmt), value in zip(struct_formats.items(), values):
            if values[0] and value is not None:
                expected_cells[values[0], name] = (
                    (struct.pack(fmt, value) if fmt else value.encode()).hex().upper()
                )
    assert collect_sorted(store_typed_load(spark, checks)) == sorted(
        (*cell_key, value) for cell_key, value in expected_cells.items()
    )


def test_documents_preserve_field_order_nulls_and_numeric_precision(spark, checks):
    for (_, doc, measures_json), source_row in zip(
        collect_sorted(row_json_documents(spark, checks)), sorted(CHECKS), strict=True
    ):
        _, seq_no, attempts, bytes_read, score, exposure, remark, _ = source_row
        fields = {
            "seq_no": seq_no,
            "bytes_read": bytes_read,
            "attempts": attempts,
            "remark": remark,
        }
        assert doc == json.dumps(fields, separators=(",", ":"), ensure_ascii=False)
        parsed_measures = json.loads(measures_json)
        assert list(parsed_measures) == ["score", "exposure"]
        for fmt, expected, actual in zip(
            "fd", (score, exposure), parsed_measures.values()
        ):
            if expected is None:
                assert actual is None
            elif math.isfinite(expected):
                assert struct.pack(fmt, actual) == struct.pack(fmt, expected)


def test_day_bounds_use_local_time_zone_and_same_current_date_for_all_rows(
    spark, checks
):
    def get_current_date():
        return datetime.now(ZoneInfo("Asia/Shanghai")).strftime("%Y%m%d")

    date_before = get_current_date()
    rows = collect_sorted(time_day_bounds(spark, checks))
    date_after = get_current_date()
    assert [row[1:3] for row in rows[:3]] == [
        ("2025-03-09 00:00:00", "2025-03-09 23:59:59"),
        (None, None),
        ("2025-03-10 00:00:00", "2025-03-10 23:59:59"),
    ]
    assert {row[3:] for row in rows} in [
        {(f"{day}000000", f"{day}235959")} for day in (date_before, date_after)
    ]


@pytest.mark.parametrize(
    "name, error",
    [("checked_at", TypeError), ("unknown", ValueError), ("SEQ_NO", ValueError)],
)
def test_cells_and_documents_reject_unknown_columns_and_unsupported_types(
    spark, name, error
):
    df = make_df(spark, CHECKS, CHECK_SCHEMA)
    with pytest.raises(error, match=name):
        encode_typed_cells(df, "seq_no", [name], initial_seq())
    with pytest.raises(error, match=name):
        to_json_document(df, [name])


def test_key_ranges_compare_lexicographically(spark):
    cells_df = make_df(
        spark,
        [(key, "cf1") for key in "099 10 100 1000 106 1069 107 11".split()]
        + [("101", "CF1")],
        "row_key string, cell_family string",
    )
    assert collect_sorted(
        filter_key_range(cells_df, "cf1", "100", "107"), "row_key"
    ) == [("100",), ("1000",), ("106",), ("1069",)]


def test_line_parsing_splits_on_every_comma_and_drops_trailing_empty_fields(spark):
    expected_reasons = {
        None: "tombstone",
        "": "short_line",
        "k,n,": "short_line",
        ",n,1": "missing_key",
        "a,,5": None,
        "b,n,,x": None,
        'c,"n,m",1\r': None,
    }
    validated_df = validate_lines(
        make_df(spark, enumerate(expected_reasons), NUMBERED_TEXT_SCHEMA)
    )
    assert (
        dict(collect_sorted(validated_df, "body", REJECT_REASON_COLUMN))
        == expected_reasons
    )
    values = [
        cell[2]
        for cell in collect_sorted(
            lines_to_cells(accepted(validated_df), "cf1"),
            "row_key",
            "qualifier",
            "cell_value",
        )
    ]
    assert values == ["5", "", "", "n", 'm"', '"n']


def test_student_load_keeps_latest_valid_record(spark):
    student = {"sid": "s", "name": "", "sex": "f"}
    payloads = [
        student | {"age": "-1"},
        student,
        student | {"age": 2**31},
        student | {"name": None},
        student | {"sid": ""},
    ]
    validated_df = validate_students(
        make_df(spark, enumerate(map(json.dumps, payloads)), NUMBERED_TEXT_SCHEMA)
    )
    assert [
        reason
        for _, reason in collect_sorted(
            validated_df, "arrival_no", REJECT_REASON_COLUMN
        )
    ] == [
        None,
        None,
        "malformed",
        "missing_field",
        "missing_key",
    ]
    assert collect_sorted(
        students_to_cells(accepted(validated_df), "f"), "qualifier", "cell_value"
    ) == [
        ("age", bytes(4)),
        ("name", b""),
        ("sex", b"f"),
    ]


def test_delimited_load_job_reads_from_topic(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    topic.send("k,old,1", "k,new,2", None)
    job = DelimitedLoadJob(source=topic.source, **places("store", "quarantine"))
    job.catch_up(spark)
    assert collect_sorted(job.cells.read(spark), "qualifier", "cell_value") == [
        ("age", "2"),
        ("name", "new"),
    ]
    assert collect_sorted(
        Quarantine(job.quarantine, NUMBERED_TEXT_SCHEMA).read(spark)
    ) == [(2, None, "tombstone")]
