"""Tests for decoding, validating, routing and repairing change records. The malformed payloads are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from millrace.operators.cdc.changelog import changelog_records
from millrace.operators.cdc.changes import judge_changes, get_valid_changes
from millrace.operators.cdc.history import build_full_row_changelog
from millrace.operators.cdc.live_rows import SourceTable
from millrace.operators.cdc.rekeying import build_key_lineage
from millrace.operators.cdc.repair import repair_changes
from millrace.operators.cdc.routing import find_key_collisions, route_changes
from millrace.operators.cdc.snapshots import snapshot
from millrace.operators.common.rejects import (
    REJECT_REASON_COLUMN,
    accepted,
    rejected,
    split_and_quarantine,
)
from millrace.operators.store.cells import get_current_cells
from millrace.sources.schemas import LOG_COLUMNS, TABLE_SCHEMAS
from tests.building import (
    at,
    make_change,
    make_df,
    make_log_df,
    random_change_log,
    record,
    rename,
    collect_sorted,
)
from tests.replica import Replica

LIFECYCLE_CHANGES = (
    make_change("I", "1", is_hit="Y", note="a"),
    make_change("U", "1", is_hit=""),
    make_change("I", "2", is_hit="N", is_hit2="x"),
    make_change("D", "2", is_hit="old"),
    make_change("I", "2", is_hit="Y"),
    make_change("U", "3", is_hit2=None),
    make_change("D", "1", is_hit="gone"),
)


def test_validation_assigns_first_matching_reject_reason(spark):
    cases = [
        (None, None, "tombstone"),
        ("", None, "malformed"),
        ("{bad", None, "malformed"),
        ({"op_type": "X", "before": "text"}, None, "malformed"),
        (
            '{"op_type":"I","before":{"a":1,"a":1},"after":{"seq_no":"1"}}',
            None,
            "malformed",
        ),
        (make_change("i", "1"), None, "unknown_op"),
        ({"OP_TYPE": "I"}, None, "unknown_op"),
        ({"op_type": "U", "data": {"seq_no": "1"}}, None, "no_image"),
        ({"op_type": "D", "before": None, "after": {"seq_no": "1"}}, None, "no_image"),
        ({"op_type": "U", "after": {}}, None, "missing_key"),
        (make_change("I", None), None, "missing_key"),
        (make_change("I", ""), None, "missing_key"),
        (make_change("I", " "), " ", None),
        (
            '{"op_type":"D","before":{"seq_no":1.50},"tokens":[{"a":1,"a":2}]}',
            "1.50",
            None,
        ),
    ]
    validated_df = judge_changes(
        make_log_df(spark, *[payload for payload, *_ in cases])
    )
    assert collect_sorted(
        validated_df, "log_offset", "row_key", REJECT_REASON_COLUMN
    ) == [(offset, *case[1:]) for offset, case in enumerate(cases)]


def test_quarantine_preserves_raw_payloads_and_strict_mode_raises(spark, tmp_path):
    validated_df = judge_changes(make_log_df(spark, make_change("I", "1"), b"\x00\xff"))
    split_and_quarantine(validated_df, str(tmp_path / "lenient"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "lenient/verdict=quarantine")),
        "payload",
        REJECT_REASON_COLUMN,
    ) == [(b"\x00\xff", "malformed")]
    with pytest.raises(
        PySparkException, match='rejected record.*malformed.*"log_offset":1'
    ):
        split_and_quarantine(validated_df, str(tmp_path / "strict"), strict=True)


def test_composite_key_requires_all_key_columns(spark):
    log_df = make_log_df(
        spark,
        make_change("I", "1", code="a"),
        make_change("I", "1", code=""),
        make_change("I", "1"),
    )
    assert collect_sorted(
        judge_changes(log_df, ["code", "seq_no"], separator="|"),
        "log_offset",
        "row_key",
    ) == [
        (0, "a|1"),
        (1, "|1"),
        (2, None),
    ]


def test_snapshot_merges_cells_and_keeps_delete_flag_by_default(spark):
    changes_df = get_valid_changes(make_log_df(spark, *LIFECYCLE_CHANGES))
    expected_rows = {
        "1": {"DELETE_FLAG": "true", "is_hit": "gone", "note": "a", "seq_no": "1"},
        "2": {"DELETE_FLAG": "true", "is_hit": "Y", "is_hit2": "x", "seq_no": "2"},
        "3": {"is_hit2": "\\N", "seq_no": "3"},
    }
    expected_cells = [
        (key, column, value)
        for key, row in expected_rows.items()
        for column, value in row.items()
    ]
    assert collect_sorted(snapshot(changes_df)) == expected_cells
    assert collect_sorted(snapshot(changes_df, revive_on_insert=True)) == [
        cell for cell in expected_cells if cell[:2] != ("2", "DELETE_FLAG")
    ]


def test_changelog_record_contains_only_its_own_change(spark):
    log_df = make_df(
        spark,
        [
            record(5, make_change("D", " ", op_key="own", note="a"), 2, 1.9, b"k"),
            record(6, make_change("I", "2"), 2),
        ],
    )
    lineage_template = (
        '"op_partition":"2","op_time":"2025-03-09 00:00:0{}","op_topic":"t"'
    )
    assert collect_sorted(
        changelog_records(get_valid_changes(log_df)),
        "log_offset",
        "record_key",
        "record_json",
    ) == [
        (
            5,
            "\\N",
            '{"DELETE_FLAG":"true","note":"a","op_key":"k","op_offset":"5",'
            + lineage_template.format(1)
            + ',"seq_no":"\\\\N"}',
        ),
        (
            6,
            "2",
            '{"op_key":null,"op_offset":"6",'
            + lineage_template.format(0)
            + ',"seq_no":"2"}',
        ),
    ]
    assert collect_sorted(
        changelog_records(get_valid_changes(log_df), key_columns=()), "record_key"
    ) == [(None,), (None,)]


def test_full_row_changelog_matches_reference_after_every_change(
    spark, eager_splitting
):
    log = random_change_log(seed=2)
    stored_cells = [
        ("hot", "info", "note", at(0), "old"),
        ("hot", "info", "kept", at(0), "older"),
        ("hot", "info", "kept", at(1), ""),
    ]
    changelog_df = build_full_row_changelog(
        get_valid_changes(make_df(spark, log)),
        get_current_cells(make_df(spark, stored_cells, TABLE_SCHEMAS["store_cells"])),
    )
    actual = {
        (partition, offset): json.loads(row_json)
        for partition, offset, row_json in collect_sorted(
            changelog_df, "log_partition", "log_offset", "row_json"
        )
    }
    initial_row = {"note": "old", "kept": ""}
    assert actual == {
        log_position: initial_row | row if row["seq_no"] == "hot" else row
        for log_position, row in Replica(log).rows_after.items()
    }


def test_key_lineage_resolves_chains_and_cycles(spark):
    log_df = make_log_df(
        spark,
        rename("a", "b"),
        rename("b", "c"),
        rename("c", "a"),
        rename("x", "y"),
        rename("x", "y"),
        rename("", "z"),
    )
    assert collect_sorted(build_key_lineage(get_valid_changes(log_df))) == [
        ("a", "a", 3, 3, False),
        ("b", "a", 3, 3, True),
        ("c", "a", 3, 3, True),
        ("x", "y", 2, 2, True),
        ("y", "y", 2, 2, False),
    ]


def test_live_rows_are_typed_and_only_inserts_restore_deleted_rows(spark):
    changes = [
        make_change("I", "replaced", amount="1.5", day="2025-3-6"),
        make_change("I", "replaced", day="2025-03-07"),
        make_change("I", "dead"),
        make_change("D", "dead"),
        make_change("U", "dead", amount="1"),
        make_change("D", "revived", amount="9"),
        make_change("I", "revived", amount="-0.125"),
        make_change("U", "unreadable", amount="2", day="2025-01-01"),
        make_change("U", "unreadable", amount="1.2345", day="2025-02-30"),
    ]
    log_df = make_log_df(
        spark,
        *[{"table": "T", **change} for change in changes],
        make_change("I", "elsewhere")
    )
    assert collect_sorted(
        SourceTable("T", "amount decimal(6,3), day date").live_rows(
            get_valid_changes(log_df)
        )
    ) == [
        ("replaced", None, date(2025, 3, 7)),
        ("revived", Decimal("-0.125"), None),
        ("unreadable", None, None),
    ]


def test_routing_builds_composite_keys_and_detects_collisions(spark):
    images = [
        {"a": "x_y", "b": "z"},
        {"a": "x", "b": "y_z"},
        {"a": "", "b": "z"},
        {"a": None, "b": "z"},
    ]
    log_df = make_log_df(
        spark,
        *[{"table": "T", "op_type": "I", "after": image} for image in images],
        {"table": "t", **make_change("I", "1")}
    )
    routed_df = route_changes(
        log_df, make_df(spark, [("T", "target", "a,b")], TABLE_SCHEMAS["table_routes"])
    )
    assert collect_sorted(routed_df, "log_offset", "row_key", REJECT_REASON_COLUMN) == [
        (0, "x_y_z", None),
        (1, "x_y_z", None),
        (2, "_z", None),
        (3, None, "missing_key"),
        (4, None, "unrouted"),
    ]
    assert collect_sorted(
        find_key_collisions(accepted(routed_df)), "key_json", "colliding_keys"
    ) == [
        ('["x","y_z"]', 2),
        ('["x_y","z"]', 2),
    ]


def test_repaired_records_can_be_replayed(spark):
    log_df = make_log_df(
        spark,
        '{"op_type":" d ","data":{" SEQ_no ":"7","amount":1.50}}',
        {"op_type": "U", "after": {"SEQ_NO": "1", "seq_no ": "2"}},
        {"op_type": "U", "after": {"seq_no": None, "SEQ_NO": "2"}},
        '{"op_type":"U","data":{"seq_no":"1","seq_no":"1"}}',
        {"op_type": "u", "data": '{"seq_no":"1"}'},
        {"op_type": "\tU", "after": {"seq_no": "1"}},
        "{bad",
    )
    repaired_df = repair_changes(
        rejected(judge_changes(log_df)).select(*LOG_COLUMNS, REJECT_REASON_COLUMN)
    )
    assert [
        row[1:]
        for row in collect_sorted(
            repaired_df, "log_offset", "first_reason", REJECT_REASON_COLUMN
        )
    ] == [
        ("unknown_op", None),
        ("missing_key", "missing_key"),
        ("missing_key", "missing_key"),
        ("no_image", "no_image"),
        ("unknown_op", "no_image"),
        ("unknown_op", "unknown_op"),
        ("malformed", "malformed"),
    ]
    assert collect_sorted(
        get_valid_changes(repaired_df.select(*LOG_COLUMNS)), "op_type", "image"
    ) == [("D", {"seq_no": "7", "amount": "1.50"})]
    assert (
        collect_sorted(rejected(repaired_df), *LOG_COLUMNS)
        == collect_sorted(log_df)[1:]
    )
