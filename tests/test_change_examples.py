"""Tests for change log plans, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from millrace.plans.cdc import audits, replication, snapshots
from millrace.plans.index.failures import index_lost_writes
from millrace.plans.logs.offsets import log_offsets_for_time
from millrace.plans.windows.event_time import window_partition_batch
from millrace.streaming.targets import Quarantine
from tests.building import (
    at,
    make_change,
    make_data_dir,
    record,
    records,
    rename,
    collect_sorted,
)

DAY_SECONDS = 86_400


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, log, **tables: collect_sorted(
        plan(spark, make_data_dir(tmp_path, change_log=log, **tables))
    )


def with_table(table, envelope):
    return {"table": table, **envelope}


def with_position(position, envelope):
    return {"pos": position, **envelope}


def test_lookup_returns_latest_cells_across_families_and_ignores_change_values(run):
    cells = [
        ("1", "info", "note", at(0), "older"),
        *[("1", "info", "note", at(1), "newer")] * 2,
        ("1", "cf1", "note", at(9), "earlier family"),
        ("1", "cf1", "Room", at(0), "7"),
        ("1", "info", "op_topic", at(0), "overwritten"),
    ]
    log = [
        record(4, make_change("U", "1", note="own"), 2, seconds=61, key=b"k"),
        record(5, make_change("D", "1 ")),
    ]
    log.append(record(6, ""))
    hit_fields = '"note":"newer","op_key":"k","op_offset":"4","op_partition":"2","op_time":"2025-03-09 00:01:01"'
    miss_fields = '"op_key":null,"op_offset":"5","op_partition":"0","op_time":"2025-03-09 00:00:00"'
    assert run(replication.cdc_lookup_enrich, log, store_cells=cells) == [
        (0, 5, "1 ", False, f'{{{miss_fields},"op_topic":"t"}}'),
        (2, 4, "1", True, f'{{"Room":"7",{hit_fields},"op_topic":"t"}}'),
    ]


def test_keyed_reads_use_index_and_compare_keys_lexicographically(run):
    cells = [(key, "info", "note", at(0), "old") for key in ("1000", "107", "99")] + [
        ("99", "cf1", "name", at(0), "n")
    ]
    documents = [
        ("lost", '{"is_hit":"Y"}'),
        ("99", '{"is_hit":"N"}'),
        ("107", '{"is_hit":"Y"}'),
    ]
    log = records(
        make_change("U", "99", is_hit="Y", note="new"), make_change("D", "107")
    )
    assert run(
        replication.store_keyed_reads, log, store_cells=cells, index_docs=documents
    ) == [
        ("get", "99", "cf1", "name", "n"),
        ("get", "99", "info", "is_hit", "Y"),
        ("get", "99", "info", "note", "new"),
        ("get", "99", "info", "seq_no", "99"),
        ("get", "lost", None, None, None),
        ("scan", "1000", "info", "note", "old"),
    ]


def test_routed_replication_uses_per_table_keys_and_directories(spark, run, written):
    log = records(
        {"table": "A", "op_type": "I", "after": {"x": "a_b", "y": "c"}},
        {"table": "A", "op_type": "D", "before": {"x": "a", "y": "b_c"}},
        {"table": "A", "op_type": "I", "after": {"x": "", "y": "d"}},
        {"table": "A", "op_type": "I", "after": {"x": "e"}},
        with_table("B", make_change("U", "1")),
        with_table("b", make_change("U", "2")),
    )
    assert run(
        replication.cdc_routed_replication,
        log,
        table_routes=[("A", "one", "x,y"), ("B", "two", "seq_no")],
    ) == [
        ("one", "_d", "x", "\\N"),
        ("one", "_d", "y", "d"),
        ("one", "a_b_c", "DELETE_FLAG", "true"),
        ("one", "a_b_c", "x", "a"),
        ("one", "a_b_c", "y", "b_c"),
        ("two", "1", "seq_no", "1"),
    ]
    assert sorted(path.name for path in written("routing").glob("stores/*")) == [
        "one",
        "two",
    ]
    quarantined_df = Quarantine(str(written("routing") / "quarantine")).read(spark)
    assert collect_sorted(quarantined_df, "log_offset", "reject_reason") == [
        (3, "missing_key"),
        (5, "unrouted"),
    ]


def test_sequence_audit_classifies_invalid_transitions(run):
    assert run(
        audits.cdc_sequence_audit,
        records(*[make_change(op_type, "k") for op_type in "UDDUIUID"]),
    ) == [
        (0, 0, "k", "update_without_insert", None),
        (0, 1, "k", "delete_without_insert", None),
        (0, 2, "k", "repeated_delete", 1),
        (0, 3, "k", "update_after_delete", 2),
        (0, 4, "k", "insert_after_delete", 2),
        (0, 6, "k", "insert_on_live", 4),
    ]


def test_order_audit_flags_multi_partition_keys_and_out_of_order_positions(run):
    log = records(
        *[
            with_position(position, make_change("U", "late"))
            for position in ("010", "10", "9", "009", "x", "11")
        ]
    )
    log += [record(9, make_change("U", "spread"), partition) for partition in (1, 2)]
    log += [
        record(20 + i, with_position(str(9 + i), make_change("U", "fine")))
        for i in range(2)
    ]
    assert run(audits.cdc_order_audit, log) == [
        ("late", 6, 1, 2, 1),
        ("spread", 2, 2, 0, 2),
    ]


def test_before_images_are_checked_against_previously_written_cells(run):
    log = records(
        make_change("I", "1", a="x", b=""),
        {
            **make_change("U", "1", a="y"),
            "before": {"seq_no": "1", "a": "x", "b": None, "never": "seen"},
        },
        {
            **make_change("U", "1", b="z"),
            "before": {"seq_no": "0", "a": "a key change is not checked"},
        },
        make_change("D", "1", a="x", b=" "),
    )
    assert run(audits.cdc_before_image_check, log) == [
        (0, 3, "a", "1", "x", "y", 1),
        (0, 3, "b", "1", "\\N", "z", 2),
    ]


def test_schema_drift_flags_column_added_on_later_day(run):
    log = [
        record(0, with_table("T", make_change("I", "1"))),
        record(
            1,
            with_table("T", make_change("I", "-2.50", fee="😀é")),
            seconds=DAY_SECONDS,
        ),
        record(
            2,
            with_table("T", make_change("D", "3.", fee=None)),
            seconds=DAY_SECONDS + 5,
        ),
        record(3, make_change("U", "x"), seconds=7),
    ]
    assert run(audits.cdc_schema_drift, log) == [
        (None, "seq_no", 1, 0, 0, 1, at(7), at(7), 0, False),
        ("T", "fee", 2, 1, 0, 2, at(DAY_SECONDS), at(DAY_SECONDS + 5), 1, True),
        ("T", "seq_no", 3, 0, 2, 5, at(0), at(DAY_SECONDS + 5), 0, False),
    ]


def test_activity_windows_count_late_and_rejected_records_by_event_hour(run):
    insert, delete, keyless = (
        with_table("T", make_change(*args))
        for args in [("I", "1"), ("D", "1"), ("U", "")]
    )
    log = [
        record(0, insert, seconds=3600),
        record(1, delete, seconds=3599),
        record(2, keyless),
        record(3, None),
    ]
    assert run(audits.cdc_activity_windows, [*log, record(4, '{"table":"T"')]) == [
        (at(0), None, 0, 0, 0, 2, 12),
        (at(0), "T", 0, 0, 1, 1, len(log[1].payload + log[2].payload)),
        (at(3600), "T", 1, 0, 0, 0, len(log[0].payload)),
    ]


def test_snapshot_keeps_highest_position_and_quarantines_invalid_positions(
    spark, run, written
):
    writes = [
        ("010", "first of a tie"),
        ("10", "second of a tie"),
        ("9", "late"),
        (" 11", "unusable"),
    ]
    log = records(
        *[
            with_position(position, make_change("U", "1", note=note))
            for position, note in writes
        ]
    )
    assert run(
        snapshots.cdc_snapshot_by_position,
        [*log, record(9, with_position("000", make_change("D", "1")))],
    ) == [
        ("1", "DELETE_FLAG", "true", "0"),
        ("1", "note", "second of a tie", "10"),
        ("1", "seq_no", "1", "10"),
    ]
    quarantined_df = spark.read.parquet(
        str(written("positioned") / "verdict=quarantine")
    )
    assert collect_sorted(quarantined_df, "payload", "reject_reason") == [
        (log[3].payload, "no_position")
    ]


def test_snapshot_as_of_filters_by_timestamp_regardless_of_offset(run):
    log = [
        record(0, make_change("I", "1", back="a", moved="a")),
        record(
            1, make_change("U", "1", back="b", moved="b", new="n"), seconds=DAY_SECONDS
        ),
        record(2, make_change("U", "1", back="a"), seconds=DAY_SECONDS),
        record(3, make_change("U", "1", late="l"), seconds=DAY_SECONDS - 1),
    ]
    assert run(snapshots.cdc_snapshot_as_of, log) == [
        ("1", "back", "a", "a", "same"),
        ("1", "late", "l", "l", "same"),
        ("1", "moved", "a", "b", "changed"),
        ("1", "new", None, "n", "added"),
        ("1", "seq_no", "1", "1", "same"),
    ]


def test_net_changes_are_compacted_and_partitioned_by_day(run, written):
    log = records(make_change("D", "1", b="gone"), make_change("I", "1", b=""))
    log += [
        record(5, make_change("U", "1", c="next"), seconds=DAY_SECONDS),
        record(6, make_change("U", "1", A="late")),
    ]
    assert run(snapshots.cdc_net_changes, log) == [
        (
            date(2025, 3, 9),
            "1",
            3,
            "I",
            r'{"A":"late","DELETE_FLAG":"true","b":"\\N","seq_no":"1"}',
        ),
        (date(2025, 3, 10), "1", 1, "U", '{"c":"next","seq_no":"1"}'),
    ]
    partitions = sorted(path.name for path in written("net-changes").glob("log_day=*"))
    assert partitions == ["log_day=2025-03-09", "log_day=2025-03-10"]


def test_cell_history_merges_only_consecutive_equal_values(run):
    log = records(*[make_change("U", "1", note=note) for note in ("a", "", None)]) + [
        record(3, make_change("U", "1", note="a"))
    ]
    assert run(snapshots.cdc_cell_history, log) == [
        ("1", "note", 1, "a", 1, 0, at(0), at(1)),
        ("1", "note", 2, "\\N", 2, 1, at(1), at(0)),
        ("1", "note", 3, "a", 1, 3, at(0), None),
        ("1", "seq_no", 1, "1", 4, 0, at(0), None),
    ]


def test_rekeyed_snapshot_merges_changes_under_final_key_in_timestamp_order(run):
    log = records(
        make_change("I", "a", first="1", note="old"),
        rename("a", "b", note="new"),
        rename("b", "c", last=""),
    )
    log += [
        record(9, make_change("U", "a", note="sent earlier"), 1, seconds=0.5),
        record(10, make_change("D", "z")),
    ]
    assert run(snapshots.cdc_rekeyed_snapshot, log) == [
        ("c", "first", "1", "a"),
        ("c", "last", "\\N", "c"),
        ("c", "note", "new", "b"),
        ("z", "DELETE_FLAG", "true", "z"),
    ]


def test_partition_batch_orders_changes_by_offset(run):
    record_specs = [
        (100, "D", 0, 0),
        (9, "I", 0, 19.999999),
        (10, "U", 0, 20),
        (11, "X", 0, 1),
        (9, "U", 1, 5),
    ]
    log = [
        record(offset, make_change(op_type, "1"), *partition_and_time)
        for offset, op_type, *partition_and_time in record_specs
    ]
    assert run(window_partition_batch, log) == [
        (0, at(0), at(20), 2, "9,100", "ID"),
        (0, at(20), at(40), 1, "10", "U"),
        (1, at(0), at(20), 1, "9", "U"),
    ]


def test_lost_writes_are_reported_only_if_not_superseded(run):
    log = records(
        make_change("I", "lost", is_hit="Y"),
        make_change("I", "stale", is_hit="N"),
        make_change("U", "stale", is_hit="Y", is_hit2="Y"),
        make_change("U", "stale", is_hit2="N"),
    )
    timeout, rejection = (
        {"kind": kind, "message": ""} for kind in ("socket_timeout", "queue_rejected")
    )
    failure_specs = [
        (0, [timeout]),
        (2, [timeout]),
        (2, [timeout]),
        (3, [timeout, rejection]),
        (77, [timeout]),
    ]
    failures = [
        (i, at(9), "", 0, offset, 1, -1, causes)
        for i, (offset, causes) in enumerate(failure_specs)
    ]
    assert run(index_lost_writes, log, index_failures=failures) == [
        ("lost", "is_hit", "Y", None, True),
        ("lost", "is_hit2", "\\N", None, True),
        ("lost", "seq_no", "lost", None, True),
        ("stale", "is_hit", "Y", "N", False),
    ]


def test_replay_includes_older_records_after_start_offset(run):
    log = [record(1, None, seconds=-1), record(2, None), record(3, None, seconds=-2)]
    replay_plans = run(
        log_offsets_for_time,
        log,
        metric_log=[record(8, None, 5, seconds=9 * DAY_SECONDS)],
    )
    expected_stats = [(1, 3, 0)] * 3 + [(2, 2, 1)] + [(None, 0, 0)] * 4
    assert replay_plans[:8] == [
        ("change_log", 0, at(day * DAY_SECONDS), *stats)
        for day, stats in enumerate(expected_stats, -3)
    ]
    assert replay_plans[8:] == [
        ("metric_log", 5, at(day * DAY_SECONDS), 8, 1, 0) for day in range(-3, 5)
    ]
