"""Tests that compacted logs and initial loads produce the same target state as the full change history."""

from millrace.operators.cdc.changes import get_valid_changes
from millrace.operators.cdc.live_rows import SourceTable
from millrace.operators.cdc.replays import compact_log, build_initial_load_records
from millrace.operators.store.cells import get_current_cells
from millrace.sources.schemas import LOG_COLUMNS, TABLE_SCHEMAS
from tests.building import (
    Record,
    at,
    make_df,
    random_change_log,
    records,
    collect_sorted,
)
from tests.replica import Replica


def compacted(spark, log):
    log_df = make_df(spark, log)
    return [
        Record(*row)
        for row in collect_sorted(
            compact_log(log_df, get_valid_changes(log_df)), *LOG_COLUMNS
        )
    ]


def test_compaction_shrinks_log_and_preserves_target_state(spark):
    log = random_change_log(seed=11, size=3000)
    compacted_log = compacted(spark, log)
    assert set(compacted_log) < set(log) and len(compacted_log) < len(log) / 2
    assert compacted(spark, compacted_log) == compacted_log

    full_replica = Replica(log)
    compacted_replica = Replica(compacted_log)
    assert (compacted_replica.store, compacted_replica.index) == (
        full_replica.store,
        full_replica.index,
    )
    table = SourceTable("A", "is_hit string, note string")
    expected, actual = (
        collect_sorted(table.live_rows(get_valid_changes(make_df(spark, rows))))
        for rows in (log, compacted_log)
    )
    assert actual == expected != []


def test_replicating_initial_load_recreates_stored_rows(spark):
    cell_versions = [
        ("1", "info", "seq_no", at(0), "1"),
        ("1", "info", "note", at(0), "older"),
        ("1", "info", "note", at(1), 'a "quoted"\tnote'),
        ("1", "info", "is_hit", at(0), "\\N"),
        ("2", "info", "DELETE_FLAG", at(0), "true"),
        ("é 3", "info", "DELETE_FLAG", at(0), "false"),
        ("4", "cf1", "name", at(0), "elsewhere"),
    ]
    cells_df = get_current_cells(
        make_df(spark, cell_versions * 2, TABLE_SCHEMAS["store_cells"]), "info"
    )
    load_records = collect_sorted(
        build_initial_load_records(cells_df, "T"), "step", "record_key", "record_json"
    )
    assert [row[:2] for row in load_records] == [
        (0, "1"),
        (0, "2"),
        (0, "é 3"),
        (1, "2"),
    ]
    assert all(payload.startswith('{"table":"T",') for *_, payload in load_records)

    replica = Replica(records(*[payload for *_, payload in load_records]))
    assert replica.store == {
        "1": {"seq_no": "1", "note": 'a "quoted"\tnote', "is_hit": "\\N"},
        "2": {"seq_no": "2", "DELETE_FLAG": "true"},
        "é 3": {"seq_no": "é 3", "DELETE_FLAG": "false"},
    }
    assert replica.index["2"]["DELETE_FLAG"] == "true" and not replica.refused
