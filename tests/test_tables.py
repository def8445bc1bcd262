"""Test that batch tables tolerate retries and partial writes, and that scratch space uses shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from millrace.files import HadoopFileSystem
from millrace.jobs.base import encode_path_segment
from millrace.operators.cdc.changes import get_valid_changes
from millrace.operators.common.frames import seq
from millrace.operators.index.documents import build_index_actions
from millrace.operators.store.cells import CELL_KEY
from millrace.scratch import scratch_folder, shared_folder
from millrace.streaming.batches import Batch
from millrace.streaming.tables import BatchTable, MergeTable
from millrace.streaming.targets import CellStore, DocumentIndex
from tests.building import (
    add_data_file,
    make_change,
    make_df,
    make_log_df,
    collect_sorted,
)

SCHEMA = "key string, amount bigint"


def make_amounts_df(spark, **amounts_by_key):
    return make_df(spark, amounts_by_key.items(), SCHEMA)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_batch_write_is_idempotent(spark, tmp_path):
    table = BatchTable(str(tmp_path / "odd [name] {1}"), SCHEMA)
    assert collect_sorted(table.read(spark)) == []
    for batch_number in (0, 1, 1):
        table.write(make_amounts_df(spark, a=batch_number), Batch("s", batch_number))
    assert collect_sorted(table.read(spark)) == [("a", 0), ("a", 1)]
    assert collect_sorted(table.read(spark, before=Batch("s", 1))) == [("a", 0)]


def test_partially_written_batch_is_ignored_and_rewritten(spark, tmp_path):
    table = BatchTable(str(tmp_path), SCHEMA)
    uncommitted_dir = add_data_file(
        tmp_path / "v000000001" / "from1-broken", [("half", 1)], SCHEMA
    )
    assert collect_sorted(table.read(spark)) == []
    table.write(make_amounts_df(spark, half=1, rest=2), Batch("s", 0))
    assert collect_sorted(table.read(spark)) == [("half", 1), ("rest", 2)]
    assert table.unused_folders(spark) == [uncommitted_dir]


def test_table_rejects_write_from_different_checkpoint(spark, tmp_path):
    table = BatchTable(str(tmp_path), SCHEMA)
    table.write(make_amounts_df(spark, a=1), Batch("first", 0))
    with pytest.raises(RuntimeError, match="other saved progress"):
        table.write(make_amounts_df(spark, a=2), Batch("second", 0))


def test_index_rejects_schema_change(spark, tmp_path):
    actions_df = build_index_actions(
        get_valid_changes(make_log_df(spark, make_change("I", "1", code="a"))), ["code"]
    )
    DocumentIndex(str(tmp_path), ["code"]).write(actions_df, Batch("s", 0))
    with pytest.raises(ValueError, match="rebuilt index"):
        DocumentIndex(str(tmp_path)).write(actions_df, Batch("s", 1))
    assert collect_sorted(
        DocumentIndex.found_at(spark, str(tmp_path)).documents(spark)
    ) == [("1", {"code": "a"})]


def test_tiered_compaction_preserves_totals_and_limits_directories_read(
    spark, tmp_path
):
    table = MergeTable(str(tmp_path), SCHEMA, add_up, fan_in=2)
    table.load(make_amounts_df(spark, a=1000, untouched=5))
    table.load(make_amounts_df(spark, a=1))
    written_amounts = []
    for batch_number in (0, 1, 2, 4, 5, 6, 7, 8):
        table.write(make_amounts_df(spark, a=2**batch_number), Batch("s", batch_number))
        assert collect_sorted(table.read(spark, before=Batch("s", batch_number)))[
            0
        ] == ("a", 1000 + sum(written_amounts))
        written_amounts.append(2**batch_number)
    assert collect_sorted(table.read(spark)) == [
        ("a", 1000 + sum(written_amounts)),
        ("untouched", 5),
    ]
    assert collect_sorted(
        table.read_keys(make_amounts_df(spark, untouched=0, unknown=0).select("key"))
    ) == [("untouched", 5)]

    input_dirs = {
        Path(file.removeprefix("file://")).parent
        for file in table.read_parts(spark).inputFiles()
    }
    assert len(input_dirs) == 3
    assert (
        set(map(Path, table.unused_folders(spark)))
        == set(tmp_path.glob("v*/from*")) - input_dirs
    )


def test_write_lists_only_current_and_merged_versions(spark, tmp_path, monkeypatch):
    table = MergeTable(str(tmp_path), SCHEMA, add_up, fan_in=4)
    patterns = []
    original_names = HadoopFileSystem.names
    table.write(make_amounts_df(spark, a=1), Batch("s", 998))
    monkeypatch.setattr(
        HadoopFileSystem,
        "names",
        lambda *args: patterns.append(args[-1]) or original_names(*args),
    )
    table.write(make_amounts_df(spark, a=2), Batch("s", 999))
    assert [int(pattern[1:10]) for pattern in patterns] == [1000, 999, 998, 997]
    assert collect_sorted(table.read(spark)) == [("a", 3)]


def count_scanned_rows(rows):
    """Execute the query and return the total number of rows output by its Parquet scans."""
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_key_lookup_and_narrow_range_scan_skip_most_rows(spark, tmp_path):
    row_key_col = format_string("%07d", col("id") * 7919 % 1_000_000).alias("row_key")
    literal_cols = [lit(value) for value in ("info", "note", "old")]
    cells_df = (
        spark.range(1_000_000)
        .select(row_key_col, *literal_cols)
        .toDF(*CELL_KEY, "cell_value")
    )
    store = CellStore(str(tmp_path))
    store.load_cells(cells_df)
    updates_df = cells_df.filter("row_key = '0000002'").withColumns(
        {"cell_value": lit("new"), "seq": seq(lit(1))}
    )
    store.write(updates_df, Batch("s", 0))

    keys_df = make_df(
        spark, [("0000002",), ("0999998",), ("unknown",)], "row_key string"
    )
    lookup_df = store.get(keys_df)
    scan_df = store.scan(spark, "info", "0000001", "0000003")
    assert collect_sorted(lookup_df, "row_key", "cell_value") == [
        ("0000002", "new"),
        ("0999998", "old"),
        ("unknown", None),
    ]
    assert collect_sorted(scan_df, "row_key", "cell_value") == [
        ("0000001", "old"),
        ("0000002", "new"),
    ]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert (
            0 < count_scanned_rows(lookup_df) <= 50_000
            and 0 < count_scanned_rows(scan_df) <= 25_000
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_encoded_path_segments_are_unique_and_prevent_path_traversal():
    names = ["", ".", "..", "_hidden", "a/b", "a%2Fb", "%", "a:b", "plain"]
    segments = [encode_path_segment(name) for name in names]
    assert len(set(segments)) == len(names)
    assert all(
        segment[0] not in "._" and "/" not in segment and ":" not in segment
        for segment in segments
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
