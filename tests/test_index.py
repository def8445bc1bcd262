"""Tests for index actions, bulk file export and write failure handling."""

import json

import pytest
from pyspark.errors import PySparkException

from millrace.operators.cdc.changes import get_valid_changes
from millrace.operators.index import bulk
from millrace.operators.index.documents import (
    apply_actions,
    build_index_actions,
    parse_documents,
)
from millrace.operators.index.failures import (
    RETRY,
    select_failures_by_disposition,
    build_retry_actions,
    route_failures,
    find_unmatched_failures,
)
from millrace.operators.index.reconciling import reconcile, build_repair_actions
from millrace.sources.parquet import read_table
from millrace.sources.schemas import TABLE_SCHEMAS
from millrace.text_files import write_text_files
from tests.building import (
    at,
    make_change,
    make_df,
    make_log_df,
    random_change_log,
    collect_sorted,
)
from tests.replica import Replica, parse_changes


def make_failure(failure_id, offset, kinds):
    causes = kinds and [{"kind": kind, "message": "queue_rejected"} for kind in kinds]
    return failure_id, at(0), "d", 0, offset, 1, 500, causes


def test_documents_match_reference_replica(spark):
    log = random_change_log(seed=3)
    assert (
        dict(
            collect_sorted(
                apply_actions(
                    build_index_actions(get_valid_changes(make_df(spark, log)))
                )
            )
        )
        == Replica(log).index
    )


@pytest.mark.parametrize("fields", [[], [""], ["a", " "], "seq_no"])
def test_rejects_invalid_index_fields(spark, fields):
    with pytest.raises(ValueError, match="index fields"):
        build_index_actions(get_valid_changes(make_log_df(spark)), fields)


@pytest.mark.parametrize(
    "packing, file_lines", [({}, 80), ({"requests_per_file": 2}, 160)]
)
def test_bulk_files_contain_full_requests_in_offset_order(
    spark, tmp_path, eager_splitting, packing, file_lines
):
    log = random_change_log(seed=4)
    requests = bulk.build_bulk_requests(
        build_index_actions(get_valid_changes(make_df(spark, log)))
    )
    bulk.write_bulk_files(requests, str(tmp_path / "bulk"), **packing)
    for partition in range(3):
        files = sorted(
            (tmp_path / "bulk" / f"log_partition={partition}").rglob("part-*")
        )
        requests = [file.read_text(encoding="utf-8").splitlines() for file in files]
        assert {len(lines) for lines in requests[:-1]} == {file_lines} and 0 < len(
            requests[-1]
        ) <= file_lines
        written_actions = [
            json.loads(line).popitem() for lines in requests for line in lines[::2]
        ]
        assert [
            (action == "index", metadata["_id"]) for action, metadata in written_actions
        ] == [
            (change.op_type == "I", change.key)
            for change in parse_changes(log)
            if change.record.log_partition == partition
        ]


def make_numbered_requests(spark, num_actions):
    """Build bulk requests of two actions each for log partitions 7 and null."""
    return spark.range(num_actions).selectExpr(
        "explode(array(7, null)) AS log_partition",
        "3 * id AS log_offset",
        "id div 2 AS request_no",
        "concat('action ', id) AS action_line",
        "concat('bödy ', id) AS body_line",
    )


def read_part_files(directory):
    return [
        (str(file.parent.relative_to(directory)), file.read_bytes())
        for file in sorted(directory.rglob("part-*"))
    ]


def test_writes_one_file_per_request_on_mounted_filesystem(spark, tmp_path):
    bulk.write_bulk_files(
        make_numbered_requests(spark, 503), f"file:{tmp_path}/a b", request_size=2
    )
    actions = [f"action {i}\nbödy {i}\n".encode() for i in range(503)]
    assert read_part_files(tmp_path / "a b") == [
        (
            f"log_partition={partition}/folder_no={start // 500}",
            b"".join(actions[start : start + 2]),
        )
        for partition in (7, "__HIVE_DEFAULT_PARTITION__")
        for start in range(0, 503, 2)
    ]
    assert [
        file.name
        for file in tmp_path.rglob("*")
        if file.is_file() and not file.match("part-*")
    ] == ["_SUCCESS"]


def test_bulk_files_match_on_hadoop_and_mounted_filesystems(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.bulk.link./out", tmp_path.as_uri()
    )
    for path in ("viewfs://bulk/out/remote", str(tmp_path / "mounted")):
        bulk.write_bulk_files(make_numbered_requests(spark, 25), path, request_size=2)
    assert len(read_part_files(tmp_path / "remote")) == 26
    assert read_part_files(tmp_path / "remote") == read_part_files(tmp_path / "mounted")


def test_export_cleans_up_on_failure_and_never_overwrites_completed_output(
    spark, tmp_path
):
    path = str(tmp_path / "bulk")
    failing_df = spark.range(8).selectExpr(
        "id", "if(id = 7, raise_error('broken'), 'line') AS lines"
    )
    with pytest.raises(Exception, match="broken"):
        write_text_files(failing_df, path, ["id"], 1)
    assert not (tmp_path / "bulk").exists()
    bulk.write_bulk_files(make_numbered_requests(spark, 0), path)
    with pytest.raises(PySparkException, match="already exists"):
        bulk.write_bulk_files(make_numbered_requests(spark, 1), path)
    assert [file.name for file in (tmp_path / "bulk").iterdir()] == ["_SUCCESS"]


def test_duplicate_task_attempts_commit_directory_once(spark, tmp_path):
    attempt_df = spark.range(0, 3, 1, 1).selectExpr("0 AS slot", "string(id) AS lines")
    duplicated_df = spark.sparkContext.parallelize(attempt_df.collect() * 2, 2).toDF()
    write_text_files(duplicated_df, str(tmp_path / "out"), ["slot"], 2)
    assert read_part_files(tmp_path) == [
        ("out/slot=0", b"0\n1\n"),
        ("out/slot=0", b"2\n"),
    ]


def test_routing_prioritizes_queue_rejection_over_timeout_and_fails_other_causes(spark):
    cause_chains = [
        ["socket_timeout", None, "queue_rejected"],
        ["io_error", "socket_timeout"],
        ["Queue_Rejected"],
        [],
        None,
    ]
    failures_df = make_df(
        spark,
        [
            make_failure(failure_id, 0, kinds)
            for failure_id, kinds in enumerate(cause_chains)
        ]
        * 2,
        TABLE_SCHEMAS["index_failures"],
    )
    assert collect_sorted(
        route_failures(failures_df), "failure_id", "disposition", "cause_depth"
    ) == [
        (0, "retry", 2),
        (1, "drop", 1),
        (2, "fail", None),
        (3, "fail", None),
        (4, "fail", None),
    ]
    assert (
        route_failures(failures_df.filter("failure_id < 2"), strict=True).count() == 2
    )
    with pytest.raises(PySparkException, match="failed for good"):
        route_failures(failures_df, strict=True).count()


def test_retry_is_stale_only_if_later_action_conflicts(spark):
    log_df = make_log_df(
        spark,
        make_change("I", "1"),
        make_change("U", "1", is_hit="Y"),
        make_change("U", "1", is_hit2="Y"),
        make_change("U", "1", is_hit2="N"),
    )
    failures = [
        make_failure(failure_id, offset, ["queue_rejected"])
        for failure_id, offset in enumerate([0, 1, 2, 2, 99, None])
    ]
    retryable_df = select_failures_by_disposition(
        make_df(spark, failures, TABLE_SCHEMAS["index_failures"]), RETRY
    )
    retry_actions_df = build_retry_actions(
        build_index_actions(get_valid_changes(log_df)), retryable_df
    )
    assert collect_sorted(retry_actions_df, "log_offset", "failures", "stale") == [
        (0, 1, True),
        (1, 1, False),
        (2, 2, True),
    ]
    assert collect_sorted(
        find_unmatched_failures(retryable_df, retry_actions_df), "failure_id"
    ) == [(4,), (5,)]


def test_reconcile_treats_all_null_representations_as_equal(spark):
    cells = [
        ("same", "is_hit", "\\N"),
        ("differs", "is_hit", "y"),
        ("unreadable", "seq_no", "3"),
        ("lost", "note", "n"),
    ]
    versions_df = make_df(
        spark,
        [(key, "info", name, at(0), value) for key, name, value in cells],
        TABLE_SCHEMAS["store_cells"],
    )
    exported_docs = [
        ("same", '{"is_hit2":null}'),
        ("differs", '{"is_hit":"Y"}'),
        ("unreadable", "{"),
        ("orphan", "{}"),
    ]
    assert collect_sorted(
        reconcile(
            versions_df,
            parse_documents(make_df(spark, exported_docs, TABLE_SCHEMAS["index_docs"])),
            "info",
        )
    ) == [
        ("differs", "is_hit", "mismatch", "y", "Y"),
        ("lost", None, "missing_document", None, None),
        ("orphan", None, "orphan_document", None, None),
        ("unreadable", "seq_no", "mismatch", "3", None),
    ]


def test_repaired_index_matches_store(spark, small_tables):
    versions_df, exported_df = (
        read_table(spark, small_tables, name) for name in ("store_cells", "index_docs")
    )
    index = dict(collect_sorted(exported_df)) | {"orphan": "{}"}

    def make_documents_df():
        return parse_documents(
            make_df(spark, index.items(), TABLE_SCHEMAS["index_docs"])
        )

    actions = collect_sorted(
        build_repair_actions(versions_df, make_documents_df(), "info")
    )
    assert (
        sum(issue_count for *_, issue_count in actions)
        == reconcile(versions_df, make_documents_df(), "info").count()
    )
    assert {action for _, action, *_ in actions} == {"index", "delete"}
    for doc_id, action, doc_json, _ in actions:
        if action == "delete":
            del index[doc_id]
        else:
            index[doc_id] = doc_json
    assert collect_sorted(reconcile(versions_df, make_documents_df(), "info")) == []
