"""Tests for the CDC streaming jobs, including comparisons with a reference replica and restart recovery."""

import json
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from millrace.jobs.alerts import FailureMatchJob
from millrace.jobs.deduplication import ChangelogConsumerJob, ChangeDeduplicationJob
from millrace.jobs.drills import RestartDrill
from millrace.jobs.replication import HistoryTablesJob, ReplicationJob
from millrace.jobs.summaries import TotalsJob
from millrace.operators.cdc.changelog import changelog_records
from millrace.operators.cdc.changes import get_valid_changes
from millrace.operators.cdc.live_rows import SourceTable, Totals
from millrace.operators.common.frames import LOG_POSITION_COLUMNS
from millrace.operators.logs.records import compute_consumer_lag
from millrace.plans.cdc.replication import (
    cdc_lookup_live_store,
    cdc_replication_restart,
)
from millrace.sources.backlog import Backlog
from millrace.sources.parquet import ParquetSource, table_source
from millrace.sources.positions import AtGroup, Latest
from millrace.sources.schemas import RECORD_SCHEMA, TABLE_SCHEMAS
from millrace.sources.topics import FolderTopic
from millrace.streaming.batches import run_with_restarts
from millrace.streaming.history import HistoryTables, escape_name
from millrace.streaming.targets import (
    CellStore,
    Changelog,
    DocumentIndex,
    Quarantine,
    SkippedUpdates,
)
from tests.building import (
    START_MS,
    FileBackedTopic,
    add_data_file,
    at,
    make_change,
    make_data_dir,
    make_log_df,
    random_change_log,
    record,
    collect_sorted,
)
from tests.replica import Replica, parse_changes


@pytest.mark.parametrize(
    "broken_target, cut",
    [("store", Backlog.in_log_order), ("missing_documents", Backlog.in_any_order)],
)
def test_job_matches_replica_after_failure_and_restart(
    spark, tmp_path, places, broken_target, cut
):
    log = random_change_log(seed=7)
    backlog = cut(
        spark,
        table_source(make_data_dir(tmp_path, change_log=log), "change_log"),
        min_batches=3,
    )
    write_attempts = []
    job = ReplicationJob(
        source=backlog.topic,
        before_write=lambda target, batch: write_attempts.append(
            (target, batch.number)
        ),
        **places("quarantine", "store", "index", "changelog", "missing_documents"),
    )
    drill = RestartDrill(job, broken_target, batch_number=1, restart_at=Latest())
    drill.run(backlog)

    replica = Replica(log)
    assert drill.stopped
    assert Counter(
        batch_id for target, batch_id in write_attempts if target == "changelog"
    ) == {0: 1, 1: 2, 2: 1}
    assert (
        collect_sorted(
            CellStore(job.store).read(spark), "row_key", "qualifier", "cell_value"
        )
        == replica.cells
    )
    assert (
        dict(collect_sorted(DocumentIndex(job.index).documents(spark))) == replica.index
    )
    assert collect_sorted(
        SkippedUpdates(job.missing_documents).read(spark), *LOG_POSITION_COLUMNS
    ) == sorted(replica.refused)
    assert collect_sorted(
        Changelog(job.changelog).read(spark), *LOG_POSITION_COLUMNS
    ) == sorted(replica.rows_after)
    assert collect_sorted(
        Quarantine(job.quarantine).read(spark).drop("reject_reason")
    ) == sorted(
        row
        for row in log
        if (row.log_partition, row.log_offset) not in replica.rows_after
    )


def test_restart_drill_handles_identical_offsets_and_raises_if_never_stopped(
    spark, tmp_path
):
    log = [
        record(5, make_change("I", str(partition)), partition)
        for partition in range(12)
    ]
    assert (
        cdc_replication_restart(spark, make_data_dir(tmp_path, change_log=log)).count()
        == 12
    )
    with pytest.raises(RuntimeError, match="never stopped"):
        cdc_replication_restart(spark, make_data_dir(tmp_path, change_log=log[:1]))


def test_preloaded_documents_are_not_reported_missing(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    topic.send(make_change("U", "loaded"), make_change("D", "unknown"))
    job = ReplicationJob(
        source=topic.source, **places("quarantine", "index", "missing_documents")
    )
    DocumentIndex(job.index).load_export(
        spark.createDataFrame([("loaded", "{}")], TABLE_SCHEMAS["index_docs"])
    )
    job.catch_up(spark)
    assert collect_sorted(SkippedUpdates(job.missing_documents).read(spark)) == [
        (0, 1, "unknown", "D", "document_missing")
    ]
    assert not (tmp_path / "quarantine").exists()


def test_history_tables_evolve_schema_without_rewriting_existing_files(
    spark, tmp_path, places
):
    topic = FileBackedTopic(tmp_path)
    topic.send({"table": "T", **make_change("I", "1", note=" ")}, None)
    job = HistoryTablesJob(source=topic.source, **places("output", "quarantine"))
    job.catch_up(spark)
    existing_files = {
        file: file.read_bytes()
        for file in (tmp_path / "output/tables").rglob("*.parquet")
    }
    edge_case_columns = {"Note": "x", "": None, "op_type": "y", "a.b `c`": "z"}
    topic.send(
        {"table": "T", **make_change("D", "1", **edge_case_columns)},
        {"table": "t" * 300, **make_change("U", "2")},
    )
    topic.send(make_change("U", "3"))
    job.catch_up(spark)

    tables = HistoryTables(job.output)
    assert collect_sorted(
        tables.read_as_json(spark), "log_offset", "source_table", "op_type", "row_json"
    ) == [
        (
            0,
            "T",
            "I",
            r'{"":null,"Note":null,"a.b `c`":null,"note":"\\N","op_type":null,"seq_no":"1"}',
        ),
        (
            2,
            "T",
            "D",
            r'{"":"\\N","Note":"x","a.b `c`":"z","note":null,"op_type":"y","seq_no":"1"}',
        ),
        (3, "t" * 300, "U", '{"seq_no":"2"}'),
        (4, None, "U", '{"seq_no":"3"}'),
    ]
    assert collect_sorted(tables.read(spark, "T"), "note", escape_name("Note")) == [
        (None, "x"),
        ("\\N", None),
    ]
    assert existing_files and all(
        file.read_bytes() == content for file, content in existing_files.items()
    )
    assert collect_sorted(Quarantine(job.quarantine).read(spark), "reject_reason") == [
        ("tombstone",)
    ]


def test_strict_job_fails_before_writing_targets_and_respects_restart_limit(
    spark, tmp_path, places
):
    topic = FileBackedTopic(tmp_path)
    topic.send(make_change("I", "1"), make_change("I", None))
    write_attempts = []
    job = ReplicationJob(
        source=topic.source,
        strict=True,
        before_write=lambda target, _: write_attempts.append(target),
        **places("quarantine", "store"),
    )
    with pytest.raises(StreamingQueryException, match="1 rejected records"):
        run_with_restarts(
            lambda: job.start(spark, until_caught_up=True), restarts=1, pause_seconds=0
        )
    assert write_attempts == ["quarantine", "quarantine"]
    assert collect_sorted(Quarantine(job.quarantine).read(spark), "reject_reason") == [
        ("missing_key",)
    ]


def test_job_reads_batch_once_for_all_targets_and_reports_validation_metrics(
    spark, tmp_path, places
):
    topic = FileBackedTopic(tmp_path)
    topic.send(make_change("I", "1"), make_change("U", "2"), None)
    job = ReplicationJob(
        source=topic.source, **places("quarantine", "store", "index", "changelog")
    )
    query = job.start(spark, until_caught_up=True)
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 3
    assert query.lastProgress.observedMetrics["verdicts"].asDict() == {
        "records": 3,
        "rejected": 1,
    }


def test_live_lookup_returns_row_state_at_or_after_change(spark, tmp_path):
    log = random_change_log(seed=8, size=120)
    data_dir = make_data_dir(
        tmp_path, change_log=log, store_cells=[("hot", "cf1", "kept", at(0), "old")]
    )
    enriched = {
        row[:2]: row[2:]
        for row in collect_sorted(cdc_lookup_live_store(spark, data_dir))
    }

    changes = list(parse_changes(log))
    rows_after = Replica(log).rows_after

    def drop_metadata_columns(row):
        return {
            name: value for name, value in row.items() if not name.startswith("op_")
        }

    assert enriched.keys() == rows_after.keys()
    for i, change in enumerate(changes):
        key, found, row_json = enriched[change.place]
        actual_row = json.loads(row_json)
        assert (key, found, actual_row["op_offset"]) == (
            change.key,
            True,
            str(change.record.log_offset),
        )
        assert actual_row.pop("kept", None) == ("old" if key == "hot" else None)
        assert drop_metadata_columns(actual_row) in [
            drop_metadata_columns(rows_after[later.place])
            for later in changes[i:]
            if later.key == key
        ]


def test_totals_reflect_group_changes_deletes_and_reinserts(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    job = TotalsJob(
        source=topic.source,
        source_table=SourceTable("T", "stage string, amount decimal(30,3)"),
        totals=Totals(["stage"], {"total": "amount"}),
        **places("row_states", "output"),
    )

    def get_totals_after(*changes):
        topic.send(*[{"table": "T", **change} for change in changes])
        job.catch_up(spark)
        return collect_sorted(job.result(spark))

    max_amount = "9" * 27 + ".999"
    assert get_totals_after(
        make_change("I", "1", stage="new", amount=max_amount),
        make_change("I", "2", stage="new"),
    ) == [("new", 2, Decimal(max_amount))]
    assert get_totals_after(make_change("U", "1", stage="done")) == [
        ("done", 1, Decimal(max_amount)),
        ("new", 1, None),
    ]
    assert get_totals_after(
        make_change("D", "1"), make_change("D", "2"), make_change("I", "2", amount="1")
    ) == [(None, 1, Decimal(1))]


def test_redelivered_changes_are_deduplicated_across_restarts(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    job = ChangeDeduplicationJob(source=topic.source, **places("output"))
    batches = [
        [("a", "007"), ("a", "7"), ("a", "x"), ("a", "9" * 38)],
        [("a", None), ("a", "x")],
        [("a", "07"), ("b", "7"), ("a", "9" * 38)],
    ]
    for batch in batches:
        topic.send(*[{**make_change("U", key), "pos": pos} for key, pos in batch])
        job.catch_up(spark)
    sent_records = collect_sorted(
        topic.source.files.stored(spark), "log_offset", "payload"
    )
    assert collect_sorted(job.cleaned_log.read(spark), "log_offset", "payload") == [
        sent_records[offset] for offset in (0, 2, 3, 4, 5, 7)
    ]


def test_changelog_consumer_counts_duplicate_and_out_of_order_records_once(
    spark, tmp_path, places
):
    log_df = make_log_df(
        spark, *[make_change("U", "1", note=str(offset)) for offset in range(11)]
    )
    published = collect_sorted(
        changelog_records(get_valid_changes(log_df)),
        "log_offset",
        "record_key",
        "record_json",
    )
    job = ChangelogConsumerJob(
        source=ParquetSource(str(tmp_path / "in"), RECORD_SCHEMA),
        **places("table", "ledger"),
    )
    for batch in (published[5:] * 2, published[:10]):
        add_data_file(tmp_path / "in", [row[1:] for row in batch], RECORD_SCHEMA)
        job.catch_up(spark)
    assert collect_sorted(
        job.cells.read(spark), "record_key", "qualifier", "cell_value", "writes"
    ) == [
        ("1", "note", "10", 11),
        ("1", "seq_no", "1", 11),
    ]


def test_failure_is_matched_once_regardless_of_stream_arrival_order(
    spark, tmp_path, places
):
    def write_failures(*failures):
        rows = [
            (failure_id, at(seconds), "d", 0, offset, 1, -1, None)
            for failure_id, offset, seconds in failures
        ]
        return add_data_file(
            tmp_path / "failures", rows, TABLE_SCHEMAS["index_failures"]
        )

    topic = FileBackedTopic(tmp_path)
    topic.send(make_change("I", "early"))
    failure_source = ParquetSource(
        write_failures((1, 0, 0), (1, 0, 0), (2, 1, 2), (3, None, 0)),
        TABLE_SCHEMAS["index_failures"],
    )
    job = FailureMatchJob(
        source=topic.source, failures=failure_source, **places("output")
    )
    job.catch_up(spark)
    topic.send(make_change("U", "late"))
    write_failures((1, 0, 0), (4, 0, 600), (5, 0, 600.000001), (6, 1, 0.5))
    job.catch_up(spark)
    assert collect_sorted(job.matches(spark), "failure_id", "row_key", "delay_ms") == [
        (1, "early", 0),
        (2, "late", 1000),
        (4, "early", 600_000),
    ]


def test_failure_match_evicts_state_older_than_watermark(spark, tmp_path, places):
    failure_source = ParquetSource(
        str(tmp_path / "failures"), TABLE_SCHEMAS["index_failures"]
    )
    job = FailureMatchJob(
        source=FolderTopic.at(str(tmp_path / "log")),
        failures=failure_source,
        **places("output"),
    )
    pre_epoch_seconds = -START_MS / 1000 - 5
    seconds_per_day = 86_400
    for offset, seconds in enumerate([pre_epoch_seconds, 0, 3 * seconds_per_day]):
        add_data_file(
            tmp_path / "log", [record(offset, make_change("I", "1"), seconds=seconds)]
        )
        add_data_file(
            tmp_path / "failures",
            [(offset, at(seconds + 1), "1", 0, offset, 1, -1, None)],
            failure_source.schema,
        )
        query = job.start(spark, until_caught_up=True)
        query.awaitTermination()
    assert collect_sorted(job.matches(spark), "failure_id", "delay_ms") == [
        (0, 1000),
        (1, 1000),
        (2, 1000),
    ]
    assert sorted(
        state.numRowsRemoved for state in query.lastProgress.stateOperators
    ) == [1, 2]


def test_completed_batches_commit_offsets_and_new_job_resumes_from_them(
    spark, tmp_path, places
):
    topic = FileBackedTopic(tmp_path)
    job = ReplicationJob(
        source=topic.source, group="g", **places("quarantine", "store", "commits")
    )
    topic.send(make_change("I", "1"), None)
    job.catch_up(spark)
    topic.send(make_change("I", "2"), None)
    with pytest.raises(StreamingQueryException):
        replace(job, strict=True).catch_up(spark)

    commits_df = ParquetSource(job.commits, TABLE_SCHEMAS["group_offsets"]).stored(
        spark
    )
    lag_df = compute_consumer_lag(commits_df, topic.source.files.stored(spark))
    assert collect_sorted(
        lag_df, "group_name", "topic", "next_offset", "lag_records"
    ) == [("g", "t", 2, 2)]

    new_paths = {
        name: f"{path}-2" for name, path in places("quarantine", "store").items()
    }
    new_job = ReplicationJob(
        source=topic.source, start_at=AtGroup("g", commits_df), **new_paths
    )
    new_job.catch_up(spark)
    assert collect_sorted(CellStore(new_job.store).read(spark), "row_key") == [("2",)]


@pytest.mark.parametrize(
    "settings",
    [
        {"group": "g"},
        {"missing_documents": "m"},
        {"enriched": "e"},
        {"index_fields": []},
    ],
)
def test_invalid_settings_raise_on_construction(settings):
    with pytest.raises(ValueError):
        ReplicationJob(source=None, progress="p", quarantine="q", **settings)
