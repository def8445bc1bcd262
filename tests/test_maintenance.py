"""Tests for purging, bulk loading, repartitioning, typed upserts and as-of joins."""

import random
import struct
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from millrace.functions.hashes import murmur2, partition_for_key
from millrace.jobs.loading import TypedUpsertJob
from millrace.jobs.maintenance import BulkLoadTask, PurgeTask, RepartitionTask
from millrace.operators.store.versions import join_rows_as_of
from millrace.plans.store.loads import store_typed_load, store_typed_upsert_job
from millrace.sources.parquet import ParquetSource, read_table, table_source
from millrace.sources.schemas import LOG_SCHEMA, TABLE_SCHEMAS
from millrace.streaming.targets import CellStore, Quarantine
from tests.building import (
    FileBackedTopic,
    Record,
    add_data_file,
    at,
    make_change,
    make_data_dir,
    make_df,
    random_change_log,
    records,
    collect_sorted,
)
from tests.replica import Replica, parse_changes


def flag(key, seconds, value="true"):
    return key, "info", "DELETE_FLAG", at(seconds), value


def test_purge_removes_only_expired_unused_soft_deletes_and_is_idempotent(
    spark, tmp_path
):
    cells = [
        flag("gone", 5),
        flag("gone", 5),
        ("gone", "info", "note", at(5), ""),
        ("gone", "cf1", "name", at(9), ""),
    ]
    cells += [
        flag("revived", 1),
        flag("revived", 2, "false"),
        flag("pending", 1),
        flag("recent", 10),
    ]
    cells += [flag("written", 1), ("written", "info", "note", at(2), "")]
    log = records(
        make_change("U", "pending"), make_change("I", "new"), make_change("X", "gone")
    )
    data_dir = make_data_dir(
        tmp_path,
        store_cells=cells,
        index_docs=[("gone", "{}"), ("stray", "{}")],
        change_log=log,
    )
    task = PurgeTask(
        stored_cells=table_source(data_dir, "store_cells"),
        stored_documents=table_source(data_dir, "index_docs"),
        log=table_source(data_dir, "change_log"),
        cutoff=at(10),
        output=str(tmp_path / "first"),
    )
    task.run(spark)
    assert collect_sorted(task.result(spark)) == [
        ("gone", at(5), "purged", 2, 1, False),
        ("pending", at(1), "in_use", 0, 1, False),
        ("recent", at(10), "too_recent", 0, 1, False),
        ("revived", None, "not_deleted", 0, 2, False),
        ("stray", None, "not_deleted", 0, 0, True),
        ("written", at(1), "in_use", 0, 2, False),
    ]
    purged_source = replace(task.stored_cells, path=f"{task.output}/cells")
    rerun_task = replace(
        task, stored_cells=purged_source, output=str(tmp_path / "second")
    )
    rerun_task.run(spark)
    assert set(collect_sorted(rerun_task.result(spark), "versions_removed")) == {(0,)}


@pytest.mark.parametrize("keys", [0, 3, 30_000])
def test_bulk_load_regions_are_balanced_contiguous_sorted_and_deduplicated(
    spark, tmp_path, keys
):
    rng = random.Random(keys)
    cells = [
        (
            f"{rng.randrange(keys)}{rng.choice(['', ' ', 'é'])}",
            family,
            name,
            at(second),
            "v" * (second % 50),
        )
        for second in range(keys)
        for family, name in [
            rng.choice([("info", "a"), ("info", "B"), ("", "a"), ("a/b", "")])
        ]
    ]
    source = table_source(
        make_data_dir(tmp_path, store_cells=cells + cells[:50]), "store_cells"
    )
    task = BulkLoadTask(stored_cells=source, regions=4, output=str(tmp_path / "load"))
    task.run(spark)

    rows = collect_sorted(task.result(spark))
    region_sizes = Counter()
    start_keys = {}
    for key, _, size, region, start_key in rows:
        region_sizes[region] += size
        assert (
            start_keys.setdefault(region, key) == start_key
            and region == len(start_keys) - 1
        )
    assert len({row[0] for row in rows}) == len(rows) and len(region_sizes) <= 4
    assert region_sizes.total() == sum(
        len("".join((*cell[:3], cell[4])).encode()) for cell in cells
    )
    assert all(
        size <= 1.1 * region_sizes.total() / 4 + max(row[2] for row in rows)
        for size in region_sizes.values()
    )

    written_cells = []
    for partition_dir in (tmp_path / "load/cells").glob("region_no=*/folder=*"):
        tables = [
            pq.ParquetFile(file).read() for file in sorted(partition_dir.glob("part-*"))
        ]
        partition_cells = [
            tuple(row.values()) for table in tables for row in table.to_pylist()
        ]
        assert partition_cells == sorted(
            partition_cells, key=lambda cell: (cell[0], cell[2], -cell[3].timestamp())
        )
        assert len({cell[1] for cell in partition_cells}) == 1
        written_cells += partition_cells
    assert sorted(written_cells) == sorted(cells)


def test_key_hashing_matches_kafka_partitioner(spark):
    signed_hashes = {
        "21": -973932308,
        "foobar": -790332482,
        "a-little-bit-long-string": -985981536,
        "abc": 479470107,
    }
    keys_df = make_df(spark, [(key,) for key in signed_hashes], "key string")
    actual = dict(collect_sorted(keys_df, "key", murmur2(col("key").cast("binary"))))
    assert actual == {key: value % 2**32 for key, value in signed_hashes.items()}
    assert collect_sorted(spark.range(1), partition_for_key(lit("70001"), 24)) == [
        (12,)
    ]


def test_repartition_preserves_replay_result_and_skips_no_unread_records(
    spark, tmp_path, eager_splitting
):
    log = random_change_log(seed=5)
    committed_offset = 150**5
    commits = [
        ("g", "t", 0, 0, at(1)),
        ("g", "t", 0, committed_offset, at(2)),
        ("other", "t", 1, 0, at(2)),
    ]
    data_dir = make_data_dir(tmp_path, change_log=log, group_offsets=commits)
    sources = {
        "log": table_source(data_dir, "change_log"),
        "group_commits": table_source(data_dir, "group_offsets"),
    }
    task = RepartitionTask(
        **sources,
        group="g",
        new_topic="new",
        new_partitions=30,
        output=str(tmp_path / "out"),
    )
    task.run(spark)

    offset_mapping = {row[:2]: row[2:] for row in collect_sorted(task.result(spark))}
    ordered_changes = list(parse_changes(log))
    assert (
        len(offset_mapping)
        == len(ordered_changes)
        == len(log) - spark.read.parquet(f"{task.output}/quarantine").count()
    )
    counts = Counter()
    first_unread = {}
    partition_by_key = {}
    for change in ordered_changes:
        key, partition, offset, is_unread, _ = offset_mapping[change.place]
        assert (key, partition, offset) == (
            change.key,
            partition_by_key.setdefault(key, partition),
            counts[partition],
        )
        assert is_unread == (
            change.place[0] == 0 and change.place[1] >= committed_offset
        )
        counts[partition] += 1
        if is_unread:
            first_unread.setdefault(partition, offset)
    resume_offsets = {
        partition: first_unread.get(partition, counts[partition])
        for partition in range(30)
    }
    assert (
        dict(
            collect_sorted(
                spark.read.parquet(f"{task.output}/commits"),
                "log_partition",
                "next_offset",
            )
        )
        == resume_offsets
    )
    assert first_unread and all(
        row[4] == resume_offsets[row[1]] for row in offset_mapping.values()
    )

    replayed = Replica(
        [
            Record(*row)
            for row in collect_sorted(
                ParquetSource(f"{task.output}/log", LOG_SCHEMA).stored(spark)
            )
        ]
    )
    assert (replayed.store, replayed.index) == (Replica(log).store, Replica(log).index)


def test_as_of_join_has_microsecond_precision(spark):
    versions = [("k", "info", "b", at(1), "first")] * 2 + [
        ("k", "info", "b", at(3), ""),
        flag("k", 2),
    ]
    versions.append(("k", "cf1", "name", at(0), "other family"))
    events = [
        (1, "k", at(0.999999)),
        (2, "k", at(1)),
        (3, "k", at(2.5)),
        (4, "k", at(2.5)),
        (5, "k", at(99)),
    ]
    events += [(6, "k ", at(9)), (7, None, at(9)), (8, "k", None)]
    joined_df = join_rows_as_of(
        make_df(spark, events, "id int, key string, time timestamp"),
        make_df(spark, versions, TABLE_SCHEMAS["store_cells"]),
        "key",
        "time",
    )
    soft_deleted = (at(2), '{"DELETE_FLAG":"true","b":"first"}')
    unmatched = (None, None)
    expected = [
        unmatched,
        (at(1), '{"b":"first"}'),
        soft_deleted,
        soft_deleted,
        (at(3), '{"DELETE_FLAG":"true","b":""}'),
    ]
    assert collect_sorted(joined_df) == [
        (*event, *row)
        for event, row in zip(events, expected + [unmatched] * 3, strict=True)
    ]


def test_typed_upsert_keeps_latest_version_per_cell_across_restarts(
    spark, tmp_path, places
):
    schema = "code string, version bigint, count int, note string, day date"
    source_dir = add_data_file(
        tmp_path / "rows",
        [("a", 5, None, "", None), ("", 6, 1, "keyless", None)],
        schema,
    )
    options = {
        "schema": schema,
        "key": "code",
        "order": "version",
        "columns": ["count", "note"],
        "family": "f",
    }
    job = TypedUpsertJob(
        source=ParquetSource(source_dir, schema),
        **options,
        **places("store", "quarantine"),
    )
    job.catch_up(spark)
    add_data_file(tmp_path / "rows", [("a", 4, -2, "older", None)], schema)
    job.catch_up(spark)
    cells_df = CellStore(job.store, "binary").read(spark).drop("seq")
    assert collect_sorted(cells_df) == [
        ("a", "f", "count", b"\xff\xff\xff\xfe"),
        ("a", "f", "note", b""),
    ]
    assert collect_sorted(Quarantine(job.quarantine, schema).read(spark)) == [
        ("", 6, 1, "keyless", None, "missing_key")
    ]

    for invalid_options in (
        {"key": "unknown"},
        {"columns": ["day"]},
        {"columns": None},
        {"order": "note"},
    ):
        with pytest.raises((ValueError, TypeError)):
            replace(job, **invalid_options)


def test_typed_upsert_reads_json_from_topic(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    topic.send({"id": 7}, {"id": "seven"})
    job = TypedUpsertJob(
        source=topic.source,
        schema="id int",
        key="id",
        order="id",
        **places("store", "quarantine"),
    )
    job.catch_up(spark)
    assert collect_sorted(
        CellStore(job.store, "binary").read(spark), "row_key", "cell_value"
    ) == [("7", b"\0\0\0\7")]
    assert collect_sorted(Quarantine(job.quarantine).read(spark), "reject_reason") == [
        ("malformed",)
    ]


def test_streaming_upsert_matches_batch_load(spark, small_tables):
    cells_df = store_typed_upsert_job(spark, small_tables)
    by_source_df = cells_df.filter(
        "target_name = 'by_source' AND cell_family = 'info'"
    ).drop("target_name", "cell_family")
    assert collect_sorted(by_source_df) == collect_sorted(
        store_typed_load(spark, small_tables)
    )

    encoders = {
        "archive_id": struct.Struct(">q").pack,
        "exposure": struct.Struct(">d").pack,
        "seq_no": str.encode,
    }
    assert collect_sorted(
        cells_df.filter("target_name = 'by_check'").drop("target_name")
    ) == sorted(
        (str(row.archive_id), "cf1", name, encode(row[name]).hex().upper())
        for row in read_table(spark, small_tables, "archive_rows")
        .select(*encoders)
        .collect()
        for name, encode in encoders.items()
        if row[name] is not None
    )
