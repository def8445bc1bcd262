"""Tests for start positions, backlogs, Kafka options and ORC archives."""

import json
import math
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from millrace.jobs.archiving import ArchiveJob
from millrace.jobs.base import Job
from millrace.operators.common.nested import flatten_leaves
from millrace.sources.backlog import Backlog
from millrace.sources.orc import read_orc, write_orc
from millrace.sources.parquet import ParquetSource, table_source
from millrace.sources.positions import (
    AtGroup,
    AtOffsets,
    AtTime,
    Earliest,
    Latest,
    is_at_or_after_offsets,
)
from millrace.sources.schemas import LOG_SCHEMA, RECORD_SCHEMA, TABLE_SCHEMAS
from millrace.sources.topics import FolderTopic, KafkaTopic, from_kafka_columns
from millrace.streaming.sinks import KafkaSink
from tests.building import (
    START_MS,
    FileBackedTopic,
    add_data_file,
    make_arrow_table,
    at,
    make_data_dir,
    make_df,
    random_change_log,
    record,
    collect_sorted,
)
from tests.comparing import assert_same_result

TWO_PARTITION_RECORDS = [
    record(10, None, 0, seconds=1),
    record(20, None, 0, seconds=9),
    record(30, None, 0, seconds=2),
    record(10, None, 1, seconds=3),
    record(99, None, 0, seconds=9, topic="other"),
]


@dataclass(frozen=True, kw_only=True)
class RecordingSink(Job):
    batches: list = field(default_factory=list)

    def prepare(self, stream):
        return stream.select("log_offset", "log_partition")

    def writer(self, stream):
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: self.batches.append(collect_sorted(batch_df))
        )

    @property
    def seen(self):
        return sorted(position for batch in self.batches for position in batch)


def commits(spark):
    rows = [
        ("g", "t", 0, 31, at(1)),
        ("g", "t", 0, 11, at(2)),
        ("g", "t", 0, 25, at(2)),
        ("G", "t", 1, 0, at(3)),
        ("g", "gone", 1, 0, at(3)),
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["group_offsets"])


@pytest.mark.parametrize(
    "position, expected",
    [
        (lambda spark: Earliest(), [(10, 0), (10, 1), (20, 0), (30, 0)]),
        (lambda spark: AtOffsets({0: 15}), [(20, 0), (30, 0)]),
        (lambda spark: AtTime(START_MS + 9000), [(20, 0), (30, 0)]),
        (lambda spark: AtGroup("g", commits(spark)), [(30, 0)]),
    ],
    ids=["earliest", "offsets", "time", "group"],
)
def test_start_positions(spark, tmp_path, places, position, expected):
    job = RecordingSink(
        source=FolderTopic.at(
            add_data_file(tmp_path / "log", TWO_PARTITION_RECORDS), "t"
        ),
        start_at=position(spark),
        **places(),
    )
    job.catch_up(spark)
    assert job.seen == expected


def test_latest_skips_existing_records_and_restarts_resume_from_checkpoint(
    spark, tmp_path, places
):
    job = RecordingSink(
        source=FolderTopic.at(
            add_data_file(tmp_path / "log", TWO_PARTITION_RECORDS), "t"
        ),
        start_at=Latest(),
        **places(),
    )
    job.catch_up(spark)
    assert job.seen == []
    add_data_file(tmp_path / "log", [record(31, None, 0), record(0, None, 2)])
    job.catch_up(spark)
    replace(job, start_at=Earliest()).catch_up(spark)
    assert job.seen == [(0, 2), (31, 0)]


def test_parquet_source_rejects_start_position(spark, tmp_path):
    with pytest.raises(ValueError, match="not a topic"):
        ParquetSource(str(tmp_path), LOG_SCHEMA).subscribe(
            spark, Latest(), str(tmp_path)
        )


@pytest.mark.parametrize("cut", [Backlog.in_any_order, Backlog.in_log_order])
def test_backlog_delivers_each_record_once_across_batches(spark, tmp_path, places, cut):
    log = random_change_log(seed=6)
    backlog = cut(
        spark,
        table_source(make_data_dir(tmp_path, change_log=log), "change_log"),
        min_batches=4,
    )
    job = RecordingSink(source=backlog.topic, **places())
    backlog.play(job)
    assert job.seen == sorted(row[:2] for row in log) and len(job.batches) >= 4
    if cut == Backlog.in_log_order:
        assert [position for batch in job.batches for position in batch] == job.seen


@pytest.mark.parametrize("cut", [Backlog.in_any_order, Backlog.in_log_order])
@pytest.mark.parametrize("files", [1, 3])
def test_backlog_replay_deletes_only_its_temporary_copy(
    spark, tmp_path, places, cut, files
):
    for partition in range(files):
        add_data_file(
            tmp_path / "log", [record(offset, None, partition) for offset in range(4)]
        )
    backlog = cut(
        spark, ParquetSource(str(tmp_path / "log"), LOG_SCHEMA), min_batches=2
    )
    backlog.play(RecordingSink(source=backlog.topic, **places()))
    read_in_place = cut == Backlog.in_any_order and files == 3
    assert Path(backlog.source.path).exists() == read_in_place
    assert len(list((tmp_path / "log").iterdir())) == files


def test_ordered_backlog_has_bounded_file_count_and_same_batches_for_any_file_layout(
    spark, tmp_path
):
    log = [record(7, None, partition) for partition in range(120)]
    batches_by_layout = []
    for num_files in (1, 24):
        for file_index in range(num_files):
            log_dir = add_data_file(
                tmp_path / f"log{num_files}", log[file_index::num_files]
            )
        backlog = Backlog.in_log_order(spark, ParquetSource(log_dir, LOG_SCHEMA), 5, 5)
        assert len(list(Path(backlog.source.path).parent.rglob("*.parquet"))) <= 5 + 5
        job = RecordingSink(
            source=backlog.topic, progress=str(tmp_path / f"progress{num_files}")
        )
        backlog.play(job)
        batches_by_layout.append(job.batches)
    assert (
        batches_by_layout[0] == batches_by_layout[1]
        and list(map(len, batches_by_layout[0])) == [24] * 5
    )


def test_start_offset_filter_is_pushed_down_to_file_scan(spark, tmp_path, capsys):
    max_offset = 2**63 - 1
    log = [
        record(offset, None, partition)
        for offset in (-max_offset - 1, 5, max_offset)
        for partition in range(5)
    ]
    log_df = ParquetSource(
        add_data_file(tmp_path, [*log, record(0, None, 1, topic="other")]), LOG_SCHEMA
    ).stored(spark)
    filtered_df = log_df.filter(
        is_at_or_after_offsets(
            {("t", 0): 5, ("t", 1): max_offset, ("t", 3): max_offset + 1}
        )
    )
    unfiltered_positions = [
        (partition, offset)
        for partition in (2, 4)
        for offset in (-max_offset - 1, 5, max_offset)
    ]
    assert collect_sorted(filtered_df, "log_partition", "log_offset") == [
        (0, 5),
        (0, max_offset),
        (1, 0),
        (1, max_offset),
        *unfiltered_positions,
    ]
    filtered_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(log_offset,5)"
        in capsys.readouterr().out.partition("PushedFilters")[2]
    )


def test_archive_stores_each_record_once_and_supports_replay(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    topic.send(None, b"", b"\x00\xff")
    job = ArchiveJob(source=topic.source, **places("archive"))
    job.catch_up(spark)
    job.catch_up(spark)
    source_df = topic.source.files.stored(spark)
    assert collect_sorted(job.records(spark), *source_df.columns) == collect_sorted(
        source_df
    )
    assert (tmp_path / "archive/log_topic=t/log_day=2025-03-09").is_dir()

    replay_job = RecordingSink(
        source=FolderTopic.at(job.archive, "t"),
        start_at=AtTime(START_MS + 1000),
        progress=str(tmp_path / "replay"),
    )
    replay_job.catch_up(spark)
    assert replay_job.seen == [(1, 0), (2, 0)]


def test_start_positions_map_to_kafka_options(spark):
    topic = KafkaTopic("broker:9092", "t", partitions=2)
    assert topic.reader_options(Earliest()) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "t",
        "startingOffsets": "earliest",
    }
    assert topic.reader_options(Latest())["startingOffsets"] == "latest"
    assert (
        topic.reader_options(AtGroup("new", commits(spark)))["startingOffsets"]
        == "latest"
    )
    assert json.loads(
        topic.reader_options(AtGroup("g", commits(spark)))["startingOffsets"]
    ) == {"t": {"0": 25, "1": -1}}
    assert (
        topic.reader_options(AtTime(5)).items()
        >= {
            "startingTimestamp": "5",
            "startingOffsetsByTimestampStrategy": "latest",
        }.items()
    )
    with pytest.raises(ValueError, match="number of partitions"):
        KafkaTopic("broker:9092", "t").reader_options(AtOffsets({0: 1}))


def test_kafka_columns_are_mapped_on_read_and_write(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    assert collect_sorted(
        from_kafka_columns(make_df(spark, [(b"k", b"v", "t", 1, 2, at(3))], schema))
    ) == [record(2, b"v", 1, 3, b"k")]
    messages_df = KafkaSink("broker:9092", "out", partition=3).messages(
        make_df(spark, [(None, "{}"), ("k", "{}")], RECORD_SCHEMA)
    )
    assert collect_sorted(messages_df, "key", "value", "topic", "partition") == [
        (None, b"{}", "out", 3),
        (b"k", b"{}", "out", 3),
    ]


def test_kafka_sink_partitions_by_key_and_sorts_by_log_position(spark):
    rows = [
        (f"key{offset % 3}", str(offset), 0, offset) for offset in reversed(range(60))
    ]
    shuffled_df = make_df(
        spark, rows, f"{RECORD_SCHEMA}, log_partition int, log_offset bigint"
    ).repartition(5)
    messages = (
        KafkaSink("broker:9092", "out")
        .messages(shuffled_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({(row.key, row.task) for row in messages}) == 3
    assert [int(row.value) for row in messages if row.key == b"key1"] == list(
        range(1, 60, 3)
    )


def test_orc_round_trips_primitive_types_and_reads_columns_in_requested_order(
    spark, tmp_path
):
    schema = (
        "a boolean, b tinyint, c smallint, d int, e bigint, f float, g double, "
        "h binary, i string, j date, k timestamp, l decimal(5,2)"
    )
    timestamps = [
        datetime(2025, 11, 2, 5, 30, 0, 1, UTC),
        datetime(1960, 1, 1, 0, 0, 0, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 58, 500_000, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        datetime(1582, 10, 10, tzinfo=UTC),
        datetime(9999, 12, 30, 23, 59, 59, 999_999, UTC),
    ]
    rows = [
        (
            True,
            -128,
            32767,
            -(2**31),
            2**63 - 1,
            math.nan,
            -0.0,
            b"",
            "é",
            date(1901, 2, 3),
            ts,
            Decimal("-999.90"),
        )
        for ts in timestamps
    ]
    rows.append((None,) * 12)
    write_orc(make_df(spark, rows, schema), str(tmp_path / "orc"))
    assert_same_result(
        read_orc(spark, str(tmp_path / "orc")), make_arrow_table(rows, schema)
    )
    assert read_orc(spark, str(tmp_path / "orc"), ["l", 0, "c"]).columns == [
        "l",
        "a",
        "c",
    ]


def test_orc_round_trips_nested_timestamps_and_rejects_unrepresentable_dates(
    spark, tmp_path
):
    schema = "m map<timestamp,array<struct<t:timestamp,d:date>>>"
    ts = datetime(1969, 12, 31, 23, 59, 59, 7000, UTC)
    df = make_df(
        spark, [([(ts, [{"t": ts, "d": date(1582, 10, 4)}, None])],), (None,)], schema
    )
    write_orc(df, str(tmp_path / "orc"))
    assert (
        read_orc(spark, str(tmp_path / "orc")).dropna().collect()
        == df.dropna().collect()
    )
    with pytest.raises(Exception, match="can't hold the date 1582-10-10"):
        write_orc(
            make_df(spark, [(date(1582, 10, 10),)], "d date"), str(tmp_path / "refused")
        )


def test_flatten_leaves_distinguishes_null_from_empty_containers(spark):
    schema = "id int, s struct<a:int>, l array<struct<w:array<int>>>, m map<string,int>"
    df = make_df(
        spark,
        [
            (1, None, [], None),
            (2, {"a": None}, [None, {"w": [7, None]}, {"w": []}], {"": 3}),
        ],
        schema,
    )
    assert collect_sorted(flatten_leaves(df, ["id"])) == [
        (1, "l", "empty", None),
        (1, "m", "null", None),
        (1, "s", "null", None),
        (2, "l[0]", "null", None),
        (2, "l[1].w[0]", "value", "7"),
        (2, "l[1].w[1]", "null", None),
        (2, "l[2].w", "empty", None),
        (2, "m[]", "value", "3"),
        (2, "s.a", "null", None),
    ]
