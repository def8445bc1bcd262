"""Tests for metric decoding, metric jobs and event-time processing."""

import json
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Observation
from pyspark.sql.functions import count

from millrace.jobs.drills import RestartDrill
from millrace.jobs.event_time import ClosedWindowJob, LateSplitJob, MonotonicTimeJob
from millrace.jobs.metrics import (
    MetricDualSinkJob,
    MetricReplayJob,
    MetricTailJob,
    MetricUpsertPublishJob,
    SqlPublishJob,
)
from millrace.operators.common.json_rows import decode_rows
from millrace.operators.logs.batching import OFFSETS_PER_PAGE
from millrace.operators.metrics.events import decode_metrics, increment_num
from millrace.plans.metrics.etl import metric_tail_from_latest
from millrace.plans.windows.event_time import window_global_batch
from millrace.sources.positions import Earliest, Latest
from millrace.sources.topics import FolderTopic
from millrace.streaming.batches import Batch
from millrace.streaming.sinks import ConsoleSink
from millrace.streaming.targets import DocumentLog, Quarantine, RecordLog
from tests.building import (
    START_MS,
    FileBackedTopic,
    add_data_file,
    at,
    make_data_dir,
    make_log_df,
    record,
    records,
    collect_sorted,
)


def make_metrics_at(*seconds):
    return [
        {"id": "m", "num": 1, "timestampOp": START_MS + round(second * 1000)}
        for second in seconds
    ]


def test_metrics_are_decoded_strictly_and_incremented_with_wraparound(spark):
    # The malformed payloads are synthetic test data.
    cases = [
        ({"id": "a", "num": 1, "extra": [True]}, "a", 2, None),
        ({"id": "b", "NUM": 1}, "b", None, None),
        ('{"id":1.50,"num":"-5"}', "1.50", -4, None),
        ({"num": 2**63 - 1}, None, -(2**63), None),
        ({"id": "c", "num": 2**63}, None, None, "malformed"),
        ({"id": "c", "num": 1.0}, None, None, "malformed"),
        ({"id": "c", "timestampOp": True}, None, None, "malformed"),
        ("c 1", None, None, "malformed"),
        (None, None, None, "tombstone"),
    ]
    decoded_df = increment_num(
        decode_metrics(make_log_df(spark, *[payload for payload, *_ in cases]))
    )
    assert collect_sorted(decoded_df, "log_offset", "id", "num", "reject_reason") == [
        (offset, *case[1:]) for offset, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "schema, error", [("Topic string", ValueError), ("tags array<string>", TypeError)]
)
def test_decode_rows_rejects_unsupported_schema(spark, schema, error):
    with pytest.raises(error):
        decode_rows(make_log_df(spark), schema)


def test_sql_job_supports_custom_statement_and_schema(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    topic.send(
        {"item": "a", "price": "2.5"},
        {"item": "b", "price": 0},
        {"price": 4},
        {"item": "c", "price": "free"},
    )
    statement = "SELECT upper(item) AS item, price * 2 AS doubled, log_offset FROM orders WHERE price > 0"
    job = SqlPublishJob(
        source=topic.source,
        table_name="orders",
        schema="item string, price double",
        statement=statement,
        **places("output"),
    )
    job.catch_up(spark)
    assert collect_sorted(
        RecordLog(job.output).read(spark), "record_key", "record_json"
    ) == [
        (None, '{"doubled":8.0,"log_offset":2}'),
        (None, '{"item":"A","doubled":5.0,"log_offset":0}'),
    ]


class FailAfterWriteSink(RecordLog):
    def write(self, df, batch):
        super().write(df, batch)
        raise RuntimeError("stopped before the progress was saved")


def test_windowed_sql_preserves_state_when_written_batch_is_retried(
    spark, tmp_path, places
):
    topic = FileBackedTopic(tmp_path)
    statement = "SELECT id, sum(num) AS total FROM metrics GROUP BY id, window(log_time, '3 seconds')"
    job = SqlPublishJob(
        source=topic.source,
        statement=statement,
        event_time="log_time",
        lateness="1 second",
        **places("output"),
    )
    topic.send({"id": "a", "num": 1}, {"id": "a", "num": 2})
    with pytest.raises(StreamingQueryException, match="stopped before"):
        replace(job, output=FailAfterWriteSink(job.output)).catch_up(spark)
    topic.send({"id": "a", "num": 4}, {"id": "a", "num": 8}, {"id": "a", "num": 16})
    job.catch_up(spark)
    assert collect_sorted(RecordLog(job.output).read(spark), "record_json") == [
        ('{"id":"a","total":7}',)
    ]


def test_replay_starts_at_timestamp_and_zero_disables_it(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    topic.send({"id": "old", "num": 1}, {"id": "new", "num": 1})
    job = MetricReplayJob(
        source=topic.source,
        replay_from_ms=START_MS + 1,
        **places("output", "quarantine"),
    )
    job.catch_up(spark)
    assert collect_sorted(job.metrics.read(spark), "id", "num") == [("new", 2)]
    assert replace(job, replay_from_ms=0).first_position() == Latest()


def test_console_sink_prints_all_rows_on_executors(spark, capsys):
    observation = Observation()
    ConsoleSink().write(
        spark.range(50).observe(observation, count("*").alias("rows")), Batch("s", 3)
    )
    assert (capsys.readouterr().out, observation.get) == ("", {"rows": 50})


def test_metric_sql_does_not_modify_session_temp_views(spark):
    spark.range(3).createTempView("metrics")
    try:
        assert collect_sorted(
            increment_num(decode_metrics(make_log_df(spark, {"num": 1}))), "num"
        ) == [(2,)]
        assert [view.viewName for view in spark.sql("SHOW VIEWS").collect()] == [
            "metrics"
        ]
        assert spark.table("metrics").count() == 3
    finally:
        spark.catalog.dropTempView("metrics")


def test_order_dependent_job_fails_on_out_of_order_offsets(spark, tmp_path, places):
    log_dir = add_data_file(tmp_path / "log", [record(2, {"timestampOp": 9000})])
    job = MonotonicTimeJob(source=FolderTopic.at(log_dir), **places("clocks", "output"))
    job.catch_up(spark)
    add_data_file(tmp_path / "log", [record(0, {"timestampOp": 5}, partition=1)])
    job.catch_up(spark)
    add_data_file(tmp_path / "log", [record(1, {"timestampOp": 1000})])
    with pytest.raises(
        StreamingQueryException, match="partition 0 delivered offset 1 after offset 2"
    ):
        job.catch_up(spark)
    assert collect_sorted(job.stamped.read(spark), "event_ms") == [(5,), (9000,)]


def test_tail_job_emits_new_metrics_on_processing_time_trigger(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    topic.send({"id": "before"})
    job = MetricTailJob(
        source=topic.source,
        interval="300 milliseconds",
        **places("output", "quarantine"),
    )
    query = job.start(spark)
    try:
        for metric_ids in (["a", "b"], ["c"]):
            query.processAllAvailable()
            topic.send(*[{"id": metric_id} for metric_id in metric_ids])
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.metrics.read(spark), "id", "batch_no") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


@pytest.mark.parametrize("start, first", [({}, 10), ({"start_at": Earliest()}, 0)])
def test_tail_plan_emits_metrics_from_starting_offset(spark, tmp_path, start, first):
    log = records(
        *[None if offset == 20 else {"id": "m", "num": offset} for offset in range(30)]
    )
    emitted_df = metric_tail_from_latest(
        spark, make_data_dir(tmp_path, metric_log=log), interval="1 second", **start
    )
    assert collect_sorted(emitted_df, "num", "batch_no") == [
        (offset, offset // 10) for offset in range(first, 30) if offset != 20
    ]


def test_restart_between_sink_writes_creates_no_duplicates(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    topic.send(
        {"id": "a", "num": 1, "ts": "kept"},
        {"id": "a", "num": 5},
        {"id": "a"},
        {"id": ""},
    )
    job = MetricDualSinkJob(
        source=topic.source, **places("store", "index", "quarantine")
    )
    drill = RestartDrill(job, "store", batch_number=0, restart_at=Earliest())
    drill.catch_up(spark)
    assert drill.stopped
    assert collect_sorted(
        job.stored_metrics(spark), "id", "num", "ts", "timestampOp"
    ) == [("a", 6, "kept", None)]
    assert collect_sorted(DocumentLog(job.index).read(spark), "doc_json") == [
        (f'{{"id":"a","num":{num}}}',) for num in (2, 6, "null")
    ]
    assert collect_sorted(
        Quarantine(job.quarantine).read(spark), "payload", "reject_reason"
    ) == [(b'{"id": ""}', "missing_key")]


def test_upsert_job_publishes_end_of_batch_row_for_each_metric(
    spark, tmp_path, places, eager_splitting
):
    topic = FileBackedTopic(tmp_path)
    job = MetricUpsertPublishJob(
        source=topic.source, **places("store", "output", "quarantine")
    )
    for batch in (
        [{"id": "a", "num": 1, "ts": ""}, {"id": "a", "num": 2}],
        [{"id": "a", "timestampOp": -1}, {"id": "b"}],
    ):
        topic.send(*batch)
        job.catch_up(spark)
    published = collect_sorted(
        RecordLog(job.output).read(spark), "batch_no", "record_json"
    )
    assert [
        (batch_no, json.loads(record_json)) for batch_no, record_json in published
    ] == [
        (0, {"id": "a", "num": 3, "ts": ""}),
        (0, {"id": "a", "num": 3, "ts": ""}),
        (1, {"id": "a", "timestampOp": -1, "num": 3, "ts": ""}),
        (1, {"id": "b"}),
    ]


def test_partition_watermark_persists_across_restarts(
    spark, tmp_path, places, eager_splitting
):
    topic = FileBackedTopic(tmp_path)
    job = MonotonicTimeJob(source=topic.source, **places("clocks", "output"))
    for timestamps in ([-(2**63), 1000, None, 9000], [2000, 12_000]):
        topic.send(*[{"timestampOp": timestamp} for timestamp in timestamps])
        job.catch_up(spark)
    assert [
        row[1:]
        for row in collect_sorted(
            job.stamped.read(spark), "log_offset", "event_ms", "watermark_ms", "moved"
        )
    ] == [
        (-(2**63), None, False),
        (1000, -4000, False),
        (9000, 4000, False),
        (9000, 4000, True),
        (12_000, 7000, False),
    ]


def test_closed_window_is_emitted_once_and_never_reopened(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    job = ClosedWindowJob(source=topic.source, **places("output"))
    topic.send(*make_metrics_at(1, 9.999, 15))
    job.catch_up(spark)
    assert collect_sorted(job.windows(spark), "window_start", "events") == [(at(0), 2)]
    topic.send(*make_metrics_at(2, 11, 34.999))
    job.catch_up(spark)
    assert collect_sorted(job.windows(spark), "window_start", "events") == [
        (at(0), 2),
        (at(10), 2),
    ]


def test_job_conf_is_applied_without_modifying_session_conf(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    topic.send(*make_metrics_at(1))
    original_conf = spark.conf.getAll
    query = ClosedWindowJob(
        source=topic.source, shuffle_partitions=2, **places("output")
    ).start(spark, True)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 2 and any(
        name.startswith("rocksdb") for name in state.customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_late_metrics_are_routed_to_side_output(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    job = LateSplitJob(source=topic.source, **places("clocks", "output", "late_output"))
    for seconds in ([14.999, 1, 15], [2, 10]):
        topic.send(*make_metrics_at(*seconds))
        job.catch_up(spark)
    assert collect_sorted(
        job.windows.read(spark), "window_start", "timely", "late", "timely_sum"
    ) == [
        (at(0), 1, 1, 1),
        (at(10), 3, 0, 3),
    ]
    assert collect_sorted(job.late_metrics.read(spark), "log_offset") == [(3,)]


def test_multi_page_batch_unpacks_to_original_records(spark, tmp_path, eager_splitting):
    log = [
        record(
            n * OFFSETS_PER_PAGE // 7,
            {"id": None, "num": n},
            n % 3,
            seconds=25 if n % 10 == 0 else 9.999,
        )
        for n in range(200)
    ]
    unpacked_df = window_global_batch(
        spark, make_data_dir(tmp_path, metric_log=[*log, record(1, "", 1)])
    )
    assert collect_sorted(unpacked_df, "log_offset", "log_partition", "num") == [
        (*log_record[:2], n) for n, log_record in enumerate(log)
    ]

    windows = defaultdict(list)
    for start, position, size, partition, offset in collect_sorted(
        unpacked_df,
        "window_start",
        "batch_position",
        "batch_size",
        "log_partition",
        "log_offset",
    ):
        assert (position, size) == (
            len(windows[start]),
            {at(0): 180, at(20): 20}[start],
        )
        assert all(
            offset > prev_offset
            for prev_partition, prev_offset in windows[start]
            if prev_partition == partition
        )
        windows[start].append((partition, offset))
