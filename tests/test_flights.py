"""Tests for flight jobs across multiple batches, including late-arriving reports."""

from millrace.jobs.flights import DailyAltitudeJob, get_latest_altitudes
from millrace.jobs.summaries import AIRCRAFT_STATES, FLIGHT_LEGS, SummaryJob
from millrace.sources.parquet import ParquetSource
from millrace.sources.schemas import FLIGHT_REPORT_SCHEMA
from millrace.streaming.targets import RecordLog
from tests.building import FileBackedTopic, add_data_file, at, collect_sorted

FIELDS = [column.split()[0] for column in FLIGHT_REPORT_SCHEMA.split(",")]


def report(seconds, **fields):
    return [
        ({"icao": "A1", "timestamp_verbose": at(seconds)} | fields).get(name)
        for name in FIELDS
    ]


def play(spark, job, tmp_path, *batches):
    for reports in batches:
        add_data_file(tmp_path / "reports", reports, FLIGHT_REPORT_SCHEMA)
        job.catch_up(spark)


def make_reports_source(tmp_path):
    return ParquetSource(str(tmp_path / "reports"), FLIGHT_REPORT_SCHEMA)


def test_late_report_republishes_daily_max_using_string_comparison(
    spark, tmp_path, places
):
    job = DailyAltitudeJob(source=make_reports_source(tmp_path), **places("output"))
    first_batch = [
        report(1, altitude="35000"),
        report(2, altitude=""),
        report(5 * 86_400, altitude=" "),
    ]
    play(
        spark,
        job,
        tmp_path,
        first_batch,
        [report(3, altitude="9000")],
        [report(4, altitude="100")],
    )
    assert collect_sorted(RecordLog(job.output).read(spark), "batch_no") == [
        (0,),
        (0,),
        (1,),
        (2,),
    ]
    assert not list(tmp_path.glob("progress/*/checkpoint/state"))
    assert collect_sorted(get_latest_altitudes(RecordLog(job.output).read(spark))) == [
        (None, at(0), "9000"),
        (None, at(5 * 86_400), " "),
    ]


def test_altitudes_from_json_topic_can_be_compared_numerically(spark, tmp_path, places):
    topic = FileBackedTopic(tmp_path)
    topic.send(
        *[
            {
                "flight": 7,
                "timestamp_verbose": "2025-03-09T01:00:00Z",
                "altitude": altitude,
            }
            for altitude in ("9000", "35000", "ground")
        ]
    )
    job = DailyAltitudeJob(source=topic.source, numeric=True, **places("output"))
    job.catch_up(spark)
    assert collect_sorted(
        RecordLog(job.output).read(spark), "record_key", "record_json"
    ) == [
        (
            None,
            '{"flight":7,"w_start":"2025-03-09T00:00:00.000000Z","max_altitude":35000}',
        )
    ]


def test_late_report_merges_two_flight_legs(spark, tmp_path, places):
    job = SummaryJob(
        source=make_reports_source(tmp_path), summary=FLIGHT_LEGS, **places("table")
    )
    play(
        spark,
        job,
        tmp_path,
        [
            report(0, altitude=" 0900"),
            report(3600, altitude="ground"),
            report(5400.000001),
        ],
    )
    assert len(collect_sorted(job.result(spark))) == 3
    play(spark, job, tmp_path, [report(1800), report(1800), report(1800, icao="")])
    assert collect_sorted(job.result(spark)) == [
        ("A1", at(0), at(3600), 4, 900),
        ("A1", at(5400.000001), at(5400.000001), 1, None),
    ]


def test_late_report_fills_missing_state_without_overwriting_newer_values(
    spark, tmp_path, places
):
    job = SummaryJob(
        source=make_reports_source(tmp_path), summary=AIRCRAFT_STATES, **places("table")
    )
    play(
        spark,
        job,
        tmp_path,
        [report(9, altitude="100", speed="", lat="9")],
        [report(1, altitude="200", speed="n/a", lat="1", lon="2")],
    )
    assert collect_sorted(job.result(spark)) == [
        ("A1", at(9), "100", "n/a", None, None, "1", "2")
    ]
