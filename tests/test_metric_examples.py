"""Tests for the metric plans, using small logs with hand-computed expected results."""

from datetime import date

import pytest

from millrace.plans.metrics import analysis
from millrace.plans.store.loads import store_mapped_load
from millrace.plans.windows.event_time import watermark_delay_profile
from tests.building import START_MS, at, make_data_dir, record, records, collect_sorted

HOUR, LARGEST = 3600, 2**63 - 1


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, log: collect_sorted(
        plan(spark, make_data_dir(tmp_path, metric_log=log))
    )


def make_metric(seconds, num=None, name="m"):
    return {"id": name, "num": num, "timestampOp": START_MS + round(seconds * 1000)}


def test_daily_rollup_splits_at_local_midnight_and_sums_exactly(run):
    same_day = [
        make_metric(5, LARGEST),
        make_metric(5, 7),
        make_metric(9),
        make_metric(1, LARGEST),
    ]
    log = records(
        make_metric(16 * HOUR),
        *same_day,
        make_metric(1, 1, name=""),
        {"id": "m", "num": 1, "timestampOp": 0},
    )
    assert run(analysis.metric_daily_rollup, log) == [
        ("m", date(2025, 3, 9), 4, 3, 7, LARGEST, 2 * LARGEST + 7, 7),
        ("m", date(2025, 3, 10), 1, 0, None, None, None, None),
    ]


def test_metric_falls_in_exactly_five_sliding_windows(run):
    actual = run(
        analysis.metric_sliding_stats,
        records(make_metric(59.999, 2), make_metric(60, LARGEST), make_metric(61)),
    )
    assert actual == [
        ("m", at(-240), 1, 2, 2, 2.0),
        *[("m", at(start), 2, 2, LARGEST, 2.0**62) for start in (-180, -120, -60, 0)],
        ("m", at(60), 1, LARGEST, LARGEST, 2.0**63),
    ]


def test_gaps_must_exceed_six_hours_and_can_be_open_ended(run):
    log = records(
        make_metric(12 * HOUR + 0.001),
        make_metric(0),
        make_metric(6 * HOUR),
        make_metric(6 * HOUR),
        make_metric(HOUR, name="dead"),
    )
    assert run(analysis.metric_silence_gaps, log) == [
        ("dead", at(HOUR), None, 11 * HOUR * 1000 + 1),
        ("m", at(6 * HOUR), at(12 * HOUR + 0.001), 6 * HOUR * 1000 + 1),
    ]


def test_anomalies_are_scored_against_saved_median_baselines(spark, run, written):
    history = (
        [make_metric(1, num) for num in (1, 2, 4, 6, 9, 1000)]
        + [make_metric(1, 3, "flat")] * 5
        + [make_metric(1, 3, "new")] * 4
    )
    recent_metrics = [
        make_metric(48 * HOUR, *args)
        for args in [(12, "m"), (-30, "m"), (99, "flat"), (99, "new")]
    ]
    assert [
        row[2:]
        for row in run(
            analysis.metric_anomaly_baseline, records(*recent_metrics, *history)
        )
    ] == [
        ("m", 12, 5.0, 3.5, pytest.approx(1.349), False),
        ("m", -30, 5.0, 3.5, pytest.approx(-6.745), True),
        ("flat", 99, 3.0, 0.0, None, False),
        ("new", 99, None, None, None, False),
    ]
    baselines_df = spark.read.parquet(str(written("spikes") / "baselines"))
    assert collect_sorted(baselines_df, "id", "center", "spread") == [
        ("flat", 3.0, 0.0),
        ("m", 5.0, 3.5),
    ]


def test_metric_is_late_only_beyond_watermark_delay_within_its_partition(run):
    log = [
        *records(
            make_metric(10),
            make_metric(9),
            make_metric(4.999, name=None),
            make_metric(11),
        ),
        record(9, make_metric(0), partition=1),
    ]
    actual = run(watermark_delay_profile, log)
    late_counts_by_delay = {0: 2, 1000: 1, 5000: 1, 60_000: 0, 3_600_000: 0}
    assert actual[:5] == [
        (0, delay, 4, count, count / 4, 5001)
        for delay, count in late_counts_by_delay.items()
    ]
    assert actual[5:] == [(1, delay, 1, 0, 0.0, 0) for delay in late_counts_by_delay]


def test_positional_load_accepts_or_quarantines_entire_rows(spark, run, written):
    log = records(
        {"id": "a", "num": 5, "ts": "old"},
        {"id": "a", "ts": " é"},
        {"id": "a", "num": 6},
        {"id": "A", "num": -2, "ts": ""},
        {"id": "", "num": 1, "ts": "keyless"},
    )
    assert run(store_mapped_load, log) == [
        ("A", "age", ""),
        ("A", "name", "FFFFFFFFFFFFFFFE"),
        ("a", "age", "20C3A9"),
        ("a", "name", "0000000000000000"),
    ]
    quarantined_df = spark.read.parquet(
        str(written("mapped-load") / "rows/verdict=quarantine")
    )
    assert collect_sorted(quarantined_df, "log_offset", "payload") == [
        (2, log[2].payload),
        (4, log[4].payload),
    ]
