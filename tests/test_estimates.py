"""Accuracy tests that compare sketches with exact results and evaluate models on held-out data."""

import math
import random
import statistics
from collections import defaultdict

from millrace.plans.cdc.audits import cdc_distinct_keys, cdc_lag_percentiles
from millrace.plans.metrics.analysis import (
    HISTORY_END,
    metric_forecast,
    metric_quantiles,
)
from tests.building import (
    at,
    make_change,
    make_data_dir,
    record,
    records,
    collect_sorted,
)

DAY_MS = 86_400_000


def assert_near_quantiles(estimates, quantiles, values):
    sorted_values = sorted(values)
    rank_tolerance = 0.005 * len(values) + 1
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in [
            value
            for rank, value in enumerate(sorted_values, 1)
            if abs(rank - quantile * len(values)) <= rank_tolerance
        ]


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, tmp_path):
    rng = random.Random(1)
    log = []
    lags = defaultdict(list)
    for offset in range(9000):
        table, op_ts = rng.choice(["A", "A", None]), rng.choice(
            ["2025-3-9 1:00:00"] * 8 + ["2025-02-30 01:00:00", None]
        )
        delay_micros = round(rng.expovariate(1e-9))
        log.append(
            record(
                offset,
                {"table": table, "op_ts": op_ts, **make_change("U", "1")},
                seconds=3000 + delay_micros / 1e6,
            )
        )
        if op_ts == "2025-3-9 1:00:00":
            lags[table].append((delay_micros - 600_000_000) // 1000)

    actual = collect_sorted(
        cdc_lag_percentiles(
            spark, make_data_dir(tmp_path, change_log=[*log, record(-1, None)])
        )
    )
    assert [row[:4] for row in actual] == [
        (table, at(0).date(), len(lags[table]), max(lags[table]))
        for table in (None, "A")
    ]
    for table, *_, p50, p95, p99 in actual:
        assert_near_quantiles([p50, p95, p99], [0.5, 0.95, 0.99], lags[table])


def test_distinct_key_estimates_are_within_five_percent(spark, tmp_path):
    keys_by_day = [range(30_000), range(20_000, 35_000), [], [1, 1, " "]]
    day_key_pairs = [
        (day, str(key)) for day, keys in enumerate(keys_by_day) for key in keys
    ]
    log = [
        record(offset, make_change("D", key), seconds=day * 86_400)
        for offset, (day, key) in enumerate(day_key_pairs)
    ]
    actual = collect_sorted(
        cdc_distinct_keys(spark, make_data_dir(tmp_path, change_log=log))
    )
    expected = [(30_000, 30_000, 30_000), (15_000, 15_000, 35_000), (3, 2, 35_001)]
    for (table, _, change_count, *estimates), (
        expected_change_count,
        *exact_counts,
    ) in zip(actual, expected, strict=True):
        assert (table, change_count) == (None, expected_change_count)
        assert all(
            abs(estimate - exact) <= 0.05 * exact
            for estimate, exact in zip(estimates, exact_counts)
        )


def test_metric_quantiles_are_within_tolerance_with_exact_min_and_max(spark, tmp_path):
    rng = random.Random(2)
    values = {
        "busy": [rng.randint(-(10**6), 10**6) for _ in range(8000)]
        + [2**63 - 1, -(2**63) + 1],
        "once": [7],
    }
    payloads = [
        {"id": metric_id, "num": num}
        for metric_id, nums in values.items()
        for num in nums
    ]
    actual = collect_sorted(
        metric_quantiles(
            spark,
            make_data_dir(
                tmp_path,
                metric_log=records(
                    *payloads, {"id": "", "num": 1}, {"id": "once"}, None
                ),
            ),
        )
    )
    assert [row[:4] for row in actual] == [
        (metric_id, len(nums), min(nums), max(nums))
        for metric_id, nums in values.items()
    ]
    for metric_id, *_, p50, p90, p99 in actual:
        assert_near_quantiles([p50, p90, p99], [0.5, 0.9, 0.99], values[metric_id])


def test_forecast_beats_median_baseline_on_holdout_without_leakage(
    spark, tmp_path_factory
):
    rng, cutoff_ms, payloads = (
        random.Random(3),
        round(HISTORY_END.timestamp() * 1000),
        [],
    )
    series_params = {
        "big": (50_000, 0.5, 0),
        "small": (90, 0.4, 2),
        "negative": (-700, 0.3, 4),
        "flat": (0, 0, 0),
    }
    for metric_id, (level, amplitude, phase) in series_params.items():
        for _ in range(400):
            timestamp_ms = cutoff_ms + rng.randrange(-4 * DAY_MS, DAY_MS)
            num = round(
                level
                * (
                    1
                    + amplitude * math.sin(2 * math.pi * timestamp_ms / DAY_MS + phase)
                    + rng.gauss(0, 0.03)
                )
            )
            payloads.append(
                {
                    "id": metric_id,
                    "timestampOp": timestamp_ms,
                    "num": rng.choices(
                        [num, num * 20, 2**63 - 1, None], [95, 2, 1, 2]
                    )[0],
                }
            )
    payloads += [
        {"id": "rare", "timestampOp": cutoff_ms + delta_ms, "num": 1}
        for delta_ms in range(-4, 1)
    ]

    def run_forecast(metrics):
        data_dir = make_data_dir(
            tmp_path_factory.mktemp("metrics"), metric_log=records(*metrics)
        )
        return collect_sorted(
            metric_forecast(spark, data_dir),
            "log_offset",
            "id",
            "num",
            "baseline",
            "predicted",
        )

    forecasts = run_forecast(payloads)
    non_null_payloads = [payload for payload in payloads if payload["num"] is not None]
    for metric_id in series_params:
        metric_rows = [row[2:] for row in forecasts if row[1] == metric_id]
        assert len(metric_rows) == sum(
            payload["id"] == metric_id and payload["timestampOp"] >= cutoff_ms
            for payload in non_null_payloads
        )
        assert metric_rows[0][1] == statistics.median(
            payload["num"]
            for payload in non_null_payloads
            if payload["id"] == metric_id and payload["timestampOp"] < cutoff_ms
        )
        baseline_error, model_error = (
            statistics.median(
                abs(row[prediction_index] - row[0]) / max(1, abs(row[0]))
                for row in metric_rows
            )
            for prediction_index in (1, 2)
        )
        assert model_error <= 0.3 * baseline_error
    assert {row[1] for row in forecasts} == series_params.keys()

    masked_payloads = [
        (
            {**payload, "num": 0}
            if payload["timestampOp"] >= cutoff_ms and payload["num"] is not None
            else payload
        )
        for payload in payloads
    ]
    assert [row[-1] for row in run_forecast(masked_payloads)] == [
        row[-1] for row in forecasts
    ]
