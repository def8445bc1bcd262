"""Plans that compute metric statistics and fit models."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.alerts import SpikeScoringJob
from millrace.jobs.summaries import METRIC_DAYS, METRIC_SLIDING
from millrace.operators.metrics import stats
from millrace.operators.metrics.models import (
    fit_baselines,
    fit_daily_cycles,
    forecast,
    is_training_row,
    observations,
)
from millrace.plans.inputs import (
    DEFAULT_MIN_BATCHES,
    build_backlog,
    build_job_paths,
    read_metrics,
    summarise,
)
from millrace.scratch import materialize, save_table, scratch_folder

HISTORY_END = datetime(2025, 3, 11, tzinfo=UTC)


def metric_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statistics per metric and local day, updating them as late events arrive."""
    return summarise(
        spark,
        build_backlog(spark, data_dir, "metric_log", DEFAULT_MIN_BATCHES),
        METRIC_DAYS,
    )


def metric_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per metric over five-minute windows that slide every minute."""
    return summarise(
        spark, build_backlog(spark, data_dir, "metric_log"), METRIC_SLIDING
    )


def metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's median and upper percentiles for setting alert thresholds."""
    return stats.estimate_quantiles(read_metrics(spark, data_dir))


def metric_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than six hours for each metric, including ongoing gaps."""
    return stats.find_reporting_gaps(read_metrics(spark, data_dir))


def metric_anomaly_baseline(
    spark: SparkSession, data_dir: str, history_end: datetime = HISTORY_END
) -> DataFrame:
    """Fit and save each metric's baseline level and spread, then score the stream for spikes from ``history_end``."""
    backlog = build_backlog(spark, data_dir, "metric_log")
    job = SpikeScoringJob(
        source=backlog.topic,
        score_from_ms=round(history_end.timestamp() * 1000),
        **build_job_paths(spark, "spikes", "baselines", "output"),
    )
    training_df = materialize(
        observations(read_metrics(spark, data_dir)).filter(
            is_training_row(history_end)
        ),
        "history",
    )
    save_table(fit_baselines(training_df), job.baselines)
    backlog.play(job)
    return job.scores.read(spark)


def metric_forecast(
    spark: SparkSession, data_dir: str, history_end: datetime = HISTORY_END
) -> DataFrame:
    """Fit and save each metric's daily seasonality, then forecast later values using only their timestamps."""
    observations_df = materialize(
        observations(read_metrics(spark, data_dir)), "observations"
    )
    model = save_table(
        fit_daily_cycles(observations_df.filter(is_training_row(history_end))),
        scratch_folder(spark, "daily-cycles"),
    )
    return forecast(observations_df.filter(~is_training_row(history_end)), model)
