"""Plans that compute daily maximum altitudes, latest aircraft states and flight legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.flights import DailyAltitudeJob, get_latest_altitudes
from millrace.jobs.summaries import AIRCRAFT_STATES, FLIGHT_LEGS
from millrace.operators.flights import daily_peak_altitudes
from millrace.plans.inputs import (
    DEFAULT_MIN_BATCHES,
    build_backlog,
    build_job_paths,
    build_lookup_backlog,
    summarise,
)
from millrace.sources.parquet import read_table
from millrace.streaming.targets import RecordLog


def flight_daily_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each flight's daily maximum altitude string from the stream and return the latest records."""
    backlog = build_lookup_backlog(spark, data_dir, "flight_reports")
    job = DailyAltitudeJob(
        source=backlog.source, **build_job_paths(spark, "daily-altitude", "output")
    )
    backlog.play(job)
    return get_latest_altitudes(RecordLog(job.output).read(spark))


def flight_daily_max_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's daily maximum numeric altitude and the time it was reached."""
    return daily_peak_altitudes(read_table(spark, data_dir, "flight_reports"))


def flight_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sparse streamed reports into the latest state of each aircraft."""
    return summarise(
        spark,
        build_backlog(spark, data_dir, "flight_reports", DEFAULT_MIN_BATCHES),
        AIRCRAFT_STATES,
    )


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's streamed reports into flight legs, splitting on gaps longer than 30 minutes."""
    return summarise(
        spark, build_backlog(spark, data_dir, "flight_reports"), FLIGHT_LEGS
    )
