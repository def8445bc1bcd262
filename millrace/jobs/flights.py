"""Job that publishes each flight's daily maximum altitude."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline

from millrace.jobs.base import FanOutJob
from millrace.operators.common.frames import latest
from millrace.operators.common.json_rows import decode_rows, to_unkeyed_records
from millrace.operators.common.rejects import accepted
from millrace.operators.flights import (
    FLIGHT_DAY_KEY,
    daily_max_altitude,
    merge_daily_maxima,
)
from millrace.sources.schemas import FLIGHT_REPORT_SCHEMA
from millrace.streaming.batches import Batch
from millrace.streaming.sinks import Sink, resolve_sink
from millrace.streaming.tables import MergeTable
from millrace.streaming.targets import RecordLog


@dataclass(frozen=True, kw_only=True)
class DailyAltitudeJob(FanOutJob):
    """Publishes the running maximum altitude to ``output`` for each flight and day present in a batch.

    The source is either typed reports or a topic of JSON reports. Running maxima are stored in a table next to
    the checkpoint, so the query is stateless and late reports are never dropped.
    """

    output: str | Sink
    numeric: bool = False

    record_schema: ClassVar[str] = FLIGHT_REPORT_SCHEMA

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            accepted(decode_rows(stream_df, FLIGHT_REPORT_SCHEMA))
            if "payload" in stream_df.columns
            else stream_df
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return daily_max_altitude(batch_df, self.numeric)

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        maxima_table = MergeTable(
            f"{self.progress_folder}/maxima",
            batch_df.schema,
            merge_daily_maxima,
            key=FLIGHT_DAY_KEY[0],
        )
        running_max_df = merge_daily_maxima(
            batch_df.unionByName(
                maxima_table.parts_of(batch_df.select(*FLIGHT_DAY_KEY), before=batch_id)
            )
        )
        self.write_targets(
            batch_df.sparkSession,
            batch_id,
            maxima=partial(maxima_table.write, batch_df, batch_id),
            output=partial(
                resolve_sink(self.output, RecordLog).write,
                to_unkeyed_records(running_max_df),
                batch_id,
            ),
        )


def get_latest_altitudes(records_df: DataFrame) -> DataFrame:
    """Parse the job's record log and return the latest record for each flight and day."""
    parsed_record = from_json(
        "record_json", "flight bigint, w_start timestamp, max_altitude string"
    )
    altitudes_df = records_df.select("batch_no", inline(array(parsed_record)))
    return latest(altitudes_df, ["flight", "w_start"], "batch_no").drop("batch_no")
