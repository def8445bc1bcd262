"""Streaming jobs that incrementally maintain aggregates, including over late-arriving data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millrace.jobs.base import FanOutJob, Job
from millrace.operators import flights
from millrace.operators.cdc import profiles
from millrace.operators.cdc.changes import judge_changes, get_valid_changes
from millrace.operators.cdc.live_rows import SourceTable, Totals
from millrace.operators.common.frames import empty_dataframe
from millrace.operators.logs import batching
from millrace.operators.metrics import stats
from millrace.operators.metrics.events import decode_metric_events
from millrace.sources.schemas import FLIGHT_REPORT_SCHEMA, LOG_SCHEMA
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.tables import MergeTable

Transform = Callable[[DataFrame], DataFrame]

# Batch window durations. Metrics are batched across the whole stream, changes per partition.
METRIC_BATCH_SECONDS = 10
CHANGE_BATCH_SECONDS = 20


@dataclass(frozen=True)
class Summary:
    """A mergeable aggregation.

    ``parts`` maps input rows to partial aggregates, ``merge`` combines any partial aggregates, and
    the optional ``finish`` produces the final result at read time.
    """

    input_schema: str
    parts: Transform
    merge: Transform
    finish: Transform | None = None


CHANGE_ACTIVITY = Summary(
    LOG_SCHEMA,
    lambda log: profiles.to_activity_counts(judge_changes(log)),
    profiles.merge_activity,
)
CHANGE_BATCHES = Summary(
    LOG_SCHEMA,
    lambda log: batching.to_single_record_pages(
        get_valid_changes(log), CHANGE_BATCH_SECONDS, "op_type"
    ).drop("page_start"),
    partial(batching.merge_pages, keys=batching.PARTITION_BATCH_KEY),
    partial(batching.describe_partition_batches, window_seconds=CHANGE_BATCH_SECONDS),
)
METRIC_BATCHES = Summary(
    LOG_SCHEMA,
    lambda log: batching.to_single_record_pages(
        decode_metric_events(log), METRIC_BATCH_SECONDS, "id", "num"
    ),
    batching.merge_pages,
    batching.unpack_batches,
)
METRIC_DAYS = Summary(
    LOG_SCHEMA,
    lambda log: stats.to_daily_stats(decode_metric_events(log)),
    stats.merge_day_figures,
    stats.daily_rollup,
)
METRIC_SLIDING = Summary(
    LOG_SCHEMA,
    lambda log: stats.to_pane_stats(decode_metric_events(log)),
    stats.merge_pane_figures,
    stats.sliding_stats,
)
AIRCRAFT_STATES = Summary(
    FLIGHT_REPORT_SCHEMA,
    flights.sightings,
    flights.merge_sightings,
    flights.aircraft_states,
)
FLIGHT_LEGS = Summary(
    FLIGHT_REPORT_SCHEMA, flights.leg_pieces, flights.merge_leg_pieces, flights.legs
)

SUMMARIES = {
    "change-activity": CHANGE_ACTIVITY,
    "change-batches": CHANGE_BATCHES,
    "metric-batches": METRIC_BATCHES,
    "metric-days": METRIC_DAYS,
    "metric-sliding": METRIC_SLIDING,
    "aircraft-states": AIRCRAFT_STATES,
    "flight-legs": FLIGHT_LEGS,
}


@dataclass(frozen=True, kw_only=True)
class SummaryJob(Job):
    """Merges each micro-batch's partial aggregates for ``summary`` into ``table``.

    The job is stateless and needs no watermark, so it never drops late rows and has no state to
    exhaust executor memory. The cost of a micro-batch depends only on its own size.
    """

    summary: Summary
    table: str

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.summary.parts(stream)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            stream, MergeTable(self.table, stream.schema, self.summary.merge).write
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """Return the summary of all data processed so far."""
        schema = self.summary.parts(
            empty_dataframe(spark, self.summary.input_schema)
        ).schema
        merged = MergeTable(self.table, schema, self.summary.merge).read(spark)
        return self.summary.finish(merged) if self.summary.finish else merged


@dataclass(frozen=True, kw_only=True)
class TotalsJob(FanOutJob):
    """Maintains ``totals`` over the live rows of ``source_table`` in the ``output`` table.

    A partial update to a single column can move the whole row to another group, so row state is
    also persisted, in ``row_states``. Each micro-batch looks up only the rows it affects.
    """

    source_table: SourceTable
    totals: Totals
    row_states: str
    output: str

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.source_table.states_of(get_valid_changes(stream))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return self.source_table.merge(batch_df)

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        state_table = MergeTable(
            self.row_states,
            self.source_table.state_schema,
            self.source_table.merge,
            key="row_key",
        )
        adjustments = self._adjustments(
            state_table.parts_of(batch_df.select("row_key"), before=batch_id), batch_df
        )
        self.write_targets(
            batch_df.sparkSession,
            batch_id,
            row_states=partial(state_table.write, batch_df, batch_id),
            output=partial(
                MergeTable(self.output, adjustments.schema, self.totals.merge).write,
                adjustments,
                batch_id,
            ),
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """Return the totals as of the last completed micro-batch."""
        empty_states = empty_dataframe(spark, self.source_table.state_schema)
        schema = self._adjustments(empty_states, empty_states).schema
        return self.totals.result(
            MergeTable(self.output, schema, self.totals.merge).read(spark)
        )

    def _adjustments(self, old_states: DataFrame, new_states: DataFrame) -> DataFrame:
        return self.totals.adjustments(
            self.source_table.row_moves(old_states, new_states)
        )
