"""Start positions for reading a topic.

A start position applies only to a job's first run. Later runs resume from the checkpoint.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, timestamp_millis

from millrace.functions.numbers import WIDE_INTEGER
from millrace.operators.common.frames import any_of
from millrace.operators.logs.records import (
    TOPIC_PARTITION_KEY,
    offset_for_time,
    group_positions,
)

# Starting offsets keyed by (topic, partition). There is one entry per partition, regardless of log size.
Offsets = dict[tuple[str, int], int]

_MAX_OFFSET = 2**63 - 1


@dataclass(frozen=True)
class StartPosition:
    """A strategy for choosing starting offsets. Partitions it doesn't cover start at the latest or earliest offset."""

    others_start_at_end: ClassVar[bool] = True
    knows_offsets: ClassVar[bool] = False

    def known_offsets(self, topics: set[str]) -> Offsets:
        """Return the offsets for ``topics`` that can be determined without scanning the log."""
        return {}

    def found_offset(self) -> Column:
        """Return an aggregate expression that evaluates to a partition's starting offset, or null."""
        return lit(None)

    def resolve(self, log_df: DataFrame) -> Offsets:
        """Resolve starting offsets against a stored log. Omitted partitions are read from the beginning."""
        known_offsets = (
            self.known_offsets(_collect_topics(log_df)) if self.knows_offsets else {}
        )
        if known_offsets:
            known_keys = [f"{partition} {topic}" for topic, partition in known_offsets]
            log_df = log_df.filter(
                ~concat_ws(" ", "log_partition", "topic").isin(known_keys)
            )
        offset = col("log_offset")
        fallback = (
            F.max(offset).cast(WIDE_INTEGER) + 1
            if self.others_start_at_end
            else F.min(offset)
        )
        offset_rows = (
            log_df.groupBy(*TOPIC_PARTITION_KEY)
            .agg(coalesce(self.found_offset(), fallback))
            .collect()
        )
        return {
            (topic, partition): int(start) for topic, partition, start in offset_rows
        } | known_offsets


@dataclass(frozen=True)
class Earliest(StartPosition):
    """Start at the earliest retained offset of each partition."""

    others_start_at_end: ClassVar[bool] = False

    def resolve(self, log_df: DataFrame) -> Offsets:
        return {}


@dataclass(frozen=True)
class Latest(StartPosition):
    """Read only records that arrive after the job first starts."""


@dataclass(frozen=True)
class AtOffsets(StartPosition):
    """Start at explicit offsets, keyed by partition number."""

    offsets: Mapping[int, int]

    knows_offsets: ClassVar[bool] = True

    def known_offsets(self, topics: set[str]) -> Offsets:
        return {
            (topic, partition): offset
            for topic in topics
            for partition, offset in self.offsets.items()
        }


@dataclass(frozen=True)
class AtGroup(StartPosition):
    """Start at a consumer group's committed offsets, read from the ``commits`` table."""

    name: str
    commits: DataFrame

    knows_offsets: ClassVar[bool] = True

    def known_offsets(self, topics: set[str]) -> Offsets:
        commits_df = self.commits.filter(
            (col("group_name") == self.name) & col("topic").isin(*topics)
        )
        return {
            (row.topic, row.log_partition): row.next_offset
            for row in group_positions(commits_df).collect()
        }


@dataclass(frozen=True)
class AtTime(StartPosition):
    """Start at each partition's first record at or after ``epoch_ms``, reading later offsets whatever their time."""

    epoch_ms: int

    def found_offset(self) -> Column:
        return offset_for_time(timestamp_millis(lit(self.epoch_ms)))


def is_at_or_after_offsets(offsets: Offsets) -> Column:
    """Return a predicate matching records at or after their partition's starting offset, or in unlisted partitions.

    Uses only simple comparisons, so predicate pushdown can skip older records using file statistics.
    """
    partition = col("log_partition")
    offset = col("log_offset")
    predicate = lit(True)
    for topic in sorted({topic for topic, _ in offsets}):
        starts = {p: start for (t, p), start in sorted(offsets.items()) if t == topic}
        gaps = [
            partition.between(low + 1, high - 1)
            for low, high in itertools.pairwise(starts)
            if high > low + 1
        ]
        unlisted = [
            col("topic") != topic,
            partition < min(starts),
            partition > max(starts),
            *gaps,
        ]
        in_range = [
            (partition == p) & (offset >= start)
            for p, start in starts.items()
            if start <= _MAX_OFFSET
        ]
        predicate &= any_of(unlisted + in_range)
    return predicate


def _collect_topics(log_df: DataFrame) -> set[str]:
    return {topic for (topic,) in log_df.select("topic").distinct().collect()}
