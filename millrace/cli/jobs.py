"""Build jobs from CLI options. Options are generated from each job's dataclass fields to keep the two in sync."""

from __future__ import annotations

import argparse
import dataclasses
import json
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from millrace.files import HadoopFileSystem
from millrace.jobs import (
    alerts,
    archiving,
    deduplication,
    event_time,
    flights,
    loading,
    maintenance,
    metrics,
    replication,
    summaries,
)
from millrace.jobs.base import Job
from millrace.operators.cdc.live_rows import SourceTable, Totals
from millrace.operators.index.bulk import REQUEST_SIZE
from millrace.sources import schemas
from millrace.sources.parquet import ParquetSource
from millrace.sources.positions import (
    AtGroup,
    AtOffsets,
    AtTime,
    Earliest,
    Latest,
    StartPosition,
)
from millrace.sources.topics import FolderTopic, KafkaTopic, Source
from millrace.streaming.services import HttpEndpoint, SearchCluster, WideColumnGateway
from millrace.streaming.sinks import KafkaSink, Sink

JOBS: dict[str, type[Job]] = {
    "replicate": replication.ReplicationJob,
    "replicate-routed": replication.RoutedReplicationJob,
    "land-history": replication.HistoryTablesJob,
    "look-up": replication.LookupJob,
    "filter-resends": deduplication.ChangeDeduplicationJob,
    "consume-changelog": deduplication.ChangelogConsumerJob,
    "keep-totals": summaries.TotalsJob,
    "summarise": summaries.SummaryJob,
    "archive": archiving.ArchiveJob,
    "match-failures": alerts.FailureMatchJob,
    "sql-publish": metrics.SqlPublishJob,
    "metric-tail": metrics.MetricTailJob,
    "metric-replay": metrics.MetricReplayJob,
    "metric-dual-sink": metrics.MetricDualSinkJob,
    "metric-upsert-publish": metrics.MetricUpsertPublishJob,
    "metric-spikes": alerts.SpikeScoringJob,
    "closed-windows": event_time.ClosedWindowJob,
    "monotonic-time": event_time.MonotonicTimeJob,
    "late-split": event_time.LateSplitJob,
    "daily-altitude": flights.DailyAltitudeJob,
    "load-rows": loading.TypedUpsertJob,
    "load-students": loading.StudentLoadJob,
    "load-lines": loading.DelimitedLoadJob,
}

# One-off batch tasks over stored data.
TASKS: dict[str, type[maintenance.Task]] = {
    "purge": maintenance.PurgeTask,
    "bulk-load": maintenance.BulkLoadTask,
    "repartition": maintenance.RepartitionTask,
}

# Maps each Parquet source setting to the table whose schema its files must match.
_TABLE_SETTINGS = {
    "routes": "table_routes",
    "stored_cells": "store_cells",
    "stored_documents": "index_docs",
    "failures": "index_failures",
    "log": "change_log",
    "group_commits": "group_offsets",
}

# Parsers for option values, keyed by the setting's type annotation.
_SETTING_PARSERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "str | Sink": str,
    "int": int,
    "float": float,
    "datetime": datetime.fromisoformat,
    "Sequence[str]": lambda text: text.split(","),
    "SourceTable": lambda text: SourceTable(**json.loads(text)),
    "Totals": lambda text: Totals(**json.loads(text)),
}

# Help text for settings shared by several jobs. Job-specific settings are described in the job's docstring.
_SETTING_DESCRIPTIONS = {
    "progress": "the folder for saved progress",
    "interval": "the time between micro-batches",
    "shuffle_partitions": "how many tasks share a shuffle, and the job's state if it has any",
    "quarantine": "the folder for rejected records",
    "strict": "stop at the first rejected record",
    "group": "the consumer group as which to write to --commits",
    "store": "the wide-column store",
    "index": "the search index",
    "changelog": "the flat changelog",
    "key_columns": "the columns that make up a row's key",
    "key_separator": "what stands between the parts of a key",
    "family": "the column family to write",
    "index_fields": "the fields of the index's documents",
}
_SERVICE_URL_FORMATS = {
    "store": "http(s)://HOST/TABLE",
    "index": "http(s)://HOST/INDEX",
}


def add_job_options(parser: argparse.ArgumentParser, job_class: type[Job]) -> None:
    """Add the source, connector and job-specific options to the parser."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--folder", help="read the Parquet files that arrive in this folder"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="read from these Kafka brokers"
    )
    parser.add_argument("--topic", help="the topic to read")
    parser.add_argument(
        "--partitions",
        type=int,
        help="the Kafka topic's number of partitions, to start at offsets",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="the most files, or Kafka records, in one micro-batch",
    )
    parser.add_argument(
        "--start",
        help="earliest, latest, time:EPOCH_MS, offsets:0=17,1=40 or group:NAME",
    )
    parser.add_argument("--commits", help="the table of consumer groups' commits")
    parser.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop after the input that is there now",
    )
    parser.add_argument(
        "--restarts",
        type=int,
        default=4,
        help="how often a failed job is started again",
    )
    passthrough = {
        "action": "append",
        "default": [],
        "type": _parse_connector_option,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--source-option",
        help="a setting to hand on to the source's connector",
        **passthrough,
    )
    parser.add_argument(
        "--sink-option",
        help="a setting to hand on to the connector of a Kafka target",
        **passthrough,
    )
    parser.add_argument(
        "--bulk-size",
        type=int,
        default=REQUEST_SIZE,
        help="the actions in a request to an index",
    )
    add_setting_options(parser, job_class)


def add_setting_options(
    parser: argparse.ArgumentParser, job_class: type[Job | maintenance.Task]
) -> None:
    """Add an option for each job or task setting whose type can be parsed from the command line."""
    for field in dataclasses.fields(job_class):
        add_arg = partial(
            parser.add_argument,
            f"--{field.name.replace('_', '-')}",
            help=_build_help_text(field),
        )
        type_name = field.type.removesuffix(" | None")
        if type_name == "bool":
            add_arg(action="store_true")
        elif type_name == "Summary":
            add_arg(choices=summaries.SUMMARIES, required=True)
        elif type_name == "ParquetSource":
            add_arg(
                type=partial(
                    ParquetSource,
                    schema=schemas.TABLE_SCHEMAS[_TABLE_SETTINGS[field.name]],
                ),
                required=True,
            )
        elif type_name in _SETTING_PARSERS and field.name != "commits":
            add_arg(
                type=_SETTING_PARSERS[type_name],
                default=field.default,
                required=field.default is dataclasses.MISSING,
            )


def _parse_connector_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_help_text(field: dataclasses.Field) -> str:
    help_parts = [_SETTING_DESCRIPTIONS.get(field.name)]
    if "Sink" in field.type:
        help_parts.append(
            f"a path or {_SERVICE_URL_FORMATS.get(field.name, 'kafka://SERVERS/TOPIC')}"
        )
    if field.default and field.default is not dataclasses.MISSING:
        display_default = (
            ",".join(field.default)
            if isinstance(field.default, tuple)
            else field.default
        )
        help_parts.append(f"default: {display_default}")
    return "; ".join(filter(None, help_parts))


def build_job(spark: SparkSession, arguments: argparse.Namespace) -> Job:
    """Build a job from parsed CLI arguments."""
    job_class, arg_values, settings = JOBS[arguments.command], vars(arguments), {}
    for field in dataclasses.fields(job_class):
        if arg_values.get(field.name) is not None:
            accepts_sink = "Sink" in field.type
            settings[field.name] = (
                _resolve_target(field.name, arguments)
                if accepts_sink
                else arg_values[field.name]
            )
    if arguments.start:
        settings["start_at"] = _parse_start_position(
            spark, arguments.start, arguments.commits, arg_values.get("group")
        )
    schema = (
        arguments.schema
        if job_class is loading.TypedUpsertJob
        else job_class.record_schema
    )
    if "summary" in settings:
        settings["summary"] = summaries.SUMMARIES[arguments.summary]
        schema = settings["summary"].input_schema
    return _instantiate_or_exit(
        job_class, source=_build_source(arguments, schema), **settings
    )


def build_task(arguments: argparse.Namespace) -> maintenance.Task:
    """Build a task from parsed CLI arguments."""
    task_class = TASKS[arguments.command]
    settings = {
        field.name: getattr(arguments, field.name)
        for field in dataclasses.fields(task_class)
    }
    return _instantiate_or_exit(task_class, **settings)


def _instantiate_or_exit(job_class: type, /, **settings):
    try:
        return job_class(**settings)
    except (ValueError, TypeError) as exc:
        raise SystemExit(str(exc)) from None


def _resolve_target(setting_name: str, arguments: argparse.Namespace) -> str | Sink:
    """Resolve ``kafka://SERVERS/TOPIC`` or ``http(s)://HOST/NAME`` to a sink. Return other paths unchanged."""
    target = getattr(arguments, setting_name)
    base_url, _, name = target.rpartition("/")
    match target.partition("://")[0], setting_name:
        case "http" | "https", "store":
            return WideColumnGateway(HttpEndpoint(base_url), name)
        case "http" | "https", "index":
            dlq_path = f"{arguments.quarantine}/undelivered"
            fields = arguments.index_fields
            return SearchCluster(
                HttpEndpoint(base_url),
                dlq_path,
                name,
                fields,
                request_size=arguments.bulk_size,
            )
        case "kafka", "changelog" | "output":
            return KafkaSink(
                base_url.removeprefix("kafka://"),
                name,
                options=dict(arguments.sink_option),
            )
        case "http" | "https" | "kafka", _:
            raise SystemExit(f"--{setting_name} can't be written to {target}")
    return target


def _build_source(arguments: argparse.Namespace, schema: str) -> Source:
    if arguments.folder:
        source = ParquetSource(
            arguments.folder,
            schema,
            arguments.batch_limit,
            options=dict(arguments.source_option),
        )
        return (
            FolderTopic(source, arguments.topic)
            if schema == schemas.LOG_SCHEMA
            else source
        )
    if not arguments.topic:
        raise SystemExit("--kafka needs --topic")
    options = (
        {"maxOffsetsPerTrigger": str(arguments.batch_limit)}
        if arguments.batch_limit
        else {}
    )
    return KafkaTopic(
        arguments.kafka,
        arguments.topic,
        arguments.partitions,
        options | dict(arguments.source_option),
    )


def _parse_start_position(
    spark: SparkSession, text: str, commits: str | None, job_group: str | None
) -> StartPosition:
    match text.split(":", 1):
        case ["earliest"]:
            return Earliest()
        case ["latest"]:
            return Latest()
        case ["time", epoch_ms]:
            return AtTime(int(epoch_ms))
        case ["offsets", pairs]:
            return AtOffsets(
                dict(map(int, pair.split("=")) for pair in pairs.split(","))
            )
        case ["group", name] if (
            commits
            and name == job_group
            and not HadoopFileSystem(spark, commits).exists(commits)
        ):
            return Latest()
        case ["group", name] if commits:
            return AtGroup(
                name,
                ParquetSource(commits, schemas.TABLE_SCHEMAS["group_offsets"]).stored(
                    spark
                ),
            )
        case ["group", _]:
            raise SystemExit("starting at a group needs --commits")
    raise SystemExit(f"unknown start position {text!r}")
