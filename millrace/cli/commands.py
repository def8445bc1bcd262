"""CLI subcommands and their handlers."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.cli.jobs import (
    JOBS,
    TASKS,
    add_job_options,
    add_setting_options,
    build_job,
    build_task,
)
from millrace.files import HadoopFileSystem
from millrace.plans.catalog import all_plans
from millrace.session import build_session
from millrace.streaming import targets
from millrace.streaming.batches import run_with_restarts
from millrace.streaming.tables import BatchTable

# Output table types, keyed by CLI name.
TABLE_TYPES: dict[str, Callable[[str], BatchTable]] = {
    "store": targets.CellStore,
    "binary-store": partial(targets.CellStore, value_type="binary"),
    "index": targets.DocumentIndex,
    "documents": targets.DocumentLog,
    "changelog": targets.Changelog,
    "records": targets.RecordLog,
    "enriched": targets.EnrichedChanges,
    "missing-documents": targets.SkippedUpdates,
    "quarantine": targets.Quarantine,
}

_OUTPUT_HELP = "a new Parquet folder for the rows; without it, the first ones are shown"


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="millrace",
        description="Arguments may also come from files named as @PATH, one per line; later ones win.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with this many cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    query_parser.add_argument("name", choices=all_plans(), metavar="NAME")
    query_parser.add_argument("--data", required=True, help="the folder of tables")
    query_parser.add_argument("--output", help=_OUTPUT_HELP)
    query_parser.set_defaults(run=_run_query)

    export_parser = subparsers.add_parser(
        "export", help="Read the current content of a table that a job writes."
    )
    export_parser.add_argument("kind", choices=TABLE_TYPES)
    export_parser.add_argument("path")
    export_parser.add_argument("--output", help=_OUTPUT_HELP)
    filter_group = export_parser.add_mutually_exclusive_group()
    filter_group.add_argument(
        "--key",
        action="append",
        help="of a store, only the row with this key; may be repeated",
    )
    filter_group.add_argument("--family", help="of a store, only this family")
    export_parser.add_argument(
        "--start", help="of that family, only the keys from this one on"
    )
    export_parser.add_argument(
        "--stop", help="of that family, only the keys before this one"
    )
    export_parser.set_defaults(run=_export_table)

    unused_parser = subparsers.add_parser(
        "unused", help="List the folders of such a table that may be expired."
    )
    unused_parser.add_argument("path")
    unused_parser.set_defaults(run=_list_unused_folders)

    for command, job_class in JOBS.items():
        subparser = subparsers.add_parser(
            command, help=_get_doc_summary(job_class), description=job_class.__doc__
        )
        add_job_options(subparser, job_class)
        if hasattr(job_class, "result"):
            subparser.add_argument(
                "--result",
                help="don't run, but write the job's current result to this new folder",
            )
        subparser.set_defaults(run=_run_job, result=None)

    for command, task_class in TASKS.items():
        subparser = subparsers.add_parser(
            command, help=_get_doc_summary(task_class), description=task_class.__doc__
        )
        add_setting_options(subparser, task_class)
        subparser.set_defaults(run=_run_task)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = build_parser().parse_args(argv)
    arguments.run(arguments)


def _list_queries(arguments: argparse.Namespace) -> None:
    for name, plan in all_plans().items():
        print(f"{name:28}{_get_doc_summary(plan)}")


def _run_query(arguments: argparse.Namespace) -> None:
    _write_or_show(
        all_plans()[arguments.name](_get_or_create_session(arguments), arguments.data),
        arguments.output,
    )


def _export_table(arguments: argparse.Namespace) -> None:
    spark = _get_or_create_session(arguments)
    path = _require_existing_path(spark, arguments.path)
    if any(
        vars(arguments)[name] is not None for name in ("key", "family", "start", "stop")
    ):
        df = _read_store_subset(spark, TABLE_TYPES[arguments.kind](path), arguments)
    elif arguments.kind == "index":
        df = targets.DocumentIndex.found_at(spark, path).documents(spark)
    else:
        df = TABLE_TYPES[arguments.kind](path).read(spark)
    _write_or_show(df, arguments.output)


def _read_store_subset(
    spark: SparkSession, store: BatchTable, arguments: argparse.Namespace
) -> DataFrame:
    if not isinstance(store, targets.CellStore):
        raise SystemExit("only a store can be read by key or family")
    if arguments.family is not None:
        return store.scan(spark, arguments.family, arguments.start, arguments.stop)
    if arguments.start is not None or arguments.stop is not None:
        raise SystemExit("a range of keys needs --family")
    return store.get(
        spark.createDataFrame([(key,) for key in arguments.key], "row_key string")
    )


def _list_unused_folders(arguments: argparse.Namespace) -> None:
    spark = _get_or_create_session(arguments)
    for folder in BatchTable(
        _require_existing_path(spark, arguments.path), "struct<>"
    ).unused_folders(spark):
        print(folder)


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or exit if it is missing. Jobs treat a missing table as empty, but here it is likely a typo."""
    if not HadoopFileSystem(spark, path).exists(path):
        raise SystemExit(f"there is no table at {path}")
    return path


def _run_job(arguments: argparse.Namespace) -> None:
    spark = _get_or_create_session(arguments)
    job = build_job(spark, arguments)
    if arguments.result:
        _write_or_show(job.result(spark), arguments.result)
    else:
        run_with_restarts(
            lambda: job.start(spark, arguments.until_caught_up), arguments.restarts
        )


def _run_task(arguments: argparse.Namespace) -> None:
    build_task(arguments).run(_get_or_create_session(arguments))


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"millrace {arguments.command}", arguments.local_cores
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.mode("errorifexists").parquet(output_path)
    else:
        df.show(truncate=False)


def _get_doc_summary(obj: object) -> str:
    return " ".join(obj.__doc__.split("\n\n")[0].replace("``", "").split())
