"""CLI tests, from argument parsing to output tables."""

import json
import subprocess
import sys

import pytest
from pyspark.errors import AnalysisException

from millrace import cli
from millrace.jobs.summaries import FLIGHT_LEGS
from millrace.plans.catalog import all_plans
from millrace.sources.parquet import ParquetSource
from millrace.sources.positions import AtOffsets, Latest
from millrace.sources.schemas import FLIGHT_REPORT_SCHEMA
from millrace.sources.topics import KafkaTopic
from millrace.streaming.services import HttpEndpoint, SearchCluster, WideColumnGateway
from millrace.streaming.sinks import KafkaSink
from millrace.streaming.targets import CellStore
from tests.building import (
    START,
    START_MS,
    add_data_file,
    make_change,
    make_data_dir,
    records,
    collect_sorted,
)
from tests.conftest import PROJECT_ROOT


def test_list_prints_every_plan_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_plans().keys()


def test_query_writes_result_to_output_path(spark, tmp_path):
    data_dir = make_data_dir(tmp_path, change_log=records(make_change("I", "1")))
    cli.main(
        ["query", "cdc_snapshot", "--data", data_dir, "--output", str(tmp_path / "out")]
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [
        ("1", "seq_no", "1")
    ]


def test_cli_options_override_args_file(spark, tmp_path, places):
    input_dir = add_data_file(
        tmp_path / "log",
        records(make_change("I", "0", code="skipped"), make_change("I", "1", code="a")),
    )
    args_file = tmp_path / "job.args"
    args_file.write_text(
        "\n".join(
            f"--{name}={value}"
            for name, value in (
                places("store", "quarantine") | {"family": "old"}
            ).items()
        )
    )
    options = [
        "--folder",
        input_dir,
        "--start",
        "offsets:0=1",
        "--key-columns",
        "seq_no,code",
        "--family",
        "new",
        "--until-caught-up",
    ]
    cli.main(["replicate", f"@{args_file}", *options])
    assert (
        collect_sorted(
            CellStore(str(tmp_path / "store")).read(spark), "row_key", "cell_family"
        )
        == [("1_a", "new")] * 2
    )


def test_builds_kafka_source_and_sink(spark):
    options = (
        "replicate --kafka in:9092 --topic t --partitions 2 --start offsets:0=5,1=7 "
        "--progress p --quarantine q --changelog kafka://out:9092/flat"
    )
    job = cli.build_job(spark, cli.build_parser().parse_args(options.split()))
    assert (job.source, job.start_at) == (
        KafkaTopic("in:9092", "t", 2),
        AtOffsets({0: 5, 1: 7}),
    )
    assert (job.changelog, job.interval) == (
        KafkaSink("out:9092", "flat"),
        "20 seconds",
    )


def test_builds_service_targets_from_urls(spark):
    options = "replicate --folder in --progress p --quarantine q --index-fields a,b"
    service_options = [
        "--store",
        "http://store.invalid:8080/risk",
        "--index",
        "https://search.invalid/hits",
    ]
    job = cli.build_job(
        spark, cli.build_parser().parse_args([*options.split(), *service_options])
    )
    assert job.store == WideColumnGateway(
        HttpEndpoint("http://store.invalid:8080"), "risk"
    )
    assert job.index == SearchCluster(
        HttpEndpoint("https://search.invalid"), "q/undelivered", "hits", ["a", "b"]
    )
    with pytest.raises(SystemExit, match="can't be written"):
        cli.build_job(
            spark,
            cli.build_parser().parse_args(
                [*options.split(), "--store", "kafka://out:9092/t"]
            ),
        )


def test_forwards_connector_options_bulk_size_and_key_separator(spark):
    options = (
        "replicate --kafka in:9092 --topic t --progress p --quarantine q --key-separator | --bulk-size 500 "
        "--source-option kafka.security.protocol=SSL --source-option kafka.client.id=a=b --sink-option kafka.acks=all "
        "--changelog kafka://out:9092/flat --index http://search.invalid/hits"
    )
    job = cli.build_job(spark, cli.build_parser().parse_args(options.split()))
    assert job.source.options == {
        "kafka.security.protocol": "SSL",
        "kafka.client.id": "a=b",
    }
    assert (job.changelog.options, job.index.request_size, job.key_separator) == (
        {"kafka.acks": "all"},
        500,
        "|",
    )


def test_job_starts_at_latest_when_own_group_has_no_committed_offsets(spark, tmp_path):
    options = f"replicate --folder in --progress p --quarantine q --commits {tmp_path}/none --start group:g".split()
    assert (
        cli.build_job(
            spark, cli.build_parser().parse_args([*options, "--group", "g"])
        ).start_at
        == Latest()
    )
    with pytest.raises(AnalysisException, match="does not exist"):
        cli.build_job(spark, cli.build_parser().parse_args(options))


def to_cli_options(settings):
    return [f"--{name.replace('_', '-')}={value}" for name, value in settings.items()]


def test_exports_target_and_lists_unused_directories(spark, tmp_path, places, capsys):
    input_dir = add_data_file(
        tmp_path / "log", records(make_change("I", "1", code="a"))
    )
    add_data_file(
        tmp_path / "log", records(make_change("U", "1", code="b"), first_offset=1)
    )
    settings = places("index", "quarantine") | {
        "folder": input_dir,
        "index_fields": "code",
        "batch_limit": 1,
    }
    cli.main(["replicate", *to_cli_options(settings), "--until-caught-up"])
    cli.main(["export", "index", settings["index"], f"--output={tmp_path / 'out'}"])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [
        ("1", {"code": "b"})
    ]

    orphan_dir = add_data_file(tmp_path / "index" / "v000000001" / "from1-broken", [])
    cli.main(["unused", settings["index"]])
    assert capsys.readouterr().out.split() == [orphan_dir]
    with pytest.raises(SystemExit, match="no table at"):
        cli.main(["export", "store", str(tmp_path / "mistyped")])


def test_typed_rows_are_loaded_and_read_back_by_key_or_range(spark, tmp_path, places):
    schema = "id int, version bigint, note string"
    input_dir = add_data_file(
        tmp_path / "rows", [(1, 1, "a"), (10, 1, "b"), (2, 1, "c")], schema
    )
    settings = places("store", "quarantine") | {
        "folder": input_dir,
        "schema": schema,
        "key": "id",
        "order": "version",
    }
    cli.main(
        ["load-rows", *to_cli_options(settings), "--columns=note", "--until-caught-up"]
    )
    cases = {
        "--key=2 --key=7": [("2", b"c"), ("7", None)],
        "--family=info --start=10 --stop=2": [("10", b"b")],
    }
    for i, (options, expected) in enumerate(cases.items()):
        cli.main(
            [
                "export",
                "binary-store",
                settings["store"],
                *options.split(),
                f"--output={tmp_path}/{i}",
            ]
        )
        assert (
            collect_sorted(
                spark.read.parquet(f"{tmp_path}/{i}"), "row_key", "cell_value"
            )
            == expected
        )
    with pytest.raises(SystemExit, match="unknown column"):
        cli.main(["load-rows", *to_cli_options(settings), "--key=nothing"])


def test_batch_task_runs_once_over_input_tables(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path, store_cells=[(key, "info", "note", START, "text") for key in "abcd"]
    )
    cli.main(
        [
            "bulk-load",
            f"--stored-cells={data_dir}/store_cells.parquet",
            "--regions=2",
            f"--output={tmp_path}/out",
        ]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/split_keys")) == [
        (0, "a"),
        (1, "c"),
    ]
    with pytest.raises(SystemExit, match="time zone"):
        cli.main(
            "purge --stored-cells=c --stored-documents=d --log=l --output=o --cutoff=2025-01-01".split()
        )


def test_metric_replay_prints_all_rows_from_start_timestamp(tmp_path, places):
    input_dir = add_data_file(
        tmp_path / "log", records(*[{"id": "m", "num": i} for i in range(700)])
    )
    settings = places("output", "quarantine") | {
        "folder": input_dir,
        "replay_from_ms": START_MS + 100_000,
    }
    command = [
        "-m",
        "millrace",
        "--local-cores=2",
        "metric-replay",
        *to_cli_options(settings),
        "--until-caught-up",
    ]
    result = subprocess.run(
        [sys.executable, *command],
        cwd=PROJECT_ROOT,
        capture_output=True,
        text=True,
        timeout=600,
    )
    printed_rows = [
        json.loads(line)
        for line in (result.stdout + result.stderr).splitlines()
        if line.startswith("{")
    ]
    assert printed_rows == [
        {"id": "m", "timestampOp": None, "num": i + 1, "ts": None}
        for i in range(100, 700)
    ]


def test_keep_totals_accepts_json_config_and_exports_result(spark, tmp_path, places):
    log = records(
        *[{"table": "T", **make_change("I", key, stage="new", n="2")} for key in "12"]
    )
    settings = places("row_states", "output") | {
        "folder": add_data_file(tmp_path / "log", log),
        "source_table": '{"name": "T", "schema": "stage string, n int"}',
        "totals": '{"groups": ["stage"], "sums": {"total": "n"}}',
    }
    cli.main(["keep-totals", *to_cli_options(settings), "--until-caught-up"])
    cli.main(["keep-totals", *to_cli_options(settings), f"--result={tmp_path / 'out'}"])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [("new", 2, 4)]


def test_summary_determines_source_schema(spark):
    options = "summarise --summary flight-legs --folder in --progress p --table t"
    job = cli.build_job(spark, cli.build_parser().parse_args(options.split()))
    assert (job.summary, job.source) == (
        FLIGHT_LEGS,
        ParquetSource("in", FLIGHT_REPORT_SCHEMA),
    )


@pytest.mark.parametrize("command", cli.JOBS)
def test_job_requires_path_arguments(command):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([command, "--folder", "in", "--progress", "p"])
