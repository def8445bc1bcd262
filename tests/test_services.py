"""Tests for the HTTP sinks, using fake endpoints that record requests instead of making network calls."""

import base64
import io
import json
import uuid
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from urllib.error import HTTPError, URLError

import pytest

from millrace.jobs.metrics import MetricDualSinkJob
from millrace.jobs.replication import ReplicationJob
from millrace.sources.topics import FolderTopic
from millrace.streaming import services
from millrace.streaming.services import (
    UNDELIVERED_SCHEMA,
    HttpEndpoint,
    SearchCluster,
    ServiceError,
    WideColumnGateway,
)
from millrace.streaming.sinks import DataSourceSink
from millrace.streaming.tables import BatchTable
from tests.building import add_data_file, random_change_log, records, collect_sorted
from tests.replica import Replica

DOCUMENT_MISSING_RESULT = {
    "status": 404,
    "error": {"type": "document_missing_exception"},
}


def make_bulk_response(results):
    return (
        200,
        json.dumps({"items": [{"update": result} for result in results]}).encode(),
    )


@dataclass(frozen=True)
class EmptyService:
    """Fake endpoint that writes requests to files. It has no documents, so updates fail and all other actions succeed."""

    folder: Path

    def post(self, path, body, content_type):
        (self.folder / path).mkdir(parents=True, exist_ok=True)
        (self.folder / path / uuid.uuid4().hex).write_bytes(body)
        return make_bulk_response(
            (
                DOCUMENT_MISSING_RESULT
                if line.startswith(b'{"update"')
                else {"status": 201}
            )
            for line in body.splitlines()[::2]
        )

    def bodies(self, path):
        return [file.read_bytes() for file in (self.folder / path).iterdir()]


@dataclass
class ScriptedService:
    answers: list
    bodies: list = field(default_factory=list)

    def post(self, path, body, content_type):
        self.bodies.append(body.decode())
        response = self.answers.pop(0)
        if response is TimeoutError:
            raise TimeoutError
        return response


def make_scripted_cluster(*responses):
    return SearchCluster(
        ScriptedService(list(responses)),
        undelivered="",
        attempts=len(responses),
        first_pause_seconds=0,
    )


def test_replication_sends_net_changes_per_batch_to_services(spark, tmp_path, places):
    log = random_change_log(seed=9, size=150)
    service = EmptyService(tmp_path / "requests")
    ReplicationJob(
        source=FolderTopic.at(add_data_file(tmp_path / "log", log)),
        store=WideColumnGateway(service, "risk", buffer_bytes=2000),
        index=SearchCluster(service, str(tmp_path / "undelivered"), request_size=5),
        changelog=DataSourceSink("json", {"path": str(tmp_path / "published")}),
        **places("quarantine"),
    ).catch_up(spark)

    replica = Replica(log)
    puts = [
        (row["key"], cell["column"], cell["$"])
        for body in service.bodies("risk/rows")
        for row in json.loads(body)["Row"]
        for cell in row["Cell"]
    ]
    assert sorted(
        tuple(base64.b64decode(part).decode() for part in put) for put in puts
    ) == [(key, f"info:{qualifier}", value) for key, qualifier, value in replica.cells]
    assert max(map(len, service.bodies("risk/rows"))) < 2200

    bulk_requests = [
        [json.loads(line) for line in body.splitlines()]
        for body in service.bodies("_bulk")
    ]
    actions = [pair for lines in bulk_requests for pair in zip(lines[::2], lines[1::2])]
    assert max(map(len, bulk_requests)) == 10 and len(actions) == len(replica.store)
    assert {
        action["index"]["_id"]: doc for action, doc in actions if "index" in action
    } == replica.index
    assert collect_sorted(
        BatchTable(str(tmp_path / "undelivered"), UNDELIVERED_SCHEMA).read(spark),
        "doc_id",
        "reason",
    ) == [
        (key, "document_missing")
        for key in sorted(replica.store.keys() - replica.index.keys())
    ]
    assert spark.read.json(str(tmp_path / "published")).count() == len(
        replica.rows_after
    )


def test_metrics_are_written_as_binary_cells_and_documents_keyed_by_log_position(
    spark, tmp_path, places
):
    service = EmptyService(tmp_path / "requests")
    MetricDualSinkJob(
        source=FolderTopic.at(
            add_data_file(
                tmp_path / "log", records({"id": "a", "num": 1}, {"id": "a", "num": 1})
            )
        ),
        store=WideColumnGateway(service, "metrics"),
        index=SearchCluster(service, str(tmp_path / "undelivered"), "seen"),
        console=None,
        **places("quarantine"),
    ).catch_up(spark)

    cells = [
        cell
        for body in service.bodies("metrics/rows")
        for row in json.loads(body)["Row"]
        for cell in row["Cell"]
    ]
    decoded = {
        base64.b64decode(cell["column"]): base64.b64decode(cell["$"]) for cell in cells
    }
    assert decoded == {b"info:id": b"a", b"info:num": (2).to_bytes(8)}
    action_template = '{"index":{"_index":"seen","_id":"t:0:%d"}}\n{"id":"a","num":2}\n'
    assert service.bodies("_bulk") == [
        (action_template % 0 + action_template % 1).encode()
    ]


def test_http_endpoint_returns_error_responses_and_raises_network_errors(monkeypatch):
    sent_requests = []
    errors = [
        HTTPError("", 429, "", {}, io.BytesIO(b"full")),
        URLError(TimeoutError()),
        URLError(ConnectionRefusedError()),
    ]

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (
                request.full_url,
                request.data,
                request.get_header("Content-type"),
                timeout,
            )
        )
        raise errors.pop(0)

    monkeypatch.setattr(services, "urlopen", fake_urlopen)
    post = partial(
        HttpEndpoint("http://search.invalid/").post, "_bulk", b"lines", "text/plain"
    )
    assert post() == (429, b"full")
    for error_type in (TimeoutError, URLError):
        with pytest.raises(error_type):
            post()
    assert (
        sent_requests
        == [("http://search.invalid/_bulk", b"lines", "text/plain", 30)] * 3
    )


def test_only_throttled_or_timed_out_actions_are_retried():
    cluster = make_scripted_cluster(
        TimeoutError,
        make_bulk_response([{"status": 200}, {"status": 429}, DOCUMENT_MISSING_RESULT]),
        (429, b""),
        make_bulk_response([{"status": 200}]),
    )
    assert cluster.send(["a", "b", "c"]) == {2: "document_missing"}
    assert cluster.endpoint.bodies == ["abc", "abc", "b", "b"]


def test_actions_are_reported_undelivered_after_repeated_timeouts():
    assert make_scripted_cluster(TimeoutError, TimeoutError).send(["a"]) == {
        0: "socket_timeout"
    }


@pytest.mark.parametrize(
    "answer",
    [
        (429, b""),
        (500, b"down"),
        make_bulk_response([{"status": 400, "error": {"type": "mapping"}}]),
    ],
)
def test_persistent_throttling_and_other_errors_raise_service_error(answer):
    with pytest.raises(ServiceError):
        make_scripted_cluster(answer, answer).send(["a"])
