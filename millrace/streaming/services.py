"""Sinks for HTTP services: a search cluster's bulk API and a wide-column REST gateway.

Spark first compacts each batch to one write per document or cell, which the executors then send.
These writes are idempotent and order-independent, so retries and executor failures are safe.
The executors must be able to import this package.
"""

from __future__ import annotations

import itertools
import json
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Protocol
from urllib.error import HTTPError, URLError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit, struct, to_json

from millrace.functions.json_text import record_json
from millrace.operators.common.frames import LOG_POSITION_COLUMNS, latest
from millrace.operators.index.bulk import REQUEST_SIZE, with_bulk_lines
from millrace.operators.index.documents import (
    DEFAULT_FIELDS,
    DEFAULT_INDEX,
    compact_actions,
)
from millrace.operators.store.cells import CELL_KEY
from millrace.streaming.batches import Batch, materialize
from millrace.streaming.tables import BatchTable

UNDELIVERED_SCHEMA = "log_partition int, log_offset bigint, doc_id string, action_line string, body_line string, reason string"


class ServiceError(RuntimeError):
    """Raised when a service rejects a write and retrying cannot resolve the error."""


class Endpoint(Protocol):
    """Interface for sending requests to a service. Raises ``TimeoutError`` if no response arrives."""

    def post(self, path: str, body: bytes, content_type: str) -> tuple[int, bytes]:
        """Send a POST request and return the response status and body."""


@dataclass(frozen=True)
class HttpEndpoint:
    """HTTP client for a service at a base URL. ``headers`` are sent with every request."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30

    def post(self, path: str, body: bytes, content_type: str) -> tuple[int, bytes]:
        request = Request(
            f"{self.url.rstrip('/')}/{path}",
            body,
            {"Content-Type": content_type, **self.headers},
        )
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read()
        except HTTPError as http_error:
            return http_error.code, http_error.read()
        except URLError as url_error:
            if isinstance(url_error.reason, TimeoutError):
                raise url_error.reason from url_error
            raise


@dataclass(frozen=True)
class SearchCluster:
    """Sends index actions in bulk requests.

    Actions that time out or hit a full queue are retried with exponential backoff. The job fails if the
    queue is still full after all ``attempts``, or on any unexpected error. Actions that keep timing out and
    updates to missing documents go to the dead-letter table at ``undelivered`` with their failure reason.
    """

    endpoint: Endpoint
    undelivered: str
    index_name: str = DEFAULT_INDEX
    fields: Sequence[str] = DEFAULT_FIELDS
    request_size: int = REQUEST_SIZE
    attempts: int = 8
    first_pause_seconds: float = 0.25

    def write(self, rows: DataFrame, batch: Batch) -> None:
        """Send index actions, or complete documents given as ``doc_json`` with a unique ``doc_id``."""
        if "doc_json" in rows.columns:
            actions_df = rows.withColumn("action", lit("index"))
        else:
            actions_df = compact_actions(rows, self.fields).withColumn(
                "doc_json", to_json("doc")
            )
        lines_df = with_bulk_lines(actions_df, self.index_name).select(
            *LOG_POSITION_COLUMNS, "doc_id", "action_line", "body_line"
        )
        undelivered_df = lines_df.mapInArrow(self._send_all, UNDELIVERED_SCHEMA)
        BatchTable(self.undelivered, UNDELIVERED_SCHEMA).write(undelivered_df, batch)

    def send(self, actions: Sequence[str]) -> dict[int, str]:
        """Send one bulk request of two-line actions, with retries. Return failure reasons keyed by action position."""
        reasons: dict[int, str] = {}
        pending = list(range(len(actions)))
        for attempt in range(self.attempts):
            time.sleep(self.first_pause_seconds * 2 ** (attempt - 1) if attempt else 0)
            outcomes = self._attempt([actions[i] for i in pending])
            reasons.update(zip(pending, outcomes, strict=True))
            pending = [
                i for i in pending if reasons[i] in ("queue_rejected", "socket_timeout")
            ]
            if not pending:
                break
        if "queue_rejected" in reasons.values():
            raise ServiceError(
                f"the index's write queue was still full after {self.attempts} attempts"
            )
        return {i: reason for i, reason in reasons.items() if reason != "delivered"}

    def _attempt(self, actions: Sequence[str]) -> list[str]:
        try:
            status, response = self.endpoint.post(
                "_bulk", "".join(actions).encode(), "application/x-ndjson"
            )
        except TimeoutError:
            return ["socket_timeout"] * len(actions)
        if status != HTTPStatus.OK:
            return [
                _classify_result(
                    {
                        "status": status,
                        "error": {"reason": response.decode(errors="replace")},
                    }
                )
            ] * len(actions)
        return [
            _classify_result(result)
            for item in json.loads(response)["items"]
            for result in item.values()
        ]

    def _send_all(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for start in range(0, len(record_batch), self.request_size):
                chunk = record_batch.slice(start, self.request_size)
                lines = zip(
                    chunk["action_line"].to_pylist(), chunk["body_line"].to_pylist()
                )
                if reasons := self.send(
                    [f"{action}\n{body}\n" for action, body in lines]
                ):
                    yield chunk.take(list(reasons)).append_column(
                        "reason", pa.array(reasons.values())
                    )


def _classify_result(result: dict) -> str:
    if result["status"] in (HTTPStatus.OK, HTTPStatus.CREATED):
        return "delivered"
    if result["status"] == HTTPStatus.TOO_MANY_REQUESTS:
        return "queue_rejected"
    if result.get("error", {}).get("type") == "document_missing_exception":
        return "document_missing"
    raise ServiceError(f"the index refused a write: {result}")


@dataclass(frozen=True)
class WideColumnGateway:
    """Writes string or binary cells to ``table`` through the HBase REST API, in requests of about ``buffer_bytes``."""

    endpoint: Endpoint
    table: str
    buffer_bytes: int = 1 << 20

    def write(self, rows: DataFrame, batch: Batch) -> None:
        # The API expects base64 keys, columns and values, which is how Spark serializes binary data to JSON.
        cell = struct(
            concat_ws(":", "cell_family", "qualifier").cast("binary").alias("column"),
            col("cell_value").cast("binary").alias("$"),
        )
        put_json = record_json(
            col("row_key").cast("binary").alias("key"), array(cell).alias("Cell")
        )
        materialize(
            latest(rows, CELL_KEY, "seq")
            .select(put_json.alias("put"))
            .mapInArrow(self._send_all, "cells bigint")
        )

    def _send_all(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        puts = itertools.chain.from_iterable(
            record_batch["put"].to_pylist() for record_batch in record_batches
        )
        for chunk in _chunk_by_size(puts, self.buffer_bytes):
            body = f'{{"Row":[{",".join(chunk)}]}}'.encode()
            status, response = self.endpoint.post(
                f"{quote(self.table, safe=':')}/rows", body, "application/json"
            )
            if status != HTTPStatus.OK:
                raise ServiceError(
                    f"the store refused a write with status {status}: {response.decode(errors='replace')}"
                )
            yield pa.record_batch({"cells": [len(chunk)]})


def _chunk_by_size(texts: Iterable[str], size: int) -> Iterator[list[str]]:
    buffer, buffered_size = [], 0
    for text in texts:
        buffer.append(text)
        buffered_size += len(text)
        if buffered_size >= size:
            yield buffer
            buffer, buffered_size = [], 0
    if buffer:
        yield buffer
