"""Builders for small test inputs. All data, including the corrupt payloads, is synthetic."""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.schemas import LOG_SCHEMA, TABLE_SCHEMAS
from millrace.sources.topics import FolderTopic

START = datetime(2025, 3, 9, tzinfo=UTC)
START_MS = round(START.timestamp() * 1000)


class Record(NamedTuple):
    log_offset: int
    log_partition: int
    topic: str
    log_time: datetime
    msg_key: bytes | None
    payload: bytes | None


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def record(
    offset: int,
    payload,
    partition: int = 0,
    seconds: float = 0,
    key: bytes | None = None,
    topic: str = "t",
) -> Record:
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    return Record(
        offset,
        partition,
        topic,
        at(seconds),
        key,
        payload.encode() if isinstance(payload, str) else payload,
    )


def records(*payloads, first_offset: int = 0) -> list[Record]:
    return [
        record(offset, payload, seconds=offset)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_change(op_type: str, key: str | None, /, **columns) -> dict:
    """Build a CDC envelope with the row image in ``before`` for deletes and in ``after`` otherwise."""
    return {
        "op_type": op_type,
        "before" if op_type == "D" else "after": {"seq_no": key, **columns},
    }


def rename(old_key: str, new_key: str, **columns) -> dict:
    return {**make_change("U", new_key, **columns), "before": {"seq_no": old_key}}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = LOG_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_log_df(spark: SparkSession, *payloads) -> DataFrame:
    return make_df(spark, records(*payloads))


def add_data_file(
    folder: Path, rows: Iterable[Sequence], schema: str = LOG_SCHEMA
) -> str:
    """Atomically add a Parquet file containing ``rows`` to ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, schema), folder / f".{file_name}")
    (folder / f".{file_name}").rename(folder / file_name)
    return str(folder)


def make_data_dir(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


class FileBackedTopic:
    """A file-backed topic that a test can produce records to while a job consumes it."""

    def __init__(self, folder: Path):
        self.folder = folder / "topic"
        self.folder.mkdir()
        self.source = FolderTopic.at(str(self.folder), "t")
        self.next_offset = 0

    def send(self, *payloads) -> None:
        add_data_file(self.folder, records(*payloads, first_offset=self.next_offset))
        self.next_offset += len(payloads)


def collect_sorted(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples, with maps as dicts and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = [column.to_pylist(maps_as_pydicts="strict") for column in table.columns]
    return sort_rows(zip(*values))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, str(value) if isinstance(value, dict) else value)
            for value in row
        ],
    )


def random_change_log(seed: int, size: int = 400) -> list[Record]:
    """Generate a shuffled change log with a hot key, offsets repeated across partitions, and assorted bad data."""
    rng = random.Random(seed)
    keys = ["hot"] * 12 + [str(number) for number in range(20)] + [" ", "07", "é"]
    values = [
        "Y",
        "N",
        "Y",
        "",
        " ",
        "\t",
        "\u3000",
        "\u00a0",
        None,
        "\\N",
        'a"b',
        "1.50",
        "true",
    ]
    columns = ["is_hit", "is_hit2", "note", "op_key", "DELETE_FLAG", "Zone"]

    def make_image(key: str) -> dict:
        return {
            "seq_no": key,
            **{
                name: rng.choice(values)
                for name in rng.sample(columns, rng.randint(0, 3))
            },
        }

    def make_payload():
        if rng.random() < 0.06:
            return rng.choice(
                [
                    None,
                    "",
                    "{bad",
                    "[]",
                    make_change("u", "1"),
                    make_change("I", ""),
                    {"op_type": "D", "after": {}},
                ]
            )
        op_type = rng.choice("IUUUD")
        key = rng.choice(keys)
        envelope = {
            "table": rng.choice(["A", "B", None]),
            "op_type": op_type,
            "pos": rng.choice([f"{rng.randint(0, 90):05}", "x"]),
        }
        if op_type == "U":
            envelope["before"] = make_image(rng.choice([key] * 20 + keys[-6:]))
        return {**envelope, "before" if op_type == "D" else "after": make_image(key)}

    positions = rng.sample(
        [(offset, partition) for offset in range(size // 2) for partition in range(3)],
        size,
    )
    return [
        record(
            offset**5,
            make_payload(),
            partition,
            offset * 1000 + rng.choice([0, 0, -40_000]),
            rng.choice([b"k", None]),
        )
        for offset, partition in positions
    ]
