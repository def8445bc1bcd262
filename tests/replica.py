"""In-memory reference implementation of CDC replication that applies changes sequentially."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from tests.building import Record

INDEXED_COLUMNS = ("seq_no", "is_hit", "is_hit2")


class Change(NamedTuple):
    record: Record
    op_type: str
    key: str
    cells: dict[str, str]
    envelope: dict

    @property
    def place(self) -> tuple[int, int]:
        return self.record.log_partition, self.record.log_offset


def mark_null_if_blank(value: str | None) -> str:
    return value if value and value.strip(" \t\r\n\u3000") else "\\N"


def parse_changes(log: Iterable[Record]) -> Iterator[Change]:
    for record in sorted(log):
        try:
            envelope = json.loads(record.payload)
            op_type = envelope["op_type"]
            image = envelope["before" if op_type == "D" else "after"]
            key = image["seq_no"]
        except (TypeError, ValueError, KeyError):
            continue
        if key and op_type in ("I", "U", "D"):
            cells = {
                column: mark_null_if_blank(value) for column, value in image.items()
            }
            yield Change(
                record,
                op_type,
                key,
                cells | {"DELETE_FLAG": "true"} if op_type == "D" else cells,
                envelope,
            )


class Replica:
    def __init__(self, log: Iterable[Record]):
        self.store: dict[str, dict[str, str]] = defaultdict(dict)
        self.index: dict[str, dict[str, str]] = {}
        self.refused: list[tuple[int, int]] = []
        self.rows_after: dict[tuple[int, int], dict[str, str]] = {}
        for change in parse_changes(log):
            self.apply(change)

    def apply(self, change: Change) -> None:
        self.store[change.key].update(change.cells)
        self.rows_after[change.place] = dict(self.store[change.key])
        if change.op_type == "I":
            self.index[change.key] = {
                column: change.cells.get(column, "\\N") for column in INDEXED_COLUMNS
            }
        elif change.key not in self.index:
            self.refused.append(change.place)
        elif change.op_type == "D":
            self.index[change.key]["DELETE_FLAG"] = "true"
        else:
            self.index[change.key].update(
                {
                    column: change.cells[column]
                    for column in INDEXED_COLUMNS
                    if column in change.cells
                }
            )

    @property
    def cells(self) -> list[tuple[str, str, str]]:
        return sorted(
            (key, column, value)
            for key, row in self.store.items()
            for column, value in row.items()
        )
