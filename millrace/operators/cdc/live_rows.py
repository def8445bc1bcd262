"""Typed snapshots of a source table, and incrementally maintained aggregates over its rows.

A deleted row is excluded from the output until a later insert restores it. A row's *state* holds its
latest insert, its latest delete and the latest write to each column. States can be merged in any order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    expr,
    inline,
    lit,
    map_contains_key,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.functions.numbers import parse_integer, parse_number
from millrace.functions.text import blank_to_null
from millrace.functions.times import DAY_PATTERN, SECOND_PATTERN, day_of, parse_time
from millrace.operators.cdc.changes import DELETE, INSERT, UPDATE, is_op
from millrace.operators.common.frames import SEQ_TYPE, column, log_seq, quoted


@dataclass(frozen=True)
class SourceTable:
    """A source database table, defined by its ``name`` in the log and the ``schema`` of the columns to extract."""

    name: str
    schema: str

    @cached_property
    def _fields(self) -> list[StructField]:
        return StructType.fromDDL(self.schema).fields

    @property
    def state_schema(self) -> str:
        columns_ddl = ", ".join(
            f"{quoted(field.name)} struct<seq:{SEQ_TYPE},text:string>"
            for field in self._fields
        )
        return f"row_key string, _inserted_at {SEQ_TYPE}, _deleted_at {SEQ_TYPE}, {columns_ddl}"

    def states_of(self, changes: DataFrame) -> DataFrame:
        """Convert each valid change for this table to a partial row state."""
        seq = log_seq()

        def build_column_state(name: str) -> Column:
            is_written = is_op(INSERT) | (
                is_op(UPDATE) & map_contains_key("image", name)
            )
            return when(
                is_written, struct(seq.alias("seq"), col("image")[name].alias("text"))
            ).alias(name)

        return changes.filter(col("source_table") == self.name).select(
            "row_key",
            when(is_op(INSERT), seq).alias("_inserted_at"),
            when(is_op(DELETE), seq).alias("_deleted_at"),
            *[build_column_state(field.name) for field in self._fields],
        )

    def merge(self, states: DataFrame) -> DataFrame:
        """Merge partial states into one state per row key."""
        return states.groupBy("row_key").agg(
            *[
                F.max(column(name)).alias(name)
                for name in states.columns
                if name != "row_key"
            ]
        )

    def rows(self, states: DataFrame, *extra_columns: str) -> DataFrame:
        """Convert merged states to typed rows, excluding deleted rows. Blank and unparseable values become null."""
        deleted_at = col("_deleted_at")
        typed_columns = [
            _cast_text(blank_to_null(column(field.name)["text"]), field.dataType).alias(
                field.name
            )
            for field in self._fields
        ]
        return states.filter(
            deleted_at.isNull() | (col("_inserted_at") > deleted_at)
        ).select("row_key", *extra_columns, *typed_columns)

    def live_rows(self, changes: DataFrame) -> DataFrame:
        """Build the table's current typed rows from a complete log of valid changes."""
        return self.rows(self.merge(self.states_of(changes)))

    def row_moves(self, old_states: DataFrame, new_states: DataFrame) -> DataFrame:
        """Return row deltas: each row before (``sign`` -1) and after (``sign`` 1) merging in the new states."""
        state_cols = [name for name in new_states.columns if name != "row_key"]
        states = old_states.withColumn("_old", lit(True)).unionByName(
            new_states.withColumn("_old", lit(False))
        )
        before = struct(
            lit(-1).alias("sign"),
            *[
                F.max(when(col("_old"), column(name))).alias(name)
                for name in state_cols
            ],
        )
        after = struct(
            lit(1).alias("sign"),
            *[F.max(column(name)).alias(name) for name in state_cols],
        )
        signed_states = states.groupBy("row_key").agg(
            when(bool_or("_old"), array(before, after))
            .otherwise(array(after))
            .alias("both")
        )
        return self.rows(signed_states.select("row_key", inline("both")), "sign")


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        fraction = rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        return parse_number(
            text,
            f"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}{fraction}",
            data_type,
        )
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DateType):
        return day_of(parse_time(text, DAY_PATTERN))
    if isinstance(data_type, TimestampType):
        return parse_time(text, SECOND_PATTERN)
    return text.try_cast(data_type)


@dataclass(frozen=True)
class Totals:
    """A ``live_rows`` count and named ``sums`` of exact numeric SQL expressions, grouped by the ``groups`` columns.

    Totals are maintained as signed deltas, so each batch needs only the states of the affected rows.
    """

    groups: Sequence[str]
    sums: Mapping[str, str]

    def adjustments(self, row_deltas: DataFrame) -> DataFrame:
        """Aggregate signed rows into count and sum deltas for each group."""
        sign = col("sign")
        measures = [sign.alias("live_rows")]
        for name, expression in self.sums.items():
            value = expr(expression)
            measures.append(when(sign > 0, value).otherwise(-value).alias(name))
            measures.append(when(value.isNotNull(), sign).alias(f"{name}_terms"))
        return self.merge(row_deltas.select(*self.groups, *measures))

    def merge(self, deltas: DataFrame) -> DataFrame:
        """Sum deltas into one row per group."""
        measures = [name for name in deltas.columns if name not in self.groups]
        return deltas.groupBy(*self.groups).agg(
            *[F.sum(name).alias(name) for name in measures]
        )

    def result(self, merged: DataFrame) -> DataFrame:
        """Return totals for non-empty groups. A sum is null if no non-null values remain."""
        sums = [
            when(col(f"{name}_terms") > 0, col(name)).alias(name) for name in self.sums
        ]
        return merged.filter(col("live_rows") > 0).select(
            *self.groups, "live_rows", *sums
        )
