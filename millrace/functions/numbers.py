"""Strict number parsing, exact integer arithmetic and approximate percentiles."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    from_json,
    lit,
    percentile_approx,
    pmod,
    when,
)
from pyspark.sql.types import DataType

WIDE_INTEGER = "decimal(38,0)"

# Quantile sketches have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def parse_number(text: Column, regex: str, number_type: DataType | str) -> Column:
    """Cast a string that fully matches ``regex`` to ``number_type``. Return null on mismatch or overflow.

    A plain cast would also accept padding, plus signs and exponents, and would round.
    """
    return when(text.rlike(rf"\A(?:{regex})\z"), text.try_cast(number_type))


def parse_integer(text: Column, integer_type: DataType | str = "bigint") -> Column:
    """Parse a string of digits with an optional leading minus sign."""
    return parse_number(text, "-?[0-9]++", integer_type)


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return number - pmod(number, lit(step))


def floor_div(number: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to double."""
    return call_function("div", floor_to(number, divisor), lit(divisor))


def double_array_literal(values: Sequence[float]) -> Column:
    """Build an ``array<double>`` literal from a single JSON string to avoid a Py4J call per element."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def percentile_estimates(
    value: Column, percentiles: Sequence[int], suffix: str = ""
) -> list[Column]:
    """Return approximate percentile aggregates, named like ``p50``, that share one bounded-size sketch."""
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}{suffix}")
        for index, percentile in enumerate(percentiles)
    ]
