"""Per-metric models: a baseline for spike detection, and daily seasonality.

A model is a table with one row per metric, so it is fitted by aggregation and applied by a join.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    expr,
    greatest,
    lit,
    pmod,
    rint,
    sin,
    try_divide,
    when,
)

from millrace.operators.common.frames import LOG_POSITION_COLUMNS
from millrace.operators.common.medians import exact_medians
from millrace.operators.common.skew import lookup
from millrace.operators.metrics.events import (
    filter_named_events,
    filter_timed_events,
    valued,
)
from millrace.scratch import materialize

MIN_HISTORY = 5

# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin (1993).
SCORE_FACTOR = 0.6745
SCORE_THRESHOLD = 3.5

_DAY_MS = 86_400_000

# Values further from the median than this multiple of the scale are spikes, excluded from the seasonal fit.
_SPIKE_SCALES = 1.5

# Ridge penalty: shrinks the amplitude towards 0 when a metric was observed at only a few times of day.
_RIDGE = 0.05

# Terms are summed in fixed point (millionths) so that the fit doesn't depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def observations(events: DataFrame) -> DataFrame:
    """Return the events usable for training or scoring: those with an ID, a value and a valid timestamp."""
    return filter_timed_events(valued(filter_named_events(events))).select(
        *LOG_POSITION_COLUMNS, "id", "timestamp_op", "event_time", "num"
    )


def is_training_row(cutoff: datetime) -> Column:
    """Return whether an observation precedes the training cutoff."""
    return col("event_time") < cutoff


def fit_baselines(history: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Compute the median (``center``) and median absolute deviation (``spread``) per metric with enough materialized history."""
    medians = exact_medians(history, ["id"], col("num")).filter(
        col("values") >= min_history
    )
    centers = materialize(
        medians.select("id", col("median").alias("center")), "centers"
    )
    history_with_center = lookup(
        history, centers, ["id"], LOG_POSITION_COLUMNS, "inner"
    )
    spreads = exact_medians(
        history_with_center, ["id", "center"], F.abs(col("num") - col("center"))
    )
    return spreads.select("id", "center", col("median").alias("spread"))


def score_spikes(
    events: DataFrame, baselines: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Compute modified z-scores for cached or materialized observations.

    Observations without a usable baseline get a null score and are not flagged as anomalous.
    """
    score = try_divide(SCORE_FACTOR * (col("num") - col("center")), col("spread"))
    return lookup(events, baselines, ["id"], LOG_POSITION_COLUMNS).select(
        *LOG_POSITION_COLUMNS,
        "id",
        "num",
        "center",
        "spread",
        score.alias("score"),
        coalesce(F.abs(score) > threshold, lit(False)).alias("anomalous"),
    )


def fit_daily_cycles(history: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Fit a median ``baseline`` and a daily sinusoid for each metric with enough materialized history.

    The model is ``level + sine * sin(t) + cosine * cos(t)``, fitted by ridge regression with spikes excluded.
    """
    center, scale = col("center"), col("scale")
    baselines = fit_baselines(history, min_history).withColumn(
        "scale", greatest(F.abs(center), 3 * col("spread"), lit(1.0))
    )
    sine, cosine = _time_of_day_features()
    training_data = lookup(
        history, baselines, ["id"], LOG_POSITION_COLUMNS, "inner"
    ).select(
        "id",
        center,
        scale,
        sine.alias("s"),
        cosine.alias("c"),
        ((col("num") - center) / scale).alias("y"),
    )

    def sum_over_inliers(term: str) -> Column:
        fixed_point = when(
            F.abs("y") <= _SPIKE_SCALES,
            rint(expr(term) * _FIXED_POINT_SCALE).cast("bigint"),
        )
        return (F.sum(fixed_point) / _FIXED_POINT_SCALE).alias(
            "n" if term == "1" else term.replace("*", "")
        )

    sums = training_data.groupBy("id", "center", "scale").agg(
        *map(sum_over_inliers, ("1", "s", "c", "y", "s*s", "c*c", "s*c", "s*y", "c*y"))
    )

    def compute_comoment(left: str, right: str) -> Column:
        return col(left + right) - col(left) * col(right) / col("n")

    ss = compute_comoment("s", "s") + _RIDGE
    cc = compute_comoment("c", "c") + _RIDGE
    sc = compute_comoment("s", "c")
    determinant = ss * cc - sc * sc
    coefficients = sums.withColumns(
        {
            "sine": (cc * compute_comoment("s", "y") - sc * compute_comoment("c", "y"))
            / determinant
            * scale,
            "cosine": (
                ss * compute_comoment("c", "y") - sc * compute_comoment("s", "y")
            )
            / determinant
            * scale,
        }
    )
    level = center + (
        col("y") * scale - col("s") * col("sine") - col("c") * col("cosine")
    ) / col("n")
    return coefficients.select(
        "id", center.alias("baseline"), level.alias("level"), "sine", "cosine"
    )


def forecast(events: DataFrame, cycles: DataFrame) -> DataFrame:
    """Compute ``predicted`` for each cached or materialized observation whose metric has a fitted daily cycle."""
    sine, cosine = _time_of_day_features()
    predicted = col("level") + col("sine") * sine + col("cosine") * cosine
    return lookup(events, cycles, ["id"], LOG_POSITION_COLUMNS, "inner").select(
        *LOG_POSITION_COLUMNS,
        "id",
        "timestamp_op",
        "num",
        "baseline",
        predicted.alias("predicted"),
    )


def _time_of_day_features() -> tuple[Column, Column]:
    angle = pmod("timestamp_op", lit(_DAY_MS)) * (2 * math.pi / _DAY_MS)
    return sin(angle), cos(angle)
