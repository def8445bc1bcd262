"""Minimum covariance determinant (MCD) estimates for any number of groups, using only built-in Spark functions.

Implements the concentration algorithm of Rousseeuw and Van Driessen (1999), with two deterministic initial
estimates and the usual reweighting step. Each concentration step (C-step) computes the mean and covariance of
the points nearest to the current estimate. Groups are never sorted: tasks aggregate their points into moments
per distance bin, and the nearest bins are summed. Estimates are kept and factorised in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    log,
    min_by,
    posexplode,
    struct,
)

from millrace.operators.common.skew import lookup
from millrace.scratch import TemporaryFolder, materialize

# Maximum number of estimates to broadcast, at a few hundred bytes each.
_BROADCAST_ROWS = 50_000

# Squared distances that differ by about 3% fall into different bins.
_BINS_PER_LOG = 32
_MIN_BIN_DISTANCE = 1e-6

# A normal distribution's interquartile range, in standard deviations.
_NORMAL_IQR = 1.349

_REWEIGHTING_QUANTILE = 0.975
_LOG_DET_TOLERANCE = 0.02


@dataclass(frozen=True)
class RobustCovariance:
    """An MCD estimator for points with feature columns ``x0``, ``x1``, etc., one per entry of ``least_spreads``.

    ``least_spreads`` are minimum standard deviations, whose squares are added to the covariance diagonal. They keep
    it non-singular when most points are identical. ``support`` is the assumed fraction of inliers in a group.
    """

    least_spreads: Sequence[float]
    support: float = 0.75
    max_steps: int = 20

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit and materialize an estimate for each ``group`` of the already materialized ``points``.

        Each row has the group's ``size``, the centre ``m<i>`` and the covariance's Cholesky factor ``l<i>_<j>``.
        """
        with TemporaryFolder(points.sparkSession, "concentration") as temp_dir:
            estimates = temp_dir.save(self._starts(points))
            count = estimates.count()
            for _ in range(self.max_steps):
                estimates = temp_dir.save(
                    self._concentrated(self.with_distance(points, estimates, count))
                )
                if estimates.filter(
                    F.abs(col("log_det") - col("before")) > _LOG_DET_TOLERANCE
                ).isEmpty():
                    break
            min_det_estimate = min_by(struct("*"), struct("log_det", "start"))
            best_estimates = (
                estimates.groupBy("group")
                .agg(min_det_estimate.alias("best"))
                .select("best.*")
            )
            return materialize(
                self._reweighted(self.with_distance(points, best_estimates, count)),
                "estimates",
            )

    def with_distance(
        self, points: DataFrame, estimates: DataFrame, count: int
    ) -> DataFrame:
        """Join materialized points to at most ``count`` estimates on ``group``; add squared Mahalanobis ``distance``."""
        if count <= _BROADCAST_ROWS:
            joined = points.join(broadcast(estimates), "group", "left")
        else:
            joined = lookup(points, estimates, ["group"], points.columns)
        for i in self._axes:
            substitution_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
            joined = joined.withColumn(
                f"z{i}", expr(f"(x{i} - m{i}{substitution_terms}) / l{i}_{i}")
            )
        return joined.withColumn(
            "distance", expr(" + ".join(f"z{i} * z{i}" for i in self._axes))
        )

    @property
    def _axes(self) -> range:
        return range(len(self.least_spreads))

    @property
    def _entries(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    def _moments(self) -> dict[str, Column]:
        """Return the aggregate expressions needed to compute the mean and covariance."""
        terms = {"n": "1", **{f"s{i}": f"x{i}" for i in self._axes}}
        terms |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._entries}
        return {name: expr(f"sum({term}) AS {name}") for name, term in terms.items()}

    def _shape(self, inlier_fraction: float) -> list[Column]:
        """Return mean and covariance columns from the inliers' moments, with a consistency correction for normal data."""
        n_dims = len(self._axes)
        correction = 1.0
        if inlier_fraction < 1:
            correction = inlier_fraction / chi_square_cdf(
                chi_square_quantile(inlier_fraction, n_dims), n_dims + 2
            )
        means = [f"s{i} / n AS m{i}" for i in self._axes]
        covariances = [
            f"{correction} * (s{i}_{j} - s{i} * s{j} / n) / n AS c{i}_{j}"
            for i, j in self._entries
        ]
        return list(map(expr, means + covariances))

    def _factorised(self, estimates: DataFrame) -> DataFrame:
        for i, j in self._entries:
            residual = f"c{i}_{j}" + "".join(
                f" - l{i}_{k} * l{j}_{k}" for k in range(j)
            )
            entry = (
                f"sqrt({residual} + {self.least_spreads[i] ** 2})"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            estimates = estimates.withColumn(f"l{i}_{j}", expr(entry))
        log_det = expr(" + ".join(f"2 * ln(l{i}_{i})" for i in self._axes))
        return estimates.withColumn("log_det", log_det).drop(
            *[f"c{i}_{j}" for i, j in self._entries]
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Return two initial estimates per group: one from per-feature quartiles, and the sample mean and covariance."""
        # Rounding limits the number of distinct values that an exact percentile has to count.
        quartiles = [
            expr(
                f"percentile(rint(x{i} / {stddev / 16}) * {stddev / 16}, array(0.25, 0.5, 0.75)) AS q{i}"
            )
            for i, stddev in enumerate(self.least_spreads)
        ]
        variances = [f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" for i in self._axes]
        robust = [f"q{i}[1] AS m{i}" for i in self._axes]
        robust += [
            f"{variances[i] if i == j else '0d'} AS c{i}_{j}" for i, j in self._entries
        ]
        initial = posexplode(
            array(struct(*map(expr, robust)), struct(*self._shape(1)))
        ).alias("start", "shape")
        stats = points.groupBy("group").agg(*self._moments().values(), *quartiles)
        estimates = stats.select("group", col("n").alias("size"), initial).select(
            "group", "size", "start", "shape.*"
        )
        return self._factorised(estimates)

    def _concentrated(self, distances: DataFrame) -> DataFrame:
        """Run one C-step: re-estimate from each group's nearest points. The boundary bin gets a fractional weight."""
        keys = ["group", "start", "size"]
        moments = self._moments()
        distance_bin = floor(
            _BINS_PER_LOG * log(col("distance") + _MIN_BIN_DISTANCE)
        ).alias("bin")
        bins = distances.groupBy(*keys, distance_bin).agg(
            F.max("log_det").alias("before"), *moments.values()
        )
        n_preceding = F.sum("n").over(Window.partitionBy(*keys).orderBy("bin")) - col(
            "n"
        )
        bin_weight = least(
            (ceil(self.support * col("size")) - n_preceding) / col("n"), lit(1.0)
        )
        totals = (
            bins.withColumn("share", bin_weight)
            .filter(col("share") > 0)
            .groupBy(*keys)
            .agg(
                F.max("before").alias("before"),
                *[expr(f"sum(share * {name}) AS {name}") for name in moments],
            )
        )
        return self._factorised(
            totals.select(*keys, "before", *self._shape(self.support))
        )

    def _reweighted(self, distances: DataFrame) -> DataFrame:
        """Re-estimate from all points that are inliers under the raw estimates."""
        inliers = distances.filter(
            col("distance")
            <= chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        )
        totals = inliers.groupBy("group", "size").agg(*self._moments().values())
        return self._factorised(
            totals.select("group", "size", *self._shape(_REWEIGHTING_QUANTILE))
        )


def chi_square_cdf(value: float, n_dims: int) -> float:
    """Compute the chi-square CDF with ``n_dims`` degrees of freedom, using the incomplete gamma series."""
    shape, x = n_dims / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(200)
    )


def chi_square_quantile(probability: float, n_dims: int) -> float:
    """Compute the inverse of ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 4 * n_dims
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, n_dims) < probability
            else (low, middle)
        )
    return high
