"""Least absolute deviations (LAD) trend lines that are robust to outliers such as warm-up sets and mistyped weights.

Every group, regardless of size, is fitted by aggregation and iterative disaggregation (Park and Klabjan, 2016), so its
sets are never collected into one task. Points are averaged into grid cells and a line is fitted to the cells. Averaging
can only reduce a line's absolute error, so the error on the cells is a lower bound on the optimum, and one pass over
the points gives the optimality gap. If the gap exceeds the tolerance, the cells that the line crosses are split along
it and the line is refitted.
"""

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    floor,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from liftledger.functions.times import days_between
from liftledger.operators.ranges import filter_timed_sets
from liftledger.plans.joins import lookup_join
from liftledger.plans.scratch import materialize
from liftledger.schemas import EXERCISE_KEY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_POINTS_PER_TASK = 50_000
# Allowed optimality gap, applied as a relative tolerance plus an absolute tolerance in pounds.
TOLERANCE = 0.00009

_GROUP_KEY = (*EXERCISE_KEY, "set_count")
_FIT_COLUMNS = ("start_weight_lbs", "slope_per_day", "mean_abs_error")
_SOLVER_GAP = 1e-8


class _PointBatch:
    """Weighted points for multiple groups, stored contiguously by group in flat arrays."""

    def __init__(
        self, lengths: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray
    ):
        self.lengths = lengths
        self.x = x
        self.y = y
        self.weight = weight
        self.starts = np.cumsum(lengths) - lengths
        self.group = np.repeat(np.arange(len(lengths)), lengths)
        self.totals = np.add.reduceat(weight, self.starts)

    def only(self, group_mask: np.ndarray) -> "_PointBatch":
        point_mask = group_mask[self.group]
        return _PointBatch(
            self.lengths[group_mask],
            self.x[point_mask],
            self.y[point_mask],
            self.weight[point_mask],
        )

    def split_at_median(self, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's weighted median score, and its means of y and x with points below the median negated.

        For every slope b, the first mean minus b times the second is a lower bound on the error of a line with that
        slope. The bound is tight when the score is y - b * x.
        """
        order = np.lexsort((score, self.group))
        weight = self.weight[order]
        excess_weight = (
            np.cumsum(weight) - (np.cumsum(self.totals) - self.totals / 2)[self.group]
        )
        signed_weight = 2 * np.clip(excess_weight, 0, weight) - weight
        median = score[order][
            self.starts + np.add.reduceat(excess_weight < 0, self.starts)
        ]
        means = [
            np.add.reduceat(signed_weight * axis[order], self.starts) / self.totals
            for axis in (self.y, self.x)
        ]
        return median, np.stack(means)


def _solve_groups(groups: pa.Array) -> pa.Array:
    """Fit a LAD line to each group in a batch. A group is a list of weighted points with at least two distinct x.

    Uses a cutting-plane method, since the minimum error is convex and piecewise linear in the slope. Each iteration
    evaluates the slope where a decreasing (left) and an increasing (right) lower bound intersect and replaces one of
    them, until the error at that slope matches the lower bound within tolerance.
    """
    flat = groups.flatten()
    batch = _PointBatch(
        groups.value_lengths().to_numpy(),
        *(flat.field(col).to_numpy() for col in ("x", "y", "count")),
    )
    lines = np.zeros((len(_FIT_COLUMNS), len(groups)))
    active_groups = np.arange(len(groups))
    _, left_cut = batch.split_at_median(batch.x)
    right_cut = -left_cut
    while True:
        rise, run = left_cut - right_cut
        slope = np.divide(rise, run, out=np.zeros_like(rise), where=run > 0)
        intercept, cut = batch.split_at_median(batch.y - slope[batch.group] * batch.x)
        error = cut[0] - slope * cut[1]
        lower_bound = left_cut[0] - slope * left_cut[1]
        lines[:, active_groups] = intercept, slope + 0.0, np.abs(error)
        gap_tolerance = _SOLVER_GAP * (
            1 + np.maximum.reduceat(np.abs(batch.y), batch.starts)
        )
        active = (run > 0) & (error - lower_bound > gap_tolerance)
        if not active.any():
            return pa.StructArray.from_arrays(list(lines), names=_FIT_COLUMNS)
        is_left = cut[1] > 0
        left_cut = np.where(is_left, cut, left_cut)[:, active]
        right_cut = np.where(is_left, right_cut, cut)[:, active]
        batch = batch.only(active)
        active_groups = active_groups[active]


def _fit_lines(points: DataFrame) -> DataFrame:
    solve_udf = arrow_udf(
        _solve_groups, ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    )
    grouped = points.groupBy(*EXERCISE_KEY).agg(
        F.sum("count").alias("set_count"),
        collect_list(struct("x", "y", "count")).alias("points"),
    )
    return grouped.withColumn("line", solve_udf(sort_array("points"))).select(
        *_GROUP_KEY, "line.*"
    )


def _join_groups(points: DataFrame, groups: DataFrame) -> DataFrame:
    return lookup_join(points, groups, EXERCISE_KEY, spread=["y"])


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("count")) / F.sum("count")


def _fit_by_cells(points: DataFrame, max_cells: int, tolerance: float) -> DataFrame:
    """Fit groups of any size, starting from a grid of at most ``max_cells`` cells over each group's extent."""
    x, y = F.col("x"), F.col("y")
    grid_steps = max(int(max_cells**0.5) - 1, 1)
    x_scaled = x / days_between(F.col("first_start"), F.col("last_start"))
    y_scaled = try_divide(y - F.col("lightest"), F.col("heaviest") - F.col("lightest"))
    cell_id = xxhash64(floor(x_scaled * grid_steps), floor(y_scaled * grid_steps))
    residual = y - F.col("start_weight_lbs") - F.col("slope_per_day") * x
    is_converged = (
        F.col("mean_abs_error") <= F.col("lower_bound") * (1 + tolerance) + tolerance
    )

    points = materialize(
        points.groupBy(*EXERCISE_KEY, x, y, cell_id.alias("cell")).count()
    )
    converged_fits = []
    while True:
        cells = points.groupBy(*EXERCISE_KEY, "cell").agg(
            _weighted_mean(x).alias("x"),
            _weighted_mean(y).alias("y"),
            F.sum("count").alias("count"),
        )
        lines = _fit_lines(cells).withColumnRenamed("mean_abs_error", "lower_bound")
        true_error = _weighted_mean(F.abs(residual)).alias("mean_abs_error")
        evaluated_fits = materialize(
            _join_groups(points, lines).groupBy(*lines.columns).agg(true_error)
        )
        converged_fits.append(evaluated_fits.where(is_converged).drop("lower_bound"))
        unconverged_fits = evaluated_fits.where(~is_converged)
        if unconverged_fits.isEmpty():
            return reduce(DataFrame.unionByName, converged_fits)
        split_points = _join_groups(points, unconverged_fits).withColumn(
            "cell", xxhash64("cell", residual > 0)
        )
        points = materialize(split_points.select(*points.columns))


def fit_robust_trends(
    sets: DataFrame, max_points: int = MAX_POINTS_PER_TASK, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit one trend line per athlete and exercise with at least two distinct start times.

    Time is measured in days since the group's first start time.
    """
    observations = filter_timed_sets(sets).select(
        *EXERCISE_KEY, "start_time", F.col("set_weight_lbs").alias("y")
    )
    extents = observations.groupBy(*EXERCISE_KEY).agg(
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.min("y").alias("lightest"),
        F.max("y").alias("heaviest"),
    )
    points = _join_groups(
        observations, extents.where(F.col("first_start") < F.col("last_start"))
    )
    x = days_between(F.col("first_start"), F.col("start_time"))
    return _fit_by_cells(points.withColumn("x", x), max_points, tolerance)
