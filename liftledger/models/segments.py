"""Segment athletes with k-means, based on the share of their sets in each workout type.

A single k-means run often converges to a poor local optimum, and each restart on the full dataset would cost many
passes. Restarts therefore run on a fixed-size grid summary of all athletes, and only the best result is refined on
the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    floor,
    sqrt,
    struct,
    when,
)

from liftledger.functions.labels import WORKOUT_TYPES
from liftledger.plans.scratch import materialize

SHARE_COLUMNS = tuple(
    f"{name.lower().replace(' ', '_')}_share" for name in WORKOUT_TYPES
)
# Shares add up to 1, so a grid with 12 steps on each of six axes has at most C(18, 6) = 18,564 occupied cells.
GRID_STEPS = 12
# Refinement stops when no centre moves further than this. At that point, no other centre is closer to an athlete
# than the assigned one by more than twice the tolerance.
CONVERGENCE_TOLERANCE = 0.002

_RESTARTS = 40


def compute_type_shares(sets: DataFrame) -> DataFrame:
    """Compute the fraction of each athlete's sets in each workout type."""
    return sets.groupBy("athlete_id").agg(
        *(
            (count_if(col("workout_type") == name) / count("*")).alias(column)
            for name, column in zip(WORKOUT_TYPES, SHARE_COLUMNS, strict=True)
        )
    )


def _mean_vector() -> Column:
    """Aggregate the shares into a mean vector. Summing as decimals makes the result independent of row order."""
    return array(
        *(
            F.sum(col(name).cast("decimal(18,17)")).cast("double") / count("*")
            for name in SHARE_COLUMNS
        )
    )


def _summarize_grid(shares: DataFrame, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin the shares, offset by their minimums, into a grid and return each occupied cell's centroid and size."""
    minimums = [
        minimum or 0.0 for minimum in shares.agg(*map(F.min, SHARE_COLUMNS)).first()
    ]
    step = max(1 - sum(minimums), 1e-9) / steps
    cell = array(
        *(
            floor((col(name) - minimum) / step)
            for name, minimum in zip(SHARE_COLUMNS, minimums, strict=True)
        )
    )
    summary = sorted(shares.groupBy(cell).agg(_mean_vector(), count("*")).collect())
    return np.array([centroid for _, centroid, _ in summary]), np.array(
        [size for _, _, size in summary]
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return the cost and centres."""
    rng = np.random.default_rng(seed)
    centres = np.empty((0, points.shape[1]))
    sampling_weights = weights.astype(float)
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centres).min(axis=1)
    best_cost = np.inf
    while True:
        distances = _squared_distances(points, centres)
        cost, labels = weights @ distances.min(axis=1), distances.argmin(axis=1)
        if cost >= best_cost:
            return cost, centres
        best_cost = cost
        centres = np.array(
            [
                np.average(points[labels == i], 0, weights[labels == i])
                for i in np.unique(labels)
            ]
        )


def _distances_to_centres(centres: np.ndarray) -> Column:
    def distance_to(centre: np.ndarray) -> Column:
        return sqrt(
            sum(
                (col(name) - float(coord)) ** 2
                for name, coord in zip(SHARE_COLUMNS, centre, strict=True)
            )
        )

    return array(*map(distance_to, centres))


def _assign_segments(shares: DataFrame, centres: np.ndarray) -> DataFrame:
    distances = col("distances")
    min_distance = array_min("distances")
    segment = (array_position(distances, min_distance) - 1).cast("int")
    with_distances = shares.withColumn("distances", _distances_to_centres(centres))
    return with_distances.select(
        *shares.columns, segment.alias("segment"), min_distance.alias("distance")
    )


def segment_athletes(sets: DataFrame, k: int = 4, steps: int = GRID_STEPS) -> DataFrame:
    """Return each athlete's shares, zero-based ``segment``, and ``distance`` to that segment's mean.

    Produces ``k`` non-empty segments, unless there are fewer than ``k`` distinct share vectors.
    """
    shares = materialize(compute_type_shares(sets))
    points, sizes = _summarize_grid(shares, steps)
    if not len(points):
        return _assign_segments(shares, np.zeros((1, len(SHARE_COLUMNS))))
    _, centres = min(
        (_fit_weighted_kmeans(points, sizes, k, seed) for seed in range(_RESTARTS)),
        key=lambda run: run[0],
    )
    vector = array(*SHARE_COLUMNS)
    farthest_point = when(
        F.min(vector) != F.max(vector), F.max(struct("distance", vector))
    )
    while True:
        assigned = _assign_segments(shares, centres)
        segments = sorted(
            assigned.groupBy("segment").agg(_mean_vector(), farthest_point).collect()
        )
        means = np.array([mean for _, mean, _ in segments])
        split_candidates = [point for _, _, point in segments if point is not None]
        if len(means) < k and split_candidates:
            means = np.vstack([means, max(split_candidates)[1]])
        elif (
            len(means) == len(centres)
            and np.linalg.norm(means - centres, axis=1).max() <= CONVERGENCE_TOLERANCE
        ):
            return assigned.withColumn(
                "distance", _distances_to_centres(means)[col("segment")]
            )
        centres = means
