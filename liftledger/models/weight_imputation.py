"""Impute missing weights with a regression on the previous and next sets.

An exercise's mean averages over years of progress, whereas neighbouring sets reflect the weight lifted that day. A
linear model of the previous set, the next set and the mean is fitted for each combination of known neighbours.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from liftledger.operators.cleaning import (
    WEIGHT,
    compute_mean_weights,
    normalize_missing_weights,
    filter_titled_sets,
)
from liftledger.plans.joins import partitioned_lookup_join
from liftledger.plans.ordering import repeat_rows
from liftledger.plans.placement import TASK, task_key
from liftledger.plans.scratch import materialize
from liftledger.schemas import EXERCISE_KEY

# Weights above this multiple of the exercise's mean are treated as typos and used as neither targets nor features.
OUTLIER_FACTOR = 3.0

_SET_KEY = ("athlete_id", "workout_id", "exercise_index", "exercise_title", "set_index")
_FEATURE_COLUMNS = ("previous_lbs", "next_lbs", "baseline_lbs")
# Regularizes the fit toward the baseline mean, about as strongly as one training row, so it is always well defined.
_RIDGE_PENALTY = 100.0


def _neighbour_bitmask() -> Column:
    """Encode which neighbours are known as a bitmask from 0 to 3."""
    return col("previous_lbs").isNotNull().cast("int") + 2 * col(
        "next_lbs"
    ).isNotNull().cast("int")


def _zero_filled_features() -> list[Column]:
    return [coalesce(name, lit(0.0)) for name in _FEATURE_COLUMNS]


def _with_context_features(sets: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the baseline, the set's own ``trusted_lbs``, and the previous and next trusted weights in its exercise.

    Duplicates are collapsed into a ``count``, so a set is never its own neighbour and cannot skew a window partition.
    """
    known_weight = col("known_lbs")
    joined = partitioned_lookup_join(
        sets, baselines, EXERCISE_KEY, spread=["workout_id"], gather=True
    )
    window = Window.partitionBy(
        "workout_id",
        "athlete_id",
        "exercise_index",
        "exercise_title",
        *task_key(joined),
    )
    ordered_window = window.orderBy(asc_nulls_last("set_index"), known_weight)
    neighbour_columns = {
        name: expr(f"{window_func}(trusted_lbs) IGNORE NULLS").over(ordered_window)
        for name, window_func in (("previous_lbs", "lag"), ("next_lbs", "lead"))
    }
    return (
        joined.groupBy(*joined.columns)
        .count()
        .withColumn(
            "trusted_lbs",
            when(
                F.abs(known_weight) <= OUTLIER_FACTOR * F.abs("baseline_lbs"),
                known_weight,
            ),
        )
        .withColumns(neighbour_columns)
        .drop(TASK)
    )


@dataclass(frozen=True)
class WeightModel:
    """Coefficients for the previous set, the next set and the mean, for each combination of known neighbours."""

    blends: Mapping[int, Sequence[float]]

    @classmethod
    def train(cls, sets: DataFrame) -> "WeightModel":
        """Regress trusted weights on context features. Spark sums the normal equations; only four rows are collected.

        Each set is downweighted by its distance from its neighbours' average. This is one step of reweighted least
        squares toward the least absolute error, and keeps warm-up sets from biasing the coefficients.
        """
        target = col("trusted_lbs")
        initial_estimate = coalesce(
            (col("previous_lbs") + col("next_lbs")) / 2, *_FEATURE_COLUMNS
        )
        sample_weight = 1 / (1 + F.abs(target - initial_estimate))
        normal_equations = array(
            *(
                array(
                    *(
                        F.sum(sample_weight * left * right)
                        for right in (*_zero_filled_features(), target)
                    )
                )
                for left in _zero_filled_features()
            )
        )
        prior = np.array([0.0, 0.0, 1.0])
        coefs_by_mask = {}
        for mask, sums in (
            sets.where(target.isNotNull())
            .groupBy(_neighbour_bitmask())
            .agg(normal_equations)
            .collect()
        ):
            gram = np.array(sums)[:, :-1]
            moments = np.array(sums)[:, -1]
            coefs = np.linalg.lstsq(
                gram + _RIDGE_PENALTY * np.eye(len(_FEATURE_COLUMNS)),
                moments + _RIDGE_PENALTY * prior,
            )[0]
            # Round off floating-point noise from the summation order, so the same input gives the same model.
            coefs_by_mask[mask] = coefs.round(4).tolist()
        return cls(coefs_by_mask)

    def prediction(self) -> Column:
        """Predict a weight from context features, falling back to the mean for unseen neighbour combinations."""
        estimates = (
            when(
                _neighbour_bitmask() == mask,
                sum(
                    feature * coef
                    for feature, coef in zip(
                        _zero_filled_features(), coefs, strict=True
                    )
                ),
            )
            for mask, coefs in self.blends.items()
        )
        return coalesce(*estimates, "baseline_lbs")


def predict_weights(raw: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Predict missing weights and those of rows matching ``held_out``, and include the mean as a baseline.

    Held-out weights are masked up front to prevent leakage. Sets whose exercise has no other weight are excluded.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    sets = normalize_missing_weights(filter_titled_sets(raw)).select(
        *_SET_KEY,
        col(WEIGHT).alias("actual_lbs"),
        when(~is_held_out, col(WEIGHT)).alias(WEIGHT),
    )
    means = compute_mean_weights(sets).where(col("known_weights") > 0)
    baselines = means.select(
        *EXERCISE_KEY, col("mean_weight_lbs").alias("baseline_lbs")
    )
    features = materialize(
        _with_context_features(sets.withColumnRenamed(WEIGHT, "known_lbs"), baselines)
    )
    predictions = features.where(col("known_lbs").isNull()).select(
        *_SET_KEY,
        "actual_lbs",
        "baseline_lbs",
        WeightModel.train(features).prediction().alias("predicted_lbs"),
        "count",
    )
    row_count = col("count")
    duplicates = repeat_rows(
        predictions.where(row_count > 1), ["workout_id"], row_count, "copy"
    ).drop("copy")
    return predictions.where(row_count == 1).unionByName(duplicates).drop("count")


def compute_held_out_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of held-out sets and the mean absolute errors of the baseline and the model."""
    actual = col("actual_lbs")
    return predictions.agg(
        count(actual).alias("held_out_sets"),
        avg(F.abs(col("baseline_lbs") - actual)).alias("baseline_error_lbs"),
        avg(F.abs(col("predicted_lbs") - actual)).alias("model_error_lbs"),
    )
