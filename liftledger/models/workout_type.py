"""Predict a workout's type from its exercises when the title does not identify it.

The model is naive Bayes over the distinct exercises of a workout. Training is an aggregation and prediction is a
join, so it scales to any number of custom exercise titles.
"""

import datetime as dt
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    when,
)

from liftledger.functions.labels import OTHER_TYPE, TYPE_RULES
from liftledger.functions.times import start_of_day
from liftledger.plans.joins import lookup_join
from liftledger.plans.scratch import materialize
from liftledger.schemas import WORKOUT_KEY

# Log-odds are stored in fixed point (millionths), so their sum is independent of row order.
_FIXED_POINT_SCALE = 1_000_000


def collect_workout_exercises(sets: DataFrame) -> DataFrame:
    """Return each workout's distinct exercises with its ``stored_type``, ``start`` and ``first_title``."""
    window = Window.partitionBy("workout_id", "athlete_id")
    aliases = (
        ("stored_type", "workout_type"),
        ("start", "start_time"),
        ("first_title", "exercise_title"),
    )
    return (
        sets.groupBy(*WORKOUT_KEY, "exercise_title", "workout_type")
        .agg(F.min("start_time").alias("start_time"))
        .select(
            *WORKOUT_KEY,
            "exercise_title",
            *(F.min(column).over(window).alias(name) for name, column in aliases),
        )
        .distinct()
    )


@dataclass(frozen=True)
class TypeModel:
    """Naive Bayes classifier for workout types.

    ``workouts`` counts the training workouts per type. ``evidence`` has one row per exercise title and one score
    column per type.
    """

    workouts: Mapping[str, int]
    evidence: DataFrame

    @classmethod
    def train(cls, exercises: DataFrame) -> "TypeModel":
        """Train on the output of ``collect_workout_exercises``, excluding workouts of type Other."""
        label = col("stored_type")
        labelled = exercises.where(label.isin(*TYPE_RULES))
        is_first = col("exercise_title") == col("first_title")
        class_counts = (
            labelled.groupBy(label).agg(count_if(is_first), count("*")).collect()
        )
        total_rows = sum(row_count for _, _, row_count in class_counts)
        # Smoothing is proportional to class size, so an unseen exercise does not favour any type.
        evidence = (
            F.round(
                log1p(count_if(label == name) * (total_rows / row_count))
                * _FIXED_POINT_SCALE
            ).alias(name)
            for name, _, row_count in class_counts
        )
        return cls(
            {name: workout_count for name, workout_count, _ in sorted(class_counts)},
            labelled.groupBy("exercise_title").agg(
                count("*").alias("mentions"), *evidence
            ),
        )

    def predict(self, exercises: DataFrame) -> DataFrame:
        """Return each workout's ``predicted_type`` and ``confidence``, both null if there was no training data."""
        group_columns = (*WORKOUT_KEY, "stored_type")
        if not self.workouts:
            null_columns = {
                "predicted_type": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
            return exercises.select(*group_columns).distinct().withColumns(null_columns)
        log_odds = (
            (
                coalesce(F.sum(name), lit(0.0)) / _FIXED_POINT_SCALE
                + math.log(workout_count)
            ).alias(name)
            for name, workout_count in self.workouts.items()
        )
        max_score = array_max(array(*self.workouts))
        joined = lookup_join(
            exercises,
            self.evidence,
            ["exercise_title"],
            spread=["workout_id"],
            how="left",
        )
        return (
            joined.groupBy(*group_columns)
            .agg(*log_odds)
            .select(
                *group_columns,
                coalesce(
                    *(when(col(name) == max_score, name) for name in self.workouts)
                ).alias("predicted_type"),
                (1 / sum(exp(col(name) - max_score) for name in self.workouts)).alias(
                    "confidence"
                ),
            )
        )


def predict_types(sets: DataFrame, train_before: dt.date) -> DataFrame:
    """Train on labelled workouts that start before ``train_before`` and predict the types of all other workouts."""
    exercises = materialize(collect_workout_exercises(sets))
    labelled_before_cutoff = (col("start") < start_of_day(train_before)) & (
        col("stored_type") != OTHER_TYPE
    )
    is_training = coalesce(labelled_before_cutoff, lit(False))
    return TypeModel.train(exercises.where(is_training)).predict(
        exercises.where(~is_training)
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled workouts in ``predictions`` and the accuracy on them."""
    is_correct = (col("predicted_type") == col("stored_type")).cast("int")
    return predictions.where(col("stored_type") != OTHER_TYPE).agg(
        count("*").alias("labelled_workouts"), avg(is_correct).alias("accuracy")
    )
