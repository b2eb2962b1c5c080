"""Queries with approximate results: sketches, samples and fitted models."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftledger.jobs import learning
from liftledger.models.robust_trend import fit_robust_trends
from liftledger.models.segments import segment_athletes
from liftledger.operators import sketches
from liftledger.operators.sampling import sample_points
from liftledger.plans.scratch import new_scratch_folder
from liftledger.sources.datasets import read_dataset


def approx_exercise_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weight quartiles and outlier fences per exercise across all athletes."""
    return sketches.approx_exercise_quartiles(read_dataset(spark, folder, "raw_sets"))


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct athlete and workout counts per month, per year and overall."""
    return sketches.approx_active_counts(read_dataset(spark, folder, "stored_sets"))


def approx_top_exercises(spark: SparkSession, folder: str) -> DataFrame:
    """Find exercises that account for at least 1% of all sets, without counting every custom title."""
    return sketches.find_frequent_exercises(read_dataset(spark, folder, "raw_sets"))


APPROX_TOP_EXERCISES_SQL = """
SELECT exercise_title, count(*) AS estimated_sets, (sum(count(*)) OVER ())::BIGINT AS total_sets
FROM raw_sets WHERE exercise_title IS NOT NULL GROUP BY exercise_title QUALIFY estimated_sets * 100 >= total_sets
"""


def sample_progression_points(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Randomly sample up to 200 sets per athlete and exercise for charting."""
    return sample_points(read_dataset(spark, folder, "stored_sets"), seed=seed)


def robust_weight_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit weight trends by least absolute deviations, which is robust to warm-up sets and mistyped weights."""
    return fit_robust_trends(read_dataset(spark, folder, "stored_sets"))


def predict_workout_type(
    spark: SparkSession, folder: str, train_before: dt.date = dt.date(2025, 8, 1)
) -> DataFrame:
    """Predict the type of later or unlabelled workouts from their exercises, training on earlier workouts."""
    sets = read_dataset(spark, folder, "stored_sets")
    output_path = new_scratch_folder(spark, "types").path
    return learning.label_workouts(sets, output_path, train_before)["predictions"]


def learned_weight_imputation(
    spark: SparkSession, folder: str, held_out_set_index: int = 1
) -> DataFrame:
    """Predict missing and held-out weights from neighbouring sets, with mean imputation as a baseline."""
    raw = read_dataset(spark, folder, "raw_sets")
    output_path = new_scratch_folder(spark, "weights").path
    return learning.estimate_weights(raw, output_path, held_out_set_index)[
        "predictions"
    ]


def athlete_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster athletes into four segments by their distribution of workout types."""
    return segment_athletes(read_dataset(spark, folder, "stored_sets"))
