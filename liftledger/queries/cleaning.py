"""Queries that run the cleaning pipeline, or one of its steps, on a raw extract."""

from pyspark.sql import DataFrame, SparkSession

from liftledger.operators import (
    batches,
    cleaning,
    documents,
    panels,
    trimming,
    workouts,
)
from liftledger.queries import sql_fragments as sql
from liftledger.schemas import EXERCISE_KEY, SET_KEY
from liftledger.sources.datasets import read_dataset


def clean_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the extract: impute weights, remove outliers, score weights, and derive type, volume and duration."""
    return cleaning.clean_sets(read_dataset(spark, folder, "raw_sets"))


CLEAN_SETS_SQL = f"SELECT {sql.CLEAN_COLUMNS} FROM {sql.cleaned()}"


def mean_weight_by_exercise(spark: SparkSession, folder: str) -> DataFrame:
    """Return the imputation mean per athlete and exercise, with counts of known and missing weights."""
    return cleaning.compute_mean_weights(read_dataset(spark, folder, "raw_sets"))


MEAN_WEIGHT_BY_EXERCISE_SQL = f"""
SELECT athlete_id, exercise_title, count({sql.KNOWN_WEIGHT}) AS known_weights,
       count(*) - known_weights AS missing_weights, avg({sql.KNOWN_WEIGHT}) AS mean_weight_lbs
FROM raw_sets WHERE exercise_title IS NOT NULL GROUP BY athlete_id, exercise_title
"""


def impute_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing weights with the athlete's mean for the exercise, dropping rows that cannot be imputed."""
    return cleaning.impute_weights(read_dataset(spark, folder, "raw_sets"))


IMPUTE_WEIGHTS_SQL = (
    f"SELECT {sql.RAW_COLUMNS}, was_missing AS was_imputed FROM {sql.IMPUTED}"
)


def weight_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weight quartiles, IQR fences, and total and retained set counts per athlete and exercise."""
    profiles = cleaning.compute_weight_profiles(read_dataset(spark, folder, "raw_sets"))
    return profiles.select(
        *EXERCISE_KEY, *cleaning.FENCE_COLUMNS, "set_count", "kept_count"
    )


WEIGHT_QUARTILES_SQL = f"""
SELECT athlete_id, exercise_title, q1, q3, low_fence, high_fence,
       count(*) AS set_count, count(*) FILTER ({sql.INSIDE_FENCES}) AS kept_count
FROM {sql.with_fences()} GROUP BY ALL
"""


def weight_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sets that cleaning rejects as outliers, with their quartiles and IQR fences."""
    outliers = cleaning.find_weight_outliers(read_dataset(spark, folder, "raw_sets"))
    return outliers.drop(
        "workout_title", "start_time", "end_time", "exercise_notes", "set_reps"
    )


WEIGHT_OUTLIERS_SQL = f"""
SELECT athlete_id, workout_id, exercise_index, exercise_title, set_index, set_weight_lbs, q1, q3, low_fence, high_fence
FROM {sql.with_fences()} WHERE NOT {sql.INSIDE_FENCES}
"""


def repeated_outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Trim outliers iteratively until convergence and summarize the remaining weights per athlete and exercise."""
    return trimming.trim_until_stable(read_dataset(spark, folder, "raw_sets"))


REPEATED_OUTLIER_TRIM_SQL = f"""
WITH RECURSIVE survivors AS (
    SELECT athlete_id, exercise_title, set_weight_lbs, 0 AS trims
    FROM raw_sets WHERE exercise_title IS NOT NULL AND NOT isnan(set_weight_lbs)
    UNION ALL
    SELECT athlete_id, exercise_title, set_weight_lbs, trims + 1
    FROM (SELECT *, {sql.FENCES} FROM (
        SELECT *, quantile_cont(set_weight_lbs, 0.25) OVER g AS q1, quantile_cont(set_weight_lbs, 0.75) OVER g AS q3
        FROM survivors WINDOW g AS (PARTITION BY athlete_id, exercise_title)))
    QUALIFY {sql.INSIDE_FENCES} AND NOT bool_and({sql.INSIDE_FENCES}) OVER (PARTITION BY athlete_id, exercise_title))
SELECT athlete_id, exercise_title, max(count(*)) OVER g AS set_count, count(*) AS kept_count, trims AS rounds,
       min(set_weight_lbs) AS min_kept_lbs, max(set_weight_lbs) AS max_kept_lbs
FROM survivors GROUP BY athlete_id, exercise_title, trims
WINDOW g AS (PARTITION BY athlete_id, exercise_title) QUALIFY trims = max(trims) OVER g
"""


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each athlete's rows remaining after each cleaning step and after enforcing the table's primary key."""
    return cleaning.compute_cleaning_funnel(read_dataset(spark, folder, "raw_sets"))


CLEANING_FUNNEL_SQL = f"""
SELECT before.*, coalesce(clean_rows, 0) AS clean_rows, coalesce(storable_rows, 0) AS storable_rows
FROM (SELECT athlete_id, count(*) AS raw_rows, count(*) FILTER (was_missing) AS missing_weights,
             count(set_weight_lbs) AS weighted_rows
      FROM {sql.filled()} GROUP BY ALL) before
LEFT JOIN (SELECT athlete_id, count(*) AS clean_rows,
                  count(DISTINCT ({sql.KEY})) FILTER (set_index IS NOT NULL) AS storable_rows
           FROM {sql.with_fences()} WHERE {sql.INSIDE_FENCES} GROUP BY ALL) USING (athlete_id)
"""


def rescore_stored_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute weight scores over the full stored history and return them with the scores stored at load time."""
    rescored = cleaning.rescore(read_dataset(spark, folder, "stored_sets"))
    return rescored.withColumnRenamed("weight_score", "stored_score").select(
        *SET_KEY, "stored_score", "fresh_score"
    )


RESCORE_STORED_SETS_SQL = f"""
SELECT {sql.KEY}, weight_score AS stored_score,
       CASE WHEN max(set_weight_lbs) OVER g - min(set_weight_lbs) OVER g > 1e-9 THEN {sql.score("g")} ELSE 0 END
           AS fresh_score
FROM stored_sets WINDOW g AS (PARTITION BY athlete_id, exercise_title)
"""


def workout_times(spark: SparkSession, folder: str) -> DataFrame:
    """Leniently parse each workout's timestamp strings to UTC and add duration, date, year and week."""
    return workouts.parse_workout_times(read_dataset(spark, folder, "raw_sets"))


WORKOUT_TIMES_SQL = f"""
SELECT *, {sql.minutes_between("start_time", "end_time")} AS workout_duration, start_time::DATE AS start_date,
       year(start_time)::INTEGER AS start_year, week(start_time)::INTEGER AS iso_week
FROM (SELECT *, {sql.utc("start_text")} AS start_time, {sql.utc("end_text")} AS end_time
      FROM (SELECT DISTINCT athlete_id, workout_id, start_time AS start_text, end_time AS end_text FROM raw_sets))
"""


def wall_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the extract's start and end as local wall-clock times, dropping sets where either fails to parse."""
    return workouts.parse_wall_clock_times(
        cleaning.normalize_missing_weights(read_dataset(spark, folder, "raw_sets"))
    )


WALL_CLOCK_TIMES_SQL = f"""
FROM (SELECT * REPLACE ({sql.wall_clock("start_time")} AS start_time, {sql.wall_clock("end_time")} AS end_time,
                        {sql.KNOWN_WEIGHT} AS set_weight_lbs) FROM raw_sets)
WHERE start_time IS NOT NULL AND end_time IS NOT NULL
"""


def docs_to_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten, clean and deduplicate nested workout documents, then compute each athlete's daily volume."""
    latest_docs = documents.deduplicate_documents(
        read_dataset(spark, folder, "workout_docs")
    )
    return panels.compute_daily_activity(
        batches.deduplicate_batch(cleaning.clean_documents(latest_docs))
    )


DOCS_TO_DAILY_VOLUME_SQL = f"""
SELECT athlete_id, start_time::DATE AS workout_date, count(DISTINCT workout_id) AS workouts, count(*) AS set_count,
       {sql.TOTAL_VOLUME} AS total_volume
FROM {sql.deduplicated(sql.cleaned(sql.flattened(sql.LATEST_DOCUMENTS)))} WHERE start_time IS NOT NULL GROUP BY ALL
"""
