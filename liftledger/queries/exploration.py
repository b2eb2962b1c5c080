"""Queries that profile and summarise a raw extract."""

from pyspark.sql import DataFrame, SparkSession

from liftledger.jobs.explore import explore
from liftledger.operators import exploration, profiling
from liftledger.operators.cleaning import impute_weights
from liftledger.plans.scratch import new_scratch_folder
from liftledger.queries import sql_fragments as sql
from liftledger.schemas import RAW_SETS
from liftledger.sources.datasets import read_dataset

_RAW = f"(SELECT * REPLACE ({sql.KNOWN_WEIGHT} AS set_weight_lbs) FROM raw_sets)"


def _missing_sql(relation: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS missing_rows,
                   100 * missing_rows / nullif(total_rows, 0) AS missing_percent FROM {relation}"""
        for name in RAW_SETS.names
    )


def explore_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exploration job and return its missing-value profile for the raw, filled and dropped stages."""
    return explore(
        read_dataset(spark, folder, "raw_sets"),
        new_scratch_folder(spark, "explore").path,
    )["missing_values"]


EXPLORE_EXTRACT_SQL = f"""
WITH raw AS {_RAW}, filled AS {sql.filled()}, dropped AS (FROM filled WHERE set_weight_lbs IS NOT NULL)
SELECT 'raw' AS stage, * FROM ({_missing_sql("raw")})
UNION ALL SELECT 'filled', * FROM ({_missing_sql("filled")})
UNION ALL SELECT 'dropped', * FROM ({_missing_sql("dropped")})
"""


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten rows of the extract in a deterministic order."""
    return profiling.preview(read_dataset(spark, folder, "raw_sets"))


PREVIEW_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY athlete_id, workout_id, exercise_index, set_index, {sql.RAW_COLUMNS})::INTEGER
           AS position, *
FROM {_RAW} QUALIFY position <= 10
"""


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the extract's numeric columns."""
    return profiling.describe(read_dataset(spark, folder, "raw_sets"))


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
               min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM {_RAW})"""
    for name in profiling.NUMERIC_COLUMNS
)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values in each column of the extract."""
    return profiling.profile_missing_values(read_dataset(spark, folder, "raw_sets"))


NULL_PROFILE_SQL = _missing_sql(_RAW)


def null_columns_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the extract's columns that have missing values by descending missing count."""
    return profiling.rank_columns_by_missing_count(
        read_dataset(spark, folder, "raw_sets")
    )


NULL_COLUMNS_RANKED_SQL = f"""
SELECT row_number() OVER (ORDER BY missing_rows DESC, column_name)::INTEGER AS position, * EXCLUDE (total_rows)
FROM ({NULL_PROFILE_SQL}) WHERE missing_rows > 0
"""


def exercise_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact weight quartiles, IQR fences and outlier counts per exercise across all athletes."""
    return exploration.compute_exercise_quartiles(
        read_dataset(spark, folder, "raw_sets")
    )


EXERCISE_QUARTILES_SQL = f"""
SELECT exercise_title, count(*) AS set_count, q1, q3, low_fence, high_fence,
       count(*) FILTER (NOT {sql.INSIDE_FENCES}) AS outlier_count
FROM (SELECT *, {sql.FENCES} FROM (
    SELECT *, quantile_cont(set_weight_lbs, 0.25) OVER g AS q1, quantile_cont(set_weight_lbs, 0.75) OVER g AS q3
    FROM raw_sets WHERE exercise_title IS NOT NULL AND NOT isnan(set_weight_lbs)
    WINDOW g AS (PARTITION BY exercise_title)))
GROUP BY ALL
"""


def classify_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Map each free-text workout title to its workout type."""
    return exploration.classify_titles(read_dataset(spark, folder, "raw_sets"))


CLASSIFY_TITLES_SQL = f"""
SELECT workout_title, {sql.WORKOUT_TYPE} AS workout_type, count(DISTINCT (athlete_id, workout_id)) AS workouts
FROM raw_sets WHERE workout_title IS NOT NULL GROUP BY ALL
"""


def mean_weight_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all exercises by mean weight, ignoring missing weights."""
    raw = read_dataset(spark, folder, "raw_sets")
    return exploration.rank_exercises_by_mean_weight(
        exploration.compute_exercise_totals(raw, ["exercise_title"])
    )


MEAN_WEIGHT_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY round(avg(set_weight_lbs), 6) DESC NULLS LAST, exercise_title) AS position,
       exercise_title, count(set_weight_lbs) AS known_weights, avg(set_weight_lbs) AS mean_weight_lbs
FROM {_RAW} WHERE exercise_title IS NOT NULL GROUP BY exercise_title
"""


def avg_reps_top_exercises(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extract's ten most frequent exercises with their mean reps."""
    return exploration.avg_reps_of_top_exercises(
        exploration.compute_exercise_totals(read_dataset(spark, folder, "raw_sets"))
    )


AVG_REPS_TOP_EXERCISES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, exercise_title)::INTEGER AS position,
       exercise_title, count(*) AS set_count, avg(set_reps) AS avg_reps
FROM {sql.IMPUTED} WHERE exercise_title IS NOT NULL GROUP BY exercise_title QUALIFY position <= 10
"""


def avg_volume_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all free-text workout titles by mean set volume."""
    return exploration.avg_volume_by_title(
        impute_weights(read_dataset(spark, folder, "raw_sets"))
    )


AVG_VOLUME_BY_TITLE_SQL = f"""
SELECT row_number() OVER (ORDER BY round(avg_volume, 6) DESC NULLS LAST, workout_title) AS position, *
FROM (SELECT workout_title, count(*) AS set_count, avg(set_weight_lbs * set_reps) AS avg_volume
      FROM {sql.IMPUTED} WHERE workout_title IS NOT NULL GROUP BY ALL)
"""


def type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the extract's sets per workout type."""
    return exploration.count_sets_by_type(
        exploration.compute_exercise_totals(read_dataset(spark, folder, "raw_sets"))
    )


TYPE_COUNTS_SQL = f"SELECT {sql.WORKOUT_TYPE} AS workout_type, count(*) AS set_count FROM {sql.IMPUTED} GROUP BY ALL"


def extract_daily_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean workout duration per day across the extract, directly from its timestamp strings."""
    return exploration.compute_daily_duration(
        impute_weights(read_dataset(spark, folder, "raw_sets"))
    )


EXTRACT_DAILY_DURATION_SQL = f"""
SELECT began::DATE AS workout_date, count(*) AS set_count, avg({sql.minutes_between("began", "ended")}) AS avg_duration
FROM (SELECT {sql.utc("start_time")} AS began, {sql.utc("end_time")} AS ended FROM {sql.IMPUTED})
WHERE began IS NOT NULL GROUP BY ALL
"""
