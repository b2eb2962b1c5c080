"""Read-only queries that scan, summarise and audit the stored sets."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from liftledger.operators import ranges, workouts
from liftledger.queries import sql_fragments as sql
from liftledger.sources.datasets import read_dataset
from liftledger.sources.sql import run_sql

MONTHLY_SUMMARY = """
SELECT month, workout_type, count(*) AS athletes, sum(workouts) AS workouts, sum(set_count) AS set_count,
       coalesce(sum(hundredths), 0) / 100 AS total_volume
FROM (
    SELECT trunc(CAST(start_time AS DATE), 'month') AS month, workout_type, athlete_id,
           count(DISTINCT workout_id) AS workouts, count(*) AS set_count, sum(rint(volume * 100)) AS hundredths
    FROM workouts WHERE start_time IS NOT NULL GROUP BY ALL
)
GROUP BY month, workout_type
"""


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored sets."""
    return read_dataset(spark, folder, "stored_sets")


TABLE_SCAN_SQL = "FROM stored_sets"


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored sets."""
    return table_scan(spark, folder).agg(count("*").alias("row_count"))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM stored_sets"


def sql_over_sets(
    spark: SparkSession, folder: str, statement: str = MONTHLY_SUMMARY
) -> DataFrame:
    """Run a SQL query over the stored sets, exposed as ``workouts``. Defaults to a monthly summary by type."""
    return run_sql(table_scan(spark, folder), statement)


SQL_OVER_SETS_SQL = f"""
SELECT date_trunc('month', start_time)::DATE AS month, workout_type, count(DISTINCT athlete_id) AS athletes,
       count(DISTINCT (athlete_id, workout_id)) AS workouts, count(*) AS set_count, {sql.TOTAL_VOLUME} AS total_volume
FROM stored_sets WHERE start_time IS NOT NULL GROUP BY ALL
"""


def date_range_sets(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2024, 11, 15),
    end: dt.date = dt.date(2025, 9, 1),
) -> DataFrame:
    """Return the stored sets with a start time between 00:00 on ``start`` and 00:00 on ``end``, inclusive."""
    return ranges.filter_between_dates(table_scan(spark, folder), start, end)


DATE_RANGE_SETS_SQL = "FROM stored_sets WHERE start_time BETWEEN TIMESTAMP '2024-11-15' AND TIMESTAMP '2025-09-01'"


def stored_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each athlete's stored row count and the data quality issues that distort their dashboard."""
    return workouts.audit_table(table_scan(spark, folder))


STORED_TABLE_AUDIT_SQL = """
SELECT athlete_id, count(*) AS row_count, count(DISTINCT workout_id) AS workouts,
       min(start_time) AS first_start, max(start_time) AS last_start,
       count(*) FILTER (start_time IS NULL OR end_time IS NULL) AS untimed_rows,
       count(*) FILTER (end_time < start_time) AS backward_rows, count(*) FILTER (volume IS NULL) AS no_volume_rows,
       count(DISTINCT workout_id) FILTER (versions > 1) AS mixed_workouts
FROM (SELECT *, count(DISTINCT (start_time, end_time, workout_type)) OVER (PARTITION BY athlete_id, workout_id)
                    AS versions FROM stored_sets)
GROUP BY athlete_id
"""


def workout_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate to one row per workout, so that durations are not weighted by set count."""
    return workouts.summarize_workouts(table_scan(spark, folder))


WORKOUT_SUMMARIES_SQL = f"""
FROM (SELECT athlete_id, workout_id, start_time, workout_type, workout_duration FROM stored_sets
      QUALIFY row_number() OVER (
          PARTITION BY athlete_id, workout_id ORDER BY exercise_index, exercise_title, set_index) = 1)
JOIN (SELECT athlete_id, workout_id, count(DISTINCT exercise_title) AS exercises, count(*) AS set_count,
             coalesce(sum(set_reps), 0)::BIGINT AS total_reps, {sql.TOTAL_VOLUME} AS total_volume
      FROM stored_sets GROUP BY ALL) USING (athlete_id, workout_id)
"""
