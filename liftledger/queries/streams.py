"""Queries that replay a dataset through a streaming job, with a stop and a restart, and return the job's table."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import IntegerType, LongType

from liftledger.functions.times import start_of_day
from liftledger.operators.documents import workout_summary_columns
from liftledger.plans.scratch import new_scratch_folder
from liftledger.queries import sql_fragments as sql
from liftledger.queries.dashboard import LATEST_WORKOUT_SQL, WEEKLY_WORKOUTS_SQL
from liftledger.queries.loading import copy_stored_sets
from liftledger.schemas import SET_KEY
from liftledger.sources.datasets import read_dataset
from liftledger.sources.table import Table
from liftledger.streaming.documents import ExerciseStats, WorkoutHistory
from liftledger.streaming.live_table import LiveTable
from liftledger.streaming.loads import run_incremental_load, start_insert_stream
from liftledger.streaming.metrics import DailyVolume, LatestWorkout, WeeklyWorkouts
from liftledger.streaming.pulls import PullProgress
from liftledger.streaming.replay import ReplaySource, run_replay

# Each chunk of replayed sets spans a few workouts, with the first and last split across chunk boundaries.
_MAX_CONSECUTIVE_SETS = 100


def _replay_datasets(
    table_cls: type[LiveTable], spark: SparkSession, folder: str, *datasets: str
) -> DataFrame:
    table = table_cls(spark, new_scratch_folder(spark, "live").path)
    run_replay(table.start, *(read_dataset(spark, folder, name) for name in datasets))
    return table.read()


def _replay_sets(
    table_cls: type[LiveTable], spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    table = table_cls(spark, new_scratch_folder(spark, "live").path)
    sets = read_dataset(spark, folder, "stored_sets").select(
        "athlete_id", "start_time", *columns
    )
    run_replay(table.start, sets, run_length=_MAX_CONSECUTIVE_SETS)
    return table.read()


def stream_land_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of documents into a history table that keeps the latest version of each workout."""
    history = _replay_datasets(WorkoutHistory, spark, folder, "workout_docs")
    return history.select(
        "athlete_id",
        col("id").alias("workout_id"),
        "fetched_at",
        *workout_summary_columns(),
    )


STREAM_LAND_WORKOUTS_SQL = f"SELECT athlete_id, id AS workout_id, fetched_at, {sql.WORKOUT_SUMMARY_COLUMNS} FROM {sql.LATEST_DOCUMENTS}"


def stream_refresh(
    spark: SparkSession, folder: str, cutoff_date: dt.date = dt.date(2025, 9, 1)
) -> DataFrame:
    """Load a new sets table in two incremental runs: documents fetched before ``cutoff_date``, then the rest."""
    scratch = new_scratch_folder(spark, "refresh")
    run_number = when(col("fetched_at") < start_of_day(cutoff_date), 1).otherwise(2)
    replay = ReplaySource(read_dataset(spark, folder, "workout_docs"), run_number)
    for run in (1, 2):
        replay.deliver(run)
        run_incremental_load(
            replay.stream(), (scratch / "history").path, (scratch / "sets").path
        )
    return Table.open(spark, (scratch / "sets").path).read(load_run=IntegerType())


def _refreshed_sql(run: int, predicate: str) -> str:
    latest = sql.LATEST_DOCUMENTS.replace(
        "workout_docs", f"workout_docs WHERE {predicate}"
    )
    return f"SELECT {sql.CLEAN_COLUMNS}, {run} AS load_run FROM {sql.deduplicated(sql.cleaned(sql.flattened(latest)))}"


STREAM_REFRESH_SQL = f"""
FROM ({_refreshed_sql(1, "fetched_at < TIMESTAMP '2025-09-01'")} UNION ALL {_refreshed_sql(2, "true")})
QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY load_run) = 1
"""


def stream_insert_new_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored sets after inserting a stream of the staged rows, deduplicated by key."""
    table_path = copy_stored_sets(spark, folder).home.path
    staged = read_dataset(spark, folder, "staged_sets")
    run_replay(
        partial(start_insert_stream, location=table_path),
        staged,
        run_length=_MAX_CONSECUTIVE_SETS,
    )
    sets = Table.open(spark, table_path).read(batch_id=LongType())
    was_added = col("batch_id").isNotNull().alias("was_added")
    return sets.select(
        *SET_KEY, was_added, "exercise_index", "set_weight_lbs", "set_reps"
    )


def stream_pull_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Track which pulls have received all their pages, using the count and page response streams."""
    return _replay_datasets(PullProgress, spark, folder, "api_counts", "api_pages")


STREAM_PULL_PROGRESS_SQL = f"""
SELECT c.pull_id, athlete_id, expected_pages, count(DISTINCT page) AS pages_landed,
       pages_landed IS NOT DISTINCT FROM expected_pages AS ready,
       CASE WHEN ready THEN coalesce(max(fetched_at), pulled_at) END AS ready_at
FROM (SELECT *, ceil({sql.workout_count("status", "body")} / 10)::BIGINT AS expected_pages FROM api_counts) c
LEFT JOIN api_pages p ON p.pull_id = c.pull_id AND p.status = 200 AND page BETWEEN 1 AND expected_pages
GROUP BY c.pull_id, athlete_id, expected_pages, pulled_at
"""


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each athlete's daily volume and mean duration from a stream of sets."""
    return _replay_sets(DailyVolume, spark, folder, "volume", "workout_duration")


STREAM_DAILY_VOLUME_SQL = f"""
SELECT athlete_id, start_time::DATE AS workout_date, count(*) AS set_count, {sql.TOTAL_VOLUME} AS total_volume,
       avg(workout_duration) AS avg_duration
FROM stored_sets WHERE start_time IS NOT NULL GROUP BY ALL
"""


def stream_weekly_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each athlete's exact weekly workout count, even when a workout's sets span micro-batches."""
    return _replay_sets(WeeklyWorkouts, spark, folder, "workout_id")


STREAM_WEEKLY_WORKOUTS_SQL = WEEKLY_WORKOUTS_SQL


def stream_latest_workout(spark: SparkSession, folder: str) -> DataFrame:
    """Track each athlete's latest workout, even when sets arrive out of order."""
    return _replay_sets(LatestWorkout, spark, folder, "workout_id", "volume")


STREAM_LATEST_WORKOUT_SQL = f"""
SELECT athlete_id, workout_id, start_time, count(*) AS set_count, {sql.TOTAL_VOLUME} AS total_volume
FROM stored_sets JOIN ({LATEST_WORKOUT_SQL}) USING (athlete_id, workout_id) WHERE start_time = latest_start GROUP BY ALL
"""


def stream_exercise_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the mean and standard deviation of weights per athlete and exercise as workouts are edited."""
    return _replay_datasets(ExerciseStats, spark, folder, "workout_docs")


STREAM_EXERCISE_STATS_SQL = f"""
SELECT athlete_id, exercise_title, count(*) AS set_count, count(set_weight_lbs) AS known_weights,
       avg(set_weight_lbs) AS mean_weight_lbs, stddev_samp(set_weight_lbs) AS stddev_weight_lbs
FROM {sql.flattened(sql.LATEST_DOCUMENTS)} WHERE exercise_title IS NOT NULL GROUP BY ALL
"""
