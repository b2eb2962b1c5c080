"""Workout-level operators: timestamp parsing, summaries and data quality audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from liftledger.functions.numbers import exact_sum
from liftledger.functions.times import (
    date_of,
    minutes_between,
    parse_utc,
    parse_wall_clock,
    week_columns,
)
from liftledger.schemas import WORKOUT_KEY

_TIMES = ("start_time", "end_time")


def parse_workout_times(raw_sets: DataFrame) -> DataFrame:
    """Parse each workout's distinct start/end string pairs to UTC and add duration, date and week columns."""
    start, end = map(col, _TIMES)
    return (
        raw_sets.select(*WORKOUT_KEY, start.alias("start_text"), end.alias("end_text"))
        .distinct()
        .withColumns(
            {
                "start_time": parse_utc(col("start_text")),
                "end_time": parse_utc(col("end_text")),
            }
        )
        .select(
            "*",
            minutes_between(start, end).alias("workout_duration"),
            date_of(start).alias("start_date"),
            *week_columns(start),
        )
    )


def parse_wall_clock_times(raw_sets: DataFrame) -> DataFrame:
    """Parse start and end as local wall-clock times, dropping sets where either fails to parse."""
    # The generator blocks predicate pushdown. With a plain projection, the pushed filter would parse each string twice.
    parsed_times = inline(
        array(struct(*(parse_wall_clock(col(name)).alias(name) for name in _TIMES)))
    )
    other_cols = [name for name in raw_sets.columns if name not in _TIMES]
    return (
        raw_sets.select(*other_cols, parsed_times)
        .dropna(subset=list(_TIMES))
        .select(*raw_sets.columns)
    )


def summarize_workouts(sets: DataFrame) -> DataFrame:
    """Aggregate to one row per workout, using the first set's start time, type and duration if rows conflict."""
    workout_cols = ("start_time", "workout_type", "workout_duration")
    index_is_null = col("exercise_index").isNull().alias("unplaced")
    # Pre-aggregating per exercise entry needs only fixed-width buffers, which keeps the large step a hash aggregate.
    exercise_totals = sets.groupBy(
        *WORKOUT_KEY, "exercise_index", "exercise_title", *workout_cols
    ).agg(
        F.min("set_index").alias("set_index"),
        count("*").alias("set_count"),
        F.sum("set_reps").alias("reps"),
        exact_sum(col("volume")).alias("volume"),
    )
    agg_exprs = {
        "exercises": count_distinct("exercise_title"),
        "set_count": F.sum("set_count"),
        "total_reps": coalesce(F.sum("reps"), lit(0)),
        "total_volume": exact_sum(col("volume")),
    }
    return (
        exercise_totals.groupBy("workout_id", "athlete_id")
        .agg(
            F.min(
                struct(
                    index_is_null,
                    "exercise_index",
                    "exercise_title",
                    "set_index",
                    *workout_cols,
                )
            ).alias("first_set"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select(
            *WORKOUT_KEY, *(f"first_set.{name}" for name in workout_cols), *agg_exprs
        )
    )


def collapse_to_workouts(sets: DataFrame) -> DataFrame:
    """Return workout-level rows that the volume and duration panels accept in place of sets, so each counts once."""
    return summarize_workouts(sets).withColumnRenamed("total_volume", "volume")


def audit_table(sets: DataFrame) -> DataFrame:
    """Return each athlete's row and workout counts, start time range, and counts of issues that distort dashboards."""
    start, end = map(col, _TIMES)
    issue_conditions = {
        "untimed_rows": start.isNull() | end.isNull(),
        "backward_rows": end < start,
        "no_volume_rows": col("volume").isNull(),
    }
    issue_totals = [F.sum(name).alias(name) for name in issue_conditions]
    row_total = F.sum("row_count").alias("row_count")
    versions = sets.groupBy(*WORKOUT_KEY, *_TIMES, "workout_type").agg(
        count("*").alias("row_count"),
        *(count_if(cond).alias(name) for name, cond in issue_conditions.items()),
    )
    workouts = versions.groupBy(*WORKOUT_KEY).agg(
        row_total,
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
        count("*").alias("versions"),
        *issue_totals,
    )
    return workouts.groupBy("athlete_id").agg(
        row_total,
        count("*").alias("workouts"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        *issue_totals,
        count_if(col("versions") > 1).alias("mixed_workouts"),
    )
