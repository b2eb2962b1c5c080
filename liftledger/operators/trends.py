"""Weight progression: the most frequent exercises, their least-squares trend lines, and personal records.

Trends are fitted from central moments, where x is the start time in days and y is the weight. Daily moments can be
merged over any date range, so fitting never requires collecting a group's sets into one partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    desc,
    first,
    lag,
    least,
    lit,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from liftledger.functions.times import days_between, start_of_day
from liftledger.operators.ranges import RANGE_KEY, sets_in_ranges, with_day_key
from liftledger.plans.ordering import top_per_key
from liftledger.schemas import ATHLETE_KEY, EXERCISE_KEY

CHARTED_EXERCISES = 5


def _top_by_set_count(
    exercise_stats: DataFrame, keys: Sequence[str], top_n: int
) -> DataFrame:
    return top_per_key(
        exercise_stats,
        keys,
        [desc("set_count"), "exercise_title"],
        top_n,
        "exercise_rank",
    )


def count_sets_by_exercise(
    sets: DataFrame, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Compute ``set_count`` per key and exercise."""
    return sets.groupBy(*keys, "exercise_title").agg(F.count("*").alias("set_count"))


def get_top_exercises(
    sets: DataFrame, keys: Sequence[str] = ATHLETE_KEY, top_n: int = CHARTED_EXERCISES
) -> DataFrame:
    """Return each key's ``top_n`` exercises by set count, ranked from 1. Ties are broken by ascending title."""
    ranked = _top_by_set_count(count_sets_by_exercise(sets, keys), keys, top_n)
    return ranked.select(*keys, "exercise_title", "exercise_rank", "set_count")


def get_progression_points(sets: DataFrame, exercise_ranges: DataFrame) -> DataFrame:
    """Return the points for the progression chart. ``exercise_ranges`` has one range per athlete and exercise."""
    points = sets.select(
        "athlete_id",
        "workout_id",
        "exercise_title",
        "set_index",
        "start_time",
        "set_weight_lbs",
    )
    extra_cols = [
        name
        for name in exercise_ranges.columns
        if name not in (*RANGE_KEY, "exercise_title")
    ]
    return sets_in_ranges(points, exercise_ranges, EXERCISE_KEY).select(
        *points.columns, *extra_cols
    )


def compute_moments(
    sets: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    base_date: str = "workout_date",
) -> DataFrame:
    """Compute count, mean, min, max and centred sums of squares and products of x and y per key, plus ``extra_aggs``.

    Days since the Unix epoch leave a double too little precision for the time of day, so x is relative to
    ``base_date``. That column must be one of ``keys``, and its epoch day is returned as ``base_x``.
    """
    count = F.count("*")
    x = days_between(start_of_day(col(base_date)), col("start_time"))
    return (
        sets.withColumns({"x": x, "y": col("set_weight_lbs")})
        .groupBy(*keys)
        .agg(
            count.alias("set_count"),
            unix_date(base_date).alias("base_x"),
            *(avg(axis).alias(f"mean_{axis}") for axis in "xy"),
            *(F.min(axis).alias(f"min_{axis}") for axis in "xy"),
            *(F.max(axis).alias(f"max_{axis}") for axis in "xy"),
            (var_pop("x") * count).alias("sxx"),
            (var_pop("y") * count).alias("syy"),
            (covar_pop("x", "y") * count).alias("sxy"),
            *extra_aggs,
        )
    )


def _rebase_moments(moments: DataFrame, base_x: Column) -> DataFrame:
    """Shift the moments so that x is relative to the given ``base_x``."""
    shift = col("base_x") - base_x
    return moments.withColumns(
        {
            "base_x": base_x,
            **{name: col(name) + shift for name in ("mean_x", "min_x", "max_x")},
        }
    )


def _merged_moment_columns(window: WindowSpec, origin_y: Column) -> dict[str, Column]:
    """Return column expressions that merge moments over ``window``.

    Rows must share a ``base_x``. Take it and ``origin_y`` from one of the points to avoid catastrophic cancellation.
    """

    def window_sum(value: Column) -> Column:
        return F.sum(value).over(window)

    n = col("set_count")
    dx = col("mean_x")
    dy = col("mean_y") - origin_y
    count = window_sum(n)
    sum_x = window_sum(n * dx)
    sum_y = window_sum(n * dy)
    return {
        "set_count": count,
        "mean_x": sum_x / count,
        "mean_y": origin_y + sum_y / count,
        "sxx": window_sum(col("sxx") + n * dx * dx) - sum_x * sum_x / count,
        "syy": window_sum(col("syy") + n * dy * dy) - sum_y * sum_y / count,
        "sxy": window_sum(col("sxy") + n * dx * dy) - sum_x * sum_y / count,
    }


def _rebase_to_first_point(moments: DataFrame, window: WindowSpec) -> DataFrame:
    """Rebase x to the first point in ``window`` and add that point's weight as ``origin_y``."""
    origins = {"origin_x": col("base_x") + col("min_x"), "origin_y": col("min_y")}
    with_origins = moments.withColumns(
        {
            name: first(expr, ignorenulls=True).over(window)
            for name, expr in origins.items()
        }
    )
    return _rebase_moments(with_origins, col("origin_x")).drop("origin_x")


def merge_moments(moments: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``compute_moments`` statistics with the merged statistics over ``window``."""
    min_max_fns = {"min_x": F.min, "max_x": F.max, "min_y": F.min, "max_y": F.max}
    merged_cols = _merged_moment_columns(window, col("origin_y")) | {
        name: fn(name).over(window) for name, fn in min_max_fns.items()
    }
    return (
        _rebase_to_first_point(moments, window)
        .withColumns(merged_cols)
        .drop("origin_y")
    )


def _predict_at(x: Column, slope: Column) -> Column:
    return col("mean_y") + slope * (x - col("mean_x"))


def _regression_columns() -> list[Column]:
    """Derive regression columns from moments. Constant x gives nulls; otherwise constant y gives a perfect flat fit."""
    sxx = col("sxx")
    syy = col("syy")
    sxy = col("sxy")
    is_defined = col("min_x") < col("max_x")
    is_flat = col("min_y") == col("max_y")
    slope = when(is_defined & is_flat, 0.0).when(is_defined, try_divide(sxy, sxx))
    r_squared = when(is_defined & is_flat, 1.0).when(
        is_defined, least(try_divide(sxy * sxy, sxx * syy), lit(1.0))
    )
    return [
        slope.alias("slope_per_day"),
        _predict_at(-col("base_x"), slope).alias("intercept"),
        r_squared.alias("r_squared"),
        _predict_at(col("min_x"), slope).alias("fitted_first"),
        _predict_at(col("max_x"), slope).alias("fitted_last"),
    ]


def fit_weight_trends(
    in_range_sets: DataFrame, top_n: int = CHARTED_EXERCISES
) -> DataFrame:
    """Fit trends for the most frequent exercises, given one range per athlete. The intercept is at 1970-01-01.

    A single aggregation is used for both ranking and fitting.
    """
    exercise_moments = compute_moments(
        in_range_sets, [*EXERCISE_KEY, "last_date"], base_date="last_date"
    )
    return _top_by_set_count(exercise_moments, ATHLETE_KEY, top_n).select(
        *EXERCISE_KEY, "set_count", *_regression_columns()
    )


def fit_range_trends(
    exercise_moments: DataFrame, top_n: int = CHARTED_EXERCISES
) -> DataFrame:
    """Fit trends for the top exercises in any number of ranges per athlete, from moments per range and exercise."""
    top_exercises = _top_by_set_count(exercise_moments, RANGE_KEY, top_n)
    return top_exercises.select(
        *RANGE_KEY,
        "exercise_title",
        "exercise_rank",
        "set_count",
        *_regression_columns(),
    )


def backtest_trends(sets: DataFrame, min_training_days: int = 3) -> DataFrame:
    """Forecast each training day's weight from the trend over all prior days, with the actual and previous weights.

    The expanding window runs over one row per day, so all fits are computed in a single pass.
    """
    date_window = Window.partitionBy(*EXERCISE_KEY).orderBy("workout_date")
    history_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_moments = compute_moments(with_day_key(sets), [*EXERCISE_KEY, "workout_date"])
    merged_cols = _merged_moment_columns(history_window, col("origin_y"))
    training_moments = _rebase_to_first_point(daily_moments, date_window).select(
        *EXERCISE_KEY,
        "workout_date",
        "min_x",
        col("mean_y").alias("actual_lbs"),
        lag("mean_y").over(date_window).alias("previous_lbs"),
        F.count("*").over(history_window).alias("training_days"),
        *(expr.alias(name) for name, expr in merged_cols.items()),
    )
    return training_moments.where(col("training_days") >= min_training_days).select(
        *EXERCISE_KEY,
        "workout_date",
        col("set_count").alias("train_sets"),
        _predict_at(col("min_x"), try_divide("sxy", "sxx")).alias("forecast_lbs"),
        "actual_lbs",
        "previous_lbs",
    )


def find_personal_records(sets: DataFrame) -> DataFrame:
    """Return the first day per athlete and exercise, and every later day that sets a new maximum weight."""
    history_window = (
        Window.partitionBy(*EXERCISE_KEY)
        .orderBy("workout_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_best = col("best_weight_lbs")
    previous_best = col("previous_best_lbs")
    return (
        with_day_key(sets)
        .groupBy(*EXERCISE_KEY, "workout_date")
        .agg(F.max("set_weight_lbs").alias("best_weight_lbs"))
        .withColumn("previous_best_lbs", F.max(daily_best).over(history_window))
        .where(previous_best.isNull() | (daily_best > previous_best))
    )
