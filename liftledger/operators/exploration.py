"""Summarize a raw extract across all athletes. Weights are imputed per athlete, and outliers are retained.

Most summaries only depend on which rows remain after imputation, not on the imputed values. They use the output of
``compute_exercise_totals`` and need no join. The others use the output of ``impute_weights``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from liftledger.functions.labels import WORKOUT_TYPES, workout_type
from liftledger.functions.numbers import to_hundredths, round_half_even
from liftledger.functions.times import date_of, minutes_between, parse_utc
from liftledger.operators.cleaning import (
    FENCE_COLUMNS,
    WEIGHT,
    mean_weight_columns,
    normalize_missing_weights,
    filter_titled_sets,
    filter_known_weights,
)
from liftledger.operators.profiling import count_missing_per_column
from liftledger.operators.quantiles import (
    value_counts,
    with_fences,
    with_quantiles,
    within_fences,
)
from liftledger.plans.ordering import top_rows, with_position
from liftledger.schemas import EXERCISE_KEY, RAW_SETS, WORKOUT_KEY


def _ranked(df: DataFrame, metric_col: str, title_col: str) -> DataFrame:
    """Rank by a metric, descending. It is compared at six decimals so floating-point noise cannot break a tie."""
    return with_position(
        df, [round_half_even(col(metric_col), 6).desc_nulls_last(), asc(title_col)]
    )


def classify_titles(raw: DataFrame) -> DataFrame:
    """Return each distinct workout title with its type and workout count."""
    title = col("workout_title")
    return (
        raw.where(title.isNotNull())
        .groupBy(title)
        .agg(
            workout_type(title).alias("workout_type"),
            count_distinct(*WORKOUT_KEY).alias("workouts"),
        )
    )


def compute_exercise_quartiles(raw: DataFrame) -> DataFrame:
    """Compute exact quartiles, fences and the outlier count for each exercise's known weights."""
    counts = value_counts(
        filter_known_weights(filter_titled_sets(raw)), ["exercise_title"], col(WEIGHT)
    )
    outlier_frequency = when(within_fences(col("value")), 0).otherwise(col("frequency"))
    return (
        with_fences(with_quantiles(counts, ["exercise_title"]))
        .groupBy("exercise_title", *FENCE_COLUMNS)
        .agg(
            F.sum("frequency").alias("set_count"),
            F.sum(outlier_frequency).alias("outlier_count"),
        )
        .select("exercise_title", "set_count", *FENCE_COLUMNS, "outlier_count")
    )


def rank_exercises_by_mean_weight(totals: DataFrame) -> DataFrame:
    """Rank all exercises by the mean of their known weights, using the output of ``compute_exercise_totals``."""
    mean = try_divide(F.sum("weight_sum"), F.sum("known_weights") * 100.0)
    known_count = F.sum("known_weights").alias("known_weights")
    exercises = (
        filter_titled_sets(totals)
        .groupBy("exercise_title")
        .agg(known_count, mean.alias("mean_weight_lbs"))
    )
    return _ranked(exercises, "mean_weight_lbs", "exercise_title")


def compute_exercise_totals(
    raw: DataFrame, keys: Sequence[str] = EXERCISE_KEY
) -> DataFrame:
    """Compute counts and sums per group, by default per athlete and exercise.

    Imputation keeps all of a group's rows, or drops them all if it has no ``known_weights``. Untitled rows are never
    imputed, so those with and without a weight are grouped separately. Spark prunes aggregates a summary does not use.
    """
    cannot_impute = isnull("exercise_title") & isnull(WEIGHT)
    return (
        normalize_missing_weights(raw)
        .withColumn("workout_type", workout_type(col("workout_title")))
        .groupBy(*keys, cannot_impute.alias("beyond_filling"))
        .agg(
            F.count("*").alias("set_count"),
            F.sum("set_reps").alias("total_reps"),
            F.sum(to_hundredths(col(WEIGHT))).alias("weight_sum"),
            *mean_weight_columns(),
            *(F.count(name).alias(f"with_{name}") for name in RAW_SETS.names),
            *(
                count_if(col("workout_type") == name).alias(name)
                for name in WORKOUT_TYPES
            ),
        )
    )


def _has_known_weights() -> Column:
    return col("known_weights") > 0


def count_missing_by_stage(totals: DataFrame) -> DataFrame:
    """Count missing values per column at the ``raw``, ``filled`` and ``dropped`` stages."""

    def aggregate_stage(name: str, condition: Column, weight_count: Column) -> Column:
        non_null_counts = {
            column: col(f"with_{column}") for column in RAW_SETS.names
        } | {WEIGHT: weight_count}
        counts = {"total_rows": col("set_count"), **non_null_counts}
        sums = (
            F.sum(when(condition, count)).alias(column)
            for column, count in counts.items()
        )
        return struct(lit(name).alias("stage"), *sums)

    all_rows = lit(True)
    count_after_imputation = when(_has_known_weights(), col("set_count"))
    stages = array(
        aggregate_stage("raw", all_rows, col("known_weights")),
        aggregate_stage("filled", all_rows, count_after_imputation),
        aggregate_stage("dropped", _has_known_weights(), count_after_imputation),
    )
    return count_missing_per_column(
        totals.agg(stages.alias("stages")).select(inline("stages")), "stage"
    )


def avg_reps_of_top_exercises(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return mean reps for the ``top_n`` exercises by set count, excluding sets with no weight after imputation."""
    mean_reps = try_divide(F.sum("total_reps"), F.sum("with_set_reps"))
    exercises = (
        filter_titled_sets(totals)
        .where(_has_known_weights())
        .groupBy("exercise_title")
        .agg(F.sum("set_count").alias("set_count"), mean_reps.alias("avg_reps"))
    )
    return top_rows(exercises, [desc("set_count"), "exercise_title"], top_n)


def count_sets_by_type(totals: DataFrame) -> DataFrame:
    """Count sets for each workout type present, excluding sets with no weight after imputation."""
    return (
        totals.where(_has_known_weights())
        .agg(*(F.sum(name).alias(name) for name in WORKOUT_TYPES))
        .unpivot([], list(WORKOUT_TYPES), "workout_type", "set_count")
        .where(col("set_count") > 0)
    )


def avg_volume_by_title(imputed: DataFrame) -> DataFrame:
    """Rank all workout titles by the mean unrounded volume of their sets."""
    weight = when(col("was_imputed"), col(WEIGHT) * 100.0).otherwise(
        to_hundredths(col(WEIGHT))
    )
    mean = try_divide(F.sum(weight * col("set_reps")), F.count("set_reps") * 100.0)
    titles = (
        imputed.where(col("workout_title").isNotNull())
        .groupBy("workout_title")
        .agg(F.count("*").alias("set_count"), mean.alias("avg_volume"))
    )
    return _ranked(titles, "avg_volume", "workout_title")


def compute_daily_duration(imputed: DataFrame) -> DataFrame:
    """Compute the set count and the set-weighted mean of unrounded workout durations per UTC date.

    Sets are pre-aggregated by their start and end strings, so timestamps are parsed once per workout, not per set.
    """
    start, end, set_count, minutes = map(
        col, ("start_time", "end_time", "count", "minutes")
    )
    return (
        imputed.groupBy(start, end)
        .count()
        .select(
            set_count,
            inline(array(struct(parse_utc(start), parse_utc(end)))).alias(
                "start_time", "end_time"
            ),
        )
        .where(start.isNotNull())
        .withColumn("minutes", minutes_between(start, end))
        .groupBy(date_of(start).alias("workout_date"))
        .agg(
            F.sum(set_count).alias("set_count"),
            (
                F.sum(minutes * set_count) / F.sum(when(minutes.isNotNull(), set_count))
            ).alias("avg_duration"),
        )
    )
