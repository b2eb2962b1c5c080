"""Clean raw sets: impute missing weights, remove outliers, score weights and derive columns.

The order matters. The imputation mean includes outliers, imputed weights count toward the quartiles, and scores use
only the rows within the outlier fences. Duplicates count at every step; deduplication happens when a batch is loaded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    floor,
    isnan,
    lit,
    pmod,
    stddev_samp,
    when,
)

from liftledger.functions.labels import workout_type
from liftledger.functions.numbers import (
    FLOAT_TOLERANCE,
    exact_mean,
    to_hundredths,
    nan_to_null,
    round_half_even,
    set_volume,
    z_score,
)
from liftledger.functions.times import minutes_between, parse_utc
from liftledger.operators.documents import flatten_workouts
from liftledger.operators.quantiles import (
    mean_and_stddev,
    value_counts,
    with_fences,
    with_quantiles,
    within_fences,
)
from liftledger.plans.joins import lookup_join, partitioned_lookup_join
from liftledger.plans.placement import task_key
from liftledger.schemas import CLEAN_SETS, EXERCISE_KEY, RAW_SETS, WORKOUT_KEY

WEIGHT = "set_weight_lbs"
FENCE_COLUMNS = ("q1", "q3", "low_fence", "high_fence")


def normalize_missing_weights(raw: DataFrame) -> DataFrame:
    """Replace NaN weights with null."""
    return raw.withColumn(WEIGHT, nan_to_null(col(WEIGHT)))


def filter_titled_sets(raw: DataFrame) -> DataFrame:
    """Keep sets with an exercise title. Untitled sets belong to no group and get no statistics."""
    return raw.where(col("exercise_title").isNotNull())


def filter_known_weights(raw: DataFrame) -> DataFrame:
    """Keep sets whose weight is neither null nor NaN."""
    return raw.where(col(WEIGHT).isNotNull() & ~isnan(WEIGHT))


def compute_mean_weights(
    raw: DataFrame, keys: Sequence[str] = EXERCISE_KEY
) -> DataFrame:
    """Compute ``known_weights``, ``missing_weights`` and ``mean_weight_lbs`` (null if none is known) per group."""
    return filter_titled_sets(raw).groupBy(*keys).agg(*mean_weight_columns())


def mean_weight_columns() -> list[Column]:
    """Return the aggregate expressions used by ``compute_mean_weights``."""
    weight = nan_to_null(col(WEIGHT))
    return [
        F.count(weight).alias("known_weights"),
        (F.count("*") - F.count(weight)).alias("missing_weights"),
        exact_mean(weight).alias("mean_weight_lbs"),
    ]


def impute_weights(
    raw: DataFrame, keys: Sequence[str] = EXERCISE_KEY, means: DataFrame | None = None
) -> DataFrame:
    """Impute missing weights with the group mean, flag them ``was_imputed``, and drop rows that cannot be imputed.

    Only rows with a missing weight are joined; all others pass through. Pass ``means`` to reuse an existing result
    of ``compute_mean_weights``.
    """
    means = compute_mean_weights(raw, keys) if means is None else means
    imputable_groups = means.where(
        (col("known_weights") > 0) & (col("missing_weights") > 0)
    )
    missing = raw.where(col(WEIGHT).isNull() | isnan(WEIGHT))
    imputed = (
        lookup_join(missing, imputable_groups.select(*keys, "mean_weight_lbs"), keys)
        .withColumn(WEIGHT, col("mean_weight_lbs"))
        .select(*raw.columns, lit(True).alias("was_imputed"))
    )
    return (
        filter_known_weights(raw)
        .withColumn("was_imputed", lit(False))
        .unionByName(imputed)
    )


def compute_weight_profiles(
    raw: DataFrame, keys: Sequence[str] = EXERCISE_KEY
) -> DataFrame:
    """Compute the cleaning statistics for each group with a known weight, in one pass over the rows.

    Imputation, outlier and scoring statistics are derived from the group's value counts, where missing weights form a
    single row. Returns ``fill_weight``, the quartiles and fences, ``set_count``, ``kept_count``, and the
    ``kept_mean`` and ``kept_stddev`` of the weights within the fences. ``kept_stddev`` is null if those are all equal.
    """
    value = col("value")
    frequency = col("frequency")
    window = Window.partitionBy(*keys)
    known_count = F.sum(when(value.isNotNull(), frequency)).over(window)
    imputed_counts = (
        value_counts(filter_titled_sets(raw), keys, nan_to_null(col(WEIGHT)))
        .withColumn(
            "fill_weight",
            F.sum(to_hundredths(value) * frequency).over(window)
            / (known_count * 100.0),
        )
        .where(col("fill_weight").isNotNull())
        .withColumn("value", coalesce(value, "fill_weight"))
    )
    inlier = col("kept")
    mean, stddev = mean_and_stddev(inlier, origin=col("q1"))
    return (
        with_fences(with_quantiles(imputed_counts, keys))
        .withColumn("kept", when(within_fences(value), value))
        .groupBy(*keys, "fill_weight", *FENCE_COLUMNS)
        .agg(
            F.sum(frequency).alias("set_count"),
            F.sum(when(inlier.isNotNull(), frequency)).alias("kept_count"),
            mean.alias("kept_mean"),
            when(F.max(inlier) > F.min(inlier), stddev).alias("kept_stddev"),
        )
    )


def _impute_from_profiles(
    raw: DataFrame,
    profiles: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    gather: bool = False,
) -> DataFrame:
    """Join each row to its group's profile and impute missing weights."""
    joined = partitioned_lookup_join(
        raw, profiles, keys, spread=["workout_id"], how=how, gather=gather
    )
    return joined.withColumn(WEIGHT, coalesce(nan_to_null(col(WEIGHT)), "fill_weight"))


def _with_clean_weights(
    raw: DataFrame, keys: Sequence[str], gather: bool = False
) -> DataFrame:
    """Impute weights, drop outliers, and add ``volume`` and ``weight_score``.

    The input is scanned twice: three narrow columns for the statistics, then in full for a single join.
    """
    weight = col(WEIGHT)
    profiles = compute_weight_profiles(raw, keys).drop(
        "q1", "q3", "set_count", "kept_count"
    )
    derived = {
        "volume": set_volume(weight, col("set_reps")),
        "weight_score": z_score(weight, col("kept_mean"), col("kept_stddev")),
    }
    return (
        _impute_from_profiles(filter_titled_sets(raw), profiles, keys, gather=gather)
        .where(within_fences(weight))
        .withColumns(derived)
    )


def _with_workout_columns(df: DataFrame, title_col: str) -> DataFrame:
    start = col("start_time")
    end = col("end_time")
    parsed = {
        "start_time": parse_utc(start),
        "end_time": parse_utc(end),
        "workout_type": workout_type(col(title_col)),
    }
    return df.withColumns(parsed).withColumn(
        "workout_duration", round_half_even(minutes_between(start, end))
    )


def clean_sets(
    raw: DataFrame, keys: Sequence[str] = EXERCISE_KEY, *, gather: bool = False
) -> DataFrame:
    """Clean an extract using statistics grouped by ``keys``. Columns outside the raw schema are appended unchanged.

    ``gather`` is passed to ``partitioned_lookup_join``. It lets a load deduplicate by key without another shuffle.
    """
    extra_columns = (name for name in raw.columns if name not in RAW_SETS.names)
    cleaned = _with_workout_columns(
        _with_clean_weights(raw, keys, gather), "workout_title"
    )
    return cleaned.select(*CLEAN_SETS.names, *extra_columns, *task_key(cleaned))


def clean_documents(
    workouts: DataFrame, keys: Sequence[str] = EXERCISE_KEY, carry: Sequence[str] = ()
) -> DataFrame:
    """Flatten nested workouts and clean their sets. Timestamps and titles are parsed once per workout, not per set."""
    enriched = _with_workout_columns(workouts, "title")
    sets = flatten_workouts(
        enriched, ["athlete_id", "workout_type", "workout_duration", *carry]
    )
    return _with_clean_weights(sets, keys).select(*CLEAN_SETS.names, *carry)


def find_weight_outliers(
    raw: DataFrame, keys: Sequence[str] = EXERCISE_KEY
) -> DataFrame:
    """Return the sets that cleaning rejects as outliers, with their post-imputation weight and their group's fences."""
    profiles = (
        compute_weight_profiles(raw, keys)
        .where(col("kept_count") < col("set_count"))
        .select(*keys, "fill_weight", *FENCE_COLUMNS)
    )
    outliers = _impute_from_profiles(filter_titled_sets(raw), profiles, keys).where(
        ~within_fences(col(WEIGHT))
    )
    return outliers.select(*raw.columns, *FENCE_COLUMNS)


def compute_cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count each athlete's remaining rows after each step, from the raw extract through deduplication."""
    weight = col(WEIGHT)
    profiles = compute_weight_profiles(raw).select(
        *EXERCISE_KEY, "fill_weight", "low_fence", "high_fence"
    )
    step_counts = {
        "raw_rows": F.count("*"),
        "missing_weights": count_if("was_missing"),
        "weighted_rows": F.count(weight),
        "clean_rows": count_if(within_fences(weight)),
    }
    # Count distinct keys with a bitmap of set indexes, which shuffles one row per exercise rather than per set.
    index = col("set_index")
    index_bit = when(
        within_fences(weight),
        call_function("shiftleft", lit(1).cast("long"), pmod(index, 64)),
    )
    return (
        _impute_from_profiles(
            raw.withColumn("was_missing", nan_to_null(weight).isNull()),
            profiles,
            EXERCISE_KEY,
            "left",
        )
        .groupBy(*WORKOUT_KEY, "exercise_title", floor(index / 64))
        .agg(
            *(count.alias(name) for name, count in step_counts.items()),
            bit_or(index_bit).alias("indexes")
        )
        .groupBy("athlete_id")
        .agg(
            *(F.sum(name).alias(name) for name in step_counts),
            F.sum(bit_count("indexes")).alias("storable_rows")
        )
        .fillna({"storable_rows": 0})
    )


def rescore(sets: DataFrame, keys: Sequence[str] = EXERCISE_KEY) -> DataFrame:
    """Add ``fresh_score``: each weight's z-score against the full stored history, not the history at load time."""
    has_variance = F.max(WEIGHT) - F.min(WEIGHT) > FLOAT_TOLERANCE
    group_stats = sets.groupBy(*keys).agg(
        avg(WEIGHT).alias("_mean"),
        when(has_variance, stddev_samp(WEIGHT)).alias("_stddev"),
    )
    score = z_score(col(WEIGHT), col("_mean"), col("_stddev"))
    joined = partitioned_lookup_join(sets, group_stats, keys, spread=["workout_id"])
    return joined.select(*sets.columns, score.alias("fresh_score"))
