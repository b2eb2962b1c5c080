"""Aggregations for the dashboard's volume and duration panels.

Sets are pre-aggregated by day and filtered by date range. Each panel then groups the daily totals by ``keys``: the
athlete key for the default range, or the range key when athletes have multiple ranges. Duration is repeated on every
set of a workout, so duration means and counts weight each workout by its number of sets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from liftledger.functions.numbers import exact_mean, exact_sum, to_hundredths
from liftledger.operators.ranges import (
    DAY_KEY,
    RANGE_KEY,
    days_in_default_range,
    days_in_ranges,
    aggregate_over_ranges,
    sets_in_ranges,
    with_day_key,
)
from liftledger.plans.scratch import materialize
from liftledger.schemas import ATHLETE_KEY

HISTOGRAM_BINS = 20

_EXTENT = ("shortest", "longest")


def volume_measures() -> list[Column]:
    """Return partial volume aggregates that can be merged across days. The sum is in hundredths."""
    return [
        F.sum(to_hundredths(col("volume"))).alias("volume_sum"),
        count("volume").alias("volume_count"),
    ]


def measures() -> list[Column]:
    """Return ``volume_measures`` plus the duration sum (in hundredths), count, minimum and maximum."""
    return [
        *volume_measures(),
        F.sum(to_hundredths(col("workout_duration"))).alias("duration_sum"),
        count("workout_duration").alias("duration_count"),
        F.min("workout_duration").alias("shortest"),
        F.max("workout_duration").alias("longest"),
    ]


def merge_measures(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each ``measures`` column present in ``rows`` with its aggregate over ``window``."""
    sum_fns = dict.fromkeys(
        ("volume_sum", "volume_count", "duration_sum", "duration_count"), F.sum
    )
    agg_fns = sum_fns | {"shortest": F.min, "longest": F.max}
    return rows.withColumns(
        {
            name: fn(name).over(window)
            for name, fn in agg_fns.items()
            if name in rows.columns
        }
    )


def compute_daily_totals(sets: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``set_count`` and ``measures`` grouped by athlete, ``DAY_KEY`` and ``group_cols``."""
    return (
        with_day_key(sets)
        .groupBy("athlete_id", *DAY_KEY, *group_cols)
        .agg(count("*").alias("set_count"), *measures())
    )


def merge_totals(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``set_count`` and the ``measures`` columns with their aggregates over ``window``."""
    return merge_measures(rows, window).withColumn(
        "set_count", F.sum("set_count").over(window)
    )


def _total_volume() -> Column:
    return coalesce(F.sum("volume_sum"), lit(0.0)) / 100.0


def _mean(measure: str) -> Column:
    return try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count") * 100.0)


def compute_range_totals(
    daily_totals: DataFrame, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Aggregate daily totals into ``range_sets`` and ``range_volume`` per key."""
    return daily_totals.groupBy(*keys).agg(
        F.sum("set_count").alias("range_sets"), _total_volume().alias("range_volume")
    )


def compute_volume_metrics(
    totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate totals into ``set_count``, ``total_volume``, ``avg_volume`` and ``extra_aggs`` per key."""
    return totals.groupBy(*keys).agg(
        F.sum("set_count").alias("set_count"),
        _total_volume().alias("total_volume"),
        _mean("volume").alias("avg_volume"),
        *extra_aggs,
    )


def compute_all_metrics(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the metrics from ``compute_volume_metrics`` plus ``avg_duration``."""
    return compute_volume_metrics(totals, keys, _mean("duration").alias("avg_duration"))


def with_share(type_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each workout type's ``share`` of the total volume for its key, or null if that total is 0."""
    volume = to_hundredths(col("total_volume"))
    return type_totals.withColumn(
        "share", try_divide(volume, F.sum(volume).over(Window.partitionBy(*keys))) + 0.0
    )


def compute_daily_metrics(
    daily_totals: DataFrame, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Compute ``total_volume`` and ``avg_duration`` per key and date. Dates without sets are omitted."""
    return compute_all_metrics(daily_totals, [*keys, "workout_date"]).drop(
        "set_count", "avg_volume"
    )


def volume_by_type(
    daily_totals: DataFrame, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Compute the mean, total and share of volume per workout type from daily totals by ``workout_type``."""
    type_totals = compute_volume_metrics(daily_totals, [*keys, "workout_type"]).select(
        *keys, "workout_type", "avg_volume", "total_volume"
    )
    return with_share(type_totals, keys)


def volume_by_exercise(sets: DataFrame, keys: Sequence[str] = ATHLETE_KEY) -> DataFrame:
    """Compute the set count and mean volume per key and exercise."""
    return sets.groupBy(*keys, "exercise_title").agg(
        count("*").alias("set_count"), exact_mean(col("volume")).alias("avg_volume")
    )


def compute_daily_activity(sets: DataFrame) -> DataFrame:
    """Compute the workout count, set count and total volume per athlete and date."""
    return (
        with_day_key(sets)
        .groupBy("athlete_id", "workout_date")
        .agg(
            count_distinct("workout_id").alias("workouts"),
            count("*").alias("set_count"),
            exact_sum(col("volume")).alias("total_volume"),
        )
    )


def compute_duration_extents(daily_totals: DataFrame) -> DataFrame:
    """Compute the ``shortest`` and ``longest`` duration per range, omitting ranges with no durations."""
    extents = daily_totals.groupBy(*RANGE_KEY).agg(
        F.min("shortest").alias("shortest"), F.max("longest").alias("longest")
    )
    return extents.where(col("shortest").isNotNull())


def _with_bin(rows: DataFrame, num_bins: int) -> DataFrame:
    duration = col("workout_duration")
    shortest = col("shortest")
    longest = col("longest")
    bin_index = least(
        floor((duration - shortest) * num_bins / (longest - shortest)),
        lit(num_bins - 1),
    )
    return rows.where(duration.isNotNull()).withColumn(
        "bin", when(longest > shortest, bin_index).otherwise(0)
    )


def _histogram(
    binned: DataFrame, keys: Sequence[str], num_bins: int, count_expr: Column
) -> DataFrame:
    def bin_edge(index: Column) -> Column:
        return col("shortest") + index * (col("longest") - col("shortest")) / num_bins

    bin_index = col("bin")
    return (
        binned.groupBy(*keys, *_EXTENT, "bin")
        .agg(count_expr.alias("set_count"))
        .select(
            *keys,
            bin_index.cast("int"),
            bin_edge(bin_index).alias("bin_low"),
            bin_edge(bin_index + 1).alias("bin_high"),
            "set_count",
        )
    )


def build_default_histograms(
    sets: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build a duration histogram for each athlete's default range, with equal-width bins from minimum to maximum."""
    extents = compute_duration_extents(
        days_in_default_range(compute_daily_totals(sets))
    )
    in_range_sets = sets_in_ranges(sets, extents)
    return _histogram(
        _with_bin(in_range_sets, num_bins), ATHLETE_KEY, num_bins, count("*")
    )


def build_range_histograms(
    sets: DataFrame, extents: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build duration histograms for any number of ranges per athlete, given ``compute_duration_extents`` output.

    A few extreme workouts determine the bin edges for most of an account's ranges. Durations are binned once for all
    ranges with the same edges, and each range only looks up cumulative bin counts, regardless of its length.
    """
    extent_key = ["athlete_id", *_EXTENT]
    date_spans = extents.groupBy(*extent_key).agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )
    duration_counts = (
        with_day_key(sets).groupBy("athlete_id", *DAY_KEY, "workout_duration").count()
    )
    daily_bins = materialize(
        _with_bin(days_in_ranges(duration_counts, date_spans), num_bins)
        .groupBy(*extent_key, *DAY_KEY, "bin")
        .agg(F.sum("count").alias("set_count"))
    )
    range_bins = aggregate_over_ranges(
        daily_bins, extents, ["bin"], merge_totals, extent_key
    )
    return _histogram(range_bins, RANGE_KEY, num_bins, F.sum("set_count"))


def build_fixed_width_histograms(
    sets: DataFrame,
    bin_minutes: float,
    origin: float = 0.0,
    keys: Sequence[str] = ATHLETE_KEY,
) -> DataFrame:
    """Bin durations into intervals of ``bin_minutes`` from ``origin``, so histograms are comparable across athletes."""
    bin_index = col("bin")
    edges = (origin + bin_index * bin_minutes).alias("bin_low"), (
        origin + (bin_index + 1) * bin_minutes
    ).alias("bin_high")
    return (
        sets.where(col("workout_duration").isNotNull())
        .groupBy(
            *keys, floor((col("workout_duration") - origin) / bin_minutes).alias("bin")
        )
        .agg(count("*").alias("set_count"))
        .select(*keys, bin_index, *edges, "set_count")
    )
