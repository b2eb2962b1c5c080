"""Date range filters, joins and aggregations for the dashboard.

A range runs from 00:00 on its first date to 00:00 on its last, inclusive, so the last date only matches start times at
exactly midnight. The default range spans the dates of an athlete's earliest and latest start times.
"""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lead,
    length,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from liftledger.functions.times import ceil_to_date, date_of, start_of_day
from liftledger.plans.joins import lookup_join
from liftledger.plans.scratch import materialize
from liftledger.schemas import ATHLETE_KEY

MergeFunction = Callable[[DataFrame, WindowSpec], DataFrame]

RANGE_KEY = ("athlete_id", "first_date", "last_date")
# Rows that share both dates always match the same ranges, so they can be pre-aggregated before range filtering.
DAY_KEY = ("workout_date", "closing_date")

_DAYS_PER_BUCKET = 14
# Keeps time slots positive for all dates.
_TIME_SLOT_OFFSET = 1 << 33


def filter_timed_sets(sets: DataFrame) -> DataFrame:
    """Return the sets with a non-null start time."""
    return sets.where(col("start_time").isNotNull())


def with_day_key(sets: DataFrame) -> DataFrame:
    """Add the ``DAY_KEY`` columns, dropping sets with no start time."""
    start = col("start_time")
    return filter_timed_sets(sets).withColumns(
        {"workout_date": date_of(start), "closing_date": ceil_to_date(start)}
    )


def filter_between_dates(
    sets: DataFrame,
    first_date: dt.date,
    last_date: dt.date,
    whole_last_day: bool = False,
) -> DataFrame:
    """Filter all athletes' sets to one date range. ``whole_last_day`` extends it to the end of ``last_date``."""
    start = col("start_time")
    within_upper_bound = (
        start < start_of_day(last_date + dt.timedelta(days=1))
        if whole_last_day
        else start <= start_of_day(last_date)
    )
    return sets.where((start >= start_of_day(first_date)) & within_upper_bound)


def compute_default_ranges(sets: DataFrame) -> DataFrame:
    """Compute the default range for each athlete with at least one start time."""
    first_date = date_of(F.min("start_time"))
    last_date = date_of(F.max("start_time"))
    return (
        filter_timed_sets(sets)
        .groupBy("athlete_id")
        .agg(first_date.alias("first_date"), last_date.alias("last_date"))
    )


def sets_in_ranges(
    sets: DataFrame, ranges: DataFrame, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Join sets to ``ranges``, which has one row per key, and keep the sets that start within their range."""
    joined = lookup_join(filter_timed_sets(sets), ranges, keys, spread=["start_time"])
    return joined.where(
        col("start_time").between(
            start_of_day(col("first_date")), start_of_day(col("last_date"))
        )
    )


def sets_in_default_range(sets: DataFrame) -> DataFrame:
    """Filter sets to each athlete's default range and add the ``RANGE_KEY`` columns."""
    return sets_in_ranges(sets, compute_default_ranges(sets))


def days_in_default_range(daily_totals: DataFrame) -> DataFrame:
    """Add and apply each athlete's default range. ``DAY_KEY`` totals are bounded per athlete, so a window is safe."""
    window = Window.partitionBy("athlete_id")
    bounds = {
        "first_date": F.min("workout_date").over(window),
        "last_date": F.max("workout_date").over(window),
    }
    return daily_totals.withColumns(bounds).where(
        col("closing_date") <= col("last_date")
    )


def days_in_ranges(
    daily_totals: DataFrame, ranges: DataFrame, keys: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Join ``DAY_KEY`` totals to every range with the same key that contains them.

    The range join adds a two-week bucket to the join key. Each day is only compared with the ranges overlapping its
    bucket, and an account with many ranges is distributed over as many tasks as its history has buckets.
    """

    def date_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / _DAYS_PER_BUCKET)

    first_date = col("first_date")
    last_date = col("last_date")
    overlapping_buckets = explode(
        sequence(date_bucket("first_date"), date_bucket("last_date"))
    )
    # Force a sort-merge join: size estimates ignore the rows added by explode, which risks an oversized broadcast.
    bucketed_ranges = (
        ranges.where(first_date <= last_date)
        .withColumn("_bucket", overlapping_buckets)
        .hint("merge")
    )
    return (
        daily_totals.withColumn("_bucket", date_bucket("workout_date"))
        .join(bucketed_ranges, [*keys, "_bucket"])
        .where((col("workout_date") >= first_date) & (col("closing_date") <= last_date))
        .drop("_bucket")
    )


def _time_slot(date_col: str, closing_date_col: str) -> Column:
    """Return an integer time slot: even for midnight, odd for the interval between consecutive midnights."""
    return (
        unix_date(date_col).cast("long")
        + unix_date(closing_date_col)
        + _TIME_SLOT_OFFSET
    )


def aggregate_over_ranges(
    daily_totals: DataFrame,
    ranges: DataFrame,
    group_cols: Sequence[str],
    merge_fn: MergeFunction,
    keys: Sequence[str] = ATHLETE_KEY,
) -> DataFrame:
    """Aggregate ``DAY_KEY`` totals per distinct range and ``group_cols``, without joining each range to its days.

    As in a disjoint sparse table, each range is split at the highest bit where its endpoint time slots differ.
    Cumulative aggregates run outward from each split point in both directions, and the range merges the values at its
    two endpoints. Each day contributes to at most one cumulative aggregate per power of two, regardless of the number
    of ranges. No subtraction is needed, which supports min and max and avoids precision loss.

    ``merge_fn`` replaces the measure columns, which must include ``set_count``, with their aggregates over a window.
    """
    start_slot = _time_slot("first_date", "first_date")
    end_slot = _time_slot("last_date", "last_date")
    slot = col("_tick")
    block = call_function("shiftright", slot, col("_level"))
    level = (length(F.bin(start_slot.bitwiseXOR(end_slot))) - 1).alias("_level")
    slot_ranges = materialize(
        ranges.where(start_slot <= end_slot).select(
            "*", level, start_slot.alias("_low"), end_slot.alias("_high")
        )
    )
    endpoints = slot_ranges.select(
        *ranges.columns,
        "_level",
        explode(array_distinct(array("_low", "_high"))).alias("_tick")
    )
    level_bounds = slot_ranges.groupBy(*keys, "_level").agg(
        F.min("_low").alias("_low"), F.max("_high").alias("_high")
    )
    levels = level_bounds.groupBy(*keys).agg(
        collect_list(struct("_level", "_low", "_high")).alias("_levels")
    )
    block_key = [*keys, "_level", "_block"]
    endpoint_key = [*keys, "_level", "_tick"]
    slot_totals = (
        lookup_join(daily_totals, levels, keys, spread=DAY_KEY)
        .select("*", _time_slot(*DAY_KEY).alias("_tick"), inline("_levels"))
        .where(slot.between(col("_low"), col("_high")))
        .withColumn("_block", block)
        .drop(*DAY_KEY, "_levels", "_low", "_high")
    )
    distinct_endpoints = endpoints.select(
        *endpoint_key, block.alias("_block"), lit(True).alias("_wanted")
    ).distinct()
    lookup_rows = (
        slot_totals.select(*block_key, *group_cols)
        .distinct()
        .join(distinct_endpoints.hint("merge"), block_key)
    )
    cumulative_window = Window.partitionBy(*block_key, *group_cols).orderBy(
        when(col("_block") % 2 == 1, slot).otherwise(-slot)
    )
    cumulative_totals = merge_fn(
        slot_totals.unionByName(lookup_rows, allowMissingColumns=True),
        cumulative_window,
    )
    endpoint_totals = endpoints.join(
        cumulative_totals.where(col("_wanted") & col("set_count").isNotNull()).hint(
            "merge"
        ),
        endpoint_key,
    )
    range_window = Window.partitionBy(*ranges.columns, *group_cols).orderBy(slot)
    range_totals = merge_fn(
        endpoint_totals.withColumn("_wanted", lead(slot).over(range_window).isNull()),
        range_window,
    ).where("_wanted")
    return range_totals.drop("_level", "_tick", "_block", "_wanted")
