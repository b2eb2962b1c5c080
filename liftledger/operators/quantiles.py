"""Exact quantiles and outlier fences, computed from value counts.

Weights have two decimals and follow plate increments, so even a group with a billion sets has only a few thousand
distinct values. Map-side aggregation reduces each group to value counts, and only those counts are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, lit, sqrt, when

from liftledger.functions.numbers import FLOAT_TOLERANCE

QUARTILES = {"q1": 0.25, "q3": 0.75}
QUARTILES_AND_MEDIAN = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey's rule: an outlier lies more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ``frequency`` of each distinct ``value`` per key, including null."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("frequency"))


def with_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Add each group's quantiles to its non-null value counts, interpolated linearly at position p * (n - 1)."""
    value_window = Window.partitionBy(*keys).orderBy("value")
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_quantile(probability: float) -> Column:
        position = (col("_total") - 1) * probability
        lower, upper = (
            F.min(when(col("_reached") > rank, col("value"))).over(group_window)
            for rank in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * (position - floor(position))

    return (
        counts.withColumns(
            {
                "_reached": F.sum("frequency").over(cumulative_window),
                "_total": F.sum("frequency").over(group_window),
            }
        )
        .withColumns(
            {
                name: compute_quantile(probability)
                for name, probability in probabilities.items()
            }
        )
        .drop("_reached", "_total")
    )


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add the Tukey fences ``low_fence`` and ``high_fence``, computed from ``q1`` and ``q3``."""
    margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return quartiles.withColumns(
        {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
    )


def within_fences(value: Column) -> Column:
    """Check whether ``value`` lies between its row's fences, inclusive."""
    return value.between(
        col("low_fence") - FLOAT_TOLERANCE, col("high_fence") + FLOAT_TOLERANCE
    )


def mean_and_stddev(value: Column, origin: Column) -> tuple[Column, Column]:
    """Return aggregates over value counts for the mean and sample standard deviation of the non-null values.

    ``origin`` is a grouping column close to the values, such as a quartile. Centring on it before summing squares
    avoids catastrophic cancellation.
    """
    frequency = when(value.isNotNull(), col("frequency"))
    offset = value - origin
    count = F.sum(frequency)
    total = F.sum(offset * frequency)
    sum_squares = F.sum(offset * offset * frequency)
    variance = greatest(sum_squares - total * total / count, lit(0.0)) / (count - 1)
    return origin + total / count, when(count > 1, sqrt(variance))
