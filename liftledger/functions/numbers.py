"""Unit conversion, rounding, and deterministic aggregates that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnan, lit, rint, try_divide, when

POUNDS_PER_KILOGRAM = 2.205
# Differences below this are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, so that aggregates skip it instead of propagating it."""
    return when(~isnan(value), value)


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round half to even by scaling in double precision. Never returns negative zero.

    Spark's ``round`` and ``bround`` use a number's decimal representation, so they break ties differently.
    """
    scale = float(10**digits)
    return rint(value * scale) / scale + 0.0


def kg_to_lbs(kilograms: Column) -> Column:
    """Convert kilograms to pounds, rounded to two decimals: 45 kg is 99.22 lbs."""
    return round_half_even(kilograms * POUNDS_PER_KILOGRAM)


def set_volume(weight: Column, reps: Column) -> Column:
    """Return a set's volume (weight times reps) in pounds, rounded to two decimals; null if reps is null."""
    return round_half_even(weight * reps)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score rounded to two decimals, or 0 if the standard deviation is null or 0.

    The mean and standard deviation have floating-point error that varies with summation order. A score within tolerance
    of a rounding tie is snapped to the tie, so the result is deterministic across runs.
    """
    scaled = try_divide(value - mean, stddev) * 100.0
    nearest_half = rint(scaled * 2.0) / 2.0
    snapped = when(
        F.abs(scaled - nearest_half) <= FLOAT_TOLERANCE * 100, nearest_half
    ).otherwise(scaled)
    return coalesce(rint(snapped) / 100.0 + 0.0, lit(0.0))


def to_hundredths(value: Column) -> Column:
    """Convert a two-decimal value to a whole number of hundredths.

    The result is still a double: integer-valued sums are exact up to 2**53, then lose precision instead of overflowing.
    """
    return rint(value * 100.0)


def exact_sum(value: Column) -> Column:
    """Aggregate two-decimal values into their exact sum, or 0 if there are none."""
    return coalesce(F.sum(to_hundredths(value)), lit(0.0)) / 100.0


def exact_mean(value: Column) -> Column:
    """Aggregate two-decimal values into their correctly rounded mean, or null if there are none.

    A plain average of three 99.22 values is 99.21999999999998, which would make an imputed weight an outlier.
    """
    return try_divide(F.sum(to_hundredths(value)), count(value) * 100.0)
