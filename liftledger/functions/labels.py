"""Workout type classification, and display labels for the dashboard and load reports."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    lower,
    replace,
    rint,
    when,
)

# Title keywords for each workout type, in priority order: the first match wins.
TYPE_RULES = {
    "Lower": ("lower", "leg"),
    "Upper": ("upper",),
    "Pull": ("pull",),
    "Push": ("push",),
    "Full Body": ("full",),
}
OTHER_TYPE = "Other"
WORKOUT_TYPES = (*TYPE_RULES, OTHER_TYPE)


def workout_type(
    title: Column, rules: Mapping[str, Sequence[str]] = TYPE_RULES
) -> Column:
    """Return the first type with a keyword in the title (case-insensitive substring match), or Other."""
    title_lower = lower(title)
    matches = [
        when(reduce(or_, map(title_lower.contains, keywords)), label)
        for label, keywords in rules.items()
    ]
    return coalesce(*matches, lit(OTHER_TYPE))


def delta_label(current: Column, previous: Column) -> Column:
    """Format the percent change between two counts, e.g. ``-33.3%``. A baseline of 0 gives ``100% up`` or ``0%``."""
    # format_number rounds the exact binary value half to even, whereas format_string would round half up.
    percent = replace(format_number((current - previous) / previous * 100, 1), lit(","))
    return (
        when(previous != 0, concat(percent, lit("%")))
        .when(current > 0, "100% up")
        .otherwise("0%")
    )


def set_label(number: Column, weight: Column) -> Column:
    """Format a set for the workout card, e.g. ``Set 1: 110 lbs``."""
    return format_string("Set %d: %.0f lbs", number, rint(weight) + 0.0)


def load_status(rows_added: Column) -> Column:
    """Format a status message with the number of rows a load added."""
    return (
        when(rows_added == 0, "Added no rows.")
        .when(rows_added == 1, "Added 1 row.")
        .otherwise(format_string("Added %d rows.", rows_added))
    )
