"""Parsing, arithmetic and formatting for UTC timestamps stored as ``timestamp_ntz``.

These functions avoid ``to_timestamp``, ``timestamp_diff`` and ``date_format``, which convert through the session time
zone and are therefore affected by daylight saving time gaps.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_add,
    extract,
    format_string,
    lit,
    minute,
    month,
    octet_length,
    regexp_extract,
    substring,
    timestamp_add,
    weekofyear,
    when,
)

SECONDS_PER_DAY = 86_400.0
DISPLAY_ZONE = "America/New_York"

# Group 1 captures the local timestamp and group 2 its UTC offset.
_ISO_8601 = (
    r"^(\d{4}-\d\d-\d\d(?:[T ][\d:.]++)?)(?:Z|([+-](?:0\d|1[0-7])(?::?[0-5]\d)?))?\z"
)
_COMMON_OFFSET_PATTERN = r"^[+-](?:0\d|1[0-7]):[0-5]\d"
_COMMON_OFFSET_LENGTH = len("+05:30")


def _substring_from_end(text: Column, pos_from_end: int, length: int) -> Column:
    return substring(text.cast("binary"), -pos_from_end, length).cast("string")


def _parse_timestamp(
    text: Column, apply_offset: Callable[[Column], Column], fallback: Column
) -> Column:
    """Parse ISO 8601 text, with a fast path for the common suffixes: Z or an offset like +05:30.

    Slicing off the suffix is faster than extracting regex groups. The cast alone would also accept a bare year or a
    second time zone, so the format is always validated first.
    """

    def parse_without_suffix(suffix_length: int) -> Column:
        prefix = substring(text.cast("binary"), 1, octet_length(text) - suffix_length)
        return prefix.cast("string").try_cast("timestamp_ntz")

    has_common_offset = _substring_from_end(
        text, _COMMON_OFFSET_LENGTH, _COMMON_OFFSET_LENGTH
    ).rlike(_COMMON_OFFSET_PATTERN)
    local_time = parse_without_suffix(_COMMON_OFFSET_LENGTH)
    return (
        when(~text.rlike(_ISO_8601), None)
        .when(text.endswith("+00:00"), local_time)
        .when(text.endswith("Z"), parse_without_suffix(1))
        .when(has_common_offset, apply_offset(local_time))
        .otherwise(fallback)
    )


def _extract_wall_clock(text: Column) -> Column:
    return regexp_extract(text, _ISO_8601, 1).try_cast("timestamp_ntz")


def parse_wall_clock(text: Column) -> Column:
    """Parse ISO 8601 text as wall-clock time, ignoring its offset; null if it is malformed or out of range."""
    return _parse_timestamp(text, lambda ts: ts, _extract_wall_clock(text))


def parse_utc(text: Column) -> Column:
    """Parse ISO 8601 text to UTC; null if it is malformed or out of range. Text without an offset is treated as UTC."""
    minutes = _substring_from_end(text, 5, 2).try_cast(
        "int"
    ) * 60 + _substring_from_end(text, 2, 2).try_cast("int")
    minutes_to_utc = minutes * when(
        _substring_from_end(text, _COMMON_OFFSET_LENGTH, 1) == "+", -1
    ).otherwise(1)
    source_zone = concat(lit("UTC"), regexp_extract(text, _ISO_8601, 2))
    fallback = convert_timezone(source_zone, lit("UTC"), _extract_wall_clock(text))
    return _parse_timestamp(
        text, lambda ts: timestamp_add("MINUTE", minutes_to_utc, ts), fallback
    )


def start_of_day(day: Column | dt.date) -> Column:
    """Return the timestamp at 00:00 on the given date."""
    return (lit(day.isoformat()) if isinstance(day, dt.date) else day).cast(
        "timestamp_ntz"
    )


def date_of(time: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return time.cast("date")


def ceil_to_date(time: Column) -> Column:
    """Return the date of the first midnight at or after a timestamp.

    Date ranges and periods end at 00:00 on their end date, so this is the earliest end date that covers the timestamp.
    """
    return date_add(date_of(time), (time > start_of_day(date_of(time))).cast("int"))


def week_columns(time: Column, iso_year: bool = False) -> list[Column]:
    """Return the ``start_year`` and ``iso_week`` columns for a timestamp.

    The default is the calendar year, which assigns 2024-12-30 to week 1 of 2024. ``iso_year`` assigns it to 2025.
    """
    day = date_of(time)
    year = extract(lit("YEAROFWEEK"), day) if iso_year else F.year(day)
    return [year.alias("start_year"), weekofyear(day).alias("iso_week")]


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from start to end, negative if end precedes start."""
    return _seconds_between(start, end) / 60.0


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from start to end, negative if end precedes start."""
    return _seconds_between(start, end) / SECONDS_PER_DAY


def _format_clock(template: str, time: Column) -> Column:
    """Format a timestamp with a template that takes month, day, year, hour (12-hour clock), minute and AM/PM."""
    day, hour = date_of(time), F.hour(time)
    am_pm = when(hour < 12, "AM").otherwise("PM")
    parts = (
        month(day),
        F.day(day),
        F.year(day),
        (hour + 11) % 12 + 1,
        minute(time),
        am_pm,
    )
    return when(time.isNotNull(), format_string(template, *parts))


def format_utc_time(time: Column) -> Column:
    """Format a timestamp for display, e.g. ``01/20/2025 02.05 AM``."""
    return _format_clock("%02d/%02d/%04d %02d.%02d %s", time)


def format_local_time(time: Column, zone: str = DISPLAY_ZONE) -> Column:
    """Convert a UTC timestamp to ``zone`` and format it for display, e.g. ``1/19/2025 at 9:05 PM``."""
    return _format_clock(
        "%d/%d/%d at %d:%02d %s", convert_timezone(lit("UTC"), lit(zone), time)
    )
