"""Test column functions against hand-computed values and plain Python equivalents."""

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from liftledger.functions import labels, numbers, payloads, times
from tests.odd_logs import MALFORMED_PAGES, INVALID_TIMESTAMPS
from tests.support import date, time


def apply_column_function(spark, function, *arguments):
    """Apply a column function to lists of values."""
    table = pa.table(
        {f"argument_{index}": values for index, values in enumerate(arguments)}
    )
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return df.select(function(*map(col, df.columns))).toArrow()[0].to_pylist()


def assert_maps(spark, function, expected):
    assert (
        dict(
            zip(
                expected,
                apply_column_function(spark, function, list(expected)),
                strict=True,
            )
        )
        == expected
    )


def test_converts_kilograms_to_pounds(spark):
    assert_maps(
        spark,
        numbers.kg_to_lbs,
        {1.0: 2.2, 25.0: 55.12, 45.0: 99.22, 0.0: 0.0, -10.0: -22.05, None: None},
    )


def test_rounding_matches_numpy_and_has_no_negative_zero(spark):
    values = np.arange(-5000, 5000) / 1000
    rounded = apply_column_function(spark, numbers.round_half_even, values)
    assert rounded == np.round(values, 2).tolist()
    assert all(math.copysign(1, value) == 1 for value in rounded if value == 0)


def test_z_score_rounds_near_ties_half_to_even(spark):
    cases = {
        0.125 + 1e-12: 0.12,
        0.135 - 1e-12: 0.14,
        0.125 + 1e-6: 0.13,
        -0.125 - 1e-12: -0.12,
    }
    assert_maps(spark, lambda value: numbers.z_score(value, lit(0.0), lit(1.0)), cases)


def test_z_score_is_zero_when_stddev_is_null_or_zero(spark):
    assert apply_column_function(
        spark, numbers.z_score, [5.0, 5.0], [4.0, 4.0], [None, 0.0]
    ) == [0.0, 0.0]


def test_exact_aggregates_have_no_floating_point_error(spark):
    assert apply_column_function(
        spark, numbers.exact_mean, [99.22, 99.22, 99.22, None]
    ) == [99.22]
    assert apply_column_function(spark, numbers.exact_sum, [0.1, 0.2, -0.3]) == [0.0]
    assert apply_column_function(
        spark, numbers.exact_sum, pa.array([None], pa.float64())
    ) == [0.0]


def test_workout_type_uses_first_matching_rule(spark):
    cases = {
        "Upper / Lower": "Lower",
        "College gym": "Lower",
        "UPPER pull": "Upper",
        "push pull": "Pull",
        "FULL push": "Push",
        "Full send": "Full Body",
        "ＬＥＧ": "Other",
        "": "Other",
        None: "Other",
    }
    assert_maps(spark, labels.workout_type, cases)


def test_workout_type_accepts_custom_rules(spark):
    rules = {"Cardio": ("run", "row")}
    assert_maps(
        spark,
        lambda title: labels.workout_type(title, rules),
        {"Long RUN": "Cardio", "Legs": "Other"},
    )


def test_delta_label_matches_python_formatting(spark):
    pairs = [(curr, prev) for curr in range(90) for prev in range(1, 90)] + [
        (9999, 10000),
        (2001, 2000),
        (500, 1),
    ]
    expected = [f"{(curr - prev) / prev * 100:.1f}%" for curr, prev in pairs]
    assert (
        apply_column_function(spark, labels.delta_label, *zip(*pairs, strict=True))
        == expected
    )


def test_delta_label_with_zero_baseline(spark):
    assert apply_column_function(spark, labels.delta_label, [0, 3], [0, 0]) == [
        "0%",
        "100% up",
    ]


def test_set_labels_round_half_to_even(spark):
    actual = apply_column_function(
        spark, labels.set_label, [1, 2, 3], [220.5, 221.5, -0.25]
    )
    assert actual == ["Set 1: 220 lbs", "Set 2: 222 lbs", "Set 3: 0 lbs"]


def test_load_status(spark):
    assert_maps(
        spark,
        labels.load_status,
        {0: "Added no rows.", 1: "Added 1 row.", 1200: "Added 1200 rows."},
    )


_TIME_ZONES = st.none() | st.integers(-48, 56).map(
    lambda quarters: dt.timezone(dt.timedelta(minutes=15 * quarters))
)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.datetimes(time("1950-01-01"), time("2100-01-01"), timezones=_TIME_ZONES),
        min_size=20,
        max_size=60,
    )
)
def test_timestamp_parsing_matches_python(spark, timestamps):
    iso_strings = [ts.isoformat() for ts in timestamps]
    naive_times = [ts.replace(tzinfo=None) for ts in timestamps]
    utc_times = [
        naive - (ts.utcoffset() or dt.timedelta())
        for naive, ts in zip(naive_times, timestamps, strict=True)
    ]
    assert (
        apply_column_function(spark, times.parse_wall_clock, iso_strings) == naive_times
    )
    assert apply_column_function(spark, times.parse_utc, iso_strings) == utc_times


def test_parses_short_iso_formats_and_times_in_dst_gap(spark):
    cases = {
        "2025-03-09T02:30:00": time("2025-03-09T02:30"),
        "2025-03-09T08:00:00+05:30": time("2025-03-09T02:30"),
        "2025-03-09T02:30:00-00:45": time("2025-03-09T03:15"),
        "2025-01-02T10:00:00.250Z": time("2025-01-02T10:00:00.250"),
        "2025-01-02T10:00:00+0530": time("2025-01-02T04:30"),
        "2025-01-02T10:00-05": time("2025-01-02T15:00"),
        "2025-01-02": time("2025-01-02"),
    }
    assert_maps(spark, times.parse_utc, cases)


@pytest.mark.parametrize("parse", [times.parse_utc, times.parse_wall_clock])
def test_invalid_timestamps_parse_to_null(spark, parse):
    texts = [
        *INVALID_TIMESTAMPS,
        "12345",
        "10:00:00",
        "Z",
        "2025-01-02T10:00:00+25:00",
        "2025-01-02T10:00:00 EST",
    ]
    texts += ["12345Z", "2025Z", "2025+00:00", "2025-01+05:30"]
    texts += ["2025-01-02T10:00:00+02:00Z", "2025-01-02T10:00:00 ESTZ"]
    assert_maps(spark, parse, dict.fromkeys(texts))


def test_durations_ignore_dst_and_may_be_negative(spark):
    early = time("2025-03-09T01:30")
    late = time("2025-03-09T02:30:30")
    assert apply_column_function(
        spark, times.minutes_between, [early, late, None], [late, early, late]
    ) == [60.5, -60.5, None]


@pytest.mark.parametrize(
    ("iso_year", "expected"), [(False, [2024, 1]), (True, [2025, 1])]
)
def test_late_december_can_fall_in_iso_week_one(spark, iso_year, expected):
    assert apply_column_function(
        spark,
        lambda start: array(*times.week_columns(start, iso_year)),
        [time("2024-12-30")],
    ) == [expected]


def test_ceil_to_date_rounds_up_except_at_midnight(spark):
    cases = {
        time("2025-01-02"): date("2025-01-02"),
        time("2025-01-02T00:00:00.000001"): date("2025-01-03"),
    }
    assert_maps(spark, times.ceil_to_date, cases)


def test_formats_utc_and_local_times(spark):
    utc = {
        time("2025-03-09T02:05:59"): "03/09/2025 02.05 AM",
        time("2025-01-20T12:00"): "01/20/2025 12.00 PM",
    }
    local = {
        time("2025-03-09T07:05"): "3/9/2025 at 3:05 AM",
        time("2025-01-20T05:00"): "1/20/2025 at 12:00 AM",
    }
    assert_maps(spark, times.format_utc_time, {**utc, None: None})
    assert_maps(spark, times.format_local_time, {**local, None: None})


def test_page_parsing_requires_well_formed_json_object(spark):
    # These response bodies are intentionally malformed.
    malformed = [
        *MALFORMED_PAGES,
        "{'workouts':[]}",
        '{"workouts":[]',
        '{"workouts":[]}}',
        '[{"workouts":[]}]',
    ]
    suffixes = [
        ',"page":2',
        ',"whole":true} junk',
        ",{}",
        ',{"_end":"m"}]}',
        '],"other":[1',
        "]} junk",
        ",",
    ]
    malformed += [
        "",
        "null",
        *('{"workouts":[{"id":"a"}]}' + suffix for suffix in suffixes),
    ]
    valid = {
        '{"workouts":[]}': [],
        ' {\n"page": 1, "workouts": [{"extra": {"a": []}, "id": "w"}]}\n': ["w"],
    }
    assert_maps(
        spark,
        lambda body: payloads.parse_page_workouts(body)["id"],
        {**dict.fromkeys(malformed), **valid},
    )


def test_page_count_rounds_up(spark):
    assert_maps(
        spark,
        payloads.page_count,
        {0: 0, 10: 1, 11: 2, 2**63 - 1: 922337203685477581, None: None},
    )
