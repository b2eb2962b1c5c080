"""Test against results computed by hand, independently of both the queries and their reference SQL."""

import pytest

from liftledger.queries import dashboard, loading
from tests.support import (
    assert_same_rows,
    make_clean_set,
    date,
    rows,
    time,
    write_datasets,
)

DATE_RANGES = {
    "default": (None, None),
    "reversed": ("2025-01-04", "2025-01-02"),
    "one day": ("2025-01-02", "2025-01-02"),
    "from": ("2025-01-03", None),
    "until": (None, "2025-01-03"),
}
VIEW_IDS = {name: view_id for view_id, name in enumerate(DATE_RANGES)}
# Days from the Unix epoch (1970-01-01) to 2025-01-01.
NEW_YEAR_EPOCH_DAY = 20_089


def make_timed_set(start, weight, minutes, **overrides):
    metrics = {
        "set_weight_lbs": weight,
        "volume": 5 * weight,
        "workout_duration": minutes,
    }
    return make_clean_set(
        workout_id=start, start_time=time(start), **metrics, **overrides
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    stored_sets = [
        make_timed_set("2025-01-01", 100.0, 40.0),
        make_timed_set("2025-01-02", 110.0, 50.0),
        make_timed_set(
            "2025-01-02T12:00", 50.0, 60.0, exercise_title="Row", workout_type="Pull"
        ),
        make_timed_set("2025-01-03", 120.0, 80.0),
        make_timed_set("2025-01-05T12:00", 115.0, 70.0),
    ]
    views = [
        {
            "view_id": VIEW_IDS[name],
            "athlete_id": 1,
            "viewed_at": time("2025-02-01"),
            "count_status": 500,
        }
        | {
            column: day and date(day)
            for column, day in zip(("start_date", "end_date"), bounds, strict=True)
        }
        for name, bounds in DATE_RANGES.items()
    ]
    staged_sets = [
        make_clean_set(),
        make_clean_set(),
        make_clean_set(set_reps=6),
        make_clean_set(exercise_index=3),
        make_clean_set(set_index=1),
    ]
    datasets = {
        "stored_sets": stored_sets,
        "dashboard_views": views,
        "staged_sets": staged_sets,
    }
    return write_datasets(tmp_path_factory.mktemp("hand"), **datasets)


def test_trends_for_selected_date_ranges(spark, folder):
    rising_trend = (10.0, 100.0 - 10 * NEW_YEAR_EPOCH_DAY, 1.0, 100.0, 120.0)
    null_trend = (None,) * 5
    assert_same_rows(
        dashboard.dashboard_view_trends(spark, folder),
        [
            *(
                (VIEW_IDS[name], 1, "Bench", 1, 3, *rising_trend)
                for name in ("default", "until")
            ),
            *(
                (VIEW_IDS[name], 1, "Row", 2, 1, *null_trend)
                for name in ("default", "until")
            ),
            *(
                (VIEW_IDS[name], 1, "Bench", 1, 1, *null_trend)
                for name in ("one day", "from")
            ),
        ],
    )


def test_histograms_for_selected_date_ranges(spark, folder):
    bins = [
        (0, 40.0, 42.0, 1),
        (5, 50.0, 52.0, 1),
        (10, 60.0, 62.0, 1),
        (19, 78.0, 80.0, 1),
    ]
    assert_same_rows(
        dashboard.dashboard_view_histogram(spark, folder),
        [
            *(
                (VIEW_IDS[name], 1, *row)
                for name in ("default", "until")
                for row in bins
            ),
            (VIEW_IDS["one day"], 1, 0, 50.0, 50.0, 1),
            (VIEW_IDS["from"], 1, 0, 80.0, 80.0, 1),
        ],
    )


def test_panels_for_selected_date_ranges(spark, folder):
    three_day_rows = [
        ("day", "2025-01-01", 1, 500.0, 500.0, 40.0, None),
        ("day", "2025-01-02", 2, 800.0, 400.0, 55.0, None),
        ("day", "2025-01-03", 1, 600.0, 600.0, 80.0, None),
        ("type", "Push", 3, 1650.0, 550.0, None, 1650 / 1900),
        ("type", "Pull", 1, 250.0, 250.0, None, 250 / 1900),
        ("exercise", "Bench", 3, 1650.0, 550.0, None, None),
        ("exercise", "Row", 1, 250.0, 250.0, None, None),
    ]

    def make_single_set_rows(day, volume, minutes):
        labels = [
            ("day", day, minutes, None),
            ("type", "Push", None, 1.0),
            ("exercise", "Bench", None, None),
        ]
        return [
            (panel, label, 1, volume, volume, *rest) for panel, label, *rest in labels
        ]

    rows_by_view = dict.fromkeys(("default", "until"), three_day_rows)
    rows_by_view |= {
        "one day": make_single_set_rows("2025-01-02", 550.0, 50.0),
        "from": make_single_set_rows("2025-01-03", 600.0, 80.0),
    }
    expected = [
        (VIEW_IDS[name], 1, *row)
        for name, view_rows in rows_by_view.items()
        for row in view_rows
    ]
    assert_same_rows(dashboard.dashboard_view_panels(spark, folder), expected)


def test_backtest_extrapolates_trend_from_prior_days(spark, folder):
    forecast = (1, "Bench", date("2025-01-05"), 3, 145.0, 115.0, 120.0)
    assert_same_rows(dashboard.trend_backtest(spark, folder), [forecast])


def test_personal_records(spark, folder):
    assert rows(dashboard.personal_records(spark, folder)) == [
        (1, "Bench", date("2025-01-01"), 100.0, None),
        (1, "Bench", date("2025-01-02"), 110.0, 100.0),
        (1, "Bench", date("2025-01-03"), 120.0, 110.0),
        (1, "Row", date("2025-01-02"), 50.0, None),
    ]


def test_period_counts_history(spark, folder):
    expected = [
        (1, date(f"2025-01-0{day}"), count, 0)
        for day, count in enumerate([1, 3, 4, 4, 5], 1)
    ]
    assert rows(dashboard.period_counts_history(spark, folder)) == expected


def test_key_collisions_distinguish_duplicate_fetches_from_dropped_sets(spark, folder):
    assert rows(loading.key_collisions(spark, folder)) == [
        (1, "w1", "Bench", 0, 4, 3, 0, 1)
    ]
