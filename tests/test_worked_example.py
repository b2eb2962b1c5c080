"""End-to-end tests of one synthetic API page of six workouts, checked against hand-calculated values."""

import pytest
from liftledger.operators import cleaning, trends, workouts
from liftledger.operators.pulls import extract
from liftledger.schemas import API_COUNTS, API_PAGES, RAW_SETS
from tests.support import (
    assert_same_rows,
    make_count_response,
    date,
    make_exercise,
    make_df,
    make_page_response,
    rows,
    make_workout,
)

WORKOUTS = [
    make_workout(
        "w1",
        make_exercise(0, "Bench", (45, 10), (45, 8)),
        title="Push Day",
        start="2024-12-02T00:00:00Z",
        end="2024-12-02T01:00:00Z",
    ),
    make_workout(
        "w2",
        make_exercise(0, "Bench", (50, 5), (None, 5)),
        make_exercise(1, "Squat", (100, 5)),
        title="Push Pull Legs",
        start="2024-12-30T18:00:00Z",
        end="2024-12-30T18:45:30Z",
    ),
    make_workout(
        "w3",
        make_exercise(0, "Bench", (200, 1), (55, 5)),
        make_exercise(1, "Row", (25, 10)),
        title="UPPER pull",
        start="2025-01-01T00:00:00Z",
        end="2025-01-01T00:50:20Z",
    ),
    make_workout(
        "w4",
        make_exercise(0, "Bench", (50, 8)),
        make_exercise(1, "Row", (25, None)),
        make_exercise(2, "Bench", (40, 12), (40, 10)),
        title="Full send",
        start="2025-01-20T02:05:00Z",
        end="2025-01-20T03:35:00Z",
    ),
    make_workout(
        "w5",
        make_exercise(0, "Plank", (None, None)),
        make_exercise(1, "Stretch"),
        title="Morning",
    ),
    make_workout("w6", title="Rest"),
]


@pytest.fixture(scope="module")
def raw(spark):
    counts_df = make_df(spark, [make_count_response(1, len(WORKOUTS))], API_COUNTS)
    pages_df = make_df(spark, [make_page_response(1, 1, *WORKOUTS)], API_PAGES)
    return make_df(
        spark, extract(counts_df, pages_df).sets().toArrow().to_pylist(), RAW_SETS
    )


def test_each_cleaning_step_drops_one_set(raw):
    assert rows(cleaning.compute_cleaning_funnel(raw)) == [(1, 13, 2, 12, 11, 10)]


def test_clean_sets_returns_expected_rows(raw):
    columns = (
        "workout_id",
        "exercise_index",
        "set_index",
        "set_weight_lbs",
        "workout_type",
        "volume",
    )
    assert sorted(
        rows(cleaning.clean_sets(raw), *columns, "workout_duration", "weight_score")
    ) == [
        ("w1", 0, 0, 99.22, "Push", 992.2, 60.0, -0.45),
        ("w1", 0, 1, 99.22, "Push", 793.76, 60.0, -0.45),
        ("w2", 0, 0, 110.25, "Lower", 551.25, 45.5, 0.14),
        ("w2", 0, 1, 144.7025, "Lower", 723.51, 45.5, 1.97),
        ("w2", 1, 0, 220.5, "Lower", 1102.5, 45.5, 0.0),
        ("w3", 0, 1, 121.28, "Upper", 606.4, 50.33, 0.72),
        ("w3", 1, 0, 55.12, "Upper", 551.2, 50.33, 0.0),
        ("w4", 0, 0, 110.25, "Full Body", 882.0, 90.0, 0.14),
        ("w4", 1, 0, 55.12, "Full Body", None, 90.0, 0.0),
        ("w4", 2, 0, 88.2, "Full Body", 1058.4, 90.0, -1.04),
        ("w4", 2, 1, 88.2, "Full Body", 882.0, 90.0, -1.04),
    ]


def test_flags_mistyped_weight_as_outlier(raw):
    outliers_df = cleaning.find_weight_outliers(raw).select(
        "workout_id", "set_weight_lbs", *cleaning.FENCE_COLUMNS
    )
    assert_same_rows(outliers_df, [("w3", 441.0, 99.22, 121.28, 66.13, 154.37)])
