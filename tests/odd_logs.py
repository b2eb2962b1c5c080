"""Synthetic datasets with a high rate of ties, nulls, duplicates, boundary values and malformed responses."""

import datetime as dt
import json
import math
import random

from liftledger.functions.labels import WORKOUT_TYPES
from liftledger.schemas import SET_KEY
from tests.support import (
    make_clean_set,
    make_count_response,
    date,
    make_workout_document,
    make_page_response,
    make_raw_set,
    time,
    make_workout,
)

ATHLETE_IDS = [1, 1, 1, 2, 3, -4, 2**40]
# Similar-looking strings, plus a pair that sorts differently by code point than by UTF-16 code unit.
NAMES = ["a", "A", "a ", "", "café", "café", "～", "\U0001f600"]
WORKOUT_IDS = [*NAMES, *(f"w{number}" for number in range(25))]
WORKOUT_TITLES = [
    "push pull",
    "Elegant",
    "UPPER",
    "FULL push",
    "full",
    "ＬＥＧ",
    "le g",
    "",
    None,
]
NOTES = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    'say "hi", ok',
    "a\r\nb\nc\rd",
    "\ttab\\",
    '""',
    "\U0001f525",
]
START_TIMES = [
    "2024-01-02T09:00:00",
    "2024-11-03T05:30:00",
    "2024-11-03T01:30:00",
    "2024-11-15T00:00:00",
    "2024-12-30T12:00:00",
    "2025-03-09T02:30:00",
    "2025-03-09T07:05:59.999999",
    "2025-08-01T23:59:59",
    "2025-08-02T00:00:00",
    "2025-09-01T00:00:00",
    "2025-09-01T06:00:00.250",
    "2025-10-05T00:00:00",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2025-02-30T10:00:00Z",
    "2025-01-01T24:00:00Z",
    "2025-01-01T10:61:00+01:00",
]
MALFORMED_PAGES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"workouts":null}',
    '{"workouts":[]}x',
    '{"workouts":[{"id":"w1"}',
]
WEIGHTS_KG = [20.0, 20.0, 22.5, 25.0, 45.0, 200.0, 0.0, -10.0, None]


def _generate_timestamp_string(choice):
    return choice(
        [
            *(
                choice(START_TIMES) + offset
                for offset in ("Z", "+00:00", "+05:30", "-08:00", "")
            ),
            choice(INVALID_TIMESTAMPS),
        ]
    )


def _generate_workout(choice, workout_id):
    def generate_nullable_list(factory):
        return choice(
            [None, [], *([factory() for _ in range(count)] for count in (1, 3, 3, 4))]
        )

    def generate_set():
        return {
            "index": choice([0, 1, 2, 3, None]),
            "weight_kg": choice(WEIGHTS_KG),
            "reps": choice([0, 5, 8, None]),
        }

    def generate_exercise():
        titles = [*NAMES[:4], None]
        return {
            "index": choice([0, 1, 4, None]),
            "title": choice(titles),
            "notes": choice(NOTES),
            "sets": generate_nullable_list(generate_set),
        }

    base_workout = make_workout(
        workout_id,
        title=choice(WORKOUT_TITLES),
        start=_generate_timestamp_string(choice),
        end=_generate_timestamp_string(choice),
    )
    return {**base_workout, "exercises": generate_nullable_list(generate_exercise)}


def _generate_raw_sets(choice):
    sets = [
        make_raw_set(
            choice(
                [
                    99.22,
                    99.22,
                    99.22,
                    110.25,
                    121.28,
                    992.2,
                    0.0,
                    -22.05,
                    None,
                    math.nan,
                ]
            ),
            athlete_id=choice(ATHLETE_IDS),
            workout_id=choice(NAMES),
            workout_title=choice(WORKOUT_TITLES),
            start_time=_generate_timestamp_string(choice),
            end_time=_generate_timestamp_string(choice),
            exercise_index=choice([0, 1, 4, None]),
            exercise_title=choice([*NAMES, None]),
            exercise_notes=choice(NOTES),
            set_index=choice([0, 1, 2, None]),
            set_reps=choice([0, 5, 8, None]),
        )
        for _ in range(400)
    ]
    missing_weight_sets = [
        make_raw_set(None, athlete_id=9, exercise_title="Plank"),
        make_raw_set(math.nan, exercise_title="Plank"),
    ]
    return [*sets, *sets[:40], *missing_weight_sets]


def _generate_clean_sets(choice, count, athlete_ids, set_indexes):
    return [
        make_clean_set(
            athlete_id=choice(athlete_ids),
            workout_id=choice(NAMES),
            start_time=choice([*map(time, START_TIMES), None]),
            end_time=choice([*map(time, START_TIMES), None]),
            exercise_index=choice([0, 1, 4, None]),
            exercise_title=choice(NAMES),
            exercise_notes=choice(NOTES),
            set_index=choice(set_indexes),
            set_weight_lbs=choice([99.22, 220.5, 221.5, 100 / 3, 0.0, -0.25]),
            set_reps=choice([0, 5, None]),
            workout_type=choice(WORKOUT_TYPES),
            volume=choice([0.1, 0.2, -0.3, 992.2, None]),
            workout_duration=choice([-5.0, 0.0, 45.5, 60.0, 1500.25, None]),
        )
        for _ in range(count)
    ]


def _generate_stored_sets(choice):
    sets = [
        *_generate_clean_sets(choice, 400, ATHLETE_IDS, [0, 1, 3]),
        *_generate_clean_sets(choice, 60, range(20, 35), [0, 1]),
        make_clean_set(
            athlete_id=5,
            start_time=None,
            end_time=None,
            volume=None,
            workout_duration=None,
        ),
        *(
            make_clean_set(
                athlete_id=6,
                set_index=index,
                start_time=time("2025-01-01"),
                volume=volume,
                workout_type=workout_type,
            )
            for index, (volume, workout_type) in enumerate(
                [(0.1, "Push"), (0.2, "Pull"), (-0.3, "Other")]
            )
        ),
    ]
    return list({tuple(row[name] for name in SET_KEY): row for row in sets}.values())


def _generate_responses(choice):
    counts, pages = [], []
    versions = {
        name: [_generate_workout(choice, name)] * 5 + [_generate_workout(choice, name)]
        for name in WORKOUT_IDS
    }
    for pull_id in range(1, 41):
        workouts = [
            choice(versions[workout_id])
            for workout_id in WORKOUT_IDS[choice([0, 1]) : choice([0, 4, 10, 12, 24])]
        ]
        pulled_at = choice(["2025-09-29T06:00", "2025-09-29T23:59", "2025-09-30T00:00"])
        failure = choice(
            [{}] * 12
            + [
                {"status": 500},
                {"body": None},
                {"body": '{"workout_count":1'},
                {"body": "{}"},
            ]
        )
        reported_count = max(len(workouts) + choice([0] * 8 + [-10, 10]), 0)
        counts.append(
            make_count_response(
                pull_id,
                reported_count,
                pulled_at,
                athlete_id=choice([1, 1, 2, 77]),
                **failure,
            )
        )
        if len(workouts) > 10:
            workouts.insert(10, choice(versions[workouts[9]["id"]]))
        for page in range(math.ceil(len(workouts) / 10) + choice([0, 1]) + 1):
            failure = choice(
                [{}] * 12 + [{"status": 429}, {"body": choice(MALFORMED_PAGES)}]
            )
            fetched_at = time(pulled_at) + dt.timedelta(seconds=choice(range(60)))
            page_workouts = workouts[max(page - 1, 0) * 10 :][:10]
            response = make_page_response(
                pull_id, page, *page_workouts, fetched_at=fetched_at, **failure
            )
            pages += [response] * choice([1] * 12 + [0, 2, 2])
    return counts, [*pages, make_page_response(999, 1, versions["w1"][0])]


def _generate_views(choice):
    dates = [
        None,
        None,
        None,
        date("1900-01-01"),
        date("9999-12-31"),
        *(time(start).date() for start in START_TIMES),
    ]
    return [
        {
            "view_id": view_id,
            "athlete_id": choice([*ATHLETE_IDS, 5, 6, 21, 404]),
            "viewed_at": choice(
                [time("2025-10-01T08:00"), time("2025-10-31"), time("2025-01-14T23:00")]
            ),
            "start_date": choice(dates[:12]),
            "end_date": choice(dates),
            "count_status": choice([200, 200, 200, 500]),
            "count_body": choice(
                [
                    json.dumps({"workout_count": 7}),
                    '{"workout_count":7',
                    "<html>",
                    "{}",
                    None,
                ]
            ),
        }
        for view_id in range(160)
    ]


def generate_edge_case_datasets(seed=0):
    """Generate records for every dataset, keyed by dataset name."""
    choice = random.Random(seed).choice
    stored_sets = _generate_stored_sets(choice)
    documents_by_key = {
        (athlete_id, workout_id, fetched_at): make_workout_document(
            _generate_workout(choice, workout_id), fetched_at, athlete_id
        )
        for athlete_id, workout_id, fetched_at in (
            (choice(ATHLETE_IDS), choice(WORKOUT_IDS), choice(START_TIMES))
            for _ in range(120)
        )
    }
    documents = list(documents_by_key.values())
    counts, pages = _generate_responses(choice)
    return {
        "api_counts": counts,
        "api_pages": pages,
        "workout_docs": documents + documents[:15],
        "raw_sets": _generate_raw_sets(choice),
        "stored_sets": stored_sets,
        "staged_sets": [
            *stored_sets[:150],
            *stored_sets[:20],
            *_generate_clean_sets(choice, 300, [1, 2, 88], [0, 1, None]),
            make_clean_set(athlete_id=6, set_index=None),
        ],
        "dashboard_views": _generate_views(choice),
    }
