"""CSV and JDBC exports must round-trip without data loss."""

import csv
import datetime as dt
from pathlib import Path

import pytest
from hypothesis import given

from liftledger.cli import main
from liftledger.schemas import CLEAN_SETS
from tests.odd_logs import NAMES, NOTES, START_TIMES
from tests.support import make_clean_set, make_df, rows, time


@pytest.fixture
def awkward(spark):
    texts = [
        *NOTES,
        "\r",
        "x\r",
        "\n",
        "\0",
        "#",
        "﻿a",
        '"',
        '\\"',
        "null",
        "é" * 40_000,
    ]
    doubles = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, 100 / 3]
    sets = [
        *(
            make_clean_set(exercise_notes=text, set_index=index)
            for index, text in enumerate(texts)
        ),
        *(
            make_clean_set(workout_id=workout_id, exercise_title=title)
            for workout_id in NAMES
            for title in NAMES
        ),
        *(
            make_clean_set(workout_id=start, start_time=time(start), end_time=None)
            for start in START_TIMES
        ),
        *(
            make_clean_set(
                workout_id=repr(value), set_weight_lbs=value, start_time=None
            )
            for value in doubles
        ),
        make_clean_set(
            athlete_id=-(2**63),
            start_time=None,
            end_time=None,
            exercise_index=None,
            set_reps=None,
            volume=None,
        ),
    ]
    return make_df(spark, sets, CLEAN_SETS)


@pytest.fixture
def jvm_in_new_york(spark):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("America/New_York"))
    yield
    time_zone_cls.setDefault(original_zone)


def test_restoring_a_missing_backup_fails(spark, location, tmp_path):
    with pytest.raises(FileNotFoundError, match="no backup"):
        main(["restore", str(tmp_path / "mistyped"), location], spark)
    assert not Path(location).exists()
