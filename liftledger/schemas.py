"""Explicit schemas and keys. The library never uses schema inference."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SET = struct(index=_INT, weight_kg=_DOUBLE, reps=_INT)
EXERCISE = struct(index=_INT, title=_TEXT, notes=_TEXT, sets=ArrayType(SET))
WORKOUT = struct(
    id=_TEXT,
    title=_TEXT,
    start_time=_TEXT,
    end_time=_TEXT,
    exercises=ArrayType(EXERCISE),
)
PAGE_BODY = struct(workouts=ArrayType(WORKOUT))
COUNT_BODY = struct(workout_count=_LONG)

API_COUNTS = struct(
    pull_id=_LONG, athlete_id=_LONG, pulled_at=_TIME, status=_INT, body=_TEXT
)
API_PAGES = struct(pull_id=_LONG, page=_INT, fetched_at=_TIME, status=_INT, body=_TEXT)
WORKOUT_DOCS = struct(
    athlete_id=_LONG,
    id=_TEXT,
    fetched_at=_TIME,
    title=_TEXT,
    start_time=_TEXT,
    end_time=_TEXT,
    exercises=ArrayType(EXERCISE),
)
RAW_SETS = struct(
    athlete_id=_LONG,
    workout_id=_TEXT,
    workout_title=_TEXT,
    start_time=_TEXT,
    end_time=_TEXT,
    exercise_index=_INT,
    exercise_title=_TEXT,
    exercise_notes=_TEXT,
    set_index=_INT,
    set_weight_lbs=_DOUBLE,
    set_reps=_INT,
)
CLEAN_SETS = struct(
    athlete_id=_LONG,
    workout_id=_TEXT,
    start_time=_TIME,
    end_time=_TIME,
    exercise_index=_INT,
    exercise_title=_TEXT,
    exercise_notes=_TEXT,
    set_index=_INT,
    set_weight_lbs=_DOUBLE,
    set_reps=_INT,
    workout_type=_TEXT,
    volume=_DOUBLE,
    workout_duration=_DOUBLE,
    weight_score=_DOUBLE,
)
DASHBOARD_VIEWS = struct(
    view_id=_LONG,
    athlete_id=_LONG,
    viewed_at=_TIME,
    start_date=_DATE,
    end_date=_DATE,
    count_status=_INT,
    count_body=_TEXT,
)

# The key omits exercise_index, so an exercise listed twice in a workout produces duplicate keys.
SET_KEY = ("athlete_id", "workout_id", "exercise_title", "set_index")
# Weights are only compared within the same athlete and exercise.
EXERCISE_KEY = ("athlete_id", "exercise_title")
WORKOUT_KEY = ("athlete_id", "workout_id")
ATHLETE_KEY = ("athlete_id",)

# The standard SQL name of each supported table column type.
SQL_TYPES = {
    _TIME: "TIMESTAMP",
    _DOUBLE: "DOUBLE PRECISION",
    _LONG: "BIGINT",
    _INT: "INTEGER",
    _TEXT: "TEXT",
}


class SchemaMismatchError(ValueError):
    """Raised when the data's columns or types do not match the declared schema."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, without casting.

    Raises ``SchemaMismatchError`` if a column is missing or has the wrong type.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*schema.names)
