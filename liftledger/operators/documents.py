"""Deduplicate and count nested workout documents, and flatten them to one row per set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    max_by,
    posexplode,
)

from liftledger.functions.numbers import kg_to_lbs
from liftledger.functions.payloads import list_size, set_count
from liftledger.plans.ordering import first_per_key
from liftledger.schemas import ATHLETE_KEY

DOCUMENT_KEY = ("id", "athlete_id")


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep only the most recently fetched copy of each workout."""
    return first_per_key(documents, DOCUMENT_KEY, [desc("fetched_at")])


def explode_workouts(pages: DataFrame) -> DataFrame:
    """Explode each page's ``workouts`` into rows with a one-based ``position`` and the page's other columns."""
    page_columns = [name for name in pages.columns if name != "workouts"]
    exploded = pages.select(
        *page_columns, posexplode("workouts").alias("offset", "workout")
    )
    return exploded.select(
        *page_columns, (col("offset") + 1).alias("position"), "workout.*"
    )


def flatten_workouts(
    workouts: DataFrame, carry: Sequence[str] = ATHLETE_KEY
) -> DataFrame:
    """Flatten workouts to one raw row per set, with the ``carry`` columns first and the weight in pounds.

    Null and empty arrays produce no rows. Indexes come from the document's ``index`` fields, not array positions.
    """
    return (
        workouts.withColumn("exercise", explode("exercises"))
        .withColumn("logged", explode("exercise.sets"))
        .select(
            *carry,
            col("id").alias("workout_id"),
            col("title").alias("workout_title"),
            "start_time",
            "end_time",
            col("exercise.index").alias("exercise_index"),
            col("exercise.title").alias("exercise_title"),
            col("exercise.notes").alias("exercise_notes"),
            col("logged.index").alias("set_index"),
            kg_to_lbs(col("logged.weight_kg")).alias("set_weight_lbs"),
            col("logged.reps").alias("set_reps"),
        )
    )


def workout_summary_columns() -> list[Column]:
    """Return columns for a workout's title, unparsed timestamps, and exercise and set counts."""
    exercises = col("exercises")
    return [
        *map(col, ("title", "start_time", "end_time")),
        list_size(exercises).alias("exercise_count"),
        set_count(exercises).alias("set_count"),
    ]


def count_source_workouts(documents: DataFrame) -> DataFrame:
    """Count each athlete's source workouts, landed copies, and workouts whose latest copy has no sets."""
    return (
        documents.groupBy(*DOCUMENT_KEY)
        .agg(
            count("*").alias("copies"),
            max_by(set_count(col("exercises")), "fetched_at").alias("sets"),
        )
        .groupBy("athlete_id")
        .agg(
            count("*").alias("total_workouts"),
            F.sum("copies").alias("landed_copies"),
            count_if(col("sets") == 0).alias("empty_workouts"),
        )
    )
