"""Selective queries must scan only a small fraction of a large table, as measured by Spark's plan metrics."""

import pytest
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from liftledger.functions.times import start_of_day
from liftledger.jobs import daily
from liftledger.operators.ranges import filter_between_dates
from liftledger.schemas import CLEAN_SETS, DASHBOARD_VIEWS, WORKOUT_DOCS
from liftledger.sources.datasets import read_responses
from liftledger.sources.table import Table
from liftledger.streaming.documents import ExerciseStats
from tests.support import (
    make_bench_workout,
    make_clean_set,
    date,
    make_workout_document,
    make_df,
    capture_plan_metrics,
    rows,
    time,
)
from tests.test_streaming import Inbox

ROW_COUNT = 480_000
FIRST_DAY = date("2024-01-01")


def replicate_record(spark, record, schema, num_copies, **columns):
    """Return a DataFrame of copies of a record, overriding ``columns`` with expressions on the copy index ``number``."""
    copies_df = make_df(spark, [record], schema).withColumn(
        "number", explode(sequence(lit(0), lit(num_copies - 1)))
    )
    cast_columns = {
        name: value.cast(schema[name].dataType) for name, value in columns.items()
    }
    return copies_df.withColumns(cast_columns).drop("number")


def generate_year_of_sets(spark, num_sets, num_athletes):
    row_index = col("number")
    return replicate_record(
        spark,
        make_clean_set(),
        CLEAN_SETS,
        num_sets,
        athlete_id=row_index % num_athletes,
        workout_id=row_index,
        exercise_title=row_index % 5,
        start_time=start_of_day(date_add(lit(FIRST_DAY), row_index % 366)),
    )


def test_single_athlete_update_scans_small_fraction_of_history(
    spark, tmp_path, location
):
    inbox = Inbox(spark, tmp_path, WORKOUT_DOCS)
    stats = ExerciseStats(spark, location)
    row_index = col("number")
    history_df = replicate_record(
        spark,
        make_workout_document(make_bench_workout("w", 45)),
        WORKOUT_DOCS,
        ROW_COUNT // 2,
        athlete_id=row_index % 1_000,
        id=row_index,
    )
    history_df.write.parquet(str(inbox.folder / "history"))
    stats.start(inbox.land()).awaitTermination()
    stream = inbox.land(
        make_workout_document(make_bench_workout("500"), "2025-03-01", athlete_id=500)
    )
    with capture_plan_metrics(spark) as metrics:
        stats.start(stream).awaitTermination()
    assert 0 < sum(metrics["Scan parquet"]) < ROW_COUNT / 2 / 6
    assert rows(stats.read().where("athlete_id = 500"), "set_count") == [
        (ROW_COUNT // 2_000 - 1,)
    ]


def test_backlog_is_flattened_once_for_statistics_and_once_for_rows(
    spark, small_folder, location
):
    with capture_plan_metrics(spark) as metrics:
        daily.load_pulls(*read_responses(spark, small_folder), location)
    exploded_row_counts = sorted(metrics["Generate"], reverse=True)
    assert exploded_row_counts[1] > 2 * exploded_row_counts[2]
