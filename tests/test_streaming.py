"""Tests for streaming restarts, batch retries, late-arriving rows and updates."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import IntegerType, LongType

from liftledger.queries import loading, streams
from liftledger.queries.sql_fragments import KEY
from liftledger.schemas import CLEAN_SETS, SET_KEY, WORKOUT_DOCS
from liftledger.sources.datasets import read_dataset
from liftledger.sources.folders import generate_unique_name
from liftledger.sources.table import Table
from liftledger.streaming.documents import ExerciseStats
from liftledger.streaming.loads import run_incremental_load, start_insert_stream
from liftledger.streaming.metrics import DailyVolume, LatestWorkout, WeeklyWorkouts
from liftledger.streaming.pulls import PullProgress
from liftledger.streaming.replay import run_replay
from liftledger.streaming.running import (
    StreamOptions,
    await_all,
    read_file_stream,
    start_foreach_batch,
)
from tests.support import (
    assert_same_rows,
    make_bench_workout,
    make_clean_set,
    make_workout_document,
    make_df,
    rows,
    run_duckdb,
    make_workout,
)


class Inbox:
    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder / "inbox"
        self.schema = schema

    def land(self, *records):
        """Write the records as one Parquet file and return a streaming DataFrame over the whole inbox."""
        make_df(self.spark, records, self.schema).coalesce(1).write.parquet(
            str(self.folder / generate_unique_name("delivery"))
        )
        return read_file_stream(self.spark, str(self.folder), self.schema)


@pytest.mark.parametrize(
    ("kind", "datasets", "statement", "commits_first"),
    [
        (DailyVolume, ["stored_sets"], streams.STREAM_DAILY_VOLUME_SQL, False),
        (WeeklyWorkouts, ["stored_sets"], streams.STREAM_WEEKLY_WORKOUTS_SQL, True),
        (LatestWorkout, ["stored_sets"], streams.STREAM_LATEST_WORKOUT_SQL, True),
        (ExerciseStats, ["workout_docs"], streams.STREAM_EXERCISE_STATS_SQL, True),
        (
            PullProgress,
            ["api_counts", "api_pages"],
            streams.STREAM_PULL_PROGRESS_SQL,
            True,
        ),
    ],
    ids=[
        "daily volume",
        "weekly workouts",
        "latest workout",
        "exercise stats",
        "pull progress",
    ],
)
def test_restart_after_mid_batch_crash_writes_exactly_once(
    spark, odd_folder, location, monkeypatch, kind, datasets, statement, commits_first
):
    original_append, crashes = Table.append, []

    def crash_in_second_batch(table, draft, **metadata):
        if metadata.get("batch_id") != 1 or crashes:
            return original_append(table, draft, **metadata)
        crashes.append(commits_first and original_append(table, draft, **metadata))
        raise OSError("power cut")

    def run_and_restart(*inputs, options):
        try:
            streaming_job.start(*inputs, options=options).awaitTermination()
        except StreamingQueryException as error:
            assert "power cut" in str(error)
        return streaming_job.start(*inputs, options=options)

    monkeypatch.setattr(Table, "append", crash_in_second_batch)
    streaming_job = kind(spark, location, max_parts=2)
    run_replay(
        run_and_restart, *(read_dataset(spark, odd_folder, name) for name in datasets)
    )
    assert len(crashes) == 1
    assert len(streaming_job.table().parts) == 1
    assert_same_rows(streaming_job.read(), run_duckdb(statement, odd_folder))


def test_ingests_file_with_old_modification_time(spark, tmp_path, location):
    inbox = Inbox(spark, tmp_path, CLEAN_SETS)
    volume = DailyVolume(spark, location)
    volume.start(inbox.land(make_clean_set())).awaitTermination()
    existing_files = set(inbox.folder.rglob("*.parquet"))
    sets_df = inbox.land(make_clean_set(set_index=1))
    for path in set(inbox.folder.rglob("*.parquet")) - existing_files:
        os.utime(path, (1e9, 1e9))
    volume.start(sets_df).awaitTermination()
    assert rows(volume.read(), "set_count") == [(2,)]


def test_await_all_stops_other_queries_on_failure(spark, tmp_path):
    sets_df = Inbox(spark, tmp_path, CLEAN_SETS).land(make_clean_set())
    options = StreamOptions(every="1 second")
    healthy_query = start_foreach_batch(
        sets_df, str(tmp_path / "healthy"), lambda batch_df, batch_id: None, options
    )
    failing_query = start_foreach_batch(
        sets_df, str(tmp_path / "failing"), lambda batch_df, batch_id: 1 / 0, options
    )
    with pytest.raises(StreamingQueryException):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_newer_document_version_retracts_previous_sets(spark, tmp_path, location):
    inbox = Inbox(spark, tmp_path, WORKOUT_DOCS)
    stats = ExerciseStats(spark, location)

    def ingest_and_read(*documents):
        stats.start(inbox.land(*documents)).awaitTermination()
        return rows(stats.read())

    mistyped_document = make_workout_document(
        make_bench_workout("w1", 45.0, 4500.0, None), "2025-02-01"
    )
    assert ingest_and_read(mistyped_document)[0][:4] == (1, "Bench", 3, 2)
    assert ingest_and_read(
        make_workout_document(make_bench_workout("w1", 45.0, 45.0, 45.0), "2025-02-02")
    ) == [(1, "Bench", 3, 3, 99.22, 0.0)]
    assert (
        ingest_and_read(
            make_workout_document(make_workout("w1"), "2025-02-03"), mistyped_document
        )
        == []
    )


def test_insert_stream_keeps_row_from_first_batch_per_key(spark, tmp_path, location):
    inbox = Inbox(spark, tmp_path, CLEAN_SETS)
    first_batch = [
        make_clean_set(exercise_index=5),
        make_clean_set(exercise_index=3),
        make_clean_set(set_index=None),
    ]
    start_insert_stream(inbox.land(*first_batch), location).awaitTermination()
    assert Table.open(spark, location).report("rejected").count() == 1
    start_insert_stream(
        inbox.land(make_clean_set(), make_clean_set(set_index=1), *first_batch),
        location,
    ).awaitTermination()
    stored_df = Table.open(spark, location).read(batch_id=LongType())
    assert rows(stored_df, "set_index", "exercise_index", "batch_id") == [
        (0, 3, 0),
        (1, 0, 1),
    ]


def test_streaming_inserts_add_same_keys_as_batch_load(spark, odd_folder):
    result = streams.stream_insert_new_sets(spark, odd_folder).toArrow()
    expected_keys_sql = f"SELECT {KEY}, false FROM stored_sets UNION ALL SELECT {KEY}, true FROM ({loading.NEW_ROWS_SQL})"
    assert rows(result, *SET_KEY, "was_added") == rows(
        run_duckdb(expected_keys_sql, odd_folder)
    )
    value_columns = "exercise_index, set_weight_lbs, set_reps"
    source_rows_sql = f"SELECT {KEY}, false, {value_columns} FROM stored_sets UNION SELECT {KEY}, true, {value_columns} FROM staged_sets"
    assert set(rows(result)) <= set(rows(run_duckdb(source_rows_sql, odd_folder)))


def test_incremental_load_cleans_with_full_history_and_is_noop_without_new_data(
    spark, tmp_path, location
):
    inbox = Inbox(spark, tmp_path, WORKOUT_DOCS)
    history_path = str(tmp_path / "history")
    assert (
        run_incremental_load(
            inbox.land(make_workout_document(make_bench_workout("w1", 20.0, 40.0))),
            history_path,
            location,
        ).rows_added
        == 2
    )
    documents_df = inbox.land(make_workout_document(make_bench_workout("w2", None)))
    second_load = run_incremental_load(documents_df, history_path, location)
    assert rows(
        second_load.table.read(load_run=IntegerType()),
        "load_run",
        "set_weight_lbs",
        "weight_score",
    ) == [
        (1, 44.1, -0.71),
        (1, 88.2, 0.71),
        (2, 66.15, 0.0),
    ]
    noop_load = run_incremental_load(documents_df, history_path, location)
    assert (noop_load.rows_added, noop_load.table.version) == (
        0,
        second_load.table.version,
    )
