"""Test the sets table under repeated, failed and concurrent loads."""

import pytest
from pyspark.sql.functions import lit
from pyspark.sql import types as T

from liftledger.jobs import daily, resync
from liftledger.queries.loading import create_sets_table
from liftledger.schemas import (
    API_COUNTS,
    API_PAGES,
    CLEAN_SETS,
    DASHBOARD_VIEWS,
    RAW_SETS,
    SchemaMismatchError,
)
from liftledger.sources.commits import CommitLog
from liftledger.sources.folders import Folder
from liftledger.sources.table import Table
from tests.support import (
    make_bench_workout,
    make_clean_set,
    make_count_response,
    date,
    make_df,
    make_page_response,
    make_raw_set,
    rows,
    time,
)


def make_batch_df(spark, *row_overrides):
    return make_df(
        spark, [make_clean_set(**overrides) for overrides in row_overrides], CLEAN_SETS
    )


def test_commit_log_returns_latest_commit(spark, location):
    log = CommitLog(Folder(spark, location))
    for version in range(1, 19):
        assert log.latest_version() == version - 1
        log.write(version, {"number": version})
    assert log.latest() == {"number": 18}


def test_incomplete_pull_can_be_skipped_and_loaded_later(spark, location):
    counts_df = make_df(
        spark,
        [make_count_response(1, 11), make_count_response(2, 1, athlete_id=2)],
        API_COUNTS,
    )
    pages_df = make_df(
        spark,
        [
            make_page_response(pull_id, 1, make_bench_workout("w1", 20))
            for pull_id in (1, 2)
        ],
        API_PAGES,
    )
    load_result = daily.load_day(
        counts_df, pages_df, location, date("2025-02-01"), skip_stopped=True
    )
    assert rows(load_result.table.read(), "athlete_id") == [(2,)]
    assert (
        daily.load_day(counts_df, pages_df, location, date("2025-02-01")).rows_added
        == 1
    )


def make_response_dfs(spark, *pulls):
    """Build count and page response DataFrames from (athlete_id, timestamp, workouts) tuples, with pull IDs from 1."""
    indexed_pulls = list(enumerate(pulls, 1))
    counts = [
        make_count_response(pull_id, len(workouts), timestamp, athlete_id=athlete_id)
        for pull_id, (athlete_id, timestamp, workouts) in indexed_pulls
    ]
    pages = [
        make_page_response(pull_id, 1, *workouts)
        for pull_id, (_, _, workouts) in indexed_pulls
    ]
    return make_df(spark, counts, API_COUNTS), make_df(spark, pages, API_PAGES)


def test_create_sets_table_rejects_corrupt_file_and_schema_mismatch(spark, tmp_path):
    corrupt_dir = tmp_path / "damaged"
    wrong_schema_dir = tmp_path / "mistyped"
    corrupt_dir.mkdir()
    # This file is corrupt on purpose.
    (corrupt_dir / "raw_sets.parquet").write_text("not parquet")
    string_reps_df = make_df(spark, [make_raw_set(1.0)], RAW_SETS).withColumn(
        "set_reps", lit("5")
    )
    string_reps_df.write.parquet(f"{wrong_schema_dir}/raw_sets.parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        create_sets_table(spark, str(corrupt_dir))
    with pytest.raises(SchemaMismatchError, match="set_reps"):
        create_sets_table(spark, str(wrong_schema_dir))
