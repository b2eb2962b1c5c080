"""Test the CLI using the test suite's SparkSession."""

import json

import pytest

from liftledger.cli import COMMANDS, main
from liftledger.queries.loading import DAILY_LOAD_SQL, FIRST_PER_KEY_SQL
from liftledger.queries.sql_fragments import PAGE_WORKOUTS
from liftledger.schemas import CLEAN_SETS
from liftledger.sources.table import Table
from liftledger.streaming.metrics import DailyVolume
from tests.support import (
    make_bench_workout,
    make_clean_set,
    make_workout_document,
    make_df,
    rows,
)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"liftledger {command}" in capsys.readouterr().out


def test_streams_process_available_data_and_stop(spark, tmp_path):
    input_dir, table_dir, output_dir = (
        str(tmp_path / name) for name in ("inbox", "sets", "metrics")
    )
    make_df(
        spark, [make_clean_set(), make_clean_set(set_index=1)], CLEAN_SETS
    ).write.parquet(input_dir)
    main(["stream-insert", input_dir, table_dir], spark)
    main(["stream-metrics", input_dir, output_dir], spark)
    assert Table.open(spark, table_dir).row_count == 2
    assert rows(
        DailyVolume(spark, f"{output_dir}/daily_volume").read(),
        "set_count",
        "total_volume",
    ) == [(2, 1000.0)]
    assert spark.streams.active == []


def test_refresh_from_json_documents(spark, tmp_path):
    input_dir, history_dir, table_dir = (
        tmp_path / name for name in ("inbox", "history", "sets")
    )
    input_dir.mkdir()
    (input_dir / "day.json").write_text(
        json.dumps(
            {
                **make_workout_document(make_bench_workout("w1", 45)),
                "fetched_at": "2025-02-01T06:00:00",
            }
        )
    )
    main(
        [
            "refresh",
            str(input_dir),
            str(history_dir),
            str(table_dir),
            "--file-format",
            "json",
        ],
        spark,
    )
    assert rows(
        Table.open(spark, str(table_dir)).read(), "workout_id", "set_weight_lbs"
    ) == [("w1", 99.22)]
