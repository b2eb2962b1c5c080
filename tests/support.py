"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import json
from collections import defaultdict
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from liftledger.sources.datasets import DATASETS

time = dt.datetime.fromisoformat
date = dt.date.fromisoformat


def make_arrow_table(records, schema):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, records, schema):
    """Build a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_datasets(folder, **records):
    """Write every dataset as Parquet, using an empty table for any that is not provided."""
    for name, schema in DATASETS.items():
        pq.write_table(
            make_arrow_table(records.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_duckdb(statement, folder):
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [round(value, 5) for value in row if isinstance(value, float)],
    )


def rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as tuples, in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)


def assert_same_rows(actual, expected):
    """Compare DataFrames, Arrow tables or lists of tuples as multisets, with a floating-point tolerance."""
    actual, expected = (
        sorted(data, key=_sort_key) if isinstance(data, list) else rows(data)
        for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-8, abs=1e-8)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_plan_metrics(spark, measure="number of output rows"):
    """Yield a dict of ``measure`` values by plan node name, populated on exit from the queries run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query():
        spark.range(0).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    metrics_by_node = defaultdict(list)
    first_execution_id = run_marker_query() + 1
    yield metrics_by_node
    for execution_id in range(first_execution_id, run_marker_query()):
        values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toList())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            for metric in as_java(node.metrics()):
                if metric.name() == measure and metric.accumulatorId() in values:
                    metrics_by_node[node.name().strip()].append(
                        int(values[metric.accumulatorId()].replace(",", ""))
                    )


def make_raw_set(weight, **overrides):
    return {
        "athlete_id": 1,
        "workout_id": "w1",
        "workout_title": "Push",
        "exercise_index": 0,
        "exercise_title": "Bench",
        "set_index": 0,
        "set_weight_lbs": weight,
        "set_reps": 5,
        **overrides,
    }


def make_clean_set(**overrides):
    return {
        "athlete_id": 1,
        "workout_id": "w1",
        "start_time": time("2025-01-06T10:00"),
        "end_time": time("2025-01-06T11:00"),
        "exercise_index": 0,
        "exercise_title": "Bench",
        "exercise_notes": "",
        "set_index": 0,
        "set_weight_lbs": 100.0,
        "set_reps": 5,
        "workout_type": "Push",
        "volume": 500.0,
        "workout_duration": 60.0,
        "weight_score": 0.0,
        **overrides,
    }


def make_exercise(index, title, *sets, notes=""):
    """Build an exercise from (kilograms, reps) pairs."""
    set_records = [
        {"index": set_index, "weight_kg": kg, "reps": reps}
        for set_index, (kg, reps) in enumerate(sets)
    ]
    return {"index": index, "title": title, "notes": notes, "sets": set_records}


def make_workout(
    workout_id,
    *exercises,
    title="Push",
    start="2025-01-06T10:00:00Z",
    end="2025-01-06T11:00:00Z",
):
    return {
        "id": workout_id,
        "title": title,
        "start_time": start,
        "end_time": end,
        "exercises": list(exercises),
    }


def make_bench_workout(workout_id, *weights_kg):
    """Build a workout with one bench press set per weight."""
    return make_workout(
        workout_id, make_exercise(0, "Bench", *((kg, 5) for kg in weights_kg))
    )


def make_workout_document(body, fetched_at="2025-02-01", athlete_id=1):
    return {"athlete_id": athlete_id, "fetched_at": time(fetched_at), **body}


def make_count_response(pull_id, workouts, pulled_at="2025-02-01T06:00", **overrides):
    body = json.dumps({"workout_count": workouts})
    return {
        "pull_id": pull_id,
        "athlete_id": 1,
        "pulled_at": time(pulled_at),
        "status": 200,
        "body": body,
        **overrides,
    }


def make_page_response(pull_id, page, *workouts, **overrides):
    body = json.dumps({"workouts": workouts})
    return {
        "pull_id": pull_id,
        "page": page,
        "fetched_at": time("2025-02-01"),
        "status": 200,
        "body": body,
        **overrides,
    }
