"""Full-history jobs minimize shuffles and keep each athlete's sets in the same partition."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from liftledger.jobs import resync
from liftledger.models.weight_imputation import predict_weights
from liftledger.operators.batches import classify_changes
from liftledger.operators.cleaning import clean_sets, rescore
from liftledger.plans.scratch import materialize
from liftledger.schemas import API_COUNTS, API_PAGES, CLEAN_SETS, RAW_SETS
from tests.support import (
    make_clean_set,
    make_df,
    get_executed_plan,
    make_raw_set,
    capture_plan_metrics,
    rows,
)

SHUFFLE_RECORDS_METRIC = "shuffle records written"
KEYS = [
    {
        "athlete_id": athlete,
        "workout_id": f"w{workout}",
        "exercise_title": title,
        "set_index": index,
    }
    for athlete in range(40)
    for workout in range(20)
    for title in ("Bench", "Squat", "Row")
    for index in range(4)
]


@pytest.fixture
def raw(spark):
    return materialize(
        make_df(spark, [make_raw_set(100.0, **key) for key in KEYS], RAW_SETS)
    )


@pytest.fixture
def stored(spark):
    return materialize(
        make_df(spark, [make_clean_set(**key) for key in KEYS], CLEAN_SETS)
    )


def mean_tasks_per_athlete(sets_df):
    athlete_partitions = set(
        rows(sets_df.withColumn("task", spark_partition_id()), "athlete_id", "task")
    )
    assert len({partition_id for _, partition_id in athlete_partitions}) > 1
    return len(athlete_partitions) / len(
        {athlete_id for athlete_id, _ in athlete_partitions}
    )


def test_predict_weights_shuffles_sets_once(spark, raw, no_broadcasts):
    with capture_plan_metrics(spark, SHUFFLE_RECORDS_METRIC) as metrics:
        assert (
            predict_weights(raw, col("set_index") == 1).toArrow().num_rows
            == len(KEYS) / 4
        )
    assert len(KEYS) <= sum(metrics["Exchange"]) < 1.2 * len(KEYS)


def test_classify_changes_partitions_by_athlete(stored, no_broadcasts):
    changes_df = classify_changes(
        stored.where("set_index < 2").withColumn("set_reps", col("set_index") + 5),
        stored,
    )
    assert get_executed_plan(changes_df).count("Exchange") == 2
    assert mean_tasks_per_athlete(changes_df) == 1
    quarter = len(KEYS) / 4
    assert dict(rows(changes_df.groupBy("change").count())) == {
        None: quarter,
        "edited": quarter,
        "gone": 2 * quarter,
    }


def test_clean_sets_partitions_by_athlete(raw, no_broadcasts):
    cleaned_df = clean_sets(raw)
    assert cleaned_df.columns == CLEAN_SETS.names
    assert mean_tasks_per_athlete(cleaned_df) == 1


def test_rescore_partitions_by_athlete(stored, no_broadcasts):
    assert mean_tasks_per_athlete(rescore(stored)) == 1
