"""Test that plan helpers match their naive equivalents while distributing hot keys across partitions."""

import os
from contextvars import Context
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    lit,
    repeat,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from liftledger.plans import joins, ordering, placement
from liftledger.plans.concurrency import run_concurrently
from liftledger.plans.scratch import (
    materialize,
    materialize_steps,
    new_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from liftledger.queries import (
    cleaning,
    dashboard,
    exploration,
    extraction,
    loading,
    stored,
)
from tests.support import get_executed_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 > 1, col("id") % 500)
    return spark.range(0, 6000, numPartitions=6).select("id", key.alias("key"))


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_max_partition_share(df):
    sizes = [
        size
        for _, size in rows(
            df.groupBy(spark_partition_id()).agg(count(to_json(struct("*"))))
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(("how", "unmatched"), [("inner", 1), ("left", 1), ("left", 0)])
def test_salted_join_matches_plain_join_and_splits_hot_key(
    skewed, no_broadcasts, fixed_partitions, how, unmatched
):
    counts_df = skewed.groupBy("key").count().where(col("key") % 7 != unmatched)
    plain_df = skewed.join(counts_df, "key", how)
    salted_df = joins.salted_join(
        skewed, counts_df, ["key"], spread=["id"], how=how, rows_per_salt=20
    )
    assert rows(salted_df) == rows(plain_df)
    assert (
        get_max_partition_share(salted_df)
        < 0.25
        < 1 / 3
        < get_max_partition_share(plain_df)
    )


def test_salted_join_keeps_keys_beyond_salting_limit(skewed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 3)
    counts_df = skewed.groupBy("key").count()
    salted_df = joins.salted_join(skewed, counts_df, ["key"], rows_per_salt=2)
    assert rows(salted_df) == rows(skewed.join(counts_df, "key"))


@pytest.mark.parametrize(
    ("threshold", "strategy"),
    [("4k", "BroadcastHashJoin"), ("1k", "ShuffledHashJoin"), ("-1", "SortMergeJoin")],
)
def test_lookup_join_selects_strategy_by_measured_size(
    spark, skewed, no_broadcasts, threshold, strategy
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joined_df = joins.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert f"{strategy} [key#" in get_executed_plan(joined_df)
    assert joined_df.count() == skewed.dropna().count()


@pytest.mark.parametrize(("how", "unmatched"), [("inner", 1), ("left", 1), ("left", 0)])
def test_partitioned_lookup_join_matches_plain_join_and_splits_hot_key(
    skewed, no_broadcasts, monkeypatch, how, unmatched
):
    monkeypatch.setattr(placement, "_ROWS_PER_SAMPLE", 2)
    input_df = skewed.withColumn("owner", col("key") % 50)
    join_keys = ["owner", "key"]
    counts_df = (
        input_df.groupBy(col("owner").cast("int"), "key")
        .count()
        .where(col("key") % 7 != unmatched)
    )
    joined_df = joins.partitioned_lookup_join(
        input_df, counts_df, join_keys, spread=["id"], how=how
    )
    assert get_executed_plan(joined_df).count("Exchange") == 2
    assert rows(joined_df) == rows(input_df.join(counts_df, join_keys, how))
    assert get_max_partition_share(joined_df) < 0.25


def test_partitioned_lookup_join_distributes_identical_rows(
    spark, no_broadcasts, fixed_partitions
):
    duplicates_df = spark.range(0, 40_000, numPartitions=40).select(
        (col("id") * 0).alias("key"), lit(1).alias("same")
    )
    joined_df = joins.partitioned_lookup_join(
        duplicates_df,
        duplicates_df.groupBy("key").count(),
        ["key"],
        spread=["same"],
        gather=True,
    )
    assert joined_df.count() == 40_000
    assert get_max_partition_share(joined_df) < 0.5


def test_task_count_scales_with_row_count(skewed, monkeypatch):
    monkeypatch.setattr(placement, "_ROWS_PER_SAMPLE", 1)
    monkeypatch.setattr(placement, "ROWS_PER_TASK", 200)
    assert placement.PartitionPlan.of(skewed, ["key", "id"]).tasks == 30


def test_prefilter_applies_only_when_keys_can_be_broadcast(
    spark, skewed, no_broadcasts
):
    keys_df = spark.range(2).select(col("id").alias("key"))
    assert joins.prefilter(skewed, keys_df, ["key"]) is skewed
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert (
        joins.prefilter(skewed, keys_df, ["key"]).count()
        == skewed.where("key < 2").count()
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_total_matches_window_sum(skewed, fixed_partitions, keys):
    non_null_df = skewed.dropna()
    order = [desc("id")]
    value = col("id") % 11
    expected_df = non_null_df.withColumn(
        "total", F.sum(value).over(Window.partitionBy(*keys).orderBy(*order))
    )
    assert rows(
        ordering.running_total(non_null_df, keys, order, value, "total")
    ) == rows(expected_df)


def test_first_per_key_limits_rows_before_the_shuffle(skewed):
    post_shuffle, _, pre_shuffle = get_executed_plan(
        ordering.first_per_key(skewed, ["key"], ["id"])
    ).partition("Exchange")
    assert "WindowGroupLimit" in pre_shuffle
    assert "WindowGroupLimit" in post_shuffle


def test_repeat_rows_distributes_large_count_across_partitions(spark, fixed_partitions):
    counts_df = spark.createDataFrame(
        [(1, 0), (2, None), (3, 2), (4, 200_001)], "key int, times int"
    )
    repeated_df = ordering.repeat_rows(counts_df, ["key"], col("times"), "number")
    summary_df = repeated_df.groupBy("key").agg(
        count("*"), count_distinct("number"), F.min("number"), F.max("number")
    )
    assert rows(summary_df) == [(3, 2, 2, 1, 2), (4, 200_001, 200_001, 1, 200_001)]
    assert get_max_partition_share(repeated_df) < 0.5


def test_scratch_files_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (result_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        path = result_df.inputFiles()[0].removeprefix("file://")
        assert path.startswith(
            os.path.normpath(get_checkpoint_folder(spark).removeprefix("file:"))
        )
        assert os.path.exists(path)
    assert not os.path.exists(path)


def test_materialize_steps_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_steps():
        intermediate_files.extend(
            (intermediate_df := materialize(spark.range(3))).inputFiles()
        )
        return intermediate_df.where("id > 0")

    assert rows(materialize_steps(spark, run_steps)) == [(1,), (2,)]
    assert not any(
        os.path.exists(path.removeprefix("file://")) for path in intermediate_files
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_dataframe_is_unreadable_after_scope_exit_with_or_without_broadcast(
    spark, small_folder, no_broadcasts, threshold
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    with scratch_scope(spark):
        clean_df = cleaning.clean_sets(spark, small_folder)
        assert clean_df.count() > 0
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        clean_df.count()


def test_lookup_expanded_beyond_threshold_is_not_broadcast(spark, no_broadcasts):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    keys_df = spark.range(50)
    long_text = array(struct(repeat(sha2(col("id").cast("string"), 256), 20)))
    assert "BroadcastHashJoin [id#" not in get_executed_plan(
        joins.lookup_join(keys_df, keys_df.withColumn("texts", long_text), ["id"])
    )
    assert (
        joins.lookup_join(
            keys_df, keys_df.where("id < 0").groupBy("id").count(), ["id"]
        ).count()
        == 0
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Context().run(new_scratch_folder, session, "step")


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_sets,
        cleaning.docs_to_daily_volume,
        extraction.pull_changes,
        loading.batch_differences,
        dashboard.weight_trend,
        dashboard.period_counts_history,
        dashboard.latest_workout_card,
        exploration.exercise_quartiles,
    ],
)
def test_core_queries_stay_native_and_distributed(spark, small_folder, query):
    plan = get_executed_plan(query(spark, small_folder))
    for operator in (
        "EvalPython",
        "MapInArrow",
        "SinglePartition",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert operator not in plan


def test_date_range_filter_is_pushed_down(spark, small_folder):
    assert "GreaterThanOrEqual(start_time" in get_executed_plan(
        stored.date_range_sets(spark, small_folder)
    )


def test_load_reads_only_stored_key_columns_and_shuffles_each_side_once(
    spark, small_folder, no_broadcasts
):
    plan = get_executed_plan(loading.new_rows(spark, small_folder))
    assert (
        "struct<athlete_id:bigint,workout_id:string,exercise_title:string,set_index:int>"
        in plan
    )
    assert plan.count("Exchange") == 2


def test_load_partially_deduplicates_keys_before_shuffle(spark, small_folder):
    _, batch_side, _ = get_executed_plan(loading.new_rows(spark, small_folder)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in batch_side
