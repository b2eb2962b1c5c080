"""Validate sketches, samples and models against exact results, brute-force search and held-out data."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    explode,
    floor,
    lit,
    make_dt_interval,
    pmod,
    rint,
    when,
    xxhash64,
)

from liftledger.functions.labels import WORKOUT_TYPES
from liftledger.functions.times import start_of_day
from liftledger.jobs import learning
from liftledger.models.robust_trend import fit_robust_trends
from liftledger.models.segments import SHARE_COLUMNS, segment_athletes
from liftledger.models.weight_imputation import predict_weights
from liftledger.models.workout_type import predict_types
from liftledger.operators import sketches
from liftledger.operators.sampling import sample_points
from liftledger.queries import estimates
from liftledger.schemas import CLEAN_SETS
from liftledger.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    make_clean_set,
    date,
    make_df,
    rows,
    run_duckdb,
)


@pytest.fixture
def club(spark):
    """Return 30,000 sets of one exercise with weights trending up over 600 days and a 10x outlier every 50th set."""
    row_id = col("id")
    weight = rint(100 + row_id / 300 + F.hash(row_id) % 20) * when(
        row_id % 50 == 0, 10
    ).otherwise(1)
    return spark.range(30_000).select(
        lit(1).cast("long").alias("athlete_id"),
        floor(row_id / 5).cast("string").alias("workout_id"),
        lit("Bench").alias("exercise_title"),
        (row_id % 5).cast("int").alias("set_index"),
        (
            start_of_day(date("2024-01-01"))
            + make_dt_interval(mins=floor(row_id / 5) * 144)
        ).alias("start_time"),
        weight.alias("set_weight_lbs"),
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_exercise_quartiles,
        estimates.approx_active_counts,
        estimates.sample_progression_points,
        estimates.robust_weight_trend,
        estimates.predict_workout_type,
        estimates.learned_weight_imputation,
        estimates.athlete_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert rows(query(spark, empty_folder)) == []


def test_approx_quartiles_are_within_one_percent_rank_error(spark, medium_folder):
    valid_predicate = "exercise_title IS NOT NULL AND NOT isnan(set_weight_lbs)"
    sql = f"SELECT exercise_title, list_sort(list(set_weight_lbs)) FROM raw_sets WHERE {valid_predicate} GROUP BY 1"
    weights_by_title = dict(rows(run_duckdb(sql, medium_folder)))
    estimated = rows(estimates.approx_exercise_quartiles(spark, medium_folder))
    assert {row[0]: row[1] for row in estimated} == {
        title: len(weights) for title, weights in weights_by_title.items()
    }
    for title, count, q1, median, q3, low_fence, high_fence in estimated:
        for quantile, estimate in ((0.25, q1), (0.5, median), (0.75, q3)):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count) + 1
            allowed_weights = weights_by_title[title][max(min_rank - 1, 0) : max_rank]
            assert allowed_weights[0] <= estimate <= allowed_weights[-1]
        assert (low_fence, high_fence) == pytest.approx(
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        )


def test_approx_active_counts_are_within_tolerance(spark, medium_folder):
    sql = """
        SELECT period, count(*), count(DISTINCT athlete_id), count(DISTINCT (athlete_id, workout_id))
        FROM (SELECT *, unnest([strftime(start_time, '%Y-%m'), strftime(start_time, '%Y'), 'all']) AS period
              FROM stored_sets WHERE start_time IS NOT NULL) GROUP BY 1"""
    exact = rows(run_duckdb(sql, medium_folder))
    expected = [
        (*row[:2], *(pytest.approx(count, rel=0.03, abs=1) for count in row[2:]))
        for row in exact
    ]
    assert rows(estimates.approx_active_counts(spark, medium_folder)) == expected


def test_finds_frequent_exercises_in_long_tailed_data(spark):
    row_id = col("id")
    title = (
        when(row_id % 100 == 0, "spread")
        .when(row_id < 1500, "early")
        .when(row_id % 250 == 1, "too rare")
    )
    raw_df = spark.range(100_000).select(
        title.otherwise(row_id.cast("string")).alias("exercise_title")
    )
    assert rows(sketches.find_frequent_exercises(raw_df)) == [
        ("early", 1485, 100_000),
        ("spread", 1000, 100_000),
    ]


def test_sample_is_representative_and_deterministic_per_seed(club):
    sample = sample_points(club, seed=7).toArrow()
    assert len(set(rows(sample))) == 200
    assert set(sample["group_rows"].to_pylist()) == {30_000}
    assert (
        rows(sample)
        == rows(sample_points(club.repartition(5), seed=7))
        != rows(sample_points(club, seed=8))
    )
    for column in ("start_time", "set_weight_lbs"):
        population, sampled = np.sort(club.toArrow()[column].to_numpy()), np.sort(
            sample[column].to_numpy()
        )
        cdfs = [
            np.searchsorted(values, population, "right") / len(values)
            for values in (population, sampled)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() < 0.15


def test_sampling_keeps_all_rows_of_small_groups(spark, odd_folder):
    sql = """
        SELECT athlete_id, workout_id, exercise_title, set_index, start_time, set_weight_lbs,
               count(*) OVER (PARTITION BY athlete_id, exercise_title)
        FROM stored_sets WHERE start_time IS NOT NULL"""
    assert_same_rows(
        estimates.sample_progression_points(spark, odd_folder),
        run_duckdb(sql, odd_folder),
    )


def least_absolute_error(x, y):
    """Return the minimum MAE of a linear fit, using ternary search on the slope and the median residual as intercept."""

    def compute_mae(slope):
        return np.abs(y - slope * x - np.median(y - slope * x)).mean()

    high = np.ptp(y) / np.diff(np.unique(x)).min()
    low = -high
    for _ in range(80):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (low, right) if compute_mae(left) <= compute_mae(right) else (left, high)
        )
    return compute_mae(low)


def assert_optimal_fits(sets_df, fits, slack):
    groups = defaultdict(list)
    for *key, start, weight in rows(
        sets_df, "athlete_id", "exercise_title", "start_time", "set_weight_lbs"
    ):
        if start is not None:
            groups[tuple(key)].append((np.datetime64(start), weight))
    fits = {row[:2]: row[2:] for row in rows(fits)}
    assert set(fits) == {
        key for key, points in groups.items() if len({start for start, _ in points}) > 1
    }
    for key, (count, intercept, slope, mae) in fits.items():
        start_times, y = map(np.array, zip(*groups[key], strict=True))
        x = (start_times - start_times.min()) / np.timedelta64(1, "D")
        assert count == len(y)
        assert mae == pytest.approx(np.abs(y - intercept - slope * x).mean(), abs=1e-7)
        assert mae <= least_absolute_error(x, y) * (1 + slack) + slack


@pytest.mark.parametrize("data", ["small", "odd"])
def test_robust_trends_minimize_absolute_error(request, spark, data):
    sets_df = read_dataset(
        spark, request.getfixturevalue(f"{data}_folder"), "stored_sets"
    )
    assert_optimal_fits(sets_df, fit_robust_trends(sets_df), slack=1e-4)


def test_group_exceeding_max_points_uses_binned_fit(club):
    assert_optimal_fits(
        club, fit_robust_trends(club, max_points=16, tolerance=0.005), slack=0.0051
    )


def test_large_group_fit_meets_error_bound(spark):
    # Each timestamp has one set on the line and two at symmetric offsets, so that line is optimal.
    hour_offset = floor(col("id") / 3)
    residual_sign = col("id") % 3 - 1
    sets_df = spark.range(60_000).select(
        lit(1).alias("athlete_id"),
        lit("Bench").alias("exercise_title"),
        (
            start_of_day(date("2023-01-01"))
            + make_dt_interval(hours=hour_offset.cast("int"))
        ).alias("start_time"),
        (100 + hour_offset / 240 + residual_sign * (hour_offset % 40)).alias(
            "set_weight_lbs"
        ),
    )
    (fit,) = fit_robust_trends(sets_df).collect()
    assert fit.set_count == 60_000
    assert 13 - 1e-9 <= fit.mean_abs_error <= 13 * (1 + 1e-4) + 1e-4


def test_binned_fit_handles_edge_case_groups(spark, odd_folder):
    sets_df = read_dataset(spark, odd_folder, "stored_sets")
    assert_optimal_fits(
        sets_df, fit_robust_trends(sets_df, max_points=4, tolerance=0.005), slack=0.0051
    )


def test_workout_type_classifier_meets_accuracy_threshold(
    spark, medium_folder, location
):
    reports = learning.label_workouts(
        read_dataset(spark, medium_folder, "stored_sets"), location, date("2025-08-01")
    )
    labelled = rows(
        reports["predictions"].where("stored_type <> 'Other'"),
        "stored_type",
        "predicted_type",
    )
    accuracy = sum(stored == predicted for stored, predicted in labelled) / len(
        labelled
    )
    assert accuracy > 0.8
    assert_same_rows(reports["score"], [(len(labelled), accuracy)])


def test_workouts_outside_training_set_get_deterministic_predictions(spark, odd_folder):
    sets_df = read_dataset(spark, odd_folder, "stored_sets")
    predictions = rows(predict_types(sets_df, date("2024-11-15")))
    sql = """
        SELECT athlete_id, workout_id, min(workout_type) AS kind FROM stored_sets GROUP BY ALL
        HAVING (min(start_time) < DATE '2024-11-15' AND kind <> 'Other') IS NOT TRUE"""
    assert [row[:3] for row in predictions] == rows(run_duckdb(sql, odd_folder))
    assert all(
        label in WORKOUT_TYPES[:-1] and 0 < confidence <= 1
        for *_, label, confidence in predictions
    )
    assert predictions == rows(
        predict_types(sets_df.repartition(7), date("2024-11-15"))
    )


def test_predictions_are_null_without_training_data(spark):
    predictions_df = predict_types(
        make_df(spark, [make_clean_set()], CLEAN_SETS), date("2000-01-01")
    )
    assert rows(predictions_df) == [(1, "w1", "Push", None, None)]


def test_weight_imputation_outperforms_mean_baseline(spark, medium_folder, location):
    reports = learning.estimate_weights(
        read_dataset(spark, medium_folder, "raw_sets"), location, 1
    )
    held_out_df = reports["predictions"].dropna(subset=["actual_lbs"])
    actual, baseline, predicted = np.array(
        rows(held_out_df, "actual_lbs", "baseline_lbs", "predicted_lbs")
    ).T
    errors = float(np.abs(baseline - actual).mean()), float(
        np.abs(predicted - actual).mean()
    )
    assert errors[1] < 0.7 * errors[0]
    assert_same_rows(reports["score"], [(len(actual), *errors)])


def test_held_out_weights_do_not_leak_into_model(spark, odd_folder):
    raw_df = read_dataset(spark, odd_folder, "raw_sets")
    is_held_out = col("set_index") == 1
    predictions = predict_weights(raw_df, is_held_out).toArrow()
    perturbed_df = raw_df.withColumn(
        "set_weight_lbs", when(is_held_out, 7.0).otherwise(col("set_weight_lbs"))
    )
    perturbed_predictions_df = predict_weights(
        perturbed_df.repartition(5), is_held_out
    ).drop("actual_lbs")
    assert rows(predictions.drop_columns("actual_lbs")) == rows(
        perturbed_predictions_df
    )

    sql = """
        SELECT athlete_id, workout_id, exercise_index, exercise_title, set_index, weight,
               avg(weight) FILTER (set_index IS DISTINCT FROM 1) OVER (PARTITION BY athlete_id, exercise_title) AS mean
        FROM (SELECT *, if(isnan(set_weight_lbs), NULL, set_weight_lbs) AS weight FROM raw_sets)
        WHERE exercise_title IS NOT NULL QUALIFY mean IS NOT NULL AND (weight IS NULL OR set_index = 1)"""
    assert_same_rows(
        predictions.drop_columns("predicted_lbs"), run_duckdb(sql, odd_folder)
    )
    assert np.isfinite(predictions["predicted_lbs"].to_numpy()).all()


def collect_validated_segments(result):
    """Assert that the result is a converged k-means solution and return its share vectors and segment labels."""
    table = np.array(rows(result, *SHARE_COLUMNS, "segment", "distance"))
    shares = table[:, :-2]
    segments = table[:, -2].astype(int)
    distances = table[:, -1]
    assert set(segments) == set(range(min(4, len(np.unique(shares, axis=0)))))
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in sorted(set(segments))]
    )
    centroid_distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert shares.sum(axis=1) == pytest.approx(1)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(shares)), segments], abs=1e-9
    )
    assert (distances - centroid_distances.min(axis=1)).max() <= 0.01
    return shares, segments


def compute_inertia(shares, segments):
    return sum(
        shares[segments == label].var(axis=0).sum() * (segments == label).sum()
        for label in set(segments)
    )


def make_athlete_sets_by_type(spark, sets_by_type):
    sets = (
        make_clean_set(athlete_id=athlete_id, workout_type=workout_type)
        for athlete_id, counts in enumerate(sets_by_type)
        for workout_type, count in zip(WORKOUT_TYPES, counts, strict=False)
        for _ in range(count)
    )
    return make_df(spark, sets, CLEAN_SETS)


def test_segment_inertia_is_close_to_brute_force_optimum(spark):
    sets_df = make_athlete_sets_by_type(
        spark, np.random.default_rng(3).integers(1, 9, (8, 6))
    )
    shares, segments = collect_validated_segments(segment_athletes(sets_df))
    min_inertia = min(
        compute_inertia(shares, np.array((0, *rest)))
        for rest in itertools.product(range(4), repeat=7)
    )
    assert compute_inertia(shares, segments) <= min_inertia * 1.05


def test_coarse_grid_gives_deterministic_low_inertia_segments(spark, medium_folder):
    sets_df = read_dataset(spark, medium_folder, "stored_sets")
    coarse_result = segment_athletes(sets_df, steps=2).toArrow()
    assert compute_inertia(
        *collect_validated_segments(coarse_result)
    ) <= 1.1 * compute_inertia(*collect_validated_segments(segment_athletes(sets_df)))
    assert rows(coarse_result) == rows(
        segment_athletes(sets_df.repartition(5), steps=2)
    )


@pytest.mark.parametrize(
    "sets_by_type", [[(1, 1), (2, 2), (3, 0)], [(90 + step, 10) for step in range(5)]]
)
def test_returns_expected_number_of_nonempty_segments(spark, sets_by_type):
    collect_validated_segments(
        segment_athletes(make_athlete_sets_by_type(spark, sets_by_type), steps=1)
    )


def test_recovers_synthetic_clusters_from_thousands_of_distinct_share_vectors(spark):
    def generate_set_count(type_index):
        return pmod(xxhash64("id", lit(type_index)), lit(6)) + 12 * (
            col("id") % 4 == type_index
        ).cast("int")

    indexed_types = enumerate(WORKOUT_TYPES)
    types = concat(
        *(
            array_repeat(lit(name), generate_set_count(i).cast("int"))
            for i, name in indexed_types
        )
    )
    sets_df = spark.range(4_000).select(
        col("id").alias("athlete_id"), explode(types).alias("workout_type")
    )
    result = segment_athletes(sets_df).toArrow()
    shares, _ = collect_validated_segments(result)
    assert len(np.unique(shares, axis=0)) > 2_000
    assert (
        len(
            {
                (athlete_id % 4, segment)
                for athlete_id, segment in rows(result, "athlete_id", "segment")
            }
        )
        == 4
    )
