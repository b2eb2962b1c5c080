"""Test cleaning on boundary cases and against a row-by-row NumPy reference implementation."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from liftledger.operators.cleaning import clean_sets, compute_cleaning_funnel
from liftledger.operators.trimming import trim_until_stable
from liftledger.schemas import RAW_SETS
from liftledger.sources.datasets import read_dataset
from tests.support import assert_same_rows, make_df, make_raw_set, rows

WEIGHTS = st.sampled_from([45.0, 47.5, 50.0, 99.22, 992.2]) | st.integers(
    -5000, 90000
).map(lambda x: x / 100)


def make_sets_per_athlete(spark, groups):
    sets = (
        make_raw_set(weight, athlete_id=athlete_id)
        for athlete_id, weights in enumerate(groups)
        for weight in weights
    )
    return make_df(spark, sets, RAW_SETS)


def filter_iqr_outliers(weights):
    q1, q3 = np.percentile(weights, [25, 75])
    margin = 1.5 * (q3 - q1) + 1e-9
    return [weight for weight in weights if q1 - margin <= weight <= q3 + margin]


@pytest.mark.parametrize(
    ("weights", "kept"),
    [
        ([1.0, 2.0, 3.0, 10.0], [1.0, 2.0, 3.0]),
        ([1.0, 2.0, 3.0, 4.0, 7.0], [1.0, 2.0, 3.0, 4.0, 7.0]),
        ([99.22, 99.22, 99.22, None], [99.22] * 4),
        ([5.0, 5.0, 5.0, 5.0, 5.01], [5.0] * 4),
        ([None, math.nan], []),
    ],
    ids=[
        "beyond the fence",
        "on the fence",
        "filled among equals",
        "no spread",
        "never weighed",
    ],
)
def test_imputes_missing_weights_and_removes_outliers(spark, weights, kept):
    assert rows(
        clean_sets(make_sets_per_athlete(spark, [weights])), "set_weight_lbs"
    ) == [(weight,) for weight in kept]


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(WEIGHTS, min_size=1, max_size=25), st.integers(0, 6)),
        min_size=10,
        max_size=20,
    )
)
def test_cleaning_matches_numpy_reference(spark, groups):
    cleaned_df = clean_sets(
        make_sets_per_athlete(
            spark, [weights + [None] * null_count for weights, null_count in groups]
        )
    )
    result = rows(cleaned_df, "athlete_id", "set_weight_lbs", "weight_score")
    for athlete_id, (weights, null_count) in enumerate(groups):
        inliers = np.sort(
            filter_iqr_outliers(weights + [np.mean(weights)] * null_count)
        )
        z_scores = (
            (inliers - inliers.mean()) / inliers.std(ddof=1)
            if np.ptp(inliers) > 1e-9
            else np.zeros(len(inliers))
        )
        assert [
            weight
            for row_athlete_id, weight, _ in result
            if row_athlete_id == athlete_id
        ] == pytest.approx(inliers)
        assert [
            score for row_athlete_id, _, score in result if row_athlete_id == athlete_id
        ] == pytest.approx(z_scores, abs=0.00501)


def test_cleaning_does_not_depend_on_partitioning(spark, small_folder):
    raw_df = read_dataset(spark, small_folder, "raw_sets")
    assert rows(clean_sets(raw_df.repartition(13))) == rows(clean_sets(raw_df))


def test_extra_columns_are_preserved_and_usable_as_grouping_keys(spark):
    raw_df = make_sets_per_athlete(spark, [[10.0], [20.0], [None]]).withColumn(
        "gym", lit("north")
    )
    cleaned_df = clean_sets(raw_df, keys=["gym", "exercise_title"])
    assert rows(cleaned_df, "gym", "set_weight_lbs", "weight_score") == [
        ("north", 10.0, -1.0),
        ("north", 15.0, 0.0),
        ("north", 20.0, 1.0),
    ]


def test_funnel_counts_distinct_set_indexes_across_int_range(spark):
    indexes = [0, 63, 64, 128, -1, -64, 2**31 - 1, -(2**31)]
    raw_df = make_df(
        spark,
        [make_raw_set(10.0, set_index=index) for index in [*indexes, *indexes, None]],
        RAW_SETS,
    )
    assert rows(compute_cleaning_funnel(raw_df), "clean_rows", "storable_rows") == [
        (17, 8)
    ]


def test_trimming_iterates_until_convergence(spark):
    rng = np.random.default_rng(1)
    heavy_tailed_groups = [
        np.round(rng.pareto(0.5, size), 2).tolist()
        for size in (1, 2, 3, 9, 40, 300, 2000)
    ]
    expected = []
    for athlete_id, weights in enumerate(heavy_tailed_groups):
        remaining, iterations = weights, 0
        while len(trimmed := filter_iqr_outliers(remaining)) < len(remaining):
            remaining, iterations = trimmed, iterations + 1
        expected.append(
            (
                athlete_id,
                "Bench",
                len(weights),
                len(remaining),
                iterations,
                min(remaining),
                max(remaining),
            )
        )
    assert max(row[4] for row in expected) > 10
    assert_same_rows(
        trim_until_stable(make_sets_per_athlete(spark, heavy_tailed_groups)), expected
    )
