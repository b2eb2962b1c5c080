"""Iterative IQR trimming to detect weight outliers masked by more extreme values."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct

from liftledger.functions.numbers import FLOAT_TOLERANCE
from liftledger.operators.cleaning import (
    WEIGHT,
    filter_titled_sets,
    filter_known_weights,
)
from liftledger.operators.quantiles import IQR_MULTIPLIER, QUARTILES, value_counts
from liftledger.schemas import EXERCISE_KEY

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_TYPES = {
    "set_count": "long",
    "kept_count": "long",
    "rounds": "int",
    "min_kept_lbs": "double",
    "max_kept_lbs": "double",
}


def _trim_groups(histograms: pa.Array) -> pa.Array:
    """Iteratively trim outliers from a batch of groups. Each group is a list of value counts, ascending by value."""
    entries = histograms.flatten()
    values = entries.field("value").to_numpy()
    frequencies = entries.field("frequency").to_numpy().copy()
    lengths = histograms.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    group_ids = np.repeat(np.arange(len(lengths)), lengths)
    original_counts = np.add.reduceat(frequencies, offsets)
    trim_rounds = np.zeros(len(lengths), dtype=np.int32)

    def compute_quantiles(*probabilities: float) -> list[np.ndarray]:
        cumulative_counts = np.cumsum(frequencies)
        group_counts = np.add.reduceat(frequencies, offsets)
        rank_offsets = np.cumsum(group_counts) - group_counts
        results = []
        for probability in probabilities:
            fraction, rank = np.modf(probability * (group_counts - 1))
            lower = values[
                np.searchsorted(cumulative_counts, rank_offsets + rank, "right")
            ]
            upper = values[
                np.searchsorted(
                    cumulative_counts, rank_offsets + rank + (fraction > 0), "right"
                )
            ]
            results.append(lower + (upper - lower) * fraction)
        return results

    while True:
        q1, q3 = compute_quantiles(*QUARTILES.values())
        margin = IQR_MULTIPLIER * (q3 - q1) + FLOAT_TOLERANCE
        is_outlier = (frequencies > 0) & (
            (values < (q1 - margin)[group_ids]) | (values > (q3 + margin)[group_ids])
        )
        if not is_outlier.any():
            columns = [
                original_counts,
                np.add.reduceat(frequencies, offsets),
                trim_rounds,
                *compute_quantiles(0.0, 1.0),
            ]
            return pa.StructArray.from_arrays(columns, names=list(_RESULT_TYPES))
        trim_rounds += np.logical_or.reduceat(is_outlier, offsets)
        frequencies[is_outlier] = 0


def trim_until_stable(raw: DataFrame) -> DataFrame:
    """Trim known weights per athlete and exercise. Return counts, retained min and max, and rounds that removed data.

    Spark reduces each group to value counts, whose size does not grow with the number of sets. All iterations then
    run on those counts within a task, so the extract is scanned once regardless of how many iterations are needed.
    """
    result_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()
    )
    return (
        value_counts(
            filter_known_weights(filter_titled_sets(raw)), EXERCISE_KEY, col(WEIGHT)
        )
        .groupBy(*EXERCISE_KEY)
        .agg(sort_array(collect_list(struct("value", "frequency"))).alias("histogram"))
        .withColumn("trimmed", arrow_udf(_trim_groups, result_schema)("histogram"))
        .select(*EXERCISE_KEY, "trimmed.*")
    )
