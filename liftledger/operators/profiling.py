"""Data profiling for an extract: row previews, summary statistics and missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lit,
    posexplode,
    struct,
    try_divide,
)

from liftledger.functions.numbers import nan_to_null
from liftledger.operators.cleaning import normalize_missing_weights
from liftledger.operators.quantiles import (
    QUARTILES_AND_MEDIAN,
    mean_and_stddev,
    value_counts,
    with_quantiles,
)
from liftledger.plans.ordering import nulls_last, top_rows

NUMERIC_COLUMNS = ("exercise_index", "set_index", "set_weight_lbs", "set_reps")


def preview(raw: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows in a deterministic order, independent of the extract's file layout.

    An initial scan of only the athlete column finds an upper bound, which lets the full scan skip most files.
    """
    sort_keys = ["athlete_id", "workout_id", "exercise_index", "set_index"]
    sort_order = nulls_last(
        *sort_keys, *(name for name in raw.columns if name not in sort_keys)
    )
    athlete_id = col("athlete_id")
    (max_athlete_id,) = (
        raw.select(athlete_id)
        .orderBy(sort_order[0])
        .limit(num_rows)
        .agg(F.max(athlete_id))
        .first()
    )
    return top_rows(
        normalize_missing_weights(
            raw.where((athlete_id <= max_athlete_id) | athlete_id.isNull())
        ),
        sort_order,
        num_rows,
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return the position, name and data type of each column."""
    columns = (
        struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    )
    return df.sparkSession.tvf.inline(array(*columns))


def describe(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of numeric columns in one scan."""
    value = col("value")
    values = df.select(
        posexplode(array(*(col(name).cast("double") for name in columns))).alias(
            "id", "value"
        )
    )
    counts = value_counts(values.where(nan_to_null(value).isNotNull()), ["id"], value)
    mean, stddev = mean_and_stddev(value, origin=col("median"))
    stats = (
        with_quantiles(counts, ["id"], QUARTILES_AND_MEDIAN)
        .groupBy("id", *QUARTILES_AND_MEDIAN)
        .agg(
            F.sum("frequency").alias("value_count"),
            mean.alias("mean"),
            stddev.alias("stddev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    column_names = df.sparkSession.tvf.posexplode(lit(list(columns))).toDF(
        "id", "column_name"
    )
    return (
        column_names.join(stats, "id", "left")
        .fillna({"value_count": 0})
        .select(
            "column_name",
            "value_count",
            "mean",
            "stddev",
            "min_value",
            *QUARTILES_AND_MEDIAN,
            "max_value"
        )
    )


def count_missing_per_column(non_missing_counts: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot ``total_rows`` and per-column non-missing counts into a missing count and percentage per column."""
    missing_count = col("total_rows") - col("present")
    return (
        non_missing_counts.unpivot(
            [*id_cols, "total_rows"], None, "column_name", "present"
        )
        .fillna(0)
        .select(
            *id_cols, "column_name", "total_rows", missing_count.alias("missing_rows")
        )
        .withColumn(
            "missing_percent", try_divide(col("missing_rows") * 100, "total_rows")
        )
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return the count and percentage of null or NaN values per column. Empty strings do not count as missing."""
    values = {
        name: nan_to_null(col(name)) if dtype in ("double", "float") else name
        for name, dtype in df.dtypes
    }
    counts = (count(value).alias(name) for name, value in values.items())
    return count_missing_per_column(df.agg(count("*").alias("total_rows"), *counts))


def rank_columns_by_missing_count(df: DataFrame) -> DataFrame:
    """Return the columns that have missing values, in descending order of missing count."""
    missing_counts = (
        profile_missing_values(df).where(col("missing_rows") > 0).drop("total_rows")
    )
    return top_rows(
        missing_counts, [desc("missing_rows"), "column_name"], len(df.columns)
    )
