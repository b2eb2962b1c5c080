"""Approximate aggregations using fixed-size sketches, for cases where exact results would need a large shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from liftledger.functions.times import date_of
from liftledger.operators.cleaning import (
    WEIGHT,
    filter_titled_sets,
    filter_known_weights,
)
from liftledger.operators.quantiles import QUARTILES_AND_MEDIAN, with_fences
from liftledger.operators.ranges import filter_timed_sets
from liftledger.schemas import WORKOUT_KEY


def approx_exercise_quartiles(raw: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate the quartiles and fences of each exercise's known weights. Rank error is at most n / accuracy."""
    probabilities = list(QUARTILES_AND_MEDIAN.values())
    estimates = (
        filter_known_weights(filter_titled_sets(raw))
        .groupBy("exercise_title")
        .agg(
            count("*").alias("set_count"),
            percentile_approx(WEIGHT, probabilities, accuracy).alias("estimates"),
        )
    )
    quartiles = (
        col("estimates")[index].alias(name)
        for index, name in enumerate(QUARTILES_AND_MEDIAN)
    )
    return with_fences(estimates.select("exercise_title", "set_count", *quartiles))


def approx_active_counts(sets: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct athlete and workout counts per month, per year and overall.

    Builds monthly HyperLogLog sketches of 2**precision registers, with a standard error of 0.8% by default. Yearly
    and overall counts merge the monthly sketches instead of rescanning the sets.
    """
    id_exprs = {"athletes": col("athlete_id"), "workouts": xxhash64(*WORKOUT_KEY)}
    year = format_string("%04d", F.year("month"))
    periods = array(format_string("%s-%02d", year, month("month")), year, lit("all"))
    return (
        filter_timed_sets(sets)
        .groupBy(trunc(date_of(col("start_time")), "month").alias("month"))
        .agg(
            count("*").alias("set_count"),
            *(
                hll_sketch_agg(id_expr, precision).alias(name)
                for name, id_expr in id_exprs.items()
            ),
        )
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("set_count").alias("set_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_exprs
            ),
        )
    )


def find_frequent_exercises(raw: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find exercises that make up at least ``min_support`` of all titled sets, at any title cardinality.

    A frequent-items sketch yields at most 2 / min_support candidates, with no false negatives. A second pass counts
    the candidates and combines all other titles into one group, so neither pass shuffles the long tail.
    """
    title = col("exercise_title")
    titles = filter_titled_sets(raw).select(title)
    sketch = titles.freqItems(["exercise_title"], min_support / 2)
    candidates = sketch.select(explode(sketch.columns[0]).alias("candidate"))
    return (
        titles.join(broadcast(candidates), title == col("candidate"), "left")
        .groupBy("candidate")
        .count()
        .agg(
            collect_list(struct("candidate", "count")).alias("counts"),
            F.sum("count").alias("total_sets"),
        )
        .select(
            inline("counts").alias("exercise_title", "estimated_sets"), "total_sets"
        )
        .where(
            title.isNotNull()
            & (col("estimated_sets") / col("total_sets") >= min_support)
        )
    )
