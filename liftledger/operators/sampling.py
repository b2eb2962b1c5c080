"""Downsample weight histories for charting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, xxhash64

from liftledger.operators.ranges import filter_timed_sets
from liftledger.plans.ordering import top_per_key
from liftledger.schemas import EXERCISE_KEY, SET_KEY


def sample_points(sets: DataFrame, sample_size: int = 200, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``sample_size`` timed sets per athlete and exercise, with group size as ``group_rows``.

    Selects the sets with the lowest seeded hash of their key (bottom-k sampling), so the sample is independent of row
    order and changes little when sets are added.
    """
    points = filter_timed_sets(sets).select(*SET_KEY, "start_time", "set_weight_lbs")
    hashed = points.withColumn("ticket", xxhash64(lit(seed), *SET_KEY))
    sampled = top_per_key(
        hashed, EXERCISE_KEY, ["ticket", "workout_id", "set_index"], sample_size, "draw"
    )
    group_sizes = points.groupBy(*EXERCISE_KEY).agg(count("*").alias("group_rows"))
    return sampled.join(group_sizes, list(EXERCISE_KEY)).select(
        *points.columns, "group_rows"
    )
