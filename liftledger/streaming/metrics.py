"""Dashboard metrics maintained incrementally from a stream of stored sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from liftledger.functions.numbers import exact_mean, exact_sum
from liftledger.functions.times import week_columns
from liftledger.operators.frequency import WEEK_KEY
from liftledger.operators.latest import most_recent_first
from liftledger.operators.ranges import filter_timed_sets, with_day_key
from liftledger.plans.ordering import first_per_key
from liftledger.schemas import ATHLETE_KEY, WORKOUT_KEY, struct
from liftledger.streaming.live_table import LiveTable


class DailyVolume(LiveTable):
    """Set count, total volume and mean duration per athlete and day, computed by a streaming aggregation."""

    SCHEMA = struct(
        athlete_id=LongType(),
        workout_date=DateType(),
        set_count=LongType(),
        total_volume=DoubleType(),
        avg_duration=DoubleType(),
    )
    KEY = ("athlete_id", "workout_date")
    OUTPUT_MODE = "update"

    def changes(self, sets: DataFrame) -> DataFrame:
        return (
            with_day_key(sets)
            .groupBy(*self.KEY)
            .agg(
                count("*").alias("set_count"),
                exact_sum(col("volume")).alias("total_volume"),
                exact_mean(col("workout_duration")).alias("avg_duration"),
            )
        )

    def fold(self, df: DataFrame) -> DataFrame:
        # A day's set count only increases, so the row with the highest count is the latest.
        return first_per_key(df, self.KEY, [desc("set_count")])


class WeeklyWorkouts(LiveTable):
    """Exact workout count per athlete and week. Distinct workouts are stored and counted at read time."""

    SCHEMA = struct(
        athlete_id=LongType(),
        workout_id=StringType(),
        start_year=IntegerType(),
        iso_week=IntegerType(),
    )
    KEY = (*WEEK_KEY, "workout_id")

    def changes(self, sets: DataFrame) -> DataFrame:
        return filter_timed_sets(sets).select(
            *WORKOUT_KEY, *week_columns(col("start_time"))
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def present(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*WEEK_KEY).agg(count("*").alias("workouts"))


class LatestWorkout(LiveTable):
    """Each athlete's most recent workout, with its set count and total volume.

    The latest workout overall is also the latest in every batch that contains any of its sets. Each batch therefore
    only needs to keep its own latest workout per athlete, and the stream is stateless.
    """

    SCHEMA = struct(
        athlete_id=LongType(),
        workout_id=StringType(),
        start_time=TimestampNTZType(),
        set_count=LongType(),
        total_volume=DoubleType(),
    )
    KEY = ATHLETE_KEY

    def changes(self, sets: DataFrame) -> DataFrame:
        metric_columns = lit(1).alias("set_count"), col("volume").alias("total_volume")
        return filter_timed_sets(sets).select(
            *WORKOUT_KEY, "start_time", *metric_columns
        )

    def fold(self, df: DataFrame) -> DataFrame:
        workouts = df.groupBy(*WORKOUT_KEY, "start_time").agg(
            F.sum("set_count").alias("set_count"),
            exact_sum(col("total_volume")).alias("total_volume"),
        )
        return first_per_key(workouts, self.KEY, most_recent_first())
