"""Tables maintained from a stream of workout documents, where newer versions replace older ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sqrt,
    stack,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from liftledger.functions.numbers import to_hundredths, kg_to_lbs
from liftledger.operators.documents import DOCUMENT_KEY, deduplicate_documents
from liftledger.plans.joins import prefilter, push_down_in_filter
from liftledger.plans.scratch import scratch_scope
from liftledger.schemas import (
    ATHLETE_KEY,
    EXERCISE_KEY,
    WORKOUT_DOCS,
    enforce_schema,
    struct,
)
from liftledger.streaming.live_table import MAX_PARTS, LiveTable

_EXACT_DECIMAL_TYPE = DecimalType(38, 0)


class WorkoutHistory(LiveTable):
    """The latest version of each workout, stored as a full nested document."""

    SCHEMA = WORKOUT_DOCS
    KEY = DOCUMENT_KEY
    SORT_BY = ATHLETE_KEY

    def changes(self, documents: DataFrame) -> DataFrame:
        return enforce_schema(documents, WORKOUT_DOCS)

    def fold(self, df: DataFrame) -> DataFrame:
        return deduplicate_documents(df)


class _LatestWorkoutWeights(WorkoutHistory):
    """The latest version of each workout, projected to its exercise titles and weights."""

    SCHEMA = struct(
        athlete_id=LongType(),
        id=StringType(),
        fetched_at=TimestampNTZType(),
        exercises=ArrayType(
            struct(title=StringType(), weights_kg=ArrayType(DoubleType()))
        ),
    )

    def changes(self, documents: DataFrame) -> DataFrame:
        def extract_weights(exercise: Column) -> Column:
            return F.struct(
                exercise["title"].alias("title"),
                exercise["sets"]["weight_kg"].alias("weights_kg"),
            )

        return enforce_schema(
            documents.withColumn("exercises", transform("exercises", extract_weights)),
            self.SCHEMA,
        )


class ExerciseStats(LiveTable):
    """Mean and standard deviation of weight per athlete and exercise.

    A newer version of a workout adds its sets and retracts those of the previous version, which is looked up in an
    internal history table. Each batch reads only the Parquet pages for its own athletes. Sums use integer hundredths
    stored as decimals, so retractions are exact.
    """

    SCHEMA = struct(
        athlete_id=LongType(),
        exercise_title=StringType(),
        set_count=LongType(),
        known_weights=LongType(),
        weight_sum=_EXACT_DECIMAL_TYPE,
        weight_squares=_EXACT_DECIMAL_TYPE,
    )
    KEY = EXERCISE_KEY

    def __init__(self, spark: SparkSession, location: str, max_parts: int = MAX_PARTS):
        super().__init__(spark, location, max_parts)
        self._counted = _LatestWorkoutWeights(spark, f"{location}/counted", max_parts)

    def changes(self, documents: DataFrame) -> DataFrame:
        return self._counted.changes(documents)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self._counted.table()
        with scratch_scope(self.spark):
            athlete_history = push_down_in_filter(
                history.read(), batch_df, "athlete_id"
            )
            previous = deduplicate_documents(
                prefilter(athlete_history, batch_df, DOCUMENT_KEY)
            ).select(
                *DOCUMENT_KEY,
                col("fetched_at").alias("counted_at"),
                col("exercises").alias("withdrawn"),
            )
            is_newer = col("counted_at").isNull() | (
                col("fetched_at") > col("counted_at")
            )
            joined = deduplicate_documents(batch_df).join(
                previous.hint("merge"), list(DOCUMENT_KEY), "left"
            )
            staged = history.stage(joined.where(is_newer))
        # Commit the sums before the history. If the job fails in between, the replay skips the sums by batch ID.
        super().absorb(self._signed_sets(staged.rows), batch_id)
        self._counted.compact_if_due(history.append(staged))

    @staticmethod
    def _signed_sets(upserts: DataFrame) -> DataFrame:
        sign = col("sign")
        weight = to_hundredths(kg_to_lbs(col("weight_kg"))).cast(_EXACT_DECIMAL_TYPE)
        signed_exercises = stack(
            lit(2), lit(1), "exercises", lit(-1), "withdrawn"
        ).alias("sign", "listed")
        return (
            upserts.select("athlete_id", signed_exercises)
            .withColumn("exercise", explode("listed"))
            .where(col("exercise.title").isNotNull())
            .withColumn("weight_kg", explode("exercise.weights_kg"))
            .select(
                "athlete_id",
                col("exercise.title").alias("exercise_title"),
                sign.alias("set_count"),
                when(weight.isNotNull(), sign).alias("known_weights"),
                (sign * weight).alias("weight_sum"),
                (sign * weight * weight).alias("weight_squares"),
            )
        )

    def fold(self, df: DataFrame) -> DataFrame:
        sum_columns = (name for name in self.SCHEMA.names if name not in self.KEY)
        return df.groupBy(*self.KEY).agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in sum_columns)
        )

    def present(self, df: DataFrame) -> DataFrame:
        count = col("known_weights")
        total = col("weight_sum")
        variance = (
            (count * col("weight_squares") - total * total).cast("double")
            / count
            / (count - 1)
        )
        return df.where(col("set_count") > 0).select(
            *self.KEY,
            "set_count",
            count,
            when(count > 0, total.cast("double") / (count * 100.0)).alias(
                "mean_weight_lbs"
            ),
            when(count > 1, sqrt(variance) / 100.0).alias("stddev_weight_lbs"),
        )
