"""Weighted source interleaving using proportionate-fair scheduling (Baruah et al., 1996), in pure Spark SQL.

Block k (zero-based) of a source with weight w is released at slot floor(k / w) and due before slot ceil((k + 1) / w).
Each slot is assigned to the released block with the earliest deadline. In any prefix of the schedule, every source is
then less than one block from its target share. The schedule repeats once every source's share is a whole number of
blocks, so only one period is computed and each block's slot is derived from its index.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    inline,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    when,
    xxhash64,
)

from liftledger.llm.priority_queue import earliest_deadline_first
from liftledger.plans.joins import lookup_join
from liftledger.plans.ordering import repeat_rows
from liftledger.plans.scratch import materialize, materialize_steps
from liftledger.plans.sizing import shuffle_partitions

_SLICES_PER_PARTITION = 4
_RANDOM_RANGE = 1 << 62
_FLOAT_PRECISION = 1 << 53
# Stream keys of named sources are prefixed with _NAMED, so the catch-all _OTHERS stream sorts last.
_NAMED, _OTHERS = "0", "1"


@dataclass(frozen=True)
class SourceWeights:
    """Relative weights of named sources. ``others`` is the combined weight of all remaining sources, including null."""

    weights: Mapping[str, float]
    others: float = 0.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.others)
        ):
            raise ValueError("weights must be finite and not negative")


def compute_tempered_weights(
    docs: DataFrame, *, source: str = "source", exponent: float = 0.5
) -> DataFrame:
    """Compute an integer ``weight`` per ``source``: mean * r ** ``exponent`` for a source of r times the mean size.

    Weights are capped at the row count, so smaller sources are all exhausted together and none needs oversampling.
    Every source gets its own weight regardless of size, including the null source.
    """
    sizes = materialize(
        docs.groupBy(col(source).cast("string").alias("source")).count()
    )
    size = col("count")
    mean = sizes.agg(avg("count")).first()[0] or 1.0
    return sizes.select(
        "source", least(size, ceil(mean * (size / mean) ** exponent)).alias("weight")
    )


def slots_per_period(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to proportional integer slot counts, accurate to float precision.

    Simple fractions are recovered exactly: the float nearest to 1/3 is treated as 1/3.
    """

    def to_fraction(weight: float) -> Fraction:
        approximation = Fraction(weight).limit_denominator()
        return approximation if float(approximation) == weight else Fraction(weight)

    total = sum(map(to_fraction, weights))
    shares = [to_fraction(weight) / total for weight in weights]
    period = min(math.lcm(*(share.denominator for share in shares)), _FLOAT_PRECISION)
    return [max(round(share * period), 1) for share in shares]


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _release_slot(block: Column, slots: Column, period: int) -> Column:
    return _integer_divide(block.cast("decimal(19)") * period, slots)


def _deadline_slot(block: Column, slots: Column, period: int) -> Column:
    return _integer_divide((block + 1).cast("decimal(19)") * period + slots - 1, slots)


def _stream_key(source: Column, targets: SourceWeights | DataFrame) -> Column:
    name = source.cast("string")
    is_named = (
        name.isin(list(targets.weights))
        if isinstance(targets, SourceWeights)
        else name.isNotNull()
    )
    return when(is_named, concat(lit(_NAMED), name)).otherwise(_OTHERS)


def _compute_quotas(
    spark: SparkSession, targets: SourceWeights | DataFrame
) -> DataFrame:
    """Compute the number of ``slots`` per period for each ``stream`` with a positive weight."""
    if isinstance(targets, SourceWeights):
        weights = {
            _OTHERS: targets.others,
            **{_NAMED + name: weight for name, weight in targets.weights.items()},
        }
        weights = {stream: weight for stream, weight in weights.items() if weight}
        streams = lit(list(weights)).cast("array<string>")
        slots = lit(slots_per_period(list(weights.values()))).cast("array<long>")
        return (
            spark.range(1, numPartitions=1)
            .select(inline(arrays_zip(streams, slots)))
            .toDF("stream", "slots")
        )
    weight = col("weight")
    validation_error = raise_error(
        "weights in a frame must be whole numbers and not negative"
    )
    integer_weight = when((weight < 0) | (weight % 1 != 0), validation_error).otherwise(
        weight.cast("long")
    )
    by_stream = targets.groupBy(_stream_key(col("source"), targets).alias("stream"))
    return by_stream.agg(F.sum(integer_weight).alias("slots")).where(col("slots") > 0)


def _schedule_first_period(streams: DataFrame, period: int) -> DataFrame:
    """Assign a ``slot`` to each (``stream``, ``turn``) in the first period using earliest-deadline-first scheduling.

    A stream is only scheduled through its first missing block, so cost scales with block counts rather than weights.
    """
    quota, turn = col("slots"), col("turn")
    num_turns = least(quota, col("blocks") + 1)
    num_streams, total_turns, max_release = streams.agg(
        count("*"), F.sum(num_turns), F.max(_release_slot(num_turns - 1, quota, period))
    ).first()
    turns = repeat_rows(streams, ["stream"], num_turns, "turn").withColumn(
        "turn", turn - 1
    )
    jobs = turns.withColumns(
        {
            "release": _release_slot(turn, quota, period),
            "deadline": _deadline_slot(turn, quota, period),
        }
    )
    # Each stream may carry a block over into every slice, so using more slices than blocks per stream only adds work.
    num_slices = (
        min(
            _SLICES_PER_PARTITION * shuffle_partitions(streams.sparkSession),
            total_turns // num_streams,
        )
        if num_streams
        else 1
    )
    width = (max_release or 0) // num_slices + 1
    return earliest_deadline_first(
        jobs, ["stream", "turn"], slices=num_slices, width=width, overlap=num_streams
    )


def _global_slot(block: Column, period: int) -> Column:
    return _integer_divide(block, col("slots")) * period + col("slot")


def interleave(
    docs: DataFrame,
    targets: SourceWeights | DataFrame,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Shuffle each source, split it into blocks of ``block_size`` documents and assign each block a unique slot.

    ``targets`` is either a manually specified ``SourceWeights`` or a DataFrame with an integer ``weight`` per
    ``source``, which supports any number of sources.

    All rows are preserved. Adds or overwrites ``weight`` (the source's share), ``block``, ``release``, ``deadline``,
    ``slot``, ``position`` (a unique sort key) and ``in_mix``. The mix ends at the first slot whose source is exhausted.
    Later rows have ``in_mix`` set to false and are interleaved in proportion to the remaining sources' weights.

    Targets without rows are ignored. Rows without a weight have ``in_mix`` set to false and nulls in the other new
    columns. Deadline ties are broken by source name, with the null source or catch-all stream last. Rows with duplicate
    or null ids are consecutive in an unspecified order. Text content is ignored, and empty input gives empty output.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    spark, quota = docs.sparkSession, col("slots")
    shuffle_key = pmod(xxhash64(doc_id, lit(seed)), lit(_RANDOM_RANGE))
    # Split each source into shuffle key ranges so that no single task has to number all rows of a large source.
    rows = docs.select(
        struct("*").alias("row"),
        _stream_key(col(source), targets).alias("stream"),
        _integer_divide(
            shuffle_key,
            _RANDOM_RANGE // (_SLICES_PER_PARTITION * shuffle_partitions(spark)),
        ).alias("slice"),
        shuffle_key.alias("draw"),
    )
    slice_counts = materialize(rows.groupBy("stream", "slice").count())
    block_counts = slice_counts.groupBy("stream").agg(
        _integer_divide(F.sum("count") + block_size - 1, block_size).alias("blocks")
    )
    streams = materialize(block_counts.join(_compute_quotas(spark, targets), "stream"))
    period = streams.agg(F.sum(quota)).first()[0] or 0
    schedule = materialize_steps(spark, lambda: _schedule_first_period(streams, period))
    first_missing = streams.withColumn("turn", col("blocks") % quota).join(
        schedule, ["stream", "turn"]
    )
    end_slot = (
        first_missing.agg(F.min(_global_slot(col("blocks"), period))).first()[0] or 0
    )

    slice_offset = F.sum("count").over(
        Window.partitionBy("stream").orderBy("slice")
    ) - col("count")
    offsets = slice_counts.join(streams, "stream", "left").select(
        "stream", "slice", quota, slice_offset.alias("before")
    )
    slice_row_number = row_number().over(
        Window.partitionBy("stream", "slice").orderBy("draw", col("row")[doc_id])
    )
    numbered = lookup_join(rows, offsets, ["stream", "slice"]).withColumn(
        "number", col("before") + slice_row_number - 1
    )

    block = _integer_divide(col("number"), block_size)
    new_columns = {
        "weight": quota / period,
        "block": when(quota > 0, block),
        "release": _release_slot(block, quota, period),
        "deadline": _deadline_slot(block, quota, period),
        "slot": _global_slot(block, period),
        "position": _global_slot(block, period) * block_size
        + col("number") % block_size,
        "in_mix": coalesce(_global_slot(block, period) < end_slot, lit(False)),
    }
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    ]
    scheduled = lookup_join(
        numbered.withColumn("turn", block % quota),
        schedule,
        ["stream", "turn"],
        how="left",
    )
    return scheduled.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in new_columns.items()),
    )
