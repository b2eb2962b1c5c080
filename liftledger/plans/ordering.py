"""Ranking and running totals that avoid sorting an entire group or table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from liftledger.plans.scratch import materialize

Order = Sequence[Column | str]

_NUMBERS_PER_BLOCK = 10_000


def nulls_last(*col_names: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [asc_nulls_last(name) for name in col_names]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies row number limits of up to 1,000 before the shuffle (``WindowGroupLimit``), so each task
    shuffles at most ``n`` rows per key regardless of its input size.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key. The sort is fastest with the highest-cardinality key column listed first."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading ``position`` column. Only those rows move to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` within groups of any size. Keys must not be null.

    Rows are split into equally sized range partitions, and each partition is summed independently. A group that spans
    partitions is then offset by its total from the preceding ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    subtotal_keys = [*keys, "_slice"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one group spans each partition boundary, so this has fewer rows than there are partitions.
    offsets = (
        partitioned.groupBy(*subtotal_keys)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *subtotal_keys, F.sum("_subtotal").over(offset_window).alias("_carried")
        )
        .where(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*subtotal_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = coalesce("_carried", lit(0)) + F.sum(value).over(running_window)
    return partitioned.join(broadcast(offsets), subtotal_keys, "left").select(
        *df.columns, total.alias(output_col)
    )


def with_position(
    df: DataFrame, order_by: Order, keys: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based ``position`` column, numbering rows globally or within each key."""
    return running_total(df, keys, order_by, lit(1), "position").select(
        "position", *df.columns
    )


def repeat_rows(
    df: DataFrame, keys: Sequence[str], num_repeats: Column, index_col: str
) -> DataFrame:
    """Repeat each row ``num_repeats`` times, with a 1-based index in ``index_col``.

    Indexes are generated in blocks, repartitioned by ``keys`` and block start, so a very large count causes neither
    an oversized array nor a straggler task.
    """
    first, last = col("_first"), col("_last")
    return (
        df.withColumn("_last", num_repeats.cast("long"))
        .where(last > 0)
        .withColumn("_first", explode(sequence(lit(1), last, lit(_NUMBERS_PER_BLOCK))))
        .repartition(*keys, first)
        .select(
            *df.columns,
            explode(sequence(first, least(first + _NUMBERS_PER_BLOCK - 1, last))).alias(
                index_col
            ),
        )
    )
