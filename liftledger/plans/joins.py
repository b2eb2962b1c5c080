"""Skew-tolerant joins that attach per-group aggregates to their source rows.

A window over the group would send a club's whole history to one task. Aggregating first and joining back avoids this,
provided the join handles both a lookup that grows with the data and a hot key that holds a third of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from liftledger.plans.placement import TASK, PartitionPlan
from liftledger.plans.scratch import materialize
from liftledger.plans.sizing import (
    measure_decoded_bytes,
    memory_budget,
    shuffle_partitions,
)

ROWS_PER_SALT = 2_000
# A key outside the N largest holds less than 1/N of the rows, so it needs no salting.
MAX_SALTED_KEYS = 50_000
MAX_PUSHED_VALUES = 1_000

_SAMPLES_PER_SALT = 10
_SALTS_PER_PARTITION = 8


def _choose_join_strategy(lookup: DataFrame) -> str:
    spark = lookup.sparkSession
    lookup_bytes = measure_decoded_bytes(lookup)
    budget_bytes = memory_budget(spark)
    if lookup_bytes <= budget_bytes:
        return "broadcast"
    # A shuffle hash join avoids a sort, but only a sort-merge join can spill to disk.
    return (
        "shuffle_hash"
        if lookup_bytes <= budget_bytes * shuffle_partitions(spark)
        else "merge"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one or a few rows per key. Supports inner, left and anti joins.

    The lookup is always eagerly materialized and measured. If it fits the memory budget, it is broadcast and ``rows``
    is not shuffled. Otherwise both sides are shuffled by ``salted_join``.
    """
    lookup = materialize(lookup)
    strategy = _choose_join_strategy(lookup)
    if strategy == "broadcast":
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread=spread, how=how, strategy=strategy)


def partitioned_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread: Sequence[str],
    how: str = "inner",
    gather: bool = False,
) -> DataFrame:
    """Join like ``lookup_join``, co-locating similar rows with a ``PartitionPlan`` over ``keys``, then ``spread``.

    Set ``gather`` when the result will be grouped by those columns. The rows are then repartitioned even if the lookup
    is broadcast, and keep their ``TASK`` column. If no partition plan is possible, this behaves like ``lookup_join``
    and adds no ``TASK`` column.
    """
    lookup = materialize(lookup)
    strategy = _choose_join_strategy(lookup)
    partition_plan = (
        PartitionPlan.of(rows, [*keys, *spread])
        if gather or strategy != "broadcast"
        else None
    )
    if partition_plan:
        rows = partition_plan.deal(rows)
    if strategy == "broadcast":
        return rows.join(broadcast(lookup), list(keys), how)
    if not partition_plan:
        return salted_join(
            rows, lookup, keys, spread=spread, how=how, strategy=strategy
        )
    joined = rows.join(
        partition_plan.deal_copies(lookup, len(keys)).hint(strategy), [*keys, TASK], how
    )
    return joined if gather else joined.drop(TASK)


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the hash and salt count of the most frequent keys: at most about 1 MB, regardless of input size.

    Counts are estimated from a sample of the key columns. They only affect partitioning, never the join result.
    """
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    num_salts = least(ceil(count("*") / _SAMPLES_PER_SALT), lit(max_salts))
    return materialize(
        rows.sample(min(_SAMPLES_PER_SALT / rows_per_salt, 1.0), seed=0)
        .groupBy(xxhash64(*keys).alias("_key"))
        .agg(num_salts.alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread: Sequence[str] = (),
    how: str = "inner",
    strategy: str = "merge",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts skewed keys across tasks and replicates their lookup rows, if any, per salt.

    A row's salt is derived from its input partition ID, which can separate even identical rows, and its ``spread``
    columns. Neither depends on row order, so a retried task sends every row to the same partition.
    """
    skewed_keys = broadcast(_find_skewed_keys(rows, keys, rows_per_salt))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", xxhash64(*keys)).join(
            skewed_keys, "_key", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    salted_rows = add_salt(
        rows, pmod(xxhash64(spark_partition_id(), *spread), num_salts)
    )
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(
        replicated_lookup.hint(strategy), [*keys, "_salt"], how
    ).drop("_salt")


def prefilter(rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows at the scan with a semi join on the key hashes of ``filter_df``, if they are few enough to broadcast.

    This is only an optimization: unmatched rows may remain, and the caller's own joins must still remove them.
    """
    key_hashes = materialize(
        filter_df.select(xxhash64(*keys).alias("_wanted")).distinct()
    )
    if measure_decoded_bytes(key_hashes) > memory_budget(rows.sparkSession):
        return rows
    return rows.join(
        broadcast(key_hashes), xxhash64(*keys) == col("_wanted"), "left_semi"
    )


def push_down_in_filter(
    rows: DataFrame, filter_df: DataFrame, column: str
) -> DataFrame:
    """Apply an IN filter with the values of ``column`` in ``filter_df``, enabling data skipping in files sorted by it.

    Like ``prefilter``, this is only an optimization. Above ``MAX_PUSHED_VALUES`` values, ``rows`` is returned as is.
    """
    values = [
        value
        for (value,) in filter_df.select(column).distinct().take(MAX_PUSHED_VALUES + 1)
    ]
    return (
        rows.where(col(column).isin(values))
        if len(values) <= MAX_PUSHED_VALUES
        else rows
    )
