"""Deduplicate a batch of clean sets by key and detect changes against the stored table."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct, when

from liftledger.plans.joins import lookup_join
from liftledger.plans.ordering import first_per_key, nulls_last
from liftledger.plans.placement import TASK, PartitionPlan, task_key
from liftledger.plans.scratch import materialize
from liftledger.schemas import ATHLETE_KEY, CLEAN_SETS, SET_KEY

# Only changes to these columns count as edits. Volume and duration derive from them, and scores drift with history.
EDITABLE_COLUMNS = (
    "start_time",
    "end_time",
    "exercise_index",
    "exercise_notes",
    "set_weight_lbs",
    "set_reps",
    "workout_type",
)


def _sort_key(key: Sequence[str]) -> list[str]:
    """Put the key's highest-cardinality column first, since sorts compare the leading column's prefix first.

    Using this order everywhere also lets a join reuse the shuffle and sort from deduplication.
    """
    return sorted(key, key=lambda name: name != "workout_id")


def _value_columns(key: Sequence[str]) -> list[str]:
    return [name for name in CLEAN_SETS.names if name not in key]


def has_complete_key(key: Sequence[str] = SET_KEY) -> Column:
    """Check that no key column is null, which is required to store a row."""
    return reduce(and_, map(isnotnull, key))


def deduplicate_batch(
    batch: DataFrame, key: Sequence[str] = SET_KEY, earliest: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key, dropping rows with a null key column.

    Rows are ordered by the ``earliest`` columns, then ``exercise_index``, then all other value columns, so the
    result is independent of input order.
    """
    order_by = dict.fromkeys([*earliest, "exercise_index", *_value_columns(key)])
    return first_per_key(
        batch.where(has_complete_key(key)),
        [*_sort_key(key), *task_key(batch)],
        nulls_last(*order_by),
    )


def exclude_stored_keys(
    batch: DataFrame, stored: DataFrame, key: Sequence[str] = SET_KEY
) -> DataFrame:
    """Return rows whose key is incomplete or not stored. Only the table's key columns are read, and never broadcast."""
    return batch.join(stored.hint("merge"), _sort_key(key), "left_anti").select(
        *batch.columns
    )


def find_new_rows(
    batch: DataFrame,
    stored: DataFrame,
    key: Sequence[str] = SET_KEY,
    earliest: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the batch and return the rows whose key is not yet stored."""
    return exclude_stored_keys(deduplicate_batch(batch, key, earliest), stored, key)


def _full_outer_join(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join the deduplicated batch and the table, with ``columns`` in structs ``incoming`` and ``stored``."""
    if plan := PartitionPlan.of(
        batch.where(has_complete_key(key)).select(*key).union(stored.select(*key)), key
    ):
        batch = plan.deal(batch)
        stored = plan.deal(stored)
    join_keys = [*_sort_key(key), *task_key(batch)]
    incoming = deduplicate_batch(batch, key).select(
        *join_keys, struct(*columns).alias("incoming")
    )
    return incoming.join(
        stored.withColumn("stored", struct(*columns)).drop(*_value_columns(key)),
        join_keys,
        "full",
    ).drop(TASK)


def _change_type() -> Column:
    incoming = col("incoming")
    stored = col("stored")
    return (
        when(stored.isNull(), "new")
        .when(incoming.isNull(), "gone")
        .when(incoming != stored, "edited")
    )


def is_incoming() -> Column:
    """Check whether a row returned by ``classify_changes`` takes its values from the batch."""
    return col("change").isin("new", "edited")


def classify_changes(
    batch: DataFrame, stored: DataFrame, key: Sequence[str] = SET_KEY
) -> DataFrame:
    """Return every key with its ``change`` (new, edited, gone, or null if unchanged) and any extra stored columns.

    New and edited keys take the batch's values; all others keep the stored values.
    """
    current = when(is_incoming(), col("incoming")).otherwise(col("stored"))
    set_columns = (
        name if name in key else current[name].alias(name) for name in CLEAN_SETS.names
    )
    extra_columns = (name for name in stored.columns if name not in CLEAN_SETS.names)
    classified = _full_outer_join(batch, stored, key, _value_columns(key)).withColumn(
        "change", _change_type()
    )
    return classified.select(*set_columns, *extra_columns, "change")


def diff_batch(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys that are new, edited or gone, given a batch that holds each of its athletes' full history.

    A stored key is only reported as gone if its athlete appears in the batch.
    """
    changes = materialize(
        _full_outer_join(batch, stored, SET_KEY, EDITABLE_COLUMNS)
        .select(
            *SET_KEY,
            _change_type().alias("change"),
            col("stored.set_weight_lbs").alias("stored_weight_lbs"),
            col("incoming.set_weight_lbs").alias("batch_weight_lbs"),
        )
        .where(col("change").isNotNull())
    )
    athletes = batch.where(has_complete_key()).select("athlete_id").distinct()
    return lookup_join(changes, athletes, ATHLETE_KEY, spread=["workout_id"])


def find_key_collisions(batch: DataFrame) -> DataFrame:
    """Find duplicate keys in a batch. ``lost_sets`` distinguishes separate sets from re-fetched copies.

    Collisions are rare, so they are detected on the key columns first and only matching rows are compared in full.
    """
    valid = batch.where(has_complete_key())
    duplicate_keys = (
        valid.groupBy(*SET_KEY)
        .agg(count("*").alias("batch_rows"))
        .where(col("batch_rows") > 1)
    )
    return (
        lookup_join(valid, duplicate_keys, SET_KEY)
        .distinct()
        .groupBy(*SET_KEY, "batch_rows")
        .agg(
            count("*").alias("distinct_rows"),
            F.min("exercise_index").alias("kept_exercise_index"),
            (count_distinct(struct("exercise_index")) - 1).alias("lost_sets"),
        )
    )
