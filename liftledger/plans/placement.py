"""Skew-aware partitioning that co-locates similar rows.

The sets of a workout repeat its ID, times and titles. When co-located they compress well, both in the shuffle and in
downstream files; when hash-partitioned by their full key they do not. Rows are therefore partitioned by the coarsest
group that fits in a task. Joins, windows and aggregates that add ``TASK`` to their keys all reuse that one shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from liftledger.plans.sizing import shuffle_partitions

TASK = "_task"
# Small enough to sort in memory. Larger inputs get more tasks.
ROWS_PER_TASK = 500_000

_ROWS_PER_SAMPLE = 200
_MIN_SAMPLES = 10
_GROUPS_PER_TASK = 2
# A group outside the N largest holds less than 1/N of the rows, so it need not be split.
_MAX_SPLIT_GROUPS = 1_000


def task_key(df: DataFrame) -> list[str]:
    """Return ``[TASK]`` if the column is present, otherwise an empty list.

    Add this to an operation's keys to avoid another shuffle. Those keys must include every level of the partition plan.
    """
    return [TASK] if TASK in df.columns else []


def _group_hashes(levels: Sequence[StructField]) -> list[Column]:
    level_cols = [col(level.name).try_cast(level.dataType) for level in levels]
    return [xxhash64(*level_cols[:depth]) for depth in range(1, len(level_cols) + 1)]


@dataclass(frozen=True)
class PartitionPlan:
    """An assignment of rows to shuffle partitions.

    ``levels`` is the key hierarchy from coarsest to finest, such as athlete, exercise and workout. For each level but
    the last, ``split`` holds the hashes of the groups that are too large for a single partition.
    """

    levels: Sequence[StructField]
    split: Sequence[Sequence[int]]
    tasks: int

    @classmethod
    def of(cls, rows: DataFrame, levels: Sequence[str]) -> Self | None:
        """Build a plan for ``rows``, or return None if a group at the finest level is still too large for one task.

        Sizes are estimated from a sample of the key columns. They only affect partitioning, never which rows match.
        """
        fields = [rows.schema[name] for name in levels]
        group_sizes = (
            rows.sample(1 / _ROWS_PER_SAMPLE, seed=0)
            .select(
                posexplode(array(lit(0), *_group_hashes(fields))).alias(
                    "depth", "group"
                )
            )
            .groupBy("depth", "group")
            .count()
            .where(col("count") > _MIN_SAMPLES)
            .orderBy(desc("count"))
            .take(1 + _MAX_SPLIT_GROUPS * len(levels))
        )
        sample_size = group_sizes[0]["count"] if group_sizes else 0
        num_tasks = max(
            shuffle_partitions(rows.sparkSession),
            sample_size * _ROWS_PER_SAMPLE // ROWS_PER_TASK,
        )
        max_group_size = sample_size / min(
            _GROUPS_PER_TASK * num_tasks, _MAX_SPLIT_GROUPS
        )
        *split_groups, unsplittable_groups = (
            [
                group_hash
                for depth, group_hash, size in group_sizes
                if depth == level and size > max_group_size
            ]
            for level in range(1, len(levels) + 1)
        )
        return None if unsplittable_groups else cls(fields, split_groups, num_tasks)

    def _task(self, depth: int) -> Column:
        """Return the partition ID given by the first ``depth`` levels, or null if the group is split further."""
        hash_pairs = zip(
            _group_hashes(self.levels[:depth]), [*self.split, []], strict=False
        )
        unsplit_hash = coalesce(
            *(when(~h.isin(skewed), h) if skewed else h for h, skewed in hash_pairs)
        )
        return pmod(unsplit_hash, self.tasks).cast("int")

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add the ``TASK`` column and repartition by it."""
        return rows.withColumn(TASK, self._task(len(self.levels))).repartitionById(
            self.tasks, TASK
        )

    def deal_copies(self, lookup: DataFrame, depth: int) -> DataFrame:
        """Replicate rows keyed by the first ``depth`` levels to every partition that may hold part of their group."""
        task = self._task(depth)
        tasks = when(task.isNotNull(), array(task)).otherwise(
            sequence(lit(0), lit(self.tasks - 1))
        )
        return lookup.withColumn(TASK, explode(tasks)).repartitionById(self.tasks, TASK)
