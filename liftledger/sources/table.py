"""A versioned Parquet table with a declared schema and key. Each load is committed atomically."""

import dataclasses
import logging
import textwrap
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DataType, StructType

from liftledger.plans.concurrency import run_concurrently
from liftledger.schemas import SchemaMismatchError, enforce_schema, struct
from liftledger.sources.commits import CommitLog
from liftledger.sources.folders import Folder, RunOwnedFolder

logger = logging.getLogger(__name__)

_ROWS = "rows"
_LOAD = "load"
_FAILURE = "_FAILURE"
_PARTITION = "partition"
# Readers skip the Parquet pages of a sorted file that cannot match a filter, so smaller pages speed up lookups.
_PARQUET_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )


@dataclasses.dataclass(frozen=True)
class StagedLoad:
    """A load that is written but not yet committed. ``counts`` holds the row count read back from each output."""

    folder: RunOwnedFolder
    rows: DataFrame
    counts: Mapping[str, int]
    partitions: Mapping[str, int]

    @property
    def row_count(self) -> int:
        """The number of table rows written."""
        return self.counts[_ROWS]


@dataclasses.dataclass(frozen=True)
class Table:
    """An immutable table snapshot. Commits return the next version, and fail if another writer committed it first.

    ``partition_by`` is an integer SQL expression that partitions each load, and ``sort_by`` orders the rows within
    each file. ``loads`` holds the active row count per load and partition. ``provenance`` holds the types of the
    extra columns stored by loads. ``notes`` tracks the progress of the jobs that write to the table and is committed
    atomically with their rows. ``last_load`` describes the load that produced this version.
    """

    home: Folder
    version: int
    schema: StructType
    key: Sequence[str]
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    loads: Mapping[str, Mapping[str, int]] = dataclasses.field(default_factory=dict)
    provenance: Mapping[str, str] = dataclasses.field(default_factory=dict)
    notes: Mapping[str, int] = dataclasses.field(default_factory=dict)
    last_load: Mapping | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Self:
        """Open the table at ``location`` as of ``version``, which defaults to the latest."""
        root = Folder(spark, location)
        log = CommitLog(root)
        version = version or log.latest_version()
        if not version:
            raise FileNotFoundError(f"there is no table at {location}")
        entry = log.read(version)
        return cls(root, version, StructType.fromJson(entry.pop("schema")), **entry)

    @classmethod
    def exists(cls, spark: SparkSession, location: str) -> bool:
        """Return whether a table exists at ``location``."""
        return CommitLog(Folder(spark, location)).latest_version() > 0

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> Self:
        """Create an empty table, or open the existing one and validate that its schema and key match."""
        schema = struct(**{field.name: field.dataType for field in schema})
        if not cls.exists(spark, location):
            return cls(
                Folder(spark, location),
                0,
                schema,
                list(key),
                partition_by,
                list(sort_by),
            )._commit()
        table = cls.open(spark, location)
        if table.schema.simpleString() != schema.simpleString() or list(
            table.key
        ) != list(key):
            raise SchemaMismatchError(
                f"{location} holds {table.schema.simpleString()} with the key {table.key}"
            )
        return table

    @property
    def parts(self) -> dict[str, int]:
        """The active row count per load, based on the counts recorded at write time."""
        return {
            load: sum(partitions.values()) for load, partitions in self.loads.items()
        }

    @property
    def row_count(self) -> int:
        """The total number of rows in this version."""
        return sum(self.parts.values())

    def _where(self, predicate: Callable[[str, int], bool]) -> Self:
        filtered_loads = {
            load: {
                partition: count
                for partition, count in partitions.items()
                if count and predicate(load, int(partition))
            }
            for load, partitions in self.loads.items()
        }
        return dataclasses.replace(
            self,
            loads={
                load: partitions
                for load, partitions in filtered_loads.items()
                if partitions
            },
        )

    def read(self, **provenance: DataType) -> DataFrame:
        """Read this version of the table.

        Loads may store extra provenance columns. Those named in ``provenance`` are appended to the schema, and are
        null for loads that did not store them.
        """
        schema = StructType([*self.schema, *struct(**provenance)])
        if not self.loads:
            return create_empty_df(self.home.spark, schema)
        folders = (
            f"{load}/{_ROWS}/{_PARTITION}={value}"
            for load, partitions in self.loads.items()
            for value in partitions
        )
        return self.home.spark.read.schema(schema).parquet(
            *((self.home / folder).path for folder in folders)
        )

    def read_partitions(
        self, partitions: Collection[int], **provenance: DataType
    ) -> DataFrame:
        """Read the given partitions. All others are pruned before file listing."""
        return self._where(lambda _, partition: partition in partitions).read(
            **provenance
        )

    def all_provenance(self) -> dict[str, DataType]:
        """Return all stored provenance columns and their types, so that rewrites can preserve them."""
        return {
            name: DataType.fromDDL(dtype) for name, dtype in self.provenance.items()
        }

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Partition and sort rows for writing. Rebalancing splits large partitions and coalesces small ones."""
        if not self.partition_by:
            return rows.sortWithinPartitions(*self.sort_by) if self.sort_by else rows
        rebalanced = rows.withColumn(_PARTITION, expr(self.partition_by)).hint(
            "rebalance", _PARTITION
        )
        return rebalanced.sortWithinPartitions(_PARTITION, *self.sort_by)

    def _write_rows(
        self, rows: DataFrame, folder: Folder
    ) -> tuple[DataFrame, dict[str, int]]:
        options = _PARQUET_SMALL_PAGE_OPTIONS if self.sort_by else {}
        if not self.partition_by:
            written = (folder / f"{_PARTITION}=0").write(self.arrange(rows), **options)
            return written, {"0": written.count()}
        written = folder.write(self.arrange(rows), _PARTITION, **options)
        return written.drop(_PARTITION), {
            str(value): count
            for value, count in written.groupBy(_PARTITION).count().collect()
        }

    def stage(self, rows: DataFrame, **reports: DataFrame) -> StagedLoad:
        """Write rows and their reports to a new load folder without committing them."""
        enforce_schema(rows, self.schema)
        folder = RunOwnedFolder(self.home, _LOAD)

        def write_report(name: str) -> int:
            return (folder / name).write(reports[name]).count()

        writes = partial(self._write_rows, rows, folder / _ROWS), *(
            partial(write_report, name) for name in reports
        )
        try:
            (rows, partition_counts), *report_counts = run_concurrently(
                self.home.spark, *writes
            )
        except Exception as error:
            reason = textwrap.shorten(f"{type(error).__name__}: {error}", width=1000)
            logger.error(
                "The load in %s stopped and stays invisible: %s", folder.path, reason
            )
            folder.publish_line(_FAILURE, reason)
            raise
        return StagedLoad(
            folder,
            rows,
            {
                _ROWS: sum(partition_counts.values()),
                **dict(zip(reports, report_counts, strict=True)),
            },
            partition_counts,
        )

    def append(self, staged: StagedLoad, **notes: int) -> Self:
        """Commit a staged load, appending its rows to the table."""
        return self._commit_draft(staged, self, notes)

    def replace(self, staged: StagedLoad, partitions: Collection[int]) -> Self:
        """Commit a staged load, replacing the existing rows in the given partitions."""
        return self._commit_draft(
            staged, self._where(lambda _, partition: partition not in partitions), {}
        )

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame] | None = None, above: int = 1
    ) -> Self:
        """Compact small loads into one if the load count exceeds ``above``, optionally merging rows with ``merge_fn``.

        A load larger than all smaller ones combined is skipped, so a row is rewritten only when its load size doubles.
        """
        small_loads = (
            sorted(self.parts, key=self.parts.get) if len(self.parts) > above else []
        )
        while small_loads and 2 * self.parts[small_loads[-1]] > sum(
            map(self.parts.get, small_loads)
        ):
            small_loads.pop()
        if not small_loads:
            return self
        rows = self._where(lambda load, _: load in small_loads).read(
            **self.all_provenance()
        )
        staged = self.stage(merge_fn(rows) if merge_fn else rows)
        return self._commit_draft(
            staged, self._where(lambda load, _: load not in small_loads), {}
        )

    def report(self, name: str) -> DataFrame:
        """Read a report staged with the load that produced this version."""
        if not self.last_load or name not in self.last_load["counts"]:
            raise KeyError(
                f"version {self.version} of {self.home.path} has no report named {name}"
            )
        return self.home.spark.read.parquet(
            (self.home / self.last_load["folder"] / name).path
        )

    def history(self) -> list[dict]:
        """Return the loads up to this version, oldest first, with the table's row counts before and after each."""
        log = CommitLog(self.home)
        return [
            {"version": version, **log.read(version)["last_load"]}
            for version in range(2, self.version + 1)
        ]

    def failures(self) -> dict[str, str]:
        """Return the error message of each failed write attempt, keyed by folder path."""
        attempts = (Folder(self.home.spark, path) for path in self.unused_folders())
        return {
            attempt.path: attempt.read_line(_FAILURE)
            for attempt in attempts
            if attempt.has(_FAILURE)
        }

    def unused_folders(self) -> list[str]:
        """List the load folders that this version does not reference, for use by a retention policy.

        These belong to superseded versions, empty loads, and failed or in-progress attempts.
        """
        loads = (name for name in self.home.names() if name.startswith(f"{_LOAD}-"))
        return [(self.home / name).path for name in loads if name not in self.loads]

    def _commit_draft(
        self, staged: StagedLoad, retained: Self, notes: Mapping[str, int]
    ) -> Self:
        loads = (
            {**retained.loads, staged.folder.name: staged.partitions}
            if staged.row_count
            else retained.loads
        )
        provenance = {
            name: dtype
            for name, dtype in staged.rows.dtypes
            if name not in self.schema.names
        }
        metrics = {
            "rows_before": self.row_count,
            "rows_after": retained.row_count + staged.row_count,
            "counts": staged.counts,
        }
        return self._commit(
            loads=loads,
            provenance={**self.provenance, **provenance},
            notes={**self.notes, **notes},
            last_load={"folder": staged.folder.name, **metrics},
        )

    def _commit(self, **changes) -> Self:
        table = dataclasses.replace(self, version=self.version + 1, **changes)
        entry = {
            name: value
            for name, value in vars(table).items()
            if name not in ("home", "version", "schema")
        }
        CommitLog(self.home).write(
            table.version, {"schema": table.schema.jsonValue(), **entry}
        )
        return table
