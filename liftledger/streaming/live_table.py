"""Base class for tables maintained incrementally by a streaming query."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from liftledger.sources.table import Table
from liftledger.streaming.running import (
    AVAILABLE_NOW,
    StreamOptions,
    start_foreach_batch,
)

MAX_PARTS = 64


class LiveTable(ABC):
    """A merge-on-read table. Each micro-batch appends one row per changed key, and ``fold`` merges them at read time.

    Write cost scales with batch size rather than table size. Small loads are compacted once the load count exceeds
    ``max_parts``. The batch ID is committed atomically with its rows, so replays are idempotent.
    """

    SCHEMA: ClassVar[StructType]
    KEY: ClassVar[Sequence[str]]
    SORT_BY: ClassVar[Sequence[str]] = ()
    OUTPUT_MODE: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, location: str, max_parts: int = MAX_PARTS):
        self.spark = spark
        self.location = location
        self.max_parts = max_parts

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the stream of changes to apply to the table."""

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Merge rows into one per key. The merge must be commutative and associative."""

    def present(self, df: DataFrame) -> DataFrame:
        """Transform merged rows into the output returned by ``read``."""
        return df

    def table(self) -> Table:
        """Return the latest version of the underlying table, creating it if needed."""
        return Table.create(
            self.spark, self.location, self.SCHEMA, self.KEY, sort_by=self.SORT_BY
        )

    def start(
        self, *streams: DataFrame, options: StreamOptions = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one."""
        return start_foreach_batch(
            self.changes(*streams),
            self.location,
            self.absorb,
            options,
            self.OUTPUT_MODE,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch of changes, skipping it if already committed."""
        table = self.table()
        if batch_id <= table.notes.get("batch_id", -1):
            # Force evaluation, because upstream stateful operators only commit state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        self.compact_if_due(
            table.append(table.stage(self.fold(batch_df)), batch_id=batch_id)
        )

    def compact_if_due(self, table: Table) -> None:
        """Compact the table's small loads if the load count exceeds ``max_parts``."""
        table.compact(
            lambda df: self.fold(df.select(*self.SCHEMA.names)), above=self.max_parts
        )

    def read(self) -> DataFrame:
        """Read the current state of the table, merged by key."""
        table = self.table()
        return self.present(
            self.fold(table.read()) if len(table.parts) > 1 else table.read()
        )
