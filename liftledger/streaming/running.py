"""Helpers for reading file streams and running streaming queries."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and partitioning options for a streaming query.

    ``every`` is a trigger interval such as ``5 minutes``; if unset, the query processes all available data and stops.
    ``partitions`` overrides the session's shuffle and state partition count. Spark fixes that count on the first run.
    """

    every: str | None = None
    partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read files under a folder recursively as a stream with an explicit schema."""
    # By default Spark would skip a file that is moved in more than a week after it was written.
    options = {"recursiveFileLookup": True, "mode": "FAILFAST", "maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.load(folder, file_format, schema, **options)


def start_foreach_batch(
    stream_df: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that writes to the table at ``location``.

    The checkpoint is stored in the table directory, so the two are always moved or deleted together. On restart
    Spark reprocesses the unfinished micro-batch, so ``process_batch`` must be idempotent.
    """
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{location}/_stream")
        .trigger(
            **(
                {"processingTime": options.every}
                if options.every
                else {"availableNow": True}
            )
        )
    )
    # A query copies the session config when it starts, so the caller's value can be restored immediately.
    conf = stream_df.sparkSession.conf
    with _stream_start_lock:
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(_SHUFFLE_PARTITIONS_KEY, options.partitions or original_partitions)
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
