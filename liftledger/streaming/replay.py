"""Replay a static table through a streaming job, to backfill its output or compare it with the batch equivalent."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from liftledger.plans.scratch import new_scratch_folder
from liftledger.plans.sizing import shuffle_partitions
from liftledger.streaming.running import StreamOptions, read_file_stream


class ReplaySource:
    """A file source that stages a DataFrame's rows, unchanged, as numbered batches and releases them on demand."""

    def __init__(self, df: DataFrame, batch_id_col: Column):
        folder = new_scratch_folder(df.sparkSession, "replay")
        self._schema = df.schema
        self._waiting = folder / "waiting"
        self._inbox = (folder / "inbox").create()
        self._waiting.write(df.withColumn("delivery", batch_id_col), "delivery")
        self.files_per_delivery = max(
            (len((self._waiting / name).names()) for name in self._waiting.names()),
            default=1,
        )

    def deliver(self, batch_id: int) -> None:
        """Move a staged batch into the input directory, if it has any rows."""
        if self._waiting.has(partition_name := f"delivery={batch_id}"):
            (self._waiting / partition_name).move_to(self._inbox / str(batch_id))

    def stream(self) -> DataFrame:
        """Read the input directory as a stream, with micro-batches about the size of one staged batch."""
        return read_file_stream(
            self._inbox.spark,
            self._inbox.path,
            self._schema,
            files_per_batch=self.files_per_delivery,
        )


def run_replay(
    start_query: Callable[..., StreamingQuery],
    *dfs: DataFrame,
    num_batches: int = 3,
    run_length: int = 1,
) -> None:
    """Run a streaming job over all input rows, replaying each DataFrame as a stream of ``num_batches`` batches.

    Runs of ``run_length`` consecutive rows are assigned to batches round-robin, so workouts arrive split across
    batches and out of order. The job stops before the last batch and resumes from its checkpoint. The number of
    state partitions is derived from the input size.
    """
    batch_id_col = (
        call_function("div", monotonically_increasing_id(), lit(run_length))
        % num_batches
    )
    sources = [ReplaySource(df, batch_id_col) for df in dfs]
    files_per_batch = sum(source.files_per_delivery for source in sources)
    options = StreamOptions(
        partitions=min(2 * files_per_batch, shuffle_partitions(dfs[0].sparkSession))
    )
    for batch_ids in (range(num_batches - 1), [num_batches - 1]):
        for source in sources:
            for batch_id in batch_ids:
                source.deliver(batch_id)
        start_query(
            *(source.stream() for source in sources), options=options
        ).awaitTermination()
