"""Streaming and incremental loads into the sets table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from liftledger.jobs.loads import LoadResult, insert_new_sets, sets_table
from liftledger.operators.cleaning import clean_documents
from liftledger.plans.scratch import scratch_scope
from liftledger.schemas import CLEAN_SETS, enforce_schema
from liftledger.streaming.documents import WorkoutHistory
from liftledger.streaming.live_table import MAX_PARTS
from liftledger.streaming.running import (
    AVAILABLE_NOW,
    StreamOptions,
    start_foreach_batch,
)


def start_insert_stream(
    sets: DataFrame, location: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Insert a stream of clean sets, deduplicating by key and tagging each inserted row with its ``batch_id``.

    Rows are deduplicated against the target table, so the stream is stateless and replays are idempotent.
    """
    spark = sets.sparkSession
    sets_table(spark, location)

    def insert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            tagged_sets = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
            insert_new_sets(
                sets_table(spark, location), tagged_sets, few_workouts=True
            ).table.compact(above=MAX_PARTS)

    return start_foreach_batch(
        enforce_schema(sets, CLEAN_SETS), location, insert_batch, options
    )


def run_incremental_load(
    documents: DataFrame, history_location: str, table_location: str
) -> LoadResult:
    """Upsert newly landed documents into the history, then insert the new sets, tagged with their ``load_run``.

    Per-batch quartiles would flag the wrong outliers, so only ingestion is streamed and cleaning uses the full history.
    The table records the history version. If it is unchanged, the run returns early without incrementing ``load_run``.
    """
    spark = documents.sparkSession
    history = WorkoutHistory(spark, history_location)
    history.start(documents).awaitTermination()
    table = sets_table(spark, table_location)
    history_version = history.table().version
    if table.notes.get("history_version") == history_version:
        return LoadResult(table).log()
    load_run = table.notes.get("load_run", 0) + 1
    with scratch_scope(spark):
        cleaned_sets = clean_documents(history.read()).withColumn(
            "load_run", lit(load_run)
        )
        return insert_new_sets(
            table,
            cleaned_sets,
            notes={"history_version": history_version, "load_run": load_run},
        )
