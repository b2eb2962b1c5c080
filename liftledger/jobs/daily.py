"""Daily job: extract each pull, clean it using its own statistics, and insert the new sets.

A pull contains an account's full history, so late-arriving data is always picked up. Each set is inserted once, from
the earliest pull in which it passes cleaning, and is not updated by later pulls. The row records its source pull.
"""

import datetime as dt
import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from liftledger.functions.labels import load_status
from liftledger.functions.times import date_of, start_of_day
from liftledger.jobs.loads import REJECTED, LoadResult, sets_table
from liftledger.operators.batches import (
    has_complete_key,
    exclude_stored_keys,
    deduplicate_batch,
)
from liftledger.operators.cleaning import clean_documents
from liftledger.operators.pulls import PULL_ORDER, Extraction, extract
from liftledger.plans.concurrency import run_concurrently
from liftledger.plans.joins import prefilter
from liftledger.plans.ordering import running_total
from liftledger.plans.scratch import materialize, new_scratch_folder, scratch_scope
from liftledger.schemas import API_COUNTS, API_PAGES, ATHLETE_KEY, enforce_schema
from liftledger.sources.table import StagedLoad, Table

logger = logging.getLogger(__name__)

FAILED_PULLS = "failed_pulls"
# Lineage columns stored with each row inserted by a pull.
PULL_COLUMNS = {name: API_COUNTS[name].dataType for name in PULL_ORDER}


def filter_pulls_by_date(pulls: DataFrame, day: dt.date) -> DataFrame:
    """Filter to the pulls that started on the given UTC date."""
    pulled_at = col("pulled_at")
    return pulls.where(
        (pulled_at >= start_of_day(day))
        & (pulled_at < start_of_day(day + dt.timedelta(days=1)))
    )


def _pull_date() -> Column:
    return date_of(col("pulled_at")).alias("pull_date")


def _materialize_by_date(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame partitioned by ``pull_date``, so each day's commit reads only its own partition."""
    return new_scratch_folder(df.sparkSession, "days").write(
        df.select("*", _pull_date()), "pull_date"
    )


def _classify_pulled_rows(
    extraction: Extraction, table: Table, skip_stopped: bool
) -> DataFrame:
    """Return the deduplicated new rows and the rows with incomplete keys, from a single cleaning pass."""
    cleaned = clean_documents(
        extraction.workouts(skip_stopped),
        keys=("pull_id", "exercise_title"),
        carry=PULL_ORDER,
    )
    new_rows = materialize(exclude_stored_keys(cleaned, table.read()))
    return deduplicate_batch(new_rows, earliest=PULL_ORDER).unionByName(
        new_rows.where(~has_complete_key())
    )


def load_pulls(
    counts: DataFrame, pages: DataFrame, location: str, *, skip_stopped: bool = False
) -> dict[dt.date, LoadResult]:
    """Load the given pulls in order, with one commit per day, creating the table if it does not exist.

    Pulls are cleaned independently and the earliest wins, so a backlog of any size is parsed, cleaned and compared
    with the table in a single pass. Each commit includes that day's ``failed_pulls`` and ``rejected`` reports. If the
    job is interrupted, rerun it: days that were already committed add no rows.

    A pull that stopped early is partially loaded, so its rows permanently store statistics from an incomplete history.
    Set ``skip_stopped`` to defer its sets to the account's next pull instead.
    """
    spark = counts.sparkSession
    counts, pages = enforce_schema(counts, API_COUNTS), enforce_schema(pages, API_PAGES)
    table = sets_table(spark, location)
    results = {}
    with scratch_scope(spark):
        extraction = extract(counts, pages)
        classified, failures, days = run_concurrently(
            spark,
            lambda: _materialize_by_date(
                _classify_pulled_rows(extraction, table, skip_stopped)
            ),
            lambda: _materialize_by_date(extraction.failures()),
            lambda: sorted(
                day for (day,) in counts.select(_pull_date()).distinct().collect()
            ),
        )

        def stage_day(day: dt.date) -> StagedLoad:
            rows, failed = (
                df.where(col("pull_date") == day).drop("pull_date")
                for df in (classified, failures)
            )
            return table.stage(
                rows.where(has_complete_key()),
                **{REJECTED: rows.where(~has_complete_key()), FAILED_PULLS: failed}
            )

        staged_loads = run_concurrently(
            spark, *(partial(stage_day, day) for day in days)
        )
    for day, staged_load in zip(days, staged_loads, strict=True):
        table = table.append(staged_load)
        results[day] = LoadResult(
            table, staged_load.row_count, staged_load.counts[REJECTED]
        ).log()
        logger.info(
            "Loaded %s, on which %d pulls failed", day, staged_load.counts[FAILED_PULLS]
        )
    return results


def load_day(
    counts: DataFrame,
    pages: DataFrame,
    location: str,
    day: dt.date,
    *,
    skip_stopped: bool = False
) -> LoadResult:
    """Load the pulls that started on the given UTC date."""
    day_counts = filter_pulls_by_date(counts, day)
    with scratch_scope(counts.sparkSession):
        results = load_pulls(
            day_counts,
            prefilter(pages, day_counts, ["pull_id"]),
            location,
            skip_stopped=skip_stopped,
        )
    return results.get(day) or LoadResult(Table.open(counts.sparkSession, location))


def build_pull_ledger(table: Table, counts: DataFrame) -> DataFrame:
    """Return ``rows_added`` for each pull in ``counts`` (flagged ``reported``) and any other pull with stored rows.

    An athlete's rows from other loads are grouped into one entry with a null pull. Row counts come from the table's
    lineage columns, so they reflect what was actually written, regardless of how often a load was retried.
    """
    pull_key = ("athlete_id", *PULL_ORDER)
    return (
        table.read(**PULL_COLUMNS)
        .select(*pull_key, lit(False).alias("reported"))
        .unionByName(counts.select(*pull_key, lit(True).alias("reported")))
        .groupBy(*pull_key)
        .agg(
            count_if(~col("reported")).alias("rows_added"),
            F.max("reported").alias("reported"),
        )
    )


def build_pull_report(table: Table, counts: DataFrame) -> DataFrame:
    """Return the athlete's row count before and after each pull, with a status message.

    Rows from other loads are treated as preceding all pulls.
    """
    rows_added = col("rows_added")
    return (
        running_total(
            build_pull_ledger(table, counts),
            ATHLETE_KEY,
            PULL_ORDER,
            rows_added,
            "rows_after",
        )
        .where("reported")
        .select(
            "pull_id",
            "athlete_id",
            (col("rows_after") - rows_added).alias("rows_before"),
            rows_added,
            "rows_after",
            load_status(rows_added).alias("message"),
        )
    )
