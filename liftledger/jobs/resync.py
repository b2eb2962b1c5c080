"""Resync the table with the source to apply updates and deletes and refresh scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from liftledger.jobs.loads import (
    LoadResult,
    commit_changes,
    rows_to_compare,
    sets_table,
)
from liftledger.operators.batches import classify_changes, has_complete_key
from liftledger.operators.cleaning import clean_documents
from liftledger.operators.pulls import extract, get_latest_trusted_pulls
from liftledger.plans.joins import lookup_join
from liftledger.plans.scratch import materialize, scratch_scope
from liftledger.schemas import API_COUNTS, API_PAGES, ATHLETE_KEY, enforce_schema

REPLACED_ATHLETES = "replaced_athletes"
UNTRUSTED_ATHLETES = "untrusted_athletes"


def _compute_row_counts(
    athletes: DataFrame, existing: DataFrame, changes: DataFrame
) -> DataFrame:
    row_delta = count_if(col("change") == "new") - count_if(col("change") == "gone")
    return (
        athletes.join(
            existing.groupBy("athlete_id").agg(count("*").alias("rows_before")),
            "athlete_id",
            "left",
        )
        .join(
            changes.groupBy("athlete_id").agg(row_delta.alias("growth")),
            "athlete_id",
            "left",
        )
        .fillna(0, ["rows_before", "growth"])
        .select(
            *athletes.columns,
            "rows_before",
            (col("rows_before") + col("growth")).alias("rows_after")
        )
    )


def resync(counts: DataFrame, pages: DataFrame, location: str) -> LoadResult:
    """Replace each athlete's rows with the cleaned sets from their latest trusted pull, in a single commit.

    Athletes with no trusted pull keep their rows and are listed in the commit's ``untrusted_athletes`` report.
    ``replaced_athletes`` reports row counts for the other athletes, and ``rejected`` holds rows with an incomplete key.
    Only changed rows are written, so the job is idempotent.
    """
    spark = counts.sparkSession
    counts = enforce_schema(counts, API_COUNTS)
    pages = enforce_schema(pages, API_PAGES)
    table = sets_table(spark, location)
    with scratch_scope(spark):
        extraction = extract(counts, pages)
        trusted_pulls = materialize(get_latest_trusted_pulls(extraction, pages))
        workouts = lookup_join(
            extraction.workouts(),
            trusted_pulls.select("pull_id"),
            ["pull_id"],
            spread=["page"],
        )
        cleaned = materialize(clean_documents(workouts))
        existing = lookup_join(
            rows_to_compare(table),
            trusted_pulls.select("athlete_id"),
            ATHLETE_KEY,
            spread=["workout_id"],
        )
        changes = materialize(classify_changes(cleaned, existing))
        pull_counts = counts.groupBy("athlete_id").agg(count("*").alias("pulls"))
        reports = {
            REPLACED_ATHLETES: _compute_row_counts(trusted_pulls, existing, changes),
            UNTRUSTED_ATHLETES: pull_counts.join(
                trusted_pulls, "athlete_id", "left_anti"
            ),
        }
        return commit_changes(
            table, changes, cleaned.where(~has_complete_key()), **reports
        )
