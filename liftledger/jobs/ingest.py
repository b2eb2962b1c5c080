"""Ingestion jobs: parse API responses into tables, and report failed pulls and malformed pages."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from liftledger.functions.payloads import parse_page_workouts
from liftledger.operators.documents import explode_workouts
from liftledger.operators.pulls import PAGE_KEY, Extraction, extract
from liftledger.schemas import API_COUNTS, API_PAGES, enforce_schema
from liftledger.sources.api import Transport, fetch_workout_histories
from liftledger.sources.page_files import read_page_files
from liftledger.sources.reports import ReportRun

logger = logging.getLogger(__name__)


def _report_problems(run: ReportRun, name: str, errors: DataFrame) -> None:
    if error_count := run.write(name, errors).count():
        logger.warning("%d rows were written to the report %s", error_count, name)


def extract_pulls(counts: DataFrame, pages: DataFrame, output: str) -> Extraction:
    """Parse landed responses, and publish failed count requests and incomplete pulls in the ``failed_pulls`` report."""
    extraction = extract(
        enforce_schema(counts, API_COUNTS), enforce_schema(pages, API_PAGES)
    )
    run = ReportRun(counts.sparkSession, output)
    _report_problems(run, "failed_pulls", extraction.failures())
    run.publish()
    return extraction


def pull_accounts(
    accounts: DataFrame,
    transport: Transport,
    pulled_at: dt.datetime,
    output: str,
    **limits,
) -> Extraction:
    """Fetch and parse every account's history. ``limits`` are passed to ``fetch_workout_histories``."""
    return extract_pulls(
        *fetch_workout_histories(accounts, transport, pulled_at, **limits), output
    )


def decode_page_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Parse a folder of landed pages and return one row per workout.

    Publishes ``pages`` with their nested workouts, and ``unreadable_pages`` with their pull, page and body.
    """
    is_malformed = col("workouts").isNull()
    parsed = (
        read_page_files(spark, folder)
        .withColumn("workouts", parse_page_workouts(col("body")))
        .withColumn("body", when(is_malformed, col("body")))
    )
    run = ReportRun(spark, output)
    pages = run.write("pages", parsed)
    _report_problems(
        run, "unreadable_pages", pages.where(is_malformed).select(*PAGE_KEY, "body")
    )
    run.publish()
    return explode_workouts(pages.drop("body"))
