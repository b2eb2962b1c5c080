"""Queries over API responses and workout documents."""

from pyspark.sql import DataFrame, SparkSession

from liftledger.jobs import ingest
from liftledger.operators import documents, pulls
from liftledger.plans.scratch import new_scratch_folder
from liftledger.queries import sql_fragments as sql
from liftledger.sources.datasets import read_dataset, read_responses


def extract_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one row per set from each pull, stopping at its first missing, failed or unreadable page.

    Failed count requests and truncated pulls are reported.
    """
    return ingest.extract_pulls(
        *read_responses(spark, folder), new_scratch_folder(spark, "extract").path
    ).sets()


EXTRACT_SETS_SQL = (
    f"WITH {sql.PULLS} FROM {sql.flattened('listings', 'pull_id, page, athlete_id')}"
)


def pull_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each pull against its workout count to detect truncated histories before they skew the statistics."""
    return pulls.audit_pulls(*read_responses(spark, folder))


_AUDIT = f"""{sql.PULLS},
audit AS (
    SELECT pull_id, pulls.athlete_id, pulls.pulled_at, workout_count, expected_pages, pages_read,
           count(id) AS workouts_read, count(DISTINCT id) AS distinct_workouts,
           CASE WHEN workout_count IS NULL THEN 'count_failed' WHEN fault IS NOT NULL THEN fault
                WHEN distinct_workouts <> workout_count THEN 'count_mismatch' ELSE 'complete' END AS outcome
    FROM pulls LEFT JOIN listings USING (pull_id) GROUP BY 1, 2, 3, 4, 5, 6, fault)"""
PULL_AUDIT_SQL = f"WITH {_AUDIT} SELECT * EXCLUDE (pulled_at) FROM audit"


def pull_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the workouts added, edited or removed since each account's previous complete pull."""
    return pulls.diff_consecutive_pulls(*read_responses(spark, folder))


PULL_CHANGES_SQL = f"""
WITH {_AUDIT},
pairs AS (
    SELECT pull_id, athlete_id, lag(pull_id) OVER (PARTITION BY athlete_id ORDER BY pulled_at, pull_id) AS previous
    FROM audit WHERE outcome = 'complete' QUALIFY previous IS NOT NULL),
contents AS (
    SELECT pull_id, id, struct_pack(title, start_time, end_time, exercises) AS content
    FROM listings QUALIFY row_number() OVER (PARTITION BY pull_id, id ORDER BY page, position) = 1)
SELECT pull_id, id AS workout_id, athlete_id, previous AS previous_pull_id,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'edited' END AS change
FROM (SELECT p.*, id, content AS later FROM pairs p JOIN contents c ON c.pull_id = p.pull_id)
FULL JOIN (SELECT p.*, id, content AS earlier FROM pairs p JOIN contents c ON c.pull_id = p.previous)
    USING (pull_id, athlete_id, previous, id)
WHERE earlier IS DISTINCT FROM later
"""


def source_workout_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each account's source workouts, including those with no sets, which flattening drops."""
    return documents.count_source_workouts(read_dataset(spark, folder, "workout_docs"))


SOURCE_WORKOUT_COUNTS_SQL = f"""
SELECT athlete_id, count(*) AS total_workouts, landed_copies, count(*) FILTER ({sql.SET_COUNT} = 0) AS empty_workouts
FROM {sql.LATEST_DOCUMENTS}
JOIN (SELECT athlete_id, count(*) AS landed_copies FROM workout_docs GROUP BY ALL) USING (athlete_id)
GROUP BY athlete_id, landed_copies
"""


def flatten_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the latest version of each workout to one row per set, with weights in pounds."""
    return documents.flatten_workouts(
        documents.deduplicate_documents(read_dataset(spark, folder, "workout_docs"))
    )


FLATTEN_WORKOUTS_SQL = f"FROM {sql.flattened(sql.LATEST_DOCUMENTS)}"
