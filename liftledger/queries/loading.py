"""Queries that create, load, reconcile and export the sets table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from liftledger.jobs import as_opened, daily, loads, resync
from liftledger.jobs.dashboard import account_headlines
from liftledger.jobs.database import load_database
from liftledger.operators import batches
from liftledger.plans.scratch import materialize, new_scratch_folder
from liftledger.queries import sql_fragments as sql
from liftledger.queries.dashboard import (
    AVG_WEEKLY_WORKOUTS_SQL,
    DASHBOARD_RUN_SQL,
    LATEST_WORKOUT_SQL,
    PERIOD_COUNTS_SQL,
)
from liftledger.sources.csv_backup import read_backup, write_backup
from liftledger.sources.database import DatabaseTable
from liftledger.sources.datasets import dataset_path, read_dataset, read_responses
from liftledger.sources.folders import generate_unique_name
from liftledger.sources.reports import publish_reports
from liftledger.sources.table import Table


def copy_stored_sets(spark: SparkSession, folder: str) -> Table:
    """Copy the stored sets to a scratch table that a query can load into."""
    return loads.import_sets(
        read_dataset(spark, folder, "stored_sets"),
        new_scratch_folder(spark, "sets").path,
    )


def create_sets_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the table setup for the extract twice and describe the resulting schema. No rows are inserted."""
    raw = spark.read.parquet(dataset_path(folder, "raw_sets"))
    table_path = new_scratch_folder(spark, "sets").path
    loads.set_up_table(raw, table_path)
    return loads.describe_table(loads.set_up_table(raw, table_path))


CREATE_SETS_TABLE_SQL = f"""
SELECT row_number() OVER ()::INTEGER AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'TEXT' WHEN 'DOUBLE' THEN 'DOUBLE PRECISION' ELSE column_type END
           AS sql_type,
       column_name IN string_split('{sql.KEY}', ', ') AS in_key, 0::BIGINT AS table_rows
FROM (DESCRIBE SELECT {sql.CLEAN_COLUMNS} FROM {sql.cleaned()})
"""


def backfill_sets_table(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the extract's schema, clean its rows and backfill a new table with one row per key."""
    raw = spark.read.parquet(dataset_path(folder, "raw_sets"))
    return loads.backfill(raw, new_scratch_folder(spark, "sets").path).table.read()


BACKFILL_SETS_TABLE_SQL = (
    f"SELECT {sql.CLEAN_COLUMNS} FROM {sql.deduplicated(sql.cleaned())}"
)


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staged batch by key, keeping the same rows as a load would."""
    return batches.deduplicate_batch(read_dataset(spark, folder, "staged_sets"))


FIRST_PER_KEY_SQL = f"FROM {sql.deduplicated('staged_sets')}"


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rows that the next load would insert, as a dry run."""
    return batches.find_new_rows(
        read_dataset(spark, folder, "staged_sets"),
        read_dataset(spark, folder, "stored_sets"),
    )


NEW_ROWS_SQL = f"{FIRST_PER_KEY_SQL} ANTI JOIN stored_sets USING ({sql.KEY})"


def insert_new_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored sets after inserting the staged rows with new keys."""
    table = copy_stored_sets(spark, folder)
    return loads.insert_new_sets(
        table, read_dataset(spark, folder, "staged_sets")
    ).table.read()


INSERT_NEW_SETS_SQL = f"FROM stored_sets UNION ALL {NEW_ROWS_SQL}"


def merge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored sets after upserting the staged batch, so that edited sets replace their stale rows."""
    table = copy_stored_sets(spark, folder)
    return loads.merge_corrections(
        table, read_dataset(spark, folder, "staged_sets")
    ).table.read()


MERGE_CORRECTIONS_SQL = f"FROM stored_sets ANTI JOIN staged_sets USING ({sql.KEY}) UNION ALL {FIRST_PER_KEY_SQL}"


def _run_daily_loads(spark: SparkSession, folder: str) -> Table:
    table_path = copy_stored_sets(spark, folder).home.path
    daily.load_pulls(*read_responses(spark, folder), table_path)
    return Table.open(spark, table_path)


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored sets after extracting, cleaning and inserting each day's pulls."""
    return _run_daily_loads(spark, folder).read()


_PULLED_SETS = sql.cleaned(
    sql.flattened("listings", "pull_id, pulled_at, athlete_id"), owner="pull_id"
)
_ADDED_BY_PULLS = f"""{sql.PULLS},
added AS (
    FROM {sql.deduplicated(_PULLED_SETS, "pulled_at, pull_id, exercise_index")} ANTI JOIN stored_sets USING ({sql.KEY}))"""
DAILY_LOAD_SQL = f"WITH {_ADDED_BY_PULLS} FROM stored_sets UNION ALL SELECT {sql.CLEAN_COLUMNS} FROM added"


def daily_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily loads and report the number of rows inserted by each pull."""
    table = _run_daily_loads(spark, folder)
    counts = read_dataset(spark, folder, "api_counts")
    output_path = new_scratch_folder(spark, "report").path
    return publish_reports(
        spark, output_path, {"pulls": lambda: daily.build_pull_report(table, counts)}
    )["pulls"]


DAILY_LOAD_REPORT_SQL = f"""
WITH {_ADDED_BY_PULLS}
SELECT *, rows_before + rows_added AS rows_after,
       'Added ' || CASE rows_added WHEN 0 THEN 'no rows.' WHEN 1 THEN '1 row.' ELSE rows_added || ' rows.' END
           AS message
FROM (SELECT pull_id, athlete_id,
             (SELECT count(*) FROM stored_sets s WHERE s.athlete_id = c.athlete_id)
             + (SELECT count(*) FROM added a WHERE a.athlete_id = c.athlete_id
                AND (a.pulled_at, a.pull_id) < (c.pulled_at, c.pull_id)) AS rows_before,
             (SELECT count(*) FROM added a WHERE a.pull_id = c.pull_id) AS rows_added
      FROM api_counts c)
"""


def pulls_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily loads and compute each dashboard view's headline metrics as of the time it was opened."""
    table_path = copy_stored_sets(spark, folder).home.path
    output_path = new_scratch_folder(spark, "dashboard").path
    views = read_dataset(spark, folder, "dashboard_views")
    return as_opened.load_and_report(
        *read_responses(spark, folder), views, table_path, output_path
    )


# Substitute view_id for athlete_id so that each view's metrics use only the rows visible when it was opened.
PULLS_TO_DASHBOARD_SQL = f"""
WITH {_ADDED_BY_PULLS},
seen AS (
    FROM dashboard_views
    JOIN (SELECT *, NULL AS pulled_at FROM stored_sets UNION ALL SELECT {sql.CLEAN_COLUMNS}, pulled_at FROM added)
    USING (athlete_id) WHERE pulled_at IS NULL OR pulled_at <= viewed_at),
own_accounts AS (SELECT * REPLACE (view_id AS athlete_id) FROM dashboard_views)
SELECT view_id, v.athlete_id,
       (SELECT arg_max(pull_id, (pulled_at, pull_id)) FROM api_counts c
        WHERE c.athlete_id = v.athlete_id AND pulled_at <= viewed_at) AS last_pull_id,
       (SELECT count(*) FROM seen WHERE seen.view_id = v.view_id) AS visible_sets,
       (SELECT count(pulled_at) FROM seen WHERE seen.view_id = v.view_id) AS loaded_sets,
       figures.* EXCLUDE (view_id, athlete_id)
FROM dashboard_views v
JOIN (WITH dashboard_views AS (FROM own_accounts),
           stored_sets AS (SELECT {sql.CLEAN_COLUMNS} FROM (SELECT * REPLACE (view_id AS athlete_id) FROM seen))
      FROM ({DASHBOARD_RUN_SQL})) figures USING (view_id)
"""


def resync_sets_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored sets after overwriting each account's rows from its latest trusted pull."""
    return resync.resync(
        *read_responses(spark, folder), copy_stored_sets(spark, folder).home.path
    ).table.read()


RESYNC_SETS_TABLE_SQL = f"""
WITH {sql.PULLS},
trusted AS (
    FROM pulls p
    WHERE stopped_at IS NULL AND workout_count > 0
      AND workout_count = (SELECT count(DISTINCT id) FROM listings l WHERE l.pull_id = p.pull_id)
      AND NOT EXISTS (FROM api_pages a WHERE a.pull_id = p.pull_id AND page > expected_pages)
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY pulled_at DESC, pull_id DESC) = 1),
sourced AS (FROM listings SEMI JOIN trusted USING (pull_id))
FROM stored_sets ANTI JOIN trusted USING (athlete_id)
UNION ALL SELECT {sql.CLEAN_COLUMNS} FROM {sql.deduplicated(sql.cleaned(sql.flattened("sourced")))}
"""


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the staged batch and count the sets that a load would silently drop."""
    return batches.find_key_collisions(read_dataset(spark, folder, "staged_sets"))


KEY_COLLISIONS_SQL = f"""
SELECT {sql.KEY}, count(*) AS batch_rows, count(DISTINCT ({sql.CLEAN_COLUMNS})) AS distinct_rows,
       min(exercise_index) AS kept_exercise_index, count(DISTINCT [exercise_index]) - 1 AS lost_sets
FROM staged_sets WHERE set_index IS NOT NULL GROUP BY {sql.KEY} HAVING batch_rows > 1
"""


def batch_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the staged batch against the stored sets.

    Reports new keys, plus the updates and deletes that an insert-only load never applies.
    """
    staged = read_dataset(spark, folder, "staged_sets")
    stored = read_dataset(spark, folder, "stored_sets")
    return batches.diff_batch(staged, stored)


_EDITED = " OR ".join(
    f"s.{name} IS DISTINCT FROM b.{name}" for name in batches.EDITABLE_COLUMNS
)
BATCH_DIFFERENCES_SQL = f"""
WITH b AS {sql.deduplicated("staged_sets")}
SELECT {sql.KEY},
       CASE WHEN s.athlete_id IS NULL THEN 'new' WHEN b.athlete_id IS NULL THEN 'gone' ELSE 'edited' END AS change,
       s.set_weight_lbs AS stored_weight_lbs, b.set_weight_lbs AS batch_weight_lbs
FROM b FULL JOIN (FROM stored_sets SEMI JOIN b USING (athlete_id)) s USING ({sql.KEY}) WHERE {_EDITED}
"""


def csv_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the stored sets as CSV twice to the same path, then restore them."""
    stored = read_dataset(spark, folder, "stored_sets")
    backup_path = new_scratch_folder(spark, "backup").path
    write_backup(stored, backup_path)
    return (
        read_backup(spark, backup_path)
        if write_backup(stored, backup_path)
        else stored.limit(0)
    )


CSV_BACKUP_SQL = "FROM stored_sets"


def _open_database_table(spark: SparkSession, url: str | None) -> DatabaseTable:
    return DatabaseTable(
        spark, url or f"jdbc:derby:memory:{generate_unique_name('sets')};create=true"
    )


def database_roundtrip(
    spark: SparkSession, folder: str, url: str | None = None
) -> DataFrame:
    """Publish the stored sets to a database twice, then read them back.

    Without a JDBC ``url``, this uses a new in-memory database that only a local Spark session can access.
    """
    database = _open_database_table(spark, url)
    stored = read_dataset(spark, folder, "stored_sets")
    database.publish(stored)
    database.publish(stored)
    return database.read()


DATABASE_ROUNDTRIP_SQL = "FROM stored_sets"


def database_load_and_report(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    today: dt.date = dt.date(2025, 10, 1),
) -> DataFrame:
    """Seed a database with the stored sets, load the staged batch twice, then back up and report on its contents.

    Without a JDBC ``url``, this uses a new in-memory database that only a local Spark session can access.
    """

    def count_rows_by_athlete(sets: DataFrame, output_column: str) -> DataFrame:
        return sets.groupBy("athlete_id").agg(count("*").alias(output_column))

    database = _open_database_table(spark, url)
    scratch = new_scratch_folder(spark, "database")
    database.publish(read_dataset(spark, folder, "stored_sets"))
    counts_before = materialize(count_rows_by_athlete(database.read(), "rows_before"))
    for _ in range(2):
        load_database(
            database,
            read_dataset(spark, folder, "staged_sets"),
            (scratch / "reports").path,
        )
    sets = database.read()
    backup_path = (scratch / "backup").path
    restored = (
        read_backup(spark, backup_path)
        if write_backup(sets, backup_path)
        else sets.limit(0)
    )
    metrics = account_headlines(sets, today).join(counts_before, "athlete_id", "left")
    metrics = metrics.join(
        count_rows_by_athlete(restored, "backup_rows"), "athlete_id", "left"
    )
    return metrics.fillna(0, ["rows_before", "backup_rows"]).select(
        "athlete_id",
        "rows_before",
        (col("set_count") - col("rows_before")).alias("rows_added"),
        col("set_count").alias("rows_after"),
        *(
            "past_month",
            "prev_month",
            "delta_label",
            "avg_weekly",
            "latest_workout_id",
            "total_volume",
            "backup_rows",
        ),
    )


DATABASE_LOAD_AND_REPORT_SQL = f"""
WITH loaded AS ({INSERT_NEW_SETS_SQL}), earlier AS (SELECT athlete_id, count(*) AS size FROM stored_sets GROUP BY ALL)
FROM (WITH stored_sets AS (FROM loaded)
      SELECT athlete_id, coalesce(size, 0) AS rows_before, rows_after - rows_before AS rows_added, rows_after,
             past_month, prev_month, delta_label, avg_weekly, workout_id AS latest_workout_id, total_volume,
             rows_after AS backup_rows
      FROM (SELECT athlete_id, count(*) AS rows_after, {sql.TOTAL_VOLUME} AS total_volume FROM loaded GROUP BY ALL)
      JOIN ({PERIOD_COUNTS_SQL}) USING (athlete_id) JOIN ({AVG_WEEKLY_WORKOUTS_SQL}) USING (athlete_id)
      JOIN ({LATEST_WORKOUT_SQL}) USING (athlete_id) LEFT JOIN earlier USING (athlete_id))
"""
