"""Run a job. Inputs are Parquet files or folders; the sets table and report outputs are folders managed by the jobs.

Commands that only read the table also accept a JDBC URL instead of its path. In that case, --name is the database table
and --options is a JSON file of connection settings such as user and password.

A failed job exits with an error and exposes no partial writes, so a scheduler can safely retry it.
"""

import argparse
import datetime as dt
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from liftledger import schemas
from liftledger.functions.times import DISPLAY_ZONE
from liftledger.jobs import (
    as_opened,
    daily,
    dashboard,
    database,
    explore,
    ingest,
    learning,
    loads,
    resync,
)
from liftledger.operators.ranges import filter_between_dates
from liftledger.plans.scratch import scratch_scope
from liftledger.session import build_session
from liftledger.sources.api import HttpTransport, fetch_workout_histories
from liftledger.sources.csv_backup import read_backup, write_backup
from liftledger.sources.database import DatabaseTable
from liftledger.sources.datasets import read_dataset, read_responses, write_responses
from liftledger.sources.page_files import write_page_files
from liftledger.sources.reports import publish_reports
from liftledger.sources.sql import run_sql
from liftledger.sources.table import Table
from liftledger.streaming.loads import run_incremental_load, start_insert_stream
from liftledger.streaming.metrics import DailyVolume, LatestWorkout, WeeklyWorkouts
from liftledger.streaming.running import StreamOptions, await_all, read_file_stream

COMMANDS: dict[str, Callable[..., None]] = {}

_DATABASE_TABLE = "workouts"


def _register_command(name: str):
    """Register a subcommand. Parameters after ``spark`` become positional arguments, or options if keyword-only."""
    return lambda handler: COMMANDS.setdefault(name, handler)


def _get_database_table(
    spark: SparkSession, url: str, name: str, options: str | None
) -> DatabaseTable:
    return DatabaseTable(
        spark, url, name, json.loads(Path(options).read_text()) if options else {}
    )


def _sets(
    spark: SparkSession,
    table: str,
    name: str = _DATABASE_TABLE,
    options: str | None = None,
) -> DataFrame:
    return (
        _get_database_table(spark, table, name, options)
        if table.startswith("jdbc:")
        else Table.open(spark, table)
    ).read()


@_register_command("fetch")
def _fetch(
    spark: SparkSession,
    accounts: str,
    url: str,
    responses: str,
    *,
    connections: int | None = None,
) -> None:
    """Fetch the workout history for each athlete_id and access_key from the API into a new responses folder."""
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    counts, pages = fetch_workout_histories(
        spark.read.parquet(accounts), HttpTransport(url), now, connections=connections
    )
    write_responses(counts, pages, responses)


@_register_command("extract")
def _extract(spark: SparkSession, responses: str, raw: str, output: str) -> None:
    """Flatten the responses from one fetch into a new extract of raw sets, and report failed pulls."""
    sets = ingest.extract_pulls(*read_responses(spark, responses), output).sets()
    schemas.enforce_schema(sets, schemas.RAW_SETS).write.parquet(raw)


@_register_command("archive-pages")
def _archive_pages(spark: SparkSession, responses: str, pages: str) -> None:
    """Archive the successful pages in a responses folder to a new folder of JSON Lines files."""
    write_page_files(read_dataset(spark, responses, "api_pages"), pages)


@_register_command("decode-pages")
def _decode_pages(spark: SparkSession, pages: str, output: str) -> None:
    """Parse a folder of JSON Lines pages into nested workouts, and quarantine malformed pages."""
    ingest.decode_page_files(spark, pages, output)


@_register_command("set-up")
def _set_up(spark: SparkSession, raw: str, table: str) -> None:
    """Create an empty sets table for an extract if it does not exist, and show its schema."""
    loads.describe_table(loads.set_up_table(spark.read.parquet(raw), table)).show(
        truncate=False
    )


@_register_command("backfill")
def _backfill(spark: SparkSession, raw: str, table: str) -> None:
    """Clean a full-history extract and insert it into the table."""
    loads.backfill(spark.read.parquet(raw), table)


@_register_command("daily")
def _daily(
    spark: SparkSession,
    responses: str,
    table: str,
    *,
    day: dt.date | None = None,
    output: str | None = None,
    skip_stopped: bool = False,
) -> None:
    """Load one day's pulls, or all days in order, and optionally publish how many rows each pull added."""
    counts, pages = read_responses(spark, responses)
    if day:
        daily.load_day(counts, pages, table, day, skip_stopped=skip_stopped)
        counts = daily.filter_pulls_by_date(counts, day)
    else:
        daily.load_pulls(counts, pages, table, skip_stopped=skip_stopped)
    if output:
        publish_reports(
            spark,
            output,
            {
                "pulls": lambda: daily.build_pull_report(
                    Table.open(spark, table), counts
                )
            },
        )


@_register_command("daily-dashboard")
def _daily_dashboard(
    spark: SparkSession, responses: str, views: str, table: str, output: str
) -> None:
    """Load all pulls, and publish each dashboard view's metrics as of the time it was opened."""
    as_opened.load_and_report(
        *read_responses(spark, responses), spark.read.parquet(views), table, output
    )


@_register_command("resync")
def _resync(spark: SparkSession, responses: str, table: str) -> None:
    """Replace each account's rows with its latest trusted pull, to propagate updates and deletes."""
    resync.resync(*read_responses(spark, responses), table)


@_register_command("insert")
def _insert(spark: SparkSession, batch: str, table: str) -> None:
    """Insert the clean sets whose keys are not already in the table."""
    loads.insert_new_sets(loads.sets_table(spark, table), spark.read.parquet(batch))


@_register_command("merge")
def _merge(spark: SparkSession, batch: str, table: str) -> None:
    """Upsert clean sets, replacing existing rows with matching keys."""
    loads.merge_corrections(Table.open(spark, table), spark.read.parquet(batch))


@_register_command("refresh")
def _refresh(
    spark: SparkSession,
    inbox: str,
    history: str,
    table: str,
    *,
    file_format: str = "parquet",
) -> None:
    """Ingest newly landed workout documents into the history, clean the full history and insert the new sets."""
    run_incremental_load(
        read_file_stream(spark, inbox, schemas.WORKOUT_DOCS, file_format),
        history,
        table,
    )


@_register_command("stream-insert")
def _stream_insert(
    spark: SparkSession, inbox: str, table: str, *, every: str | None = None
) -> None:
    """Stream clean sets from a folder into the table, until caught up or at a trigger interval such as "5 minutes"."""
    start_insert_stream(
        read_file_stream(spark, inbox, schemas.CLEAN_SETS), table, StreamOptions(every)
    ).awaitTermination()


@_register_command("stream-metrics")
def _stream_metrics(
    spark: SparkSession, inbox: str, output: str, *, every: str | None = None
) -> None:
    """Keep daily volume, weekly workouts and the latest workout current from the stored sets that land in a folder."""
    sets = read_file_stream(spark, inbox, schemas.CLEAN_SETS)
    metric_classes = {
        "daily_volume": DailyVolume,
        "weekly_workouts": WeeklyWorkouts,
        "latest_workout": LatestWorkout,
    }
    tables = (
        metric_class(spark, f"{output}/{name}")
        for name, metric_class in metric_classes.items()
    )
    await_all([table.start(sets, options=StreamOptions(every)) for table in tables])


@_register_command("dashboard")
def _dashboard(
    spark: SparkSession,
    views: str,
    table: str,
    output: str,
    *,
    zone: str = DISPLAY_ZONE,
    name: str = _DATABASE_TABLE,
    options: str | None = None,
) -> None:
    """Publish the headline metrics and panels for every dashboard view."""
    dashboard.run_dashboard(
        spark.read.parquet(views), _sets(spark, table, name, options), output, zone
    )


@_register_command("headlines")
def _headlines(
    spark: SparkSession,
    table: str,
    output: str,
    *,
    today: dt.date | None = None,
    name: str = _DATABASE_TABLE,
    options: str | None = None,
) -> None:
    """Publish every athlete's headline metrics as of a date, by default the current UTC date."""
    sets = _sets(spark, table, name, options)
    publish_reports(
        spark, output, {"headlines": lambda: dashboard.account_headlines(sets, today)}
    )


@_register_command("explore")
def _explore(spark: SparkSession, raw: str, output: str) -> None:
    """Publish the data profile and summaries of an extract."""
    explore.explore(spark.read.parquet(raw), output)


@_register_command("label")
def _label(spark: SparkSession, table: str, output: str, train_before: dt.date) -> None:
    """Train a workout type classifier on the workouts before a date, and publish predictions for the rest."""
    learning.label_workouts(_sets(spark, table), output, train_before)


@_register_command("estimate-weights")
def _estimate_weights(
    spark: SparkSession, raw: str, output: str, *, held_out_set_index: int = 1
) -> None:
    """Train a model to impute missing weights, and publish its predictions and its error on held-out sets."""
    learning.estimate_weights(spark.read.parquet(raw), output, held_out_set_index)


@_register_command("sql")
def _sql(
    spark: SparkSession,
    table: str,
    statement: str,
    *,
    result: str | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
    name: str = _DATABASE_TABLE,
    options: str | None = None,
) -> None:
    """Query the table, or a date range of it, as "workouts". Show the first rows, or write all rows to a new folder."""
    date_range = first or dt.date.min, last or dt.date.max
    if not (first or last):
        sets = _sets(spark, table, name, options)
    elif table.startswith("jdbc:"):
        sets = filter_between_dates(_sets(spark, table, name, options), *date_range)
    else:
        sets = loads.sets_between(Table.open(spark, table), *date_range)
    result_df = run_sql(sets, statement)
    if result:
        result_df.write.parquet(result)
    else:
        result_df.show(truncate=False)


@_register_command("backup")
def _backup(
    spark: SparkSession,
    table: str,
    backup: str,
    *,
    name: str = _DATABASE_TABLE,
    options: str | None = None,
) -> None:
    """Back up the table as CSV, replacing the previous backup."""
    print(
        write_backup(_sets(spark, table, name, options), backup)
        or "The table is empty; nothing was written."
    )


@_register_command("restore")
def _restore(spark: SparkSession, backup: str, table: str) -> None:
    """Restore a CSV backup into a new table."""
    loads.import_sets(read_backup(spark, backup), table)


@_register_command("publish")
def _publish(
    spark: SparkSession,
    table: str,
    url: str,
    *,
    name: str = _DATABASE_TABLE,
    options: str | None = None,
) -> None:
    """Compare the full table with a JDBC database, and insert the sets missing from the database."""
    _get_database_table(spark, url, name, options).publish(_sets(spark, table))


@_register_command("load-database")
def _load_database(
    spark: SparkSession,
    batch: str,
    url: str,
    output: str,
    *,
    name: str = _DATABASE_TABLE,
    options: str | None = None,
) -> None:
    """Load one batch of clean sets into a JDBC database, atomically inserting the rows with new keys."""
    database.load_database(
        _get_database_table(spark, url, name, options),
        spark.read.parquet(batch),
        output,
    )


@_register_command("compact")
def _compact(spark: SparkSession, table: str) -> None:
    """Compact the table's small loads into one."""
    Table.open(spark, table).compact()


@_register_command("status")
def _status(spark: SparkSession, table: str) -> None:
    """Print the table's load history, failed attempts and unused folders as JSON."""
    snapshot = Table.open(spark, table)
    status = {
        "loads": snapshot.history(),
        "failures": snapshot.failures(),
        "unused_folders": snapshot.unused_folders(),
    }
    print(json.dumps({"rows": snapshot.row_count, **status}, indent=2))


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    converter = dt.date.fromisoformat if param_type is dt.date else param_type
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.kind is not parameter.KEYWORD_ONLY:
        subparser.add_argument(parameter.name, type=converter)
    elif param_type is bool:
        subparser.add_argument(option, action="store_true")
    else:
        subparser.add_argument(option, type=converter, default=parameter.default)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="liftledger", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and remove its scratch folders afterwards."""
    args = vars(_parser().parse_args(argv))
    command = args.pop("command")
    overrides = dict(setting.split("=", 1) for setting in args.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("liftledger").setLevel(logging.INFO)
    spark = spark or build_session(f"liftledger {command}", overrides)
    with scratch_scope(spark):
        COMMANDS[command](spark, **args)
