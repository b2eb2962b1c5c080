"""Load API responses and compute point-in-time metrics for each dashboard view, as of when it was opened.

Each row records the pull that inserted it, so past states can be reconstructed from the current table. An athlete's
rows are append-only, so the row count identifies each state. Views of the same state share a snapshot, and metrics are
computed once per snapshot. This costs no more than running the dashboard after every load, and skips unviewed states.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, inline, lit, struct

from liftledger.jobs.daily import PULL_COLUMNS, load_pulls, build_pull_ledger
from liftledger.jobs.dashboard import HEADLINE_COLUMNS, headline_figures
from liftledger.operators.pulls import PULL_ORDER
from liftledger.plans.joins import lookup_join
from liftledger.plans.ordering import running_total
from liftledger.plans.scratch import materialize, scratch_scope
from liftledger.schemas import ATHLETE_KEY, DASHBOARD_VIEWS, enforce_schema
from liftledger.sources.reports import publish_reports
from liftledger.sources.table import Table

_SNAPSHOT_KEY = ("athlete_id", "visible_sets")


def _resolve_view_snapshots(views: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``last_pull_id``, ``visible_sets`` and ``loaded_sets`` to each view using an as-of join to the ledger."""
    entries = ledger.select(
        "athlete_id", col("pulled_at").alias("viewed_at"), "pull_id", "rows_after"
    )
    is_entry = col("view_id").isNull()
    timeline = views.unionByName(entries, allowMissingColumns=True)
    numbered = running_total(
        timeline,
        ATHLETE_KEY,
        ["viewed_at", "view_id", "pull_id"],
        is_entry.cast("int"),
        "entry",
    )
    states = numbered.where(is_entry).select(
        "athlete_id",
        "entry",
        col("pull_id").alias("last_pull_id"),
        col("rows_after").alias("visible_sets"),
    )
    other_load_counts = ledger.where(col("pull_id").isNull()).selectExpr(
        "athlete_id", "rows_added AS other_sets"
    )
    joined = lookup_join(
        numbered.where(~is_entry),
        states,
        ["athlete_id", "entry"],
        spread=["view_id"],
        how="left",
    )
    joined = lookup_join(
        joined, other_load_counts, ATHLETE_KEY, spread=["view_id"], how="left"
    )
    loaded_sets = (col("visible_sets") - col("other_sets")).alias("loaded_sets")
    return joined.fillna(0, ["visible_sets", "other_sets"]).select(
        *views.columns, "last_pull_id", "visible_sets", loaded_sets
    )


def compute_point_in_time_metrics(
    table: Table, counts: DataFrame, views: DataFrame
) -> DataFrame:
    """Compute each view's headline metrics from pulls started by the time it was opened, plus all non-pull loads."""
    ledger = running_total(
        build_pull_ledger(table, counts),
        ATHLETE_KEY,
        PULL_ORDER,
        col("rows_added"),
        "rows_after",
    )
    ledger = materialize(ledger)
    views = materialize(
        _resolve_view_snapshots(enforce_schema(views, DASHBOARD_VIEWS), ledger)
    )
    snapshots = views.groupBy(*_SNAPSHOT_KEY).agg(F.min("view_id").alias("snapshot"))

    nonempty_loads = ledger.where(col("rows_added") > 0).select(
        "athlete_id", *PULL_ORDER, "rows_after"
    )
    stored_sets = table.read(**PULL_COLUMNS)
    sets = lookup_join(
        stored_sets,
        nonempty_loads,
        ["athlete_id", *PULL_ORDER],
        spread=["workout_id"],
        how="left",
    )
    snapshot_list = collect_list(struct("snapshot", "visible_sets")).alias("seen")
    athlete_snapshots = snapshots.groupBy("athlete_id").agg(snapshot_list)
    sets = lookup_join(
        sets, athlete_snapshots, ATHLETE_KEY, spread=["workout_id"]
    ).select("*", inline("seen"))
    sets = sets.where(coalesce("rows_after", lit(0)) <= col("visible_sets"))

    # Use the snapshot id as athlete_id so the dashboard aggregates each snapshot separately.
    snapshot_views = lookup_join(views, snapshots, _SNAPSHOT_KEY, spread=["view_id"])
    metrics = headline_figures(
        *(df.withColumn("athlete_id", col("snapshot")) for df in (snapshot_views, sets))
    )
    return views.join(metrics.drop("athlete_id"), "view_id").select(
        "view_id",
        "athlete_id",
        "last_pull_id",
        "visible_sets",
        "loaded_sets",
        *HEADLINE_COLUMNS[2:]
    )


def load_and_report(
    counts: DataFrame, pages: DataFrame, views: DataFrame, location: str, output: str
) -> DataFrame:
    """Run the daily loads, then publish the point-in-time metrics as ``headlines``. The job is idempotent."""
    spark = counts.sparkSession
    load_pulls(counts, pages, location)
    with scratch_scope(spark):
        metrics = compute_point_in_time_metrics(
            Table.open(spark, location), counts, views
        )
        return publish_reports(spark, output, {"headlines": lambda: metrics})[
            "headlines"
        ]
