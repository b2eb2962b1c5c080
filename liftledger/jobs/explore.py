"""Exploration job: profile a raw extract and write its summaries."""

from pyspark.sql import DataFrame

from liftledger.operators import exploration, profiling
from liftledger.operators.cleaning import impute_weights
from liftledger.plans.scratch import materialize, scratch_scope
from liftledger.schemas import RAW_SETS, enforce_schema
from liftledger.sources.reports import Builder, publish_reports


def _get_summary_builders(raw_sets: DataFrame) -> dict[str, Builder]:
    """Return the summary builders by name. Those that need imputation share one aggregation by athlete and exercise.

    Any other input is read directly from the extract, since scanning the few relevant columns is cheaper than
    caching it.
    """
    totals = materialize(exploration.compute_exercise_totals(raw_sets))
    imputed = impute_weights(raw_sets, means=totals)
    return {
        "preview": lambda: profiling.preview(raw_sets),
        "column_types": lambda: profiling.column_types(raw_sets),
        "numeric_summary": lambda: profiling.describe(raw_sets),
        "missing_values": lambda: exploration.count_missing_by_stage(totals),
        "mean_weights": lambda: exploration.rank_exercises_by_mean_weight(totals),
        "daily_duration": lambda: exploration.compute_daily_duration(imputed),
        "top_exercises": lambda: exploration.avg_reps_of_top_exercises(totals),
        "volume_by_title": lambda: exploration.avg_volume_by_title(imputed),
        "type_counts": lambda: exploration.count_sets_by_type(totals),
    }


def explore(raw_sets: DataFrame, output: str) -> dict[str, DataFrame]:
    """Publish all summaries to ``output`` and return them by name."""
    with scratch_scope(raw_sets.sparkSession):
        return publish_reports(
            raw_sets.sparkSession,
            output,
            _get_summary_builders(enforce_schema(raw_sets, RAW_SETS)),
        )
