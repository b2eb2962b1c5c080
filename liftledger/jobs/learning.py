"""ML jobs: train the models, and publish their predictions and evaluation metrics on held-out data."""

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from liftledger.models.weight_imputation import compute_held_out_errors, predict_weights
from liftledger.models.workout_type import compute_accuracy, predict_types
from liftledger.plans.scratch import scratch_scope
from liftledger.schemas import CLEAN_SETS, RAW_SETS, enforce_schema
from liftledger.sources.reports import ReportRun

logger = logging.getLogger(__name__)


def _publish(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output: str
) -> dict[str, DataFrame]:
    run = ReportRun(predictions.sparkSession, output)
    saved_predictions = run.write("predictions", predictions)
    logger.info(
        "Held-out score: %s",
        run.write("score", evaluate(saved_predictions)).first().asDict(),
    )
    return run.publish()


def label_workouts(
    sets: DataFrame, output: str, train_before: dt.date
) -> dict[str, DataFrame]:
    """Publish type ``predictions`` for all workouts outside the training set, and their accuracy as ``score``."""
    with scratch_scope(sets.sparkSession):
        return _publish(
            predict_types(enforce_schema(sets, CLEAN_SETS), train_before),
            compute_accuracy,
            output,
        )


def estimate_weights(
    raw_sets: DataFrame, output: str, held_out_set_index: int
) -> dict[str, DataFrame]:
    """Publish ``predictions`` for missing and held-out weights, and the model and mean-baseline errors as ``score``."""
    with scratch_scope(raw_sets.sparkSession):
        predictions = predict_weights(
            enforce_schema(raw_sets, RAW_SETS),
            held_out=col("set_index") == held_out_set_index,
        )
        return _publish(predictions, compute_held_out_errors, output)
