"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss.

Whether a step is materialized never depends on its input size. A DataFrame therefore needs the same configuration,
and has the same lifetime, on a sample and on the full dataset.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from liftledger.sources.folders import Folder, RunOwnedFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_init_lock = threading.Lock()


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="liftledger-", ignore_cleanup_errors=True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. A ``local`` master falls back to a temp folder deleted on exit."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _init_lock:
        return _local_temp_folder().name


def new_scratch_folder(spark: SparkSession, label: str) -> RunOwnedFolder:
    """A fresh folder under ``spark.checkpoint.dir``."""
    return RunOwnedFolder(
        Folder(spark, _scope.get() or f"{get_checkpoint_folder(spark)}/liftledger"),
        label,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike an RDD checkpoint, Parquet allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    return new_scratch_folder(df.sparkSession, "step").write(df)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_df`` and delete its intermediate results."""
    output_folder = new_scratch_folder(spark, "step")
    with scratch_scope(spark):
        return output_folder.write(build_df())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. DataFrames that depend on them become invalid."""
    folder = new_scratch_folder(spark, "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()
