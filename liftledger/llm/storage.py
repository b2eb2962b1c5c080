"""Parquet storage for model arrays on any Spark-supported file system. Loading a model never executes code."""

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def _serialize_array(values: ArrayLike) -> bytes:
    np.save(buffer := io.BytesIO(), values, allow_pickle=False)
    return buffer.getvalue()


def write_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write named scalars and bounded-size arrays to a new Parquet directory."""
    table = pa.table(
        {"name": list(arrays), "npy": list(map(_serialize_array, arrays.values()))}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray | float]:
    """Read the arrays and scalars written by ``write_arrays``, keyed by name."""
    rows = spark.read.parquet(path).collect()
    arrays = {name: np.load(io.BytesIO(npy), allow_pickle=False) for name, npy in rows}
    return {
        name: values if values.ndim else values.item()
        for name, values in arrays.items()
    }
