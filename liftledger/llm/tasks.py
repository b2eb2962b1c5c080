"""Helpers for running NumPy and Python kernels on bounded-size blocks inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_SIZE = 500_000


class _PickleByValue:
    """Cloudpickle wrapper that lets ``pickle``-based broadcasts ship an object whose class executors cannot import."""

    def __init__(self, value: object):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model so that each Python worker receives it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sanitize_text(name: str) -> Column:
    """Prepare a text column for kernels by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_SIZE
) -> Iterator[slice]:
    """Yield slices of about ``block_size`` text bytes or list items each. A single value is never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    block_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy() + 1, dtype=np.int64) // block_size
    )
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def with_kernel(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    inputs: Sequence[Column],
    output_ddl: str,
    model: object = None,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by calling ``kernel(model, *input_arrays)`` on each block of rows.

    Only ``inputs`` are serialized to Python, and the first input determines the block boundaries. No shuffle is needed.
    Existing columns with the same name as an output column are replaced; all others are unchanged.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_type(schema))
    model_broadcast = broadcast_model(df.sparkSession, model)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for block_slice in iter_block_slices(columns[0]):
                results = kernel(
                    model_broadcast.value, *(column[block_slice] for column in columns)
                )
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        # Python workers are reused across tasks, so release this memory for later stages.
        pa.default_memory_pool().release_unused()

    # Kernels are deterministic. The flag only stops the optimizer from re-evaluating the UDF for a filter on its output.
    kernel_udf = arrow_udf(apply_kernel, schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    output_cols = {name: col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, kernel_udf(input_struct))
        .withColumns(output_cols)
        .drop(result_col)
    )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group a partition's batches into one batch iterator per key. The partition must be sorted by ``key``."""

    def iter_keyed_slices() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch[key])
            bounds = pairwise([0, *encoded.run_ends.to_pylist()])
            for value, (start, end) in zip(
                encoded.values.to_pylist(), bounds, strict=True
            ):
                yield value, batch[start:end]

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield map(itemgetter(1), group)


def bounded_sample(
    df: DataFrame, key: Column, max_rows: int, total_rows: int
) -> pa.Table:
    """Collect up to ``max_rows`` of the ``total_rows`` in ``df`` for model fitting, taking the lowest key hashes."""
    key_hash = pmod(xxhash64(key), lit(1 << 52)) / (1 << 52)
    return (
        df.where(key_hash < (2 * max_rows + 50) / max(total_rows, 1))
        .orderBy(key_hash)
        .limit(max_rows)
        .toArrow()
    )
