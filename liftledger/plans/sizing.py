"""DataFrame size measurement and limits derived from the session configuration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Spark compares its broadcast threshold with compressed file sizes; decoded rows may be this many times larger.
DECODED_SIZE_FACTOR = 8

_VARIABLE_WIDTH_TYPES = StringType | BinaryType | ArrayType | StructType


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def memory_budget(spark: SparkSession) -> int:
    """Return the maximum decoded size of one hash table in bytes; negative if auto-broadcast is disabled."""
    return DECODED_SIZE_FACTOR * spark._jconf.autoBroadcastJoinThreshold()


def _value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(slot_bytes + octet_length(value), slot_bytes)
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _value_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    return slot_bytes


def measure_decoded_bytes(df: DataFrame) -> int:
    """Scan a DataFrame to estimate its decoded size: 8 bytes per row and per value, plus string and binary lengths."""
    variable_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    fixed_bytes = lit(8 * (len(df.columns) - len(variable_fields) + 1))
    row_bytes = sum(
        (_value_bytes(df[field.name], field.dataType) for field in variable_fields),
        fixed_bytes,
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
