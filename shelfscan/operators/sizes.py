"""Size and skew checks that operators use to choose between equivalent execution strategies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, octet_length, struct
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# A materialized table below this size amounts to at most two tasks' input.
SMALL_TABLE_BYTES = 256 * 2**20

# Maximum table size for an explicit broadcast.
BROADCAST_BYTES = 32 * 2**20

# Hot key threshold: the maximum rows per key that a single task should process.
GROUP_ROWS = 50_000


def is_small(table: DataFrame) -> bool:
    """Return whether Spark's size estimate is below `SMALL_TABLE_BYTES`. Uses file sizes without reading the data."""
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < SMALL_TABLE_BYTES
    )


def _estimate_memory_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size: one 8-byte word plus any variable-length or nested data."""
    word_size = lit(8).cast("bigint")
    if isinstance(kind, (StringType, BinaryType)):
        return word_size + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            2 * word_size,
        )
    if isinstance(kind, ArrayType):
        array_size = aggregate(
            value,
            3 * word_size,
            lambda acc, x: acc + _estimate_memory_bytes(x, kind.elementType),
        )
        return coalesce(array_size, word_size)
    return word_size


def broadcast_size(rows: DataFrame) -> int:
    """Estimate a DataFrame's broadcast size in bytes. This reads all of its data, so materialize it first."""
    return (
        rows.select(
            F.sum(_estimate_memory_bytes(struct(*rows.columns), rows.schema))
        ).first()[0]
        or 0
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast."""
    return broadcast_size(rows) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the materialized DataFrame is small enough, otherwise a sort-merge join hint."""
    return rows.hint("broadcast" if fits_broadcast(rows) else "merge")


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys with more than `GROUP_ROWS` rows and their `count`, excluding keys that contain nulls."""
    return rows.groupBy(*key).count().dropna().filter(f"count > {GROUP_ROWS}")


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether `find_hot_keys` finds any keys. This triggers a read of the key columns."""
    return find_hot_keys(rows, key).count() > 0
