"""Shared utilities for operators that process corpus-scale tables."""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from shelfscan.operators.ranking import with_ordinal
from shelfscan.session import configure_session, settings_applied
from shelfscan.sources.scratch import materialize

# Default definition of a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target bytes per task when the shuffle size is known.
TASK_BYTES = 128 * 2**20

_LOW_DISK_USAGE_CONF = {
    # Shuffle files are not needed once a result is materialized, but would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables zstd table compression and shuffle file cleanup after each action."""
    return settings_applied(configure_session(spark), _LOW_DISK_USAGE_CONF)


def shuffle_partition_count(
    spark: SparkSession, n_bytes: int, n_groups: int, task_bytes: int = TASK_BYTES
) -> int:
    """Return the session's shuffle partition count, raised as needed to fit `task_bytes` and capped at `n_groups`."""
    return min(
        max(
            n_bytes // task_bytes + 1,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
        n_groups,
    )


class _PickleByValue:
    """Wrapper that serializes a value along with its class definitions and unpickles as the value itself."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object, even to executors without this package. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def wrap_rows(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that helper columns can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in helper_cols.items()),
    )


def with_occurrence_number(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add `repeat`, a 1-based row number within each group, to the output of `wrap_rows`.

    Handles duplicate rows and groups that span many tasks. Only exact duplicates can swap numbers in a rerun.
    """
    sort_keys = {
        "content": xxhash64(col("row").cast("string")),
        "serial": monotonically_increasing_id(),
    }
    return with_ordinal(
        materialize(df.withColumns(sort_keys), "repeats"),
        "repeat",
        list(sort_keys),
        partition_cols,
    ).drop(*sort_keys)


def unwrap_rows(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, which replace any original columns of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )
