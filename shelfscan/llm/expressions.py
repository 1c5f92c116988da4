"""Helpers for column expressions that use higher-order array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, sequence, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def indexes(count: Column) -> Column:
    """Return the array [0, ..., `count` - 1]. Unlike `sequence`, this is empty if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
