"""Column expressions for rates, counts and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, expr, lit, try_divide


def nan_to_null(name: str) -> Column:
    """Replace NaN with null so it is excluded from averages and comparisons."""
    return expr(f"nanvl({name}, NULL)")


def mean_ignoring_nan(name: str) -> Column:
    """Average a column, ignoring null and NaN. Return null if no values remain."""
    return avg(nan_to_null(name))


def is_higher(name: str, other_name: str) -> Column:
    """Check whether one column is strictly greater than another. Return false if either is null or NaN."""
    return coalesce(nan_to_null(name) > nan_to_null(other_name), lit(False))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or 0 if `denominator` is 0."""
    return coalesce(try_divide(numerator * 100.0, denominator), lit(0.0))


def total(name: str) -> Column:
    """Sum a column, keeping its name. Return 0 if there are no non-null values."""
    return expr(f"coalesce(sum({name}), 0) AS {name}")


def epoch_seconds(name: str) -> Column:
    """Convert a UTC `TIMESTAMP_NTZ` column to whole Unix epoch seconds, regardless of the session time zone."""
    return expr(
        f"unix_date(date({name})) * 86400L + hour({name}) * 3600 + minute({name}) * 60 + second({name})"
    )


def from_epoch_seconds(name: str) -> Column:
    """Convert Unix epoch seconds to a UTC `TIMESTAMP_NTZ`. This is the inverse of `epoch_seconds`."""
    return expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {name} * INTERVAL 1 SECOND")
