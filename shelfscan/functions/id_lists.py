"""Parse user-entered, comma-separated ID lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    split,
    transform,
    when,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
UNSIGNED_PATTERN = r"\A[0-9]+\z"


def stripped(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def pieces(raw_ids: Column | str) -> Column:
    """Split a comma-separated list into trimmed tokens, including empty ones."""
    return transform(split(raw_ids, ","), stripped)


def tokens(raw_ids: Column | str) -> Column:
    """Return the non-blank tokens of a comma-separated list, or an empty array for null input."""
    return array_remove(pieces(coalesce(raw_ids, lit(""))), "")


def integer_value(token: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint. Return null for invalid input or on overflow."""
    return when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))
