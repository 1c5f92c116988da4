"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfscan.operators.sizes import has_hot_key, is_small
from shelfscan.sources.scratch import materialize

_ANY_PARTITION_COUNT = 1_000_000


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed on a key or on null, to a table already aggregated or joined on that key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from a
    shuffle. A table already partitioned by the join key is not shuffled again, which leaves the hot key in one
    task. The coalesce merges no partitions but discards the known output partitioning. Spark still broadcasts
    a small table automatically.
    """
    return rows.join(
        lookup_df.coalesce(_ANY_PARTITION_COUNT),
        on if isinstance(on, str) else list(on),
        how,
    )


def null_safe_skew_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join like `skew_join`, using null-safe equality on each join key."""
    right_aliases = {name: f"_{name}" for name in join_keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    renamed = lookup_df.withColumnsRenamed(right_aliases).coalesce(_ANY_PARTITION_COUNT)
    return rows.join(renamed, conditions, "left").drop(*right_aliases.values())


def left_join_one_to_many(
    rows: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join to a table that has any number of rows per key.

    AQE cannot split the right side of a left join. If that side is skewed, the join is rewritten as the union of
    an inner join, which AQE can split on both sides, and the unmatched left rows.
    """
    if is_small(right_df) or not has_hot_key(right_df, join_keys):
        return skew_join(rows, right_df, join_keys)
    # Materialize because both branches read the rows, so each chained join would otherwise double the work.
    rows = materialize(rows, "fanned_out")
    matched = skew_join(
        rows.coalesce(_ANY_PARTITION_COUNT), right_df, join_keys, "inner"
    )
    return matched.unionByName(
        skew_join(rows, right_df.select(*join_keys).distinct(), join_keys, "left_anti"),
        allowMissingColumns=True,
    )


def with_flag(rows: DataFrame, name: str, keys_df: DataFrame) -> DataFrame:
    """Add a non-null boolean column `name` that is true if the row has a match on all columns of `keys_df`."""
    flagged = skew_join(
        rows, keys_df.distinct().selectExpr("*", f"true AS {name}"), keys_df.columns
    )
    return flagged.fillna(False, [name])


def anti_join(
    rows: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in `right_df`.

    A semi join first reduces `right_df` to the keys in `rows`. A small input can then be checked against a large
    history table by broadcast, whereas a plain anti join would shuffle the history.
    """
    existing_keys = right_df.select(*join_keys).join(
        rows.select(*join_keys), list(join_keys), "left_semi"
    )
    return rows.join(existing_keys, list(join_keys), "left_anti")
