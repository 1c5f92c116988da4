"""Row numbering and top-k operators that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfscan.operators.joins import skew_join
from shelfscan.operators.sizes import has_hot_key
from shelfscan.sources.scratch import materialize

# Copy and export report their progress in batches of this many scans.
BATCH_SIZE = 10

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, within: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `position`.

    Spark applies the limit in each input task before the shuffle, which shrinks skewed groups early.
    """
    ranked = df.withColumn(
        "position", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    return ranked.filter(f"position <= {limit:d}").withColumn(
        "position", expr("bigint(position)")
    )


def first_per_group(df: DataFrame, within: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, within, order_by, 1).drop("position")


def row_index_in_partition() -> Column:
    """Return each row's zero-based index in its partition: the lower 33 bits of `monotonically_increasing_id`."""
    return monotonically_increasing_id() % 2**33


def _with_global_row_number(
    df: DataFrame, output_column: str, order_by: Order
) -> tuple[DataFrame, int]:
    """Number rows within sorted range partitions and add partition offsets. Also return the total row count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": row_index_in_partition()}
        ),
        "ranges",
    )
    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    ordinal = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _row"
    )
    return indexed.withColumn(output_column, ordinal).drop("_range", "_row"), sum(
        partition_sizes.values()
    )


def with_ordinal(
    df: DataFrame,
    output_column: str,
    order_by: Order,
    within: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add a one-based row number per group as `output_column`. If set, `total` names a column for the group size.

    `order_by` must break all ties, and the `within` columns must not be null. Group sizes are checked first, and a
    window function is used if all groups are small. Skewed or ungrouped data is numbered by range partitioning.
    """
    if not within:
        numbered, row_count = _with_global_row_number(df, output_column, order_by)
        return (
            numbered.withColumn(total, lit(row_count).cast("bigint"))
            if total
            else numbered
        )

    if not has_hot_key(df, within):
        window = Window.partitionBy(*within)
        numbered = df.withColumn(
            output_column, row_number().over(window.orderBy(*order_by)).cast("bigint")
        )
        return (
            numbered.withColumn(total, count("*").over(window)) if total else numbered
        )

    globally_numbered, _ = _with_global_row_number(
        df, output_column, [*within, *order_by]
    )
    group_stats = globally_numbered.groupBy(*within).agg(
        F.min(output_column).alias("_first"), count("*").alias("_size")
    )
    numbered = skew_join(globally_numbered, group_stats, within).withColumn(
        output_column, col(output_column) - col("_first") + 1
    )
    return numbered.select(
        *globally_numbered.columns, *([col("_size").alias(total)] if total else [])
    )


def with_batches(
    scans: DataFrame, within: Sequence[str] = (), size: int = BATCH_SIZE
) -> DataFrame:
    """Split each group's scans into batches by ascending `scan_id`.

    Adds `ordinal`, `batch`, `batch_size` (the last batch may be smaller) and `batch_count`.
    """
    if size < 1:
        raise ValueError(f"batch size must be positive, got {size}")
    return with_ordinal(
        scans, "ordinal", ["scan_id"], within, total="_total"
    ).selectExpr(
        "* EXCEPT (_total)",
        f"(ordinal - 1) div {size:d} + 1 AS batch",
        f"least({size:d}, _total - (ordinal - 1) div {size:d} * {size:d}) AS batch_size",
        f"(_total - 1) div {size:d} + 1 AS batch_count",
    )


def with_previous(
    df: DataFrame, columns: Sequence[str], order_by: Order, within: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>` values from the preceding row, like `lag`, and drop the first row of each group."""
    numbered = with_ordinal(df, "_step", order_by, within)
    lagged = numbered.selectExpr(
        *within, "_step + 1 AS _step", *(f"{c} AS previous_{c}" for c in columns)
    )
    return numbered.join(lagged, [*within, "_step"]).drop("_step")
