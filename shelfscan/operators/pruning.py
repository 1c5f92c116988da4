"""Row group pruning for id lookups in large tables.

A join, even a broadcast join, reads every row group of a Parquet table. Pushing down a filter on id ranges lets
Parquet skip row groups, provided the table is roughly sorted by id, as append-only tables are.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, shiftright

from shelfscan.operators.sizes import fits_broadcast, is_small

# Ids are grouped into blocks of 2^6. Above _MAX_BLOCKS distinct blocks, pruning skips too little to be worthwhile.
_BLOCK_BITS = 6
_MAX_BLOCKS = 100_000
# Maximum number of ranges in a filter. Ranges with the smallest gaps are merged to stay within the limit.
_MAX_RANGES = 256


def _covering_ranges(blocks: Sequence[int]) -> list[tuple[int, int]]:
    """Return ascending, inclusive id ranges that cover the sorted `blocks`."""
    gaps = sorted(
        ((after - before, before, after) for before, after in pairwise(blocks)),
        reverse=True,
    )
    splits = sorted(bounds for width, *bounds in gaps[: _MAX_RANGES - 1] if width > 1)
    starts = [blocks[0], *(after for _, after in splits)]
    ends = [*(before for before, _ in splits), blocks[-1]]
    return [
        (start << _BLOCK_BITS, ((end + 1) << _BLOCK_BITS) - 1)
        for start, end in zip(starts, ends)
    ]


def _range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL range predicate nested as a binary search tree to reduce comparisons per row."""
    bounds_check = f"{key} >= {ranges[0][0]}L AND {key} <= {ranges[-1][1]}L"
    mid = len(ranges) // 2
    return (
        f"{bounds_check} AND ({_range_predicate(key, ranges[:mid])} OR {_range_predicate(key, ranges[mid:])})"
        if mid
        else bounds_check
    )


def prune_by_id_ranges(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Prune `table` to a superset of the rows matching `ids`, a materialized single-column table."""
    if is_small(table):
        return table
    (key,) = ids.columns
    blocks = (
        ids.dropna()
        .select(shiftright(key, _BLOCK_BITS))
        .distinct()
        .take(_MAX_BLOCKS + 1)
    )
    if len(blocks) > _MAX_BLOCKS:
        return table
    return table.filter(
        _range_predicate(key, _covering_ranges(sorted(block for (block,) in blocks)))
        if blocks
        else "false"
    )


def prune_by_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Apply `prune_by_id_ranges`, then a semi join if `ids` can be broadcast. Neither step shuffles `table`."""
    pruned = prune_by_id_ranges(table, ids)
    return (
        pruned.join(broadcast(ids), ids.columns, "left_semi")
        if fits_broadcast(ids)
        else pruned
    )
