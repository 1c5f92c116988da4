"""Set overlap between the items of a source scan and those of its copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfscan.operators.mappings import PAIR_COLUMNS


def set_overlap(
    pairs: DataFrame, source_items: DataFrame, target_items: DataFrame
) -> DataFrame:
    """Count the distinct `shared`, `only_source` and `only_target` items for each pair of existing scans.

    Items are rows of `scan_id` and `item`. A null item only marks the scan as existing. The two sides are
    unioned and aggregated, which avoids collecting sets or comparing items pairwise.
    """

    def join_items(side: str, items: DataFrame) -> DataFrame:
        join_key = f"{side}_scan_id"
        joined = pairs.select(*PAIR_COLUMNS).join(
            items.selectExpr(f"scan_id AS {join_key}", "item"), join_key
        )
        return joined.selectExpr(*PAIR_COLUMNS, "item", f"'{side}' AS side")

    membership = (
        join_items("source", source_items)
        .unionByName(join_items("target", target_items))
        .groupBy(*PAIR_COLUMNS, "item")
        .agg(
            expr("bool_or(side = 'source') AS in_source"),
            expr("bool_or(side = 'target') AS in_target"),
        )
    )
    counts = membership.groupBy(*PAIR_COLUMNS).agg(
        expr("bool_or(in_source) AND bool_or(in_target) AS both_exist"),
        expr("count(item) FILTER (WHERE in_source AND in_target) AS shared"),
        expr("count(item) FILTER (WHERE NOT in_target) AS only_source"),
        expr("count(item) FILTER (WHERE NOT in_source) AS only_target"),
    )
    return counts.filter("both_exist").drop("both_exist")
