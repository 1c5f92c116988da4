"""Tests for how many times wide report columns are shuffled."""

from __future__ import annotations

from shelfscan import Instance
from shelfscan.operators import reports


def count_shuffles_with_columns(df, *columns: str) -> int:
    """Count the shuffles in the physical plan that include all the given columns."""

    def count_shuffles(node) -> int:
        is_match = node.nodeName() == "Exchange" and set(columns) <= set(
            node.schema().fieldNames()
        )
        return is_match + sum(
            count_shuffles(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count_shuffles(df._jdf.queryExecution().executedPlan().executedPlan())


def test_rates_and_names_are_joined_to_facts_last(spark, awkward, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = reports.enriched_facts(Instance.open(spark, awkward))
    assert count_shuffles_with_columns(df, "scan_id", "compliance_rates_json") == 1
    assert (
        count_shuffles_with_columns(df, "scan_id", "planogram_name")
        == count_shuffles_with_columns(df, "scan_id", "majority_v2_id")
        == 0
    )
