"""Tests for row numbering and graph traversal against pure-Python references, and for scan selection by ID."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from shelfscan import Instance
from shelfscan.operators import graphs, pruning, ranking, selection, sizes
from shelfscan.operators.reports import essential_report
from shelfscan.queries.statements import build_statement
from tests.comparing import assert_same_table, run_sql, collect_sorted_tuples


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


@pytest.mark.parametrize(
    ("within", "group_rows"), [((), 50_000), (("group",), 50_000), (("group",), 10)]
)
def test_window_and_range_partitioned_row_numbers_match(
    spark, set_conf, monkeypatch, within, group_rows
):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    monkeypatch.setattr(sizes, "GROUP_ROWS", group_rows)
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, rng.randrange(30)]), rng.randrange(3), rng.getrandbits(63))
        for _ in range(600)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        groups[row[: len(within)]].append(row)

    numbered_df = ranking.with_ordinal(
        make_df(spark, rows, "group", "a", "b"), "n", [desc("a"), "b"], within, "size"
    )

    expected = [
        (*row, n, len(group))
        for group in groups.values()
        for n, row in enumerate(group, start=1)
    ]
    assert sorted(
        collect_sorted_tuples(numbered_df, "group", "a", "b", "n", "size")
    ) == sorted(expected)


def test_last_batch_is_partial(spark):
    batches_df = ranking.with_batches(spark.range(25).toDF("scan_id")).select(
        "batch", "batch_size", "batch_count"
    )
    assert collect_sorted_tuples(batches_df.distinct()) == [
        (1, 10, 3),
        (2, 10, 3),
        (3, 5, 3),
    ]
    with pytest.raises(ValueError, match="batch size"):
        ranking.with_batches(spark.range(1).toDF("scan_id"), size=0)


def test_trace_to_roots_handles_long_chains_wide_trees_and_cycles(spark):
    chain = {node: node - 1 for node in range(1, 71)}
    leaves = dict.fromkeys(range(100, 150), 33)
    cycles = {200: 201, 201: 200, 210: 211, 211: 212, 212: 210} | {
        node: node - 1 for node in range(213, 230)
    }

    roots_df = graphs.trace_to_roots(
        make_df(spark, (chain | leaves | cycles).items(), "node", "parent")
    )

    expected = [(node, 0, node) for node in chain] + [(node, 0, 34) for node in leaves]
    assert sorted(
        collect_sorted_tuples(roots_df, "node", "root", "depth")
    ) == expected + [(node, None, None) for node in cycles]


def test_connected_components_of_shuffled_chain_and_random_graph(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *(tuple(rng.sample(range(100, 300), 2)) for _ in range(110)),
    ]
    members = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = members[a] | members[b]
        members.update(dict.fromkeys(merged, merged))

    components_df = graphs.connected_components(make_df(spark, edges, "a", "b"))

    assert sorted(collect_sorted_tuples(components_df)) == sorted(
        (node, min(group)) for node, group in members.items()
    )


@pytest.mark.parametrize("way", ["filter", "broadcast", "shuffle", "none"])
def test_select_scans_preserves_report_rows_of_selected_scans(
    spark, awkward, monkeypatch, way
):
    ids = [] if way == "none" else [3, 3, 7, 20, 21, 999, 2**63 - 1, -(2**63)]
    if way in ("broadcast", "shuffle"):
        monkeypatch.setattr(selection, "_FILTER_IDS", 0)
    if way == "shuffle":
        monkeypatch.setattr(sizes, "BROADCAST_BYTES", 0)

    report_df = essential_report(
        selection.select_scans(Instance.open(spark, awkward), ids)
    )

    expected_sql = f"FROM ({build_statement('scan_report_essential')}) WHERE list_contains({ids}::BIGINT[], scan_id)"
    assert_same_table(report_df, run_sql(awkward, expected_sql))


@pytest.mark.parametrize(
    ("max_blocks", "max_ranges", "most_rows"),
    [(1000, 256, 30_000), (1000, 3, 999_000), (3, 3, None)],
)
def test_pruning_retains_all_requested_rows(
    spark, monkeypatch, max_blocks, max_ranges, most_rows
):
    monkeypatch.setattr(sizes, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(pruning, "_MAX_BLOCKS", max_blocks)
    monkeypatch.setattr(pruning, "_MAX_RANGES", max_ranges)
    requested_ids = {
        -(2**63),
        -1,
        0,
        255,
        256,
        2**63 - 1,
        *random.Random(4).sample(range(900_000), 100),
    }
    ids_df = make_df(spark, [(key,) for key in (*requested_ids, None)], "id")
    df = spark.range(-1000, 1_000_000).union(ids_df)

    pruned_df = pruning.prune_by_id_ranges(df, ids_df)

    assert set(collect_sorted_tuples(pruned_df.join(ids_df, "id"))) == {
        (key,) for key in requested_ids
    }
    assert pruned_df.count() < most_rows if most_rows else pruned_df is df
    assert pruning.prune_by_id_ranges(df, ids_df.limit(0)).isEmpty()


def test_scans_between_skips_filters_only_when_none(spark, awkward):
    scans = Instance.open(spark, awkward).scans
    assert selection.scans_between(scans).count() == scans.count()
    assert collect_sorted_tuples(
        selection.scans_between(scans, store_id=0).select("store_id").distinct()
    ) == [(0,)]
    assert (
        selection.scans_between(scans, date.min, date.max).count()
        == scans.dropna(subset="created_at").count()
    )
    assert (
        selection.scans_between(scans, end=date.max).count()
        == scans.dropna(subset="created_at").count()
    )
