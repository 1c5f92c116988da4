"""Tests for the jobs that write reports, comparisons and mappings."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from shelfscan import Instance
from shelfscan.functions import verdicts
from shelfscan.plans import master_mapping, report
from shelfscan.plans.compare import compare_scans
from shelfscan.plans.workflow import check_requests
from shelfscan.queries.statements import build_statement
from shelfscan.sources.csv_files import read_csv
from tests.comparing import (
    assert_same_table,
    read_csv_lines,
    run_sql,
    collect_sorted_tuples,
)
from tests.instances import read_rows

RUN_STAMP = "20250102_030405"


@pytest.mark.parametrize(
    ("write", "name"),
    [
        (report.write_essential_report, "source_scan_data"),
        (report.write_detailed_report, "scan_details"),
    ],
)
def test_report_is_sorted_and_round_trips_through_csv(
    spark, awkward, tmp_path, set_conf, write, name
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = write(Instance.open(spark, awkward), str(tmp_path), RUN_STAMP)

    path = tmp_path / f"{name}_{RUN_STAMP}.csv"
    rows = result.rows.collect()
    header, *lines = read_csv_lines(path)
    assert header == result.rows.columns
    assert [int(line[0]) for line in lines] == sorted(row.scan_id for row in rows)
    assert sorted(line[header.index("section_name")] for line in lines) == sorted(
        r.section_name or "" for r in rows
    )
    assert_same_table(
        read_csv(spark, str(path), result.rows.schema), result.rows.toArrow()
    )
    assert result.totals["row_count"] == len(rows)
    assert result.totals["scan_count"] == len(read_rows(awkward, "scans"))
    assert [row.scan_id for row in result.preview] == [
        int(line[0]) for line in lines[:5]
    ]


def test_empty_report_is_not_written(spark, awkward, tmp_path):
    result = report.write_essential_report(
        Instance.open(spark, awkward), str(tmp_path), scan_ids=[999]
    )
    assert (result.totals["row_count"], result.outputs, list(tmp_path.iterdir())) == (
        0,
        {},
        [],
    )


@pytest.mark.parametrize("stamp", ["2025", "20251301_000000", "../20250101_000000"])
def test_rejects_invalid_run_timestamp(spark, empty, tmp_path, stamp):
    with pytest.raises(ValueError):
        report.write_essential_report(Instance.open(spark, empty), str(tmp_path), stamp)


def test_refresh_replaces_only_affected_scans_and_is_idempotent(
    spark, awkward, tmp_path
):
    instance = Instance.open(spark, awkward)
    reports_df = instance.compliance_reports
    report.store_report(
        instance.with_tables(compliance_reports=reports_df.filter("id < 150")),
        str(tmp_path),
    )
    affected_sql = f"SELECT scan_id FROM ({build_statement('active_reports')}) WHERE report_id >= 150"
    expected_sql = f"SELECT *, scan_id IN ({affected_sql}) AS refreshed FROM ({build_statement('scan_report_essential')})"
    for _ in range(2):
        refreshed_df = report.refresh_report(
            instance, reports_df.filter("id >= 150"), str(tmp_path)
        )
        assert_same_table(refreshed_df, run_sql(awkward, expected_sql))


@pytest.fixture
def two_instances(instance_of):
    """Return source and target instances. Scan 1 maps to target scan 1 with a different section; scan 2 is unmapped."""

    def make_tables(section: str, scan_ids: list[int]) -> dict:
        return {
            "scans": [{"id": key, "active_realogram_id": 1} for key in scan_ids],
            "realogram_bays": [{"realogram_id": 1}],
            "compliance_reports": [
                {"id": 1, "realogram_id": 1, "planogram_id": 1, "section_name": section}
            ],
            "planograms": [{"id": 1, "name": "Cola"}],
        }

    file = {
        "run_id": 1,
        "file_name": "scan_mapping.csv",
        "written_at": datetime(2025, 1, 1),
    }
    mappings = [
        file | {"line_no": n, "source_scan_id": n, "target_scan_id": target_id}
        for n, target_id in ((1, 1), (2, None))
    ]
    return instance_of(
        **make_tables("Top", [1, 2, 3]), scan_mappings=mappings
    ), instance_of(**make_tables("Bottom", [1, 9]))


def test_comparison_writes_source_target_analysis_and_highlighted_csvs(
    two_instances, tmp_path
):
    source, target = two_instances
    result = compare_scans(
        source, target, source.scan_mappings, str(tmp_path), RUN_STAMP
    )

    def read_output(name: str) -> list[list[str]]:
        return read_csv_lines(tmp_path / f"{name}_{RUN_STAMP}.csv")

    assert collect_sorted_tuples(
        result.rows, "source_scan_id", "target_scan_id", "matched"
    ) == [(1, 1, True), (2, 1, False)]
    assert result.totals == {verdicts.WRONG_SECTION: 2}
    assert [line[0] for line in read_output("source_scandetails")] == [
        "scan_id",
        "1",
        "2",
    ]
    assert [line[5] for line in read_output("target_scandetails")] == [
        "section_name",
        "Bottom",
    ]
    assert read_output("analysis_with_comments")[0][-3:] == [
        "comment",
        "MAv2_Map_by",
        "matched",
    ]
    assert read_output("analysis_with_comments_highlighted")[1][-2:] == [
        "orange",
        "FFE6CC",
    ]


def test_unmapped_scan_has_no_verdict_when_fallback_is_disabled(
    two_instances, tmp_path
):
    source, target = two_instances
    result = compare_scans(
        source,
        target,
        source.scan_mappings,
        str(tmp_path),
        extended=True,
        stand_in=False,
    )
    expected = [(1, 1, verdicts.DIFFERENT_SECTION), (2, None, None)]
    assert (
        collect_sorted_tuples(
            result.rows, "source_scan_id", "target_scan_id", "comment"
        )
        == expected
    )
    assert (
        read_csv_lines(result.outputs["analysis_with_comments"])[0]
        == result.rows.columns
    )


def test_invalid_selection_is_reported_and_its_run_is_excluded(
    spark, two_instances, tmp_path
):
    source, target = two_instances
    selections_df = spark.sql("SELECT 1L AS run_id, '1, 2' AS picks")
    result = compare_scans(
        source,
        target,
        source.scan_mappings,
        str(tmp_path),
        extended=True,
        picking_runs=selections_df,
    )
    assert result.rows.isEmpty()
    assert read_csv_lines(result.outputs["bad_picks"])[1:] == [
        ["1", "2", "bad_position"]
    ]


def test_rejected_requests_are_quarantined_with_raw_input(instance_of, tmp_path):
    run = {"copy_mode": "auto", "target_store_id": 1}
    instance = instance_of(
        copy_runs=[
            run | {"run_id": 1, "scan_ids": " 4,\n0 "},
            run | {"run_id": 2, "scan_ids": "4"},
        ]
    )
    result = check_requests(instance.copy_runs, instance, str(tmp_path))
    assert read_csv_lines(result.outputs["rejected requests"])[1:] == [
        ["1", "not_positive", " 4,\n0 "]
    ]
    assert result.totals == {"accepted": 1, "rejected": 1}


def test_master_mapping_is_independent_of_merge_order(spark, awkward, tmp_path):
    mappings_df = Instance.open(spark, awkward).scan_mappings
    table_path = str(tmp_path / "table")
    for batch_filter in ("line_no > 7", "line_no <= 7", "line_no <= 7"):
        master_mapping.merge_mappings(mappings_df.filter(batch_filter), table_path)

    result = master_mapping.write_master_mapping(
        spark, table_path, str(tmp_path), RUN_STAMP
    )

    sort_keys = ("written_at", "run_id", "file_name", "line_no")
    history = sorted(
        read_rows(awkward, "scan_mappings"),
        key=lambda row: [row[name] for name in sort_keys],
    )
    pairs = [(row["source_scan_id"], row["target_scan_id"]) for row in history]
    expected = sorted(dict(pair for pair in pairs if None not in pair).items())
    assert [
        tuple(map(int, line))
        for line in read_csv_lines(Path(result.outputs["mapping"]))[1:]
    ] == expected
