"""Tests for the detailed report when the log table is too large to broadcast."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfscan import Instance
from shelfscan.plans import report
from shelfscan.queries.statements import build_statement
from tests.comparing import assert_same_table, read_csv_lines, run_sql


@pytest.mark.usefixtures("as_if_large")
def test_large_log_table_is_joined_once_and_sorted_in_bounded_ranges(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(report, "_RANGE_BYTES", 2000)
    result = report.write_detailed_report(Instance.open(spark, awkward), str(tmp_path))

    expected = run_sql(awkward, build_statement("scan_report_detailed"))
    assert_same_table(result.rows, expected)
    assert len({Path(file).parent for file in result.rows.inputFiles()}) == 1
    assert [
        int(line[0]) for line in read_csv_lines(result.outputs["report"])[1:]
    ] == sorted(expected["scan_id"].to_pylist())
    assert len(list(Path(result.outputs["report"]).glob("part-*"))) > 4
