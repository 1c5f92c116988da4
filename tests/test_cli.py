"""Tests for the command-line interface."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscan.cli import main
from tests.comparing import read_csv_lines
from tests.instances import with_index_fields, write_instance, write_rows

RUN_STAMP = "20250102_030405"


def test_report_writes_requested_scans_and_logs_summary(
    spark, awkward, tmp_path, caplog
):
    main(
        [
            "report",
            awkward,
            str(tmp_path),
            "--scan-ids",
            "3, 1,,3",
            "--run-stamp",
            RUN_STAMP,
        ],
        spark,
    )
    assert {
        row[0]
        for row in read_csv_lines(tmp_path / f"source_scan_data_{RUN_STAMP}.csv")[1:]
    } == {"1", "3"}
    assert "scan_count=2" in caplog.text


def test_compare_reads_mapping_written_by_copy(spark, tmp_path):
    source = write_instance(
        tmp_path / "source",
        scans=[{"id": 1, "provided_values": "{}"}],
        scan_files=[{"scan_id": 1, "file_id": 1}],
        image_files=[{"file_id": 1, "content": b""}],
    )
    target = str(tmp_path / "target")
    output_dir = str(tmp_path)
    main(["copy", source, target, "9", "--run-stamp", RUN_STAMP], spark)
    mapping_path = f"{target}/scan_mapping_{RUN_STAMP}.csv"
    main(
        [
            "compare",
            source,
            output_dir,
            "--target",
            target,
            "--mappings",
            mapping_path,
            "--run-stamp",
            RUN_STAMP,
        ],
        spark,
    )
    _, row = read_csv_lines(tmp_path / f"analysis_with_comments_{RUN_STAMP}.csv")
    assert (row[1], row[2], row[-1]) == ("1", "2", "true")


def test_runs_query_by_name(spark, awkward, capsys):
    main(["query", "report_summary", awkward], spark)
    assert "additional_rows" in capsys.readouterr().out


def test_images_are_checked_against_their_index(spark, tmp_path, capsys):
    table_dir = tmp_path / "image_files.parquet"
    indexed_row = with_index_fields({"original_filename": "a.jpg", "content": b"photo"})
    write_rows(
        table_dir / "foreign.parquet",
        "image_files",
        [{"file_id": 4, "content": b""}, {"file_id": 5}],
    )
    # Files 2 and 3 are corrupted on purpose.
    rows = [
        indexed_row | {"file_id": file_id, "content": content}
        for file_id, content in enumerate([b"photo", b"phot0", None], 1)
    ]
    pq.write_table(pa.Table.from_pylist(rows), table_dir / "own.parquet")
    main(["check-images", str(tmp_path)], spark)
    output = capsys.readouterr().out
    expected_counts = [
        ("damaged", "2"),
        ("intact", "1"),
        ("unindexed", "1"),
        ("unreadable", "1"),
    ]
    assert re.findall(r"([a-z]+)\| +(\d)\|", output) == expected_counts
    assert re.findall(r"(\d) +\|damaged\|.*own.parquet", output) == ["2", "3"]


def test_missing_target_is_not_treated_as_empty(spark, awkward, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            ["compare", awkward, str(tmp_path), "--target", str(tmp_path / "nowhere")],
            spark,
        )
    assert "table scans is absent" in capsys.readouterr().err


@pytest.mark.parametrize("ids", ["", "4,0", "4,x", "1 2", "9" * 19])
def test_rejects_scan_id_list_with_any_invalid_id(ids, capsys):
    with pytest.raises(SystemExit):
        main(["report", "source", "output", "--scan-ids", ids])
    assert "--scan-ids" in capsys.readouterr().err
