"""Tests for reading and writing run folders with many mapping files."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem

from shelfscan.sources import csv_files, paths, small_files
from tests.comparing import read_csv_lines, collect_sorted_tuples

HEADER = "Source_Scan_ID,Target_Scan_ID"


def test_task_written_folders_match_spark_writer_and_skip_driver_listing(
    spark, tmp_path, monkeypatch
):
    file_names = ["a.csv", "é😀 +%/:=[x]{y}^\\#'\"*?\n", "", "_b"]
    id_pairs = [(2**63 - 1, -(2**63)), (None, 1), (2, None), (None, None)]
    rows = [
        (run, name, line, *pair)
        for run in (-1, 7)
        for name in file_names
        for line, pair in enumerate(id_pairs, 1)
    ]
    schema = "run_id long, file_name string, line_no long, source_scan_id long, target_scan_id long"
    df = spark.createDataFrame(rows, schema)

    def write_and_read(folder: Path) -> dict[Path, list]:
        csv_files.write_run_mappings(df, str(folder), ["line_no"])
        return {
            path.relative_to(folder): read_csv_lines(path)
            for path in folder.glob("*/*")
        }

    task_output = write_and_read(tmp_path / "tasks")
    assert collect_sorted_tuples(
        csv_files.read_mapping_history(spark, str(tmp_path / "tasks")), *df.columns
    ) == collect_sorted_tuples(df)
    assert not any(
        "run_id=" in file
        for file in csv_files.read_run_mappings(spark, f"{tmp_path}/tasks").inputFiles()
    )
    assert not list(tmp_path.glob("tasks/*/*/.*"))
    monkeypatch.setattr(paths, "is_arrow_folder", lambda *_: False)
    assert task_output == write_and_read(tmp_path / "spark")


def test_reads_mix_of_plain_large_quoted_and_compressed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(small_files, "SMALL_FILE_BYTES", 100_000)
    files = {
        "plain.csv": f"{HEADER}\r\n1,2\r\n3,".encode(),
        "many lines.csv": (HEADER + "\n4,5" * 20_000).encode(),
        "long.csv": (HEADER + "\n4,5" * 30_000).encode(),
        "[quoted] 100%.csv": f'{HEADER.lower()}\n"6","7"\n\n'.encode(),
        "packed.csv.gz": gzip.compress(f"{HEADER}\n8,9\n".encode()),
        "empty.csv": b"",
        "_hidden": b"no mapping",
    }
    (tmp_path / "run_id=1").mkdir()
    for name, content in files.items():
        (tmp_path / "run_id=1" / name).write_bytes(content)

    actual = collect_sorted_tuples(csv_files.read_mapping_history(spark, str(tmp_path)))

    monkeypatch.setattr(paths, "is_arrow_folder", lambda *_: False)
    assert len(actual) == 50_004 and actual == collect_sorted_tuples(
        csv_files.read_mapping_history(spark, str(tmp_path))
    )


@pytest.mark.parametrize(
    "text", ["Target_Scan_ID,Source_Scan_ID\n1,2\n", f"{HEADER}\n1,two\n"]
)
def test_malformed_file_error_includes_file_name(spark, tmp_path, text):
    # The CSV contents are synthetic and intentionally malformed.
    (tmp_path / "run_id=1").mkdir()
    (tmp_path / "run_id=1" / "mapping.csv").write_text(text)
    with pytest.raises(Exception, match="mapping.csv"):
        csv_files.read_mapping_history(spark, str(tmp_path))


class SameFolderMoveFileSystem(LocalFileSystem):
    """A file system that only renames hidden files within a folder, as other moves would cause task contention."""

    def __reduce__(self):
        return type(self), ()

    def move(self, src: str, dest: str) -> None:
        assert Path(src).parent == Path(dest).parent and Path(src).name.startswith("_")
        super().move(src, dest)


def test_part_is_staged_as_hidden_file_in_destination_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        paths, "for_arrow", lambda _, folder: (SameFolderMoveFileSystem(), folder)
    )
    lines_df = spark.range(6, numPartitions=1).selectExpr(
        "concat('run/', id div 2) AS subfolder", "string(id) AS line"
    )

    small_files.write_parts(lines_df, str(tmp_path), "id", ".csv")

    contents_by_folder = {
        file.parent.name: file.read_text()
        for file in tmp_path.rglob("*")
        if file.is_file()
    }
    assert contents_by_folder == {
        "0": "id\n0\n1\n",
        "1": "id\n2\n3\n",
        "2": "id\n4\n5\n",
    }
