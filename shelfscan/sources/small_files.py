"""Distributed writing, listing and reading of large numbers of small text files.

Spark's built-in writer commits files sequentially on the driver, and its reader collects the full file listing
there. Functions that run in tasks are nested so that executors do not need this package installed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscan.sources import paths

# Maximum size of a file read into a single row, and maximum number of rows a task buffers.
SMALL_FILE_BYTES, _HELD_FILES = 2**18, 128

_FILES_SCHEMA = "path string, modified_at timestamp, text string"


def write_parts(lines: DataFrame, folder: str, header: str, extension: str) -> None:
    """Write each `line` to a new part file in its `subfolder`. A subfolder's rows must be contiguous in a partition.

    Part files start with the header, and their names sort in partition order. Each is written to a temporary file and
    renamed when complete, so a retried task overwrites its own output. A killed task can leave a temporary file behind,
    which readers ignore.
    """
    file_system, root = paths.for_arrow(lines.sparkSession, folder)
    job_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        temp_name = f"_draft-{task.taskAttemptId()}-{job_id}"
        part_name = f"part-{task.partitionId():05d}-{job_id}{extension}"
        rows = (
            row
            for batch in batches
            for row in zip(batch["subfolder"].to_pylist(), batch["line"].to_pylist())
        )
        for subfolder, group in groupby(rows, itemgetter(0)):
            # Rename within one folder, because mounted file systems serialize cross-folder moves across all tasks.
            file_system.create_dir(output_dir := f"{root}/{subfolder}")
            with file_system.open_output_stream(
                f"{output_dir}/{temp_name}", compression=None, buffer_size=2**16
            ) as stream:
                stream.write(f"{header}\n".encode())
                stream.writelines(f"{line}\n".encode() for _, line in group)
            file_system.move(f"{output_dir}/{temp_name}", f"{output_dir}/{part_name}")
        yield from ()

    lines.select("subfolder", "line").mapInArrow(
        write_partition, "nothing boolean"
    ).collect()


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into one row per file: URI-encoded relative `path`, `modified_at` and `text`.

    `text` is null for files larger than `SMALL_FILE_BYTES`. Paths that Spark treats as hidden are skipped.
    """
    file_system, root = paths.for_arrow(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_FILES_SCHEMA))
    max_bytes = SMALL_FILE_BYTES

    def iter_visible_entries(path: str) -> Iterator[FileInfo]:
        for entry in file_system.get_file_info(FileSelector(path)):
            name = entry.base_name
            if not (
                name.startswith(".")
                or (name.startswith("_") and "=" not in name)
                or name.endswith("._COPYING_")
            ):
                yield entry

    def iter_file_records(entry: FileInfo) -> Iterator[dict]:
        if not entry.is_file:
            yield from (
                record
                for child in iter_visible_entries(entry.path)
                for record in iter_file_records(child)
            )
            return
        record = {
            "path": quote(entry.path.removeprefix(root), safe="/="),
            "modified_at": entry.mtime_ns // 10**6 * 1000,
        }
        if entry.size <= max_bytes:
            with file_system.open_input_file(entry.path) as stream:
                record["text"] = stream.read().decode(errors="replace")
        yield record

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "path": pa.array(
                    (entry.path for entry in iter_visible_entries(root)), pa.string()
                )
            }
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for entry in file_system.get_file_info(batch["path"].to_pylist())
        )
        records = (record for entry in entries for record in iter_file_records(entry))
        while chunk := list(islice(records, _HELD_FILES)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    top_level_paths = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, "path string"
    )
    return top_level_paths.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).mapInArrow(read_partition, _FILES_SCHEMA)
