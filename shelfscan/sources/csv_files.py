"""Readers and writers for CSV reports and mapping files.

Spark writes a CSV as a folder of part files. Each part includes the header, and sorting by name gives the row order.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    from_csv,
    inline,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from shelfscan.operators.ranking import with_ordinal
from shelfscan.sources import paths, small_files
from shelfscan.sources.scratch import materialize

RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"

# Maps column names to their headers in a mapping file.
MAPPING_HEADER = {
    "source_scan_id": "Source_Scan_ID",
    "target_scan_id": "Target_Scan_ID",
}

# RFC 4180 quoting, preserving leading and trailing whitespace and embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAPPING_PATH_PATTERN = r"/run_id=(-?[0-9]+)/(?:file_name=([^/]+)/[^/]+|([^/]+))$"
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Characters that are escaped in partition folder names.
_RESERVED_CHARS_PATTERN = r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]"""

_HEADER_LINE = ",".join(MAPPING_HEADER.values())
_MAPPING_SCHEMA = ", ".join(f"{header} bigint" for header in MAPPING_HEADER.values())
# Matches a mapping file containing only the header and rows of two unquoted, possibly empty, integer fields.
_SIMPLE_MAPPING_PATTERN = rf"\A{_HEADER_LINE}(?:\r?\n(?:-?[0-9]{{1,19}})?+,(?:-?[0-9]{{1,19}})?+)*+(?:\r?\n)?\z"
_FILE_METADATA_FIELDS = (
    "file_path",
    "file_name",
    "file_block_start",
    "file_modification_time",
)


def checked_run_stamp(run_stamp: str | None) -> str:
    """Validate and return a yyyyMMdd_HHmmss run timestamp, defaulting to the current UTC time."""
    if run_stamp is None:
        return datetime.now(UTC).strftime(RUN_STAMP_FORMAT)
    if not re.fullmatch(r"[0-9]{8}_[0-9]{6}", run_stamp):
        raise ValueError(f"run stamp must be yyyyMMdd_HHmmss, got {run_stamp!r}")
    datetime.strptime(run_stamp, RUN_STAMP_FORMAT)
    return run_stamp


def csv_name(name: str, run_stamp: str) -> str:
    """Return the timestamped file name for a run's CSV output."""
    return f"{name}_{run_stamp}.csv"


def csv_path(folder: str, name: str, run_stamp: str) -> str:
    """Return the timestamped path for a run's CSV output."""
    return posixpath.join(folder, csv_name(name, run_stamp))


def write_csv(rows: DataFrame, path: str) -> str:
    """Write rows in order, with nulls as empty fields. Return the path, suffixed with a number if already in use."""
    path = paths.next_available_path(rows.sparkSession, path)
    rows.write.options(**_CSV_OPTIONS).csv(path)
    return path


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV written by `write_csv`. Without a schema, all columns are strings."""
    # Use a null sentinel that never occurs in the data to distinguish quoted empty strings from empty fields.
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0null").csv(
        path, schema
    )


def write_mapping(mapping: DataFrame, path: str) -> str:
    """Write source and target IDs to a mapping CSV, preserving row order."""
    return write_csv(
        mapping.select(*MAPPING_HEADER).withColumnsRenamed(MAPPING_HEADER), path
    )


def _partition_folder(column: str) -> Column:
    """Build a `column=value` partition folder name using Spark's escaping rules."""

    def escape_char(char: Column) -> Column:
        return when(
            char.rlike(_RESERVED_CHARS_PATTERN), format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    value = coalesce(
        nullif(col(column).cast("string"), lit("")), lit(_EMPTY_PARTITION_VALUE)
    )
    escaped = when(
        value.rlike(_RESERVED_CHARS_PATTERN),
        array_join(transform(split(value, ""), escape_char), ""),
    ).otherwise(value)
    return concat(lit(f"{column}="), escaped)


def write_run_mappings(
    mappings: DataFrame, folder: str, order_by: Sequence[str]
) -> None:
    """Append one mapping CSV per `run_id` and `file_name` to the run folders, splitting large ones into ordered parts.

    Each task commits its own part files, so an interrupted job can leave partial output.
    """
    spark = mappings.sparkSession
    partition_cols = ["run_id", "file_name"]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = mappings.repartitionByRange(
        num_partitions, *partition_cols, *order_by
    ).sortWithinPartitions(*partition_cols, *order_by)
    paths.make_folder(spark, folder)
    if not paths.is_arrow_folder(spark, folder):
        csv_rows = ordered.select(*partition_cols, *MAPPING_HEADER).withColumnsRenamed(
            MAPPING_HEADER
        )
        csv_rows.write.mode("append").partitionBy(*partition_cols).options(
            **_CSV_OPTIONS
        ).csv(folder)
        return
    subfolder = concat_ws("/", *map(_partition_folder, partition_cols)).alias(
        "subfolder"
    )
    line = concat_ws(
        ",", *(coalesce(col(name).cast("string"), lit("")) for name in MAPPING_HEADER)
    )
    small_files.write_parts(
        ordered.select(subfolder, line.alias("line")), folder, _HEADER_LINE, ".csv"
    )
    paths.touch(spark, posixpath.join(folder, "_SUCCESS"))


def _unescape_path(encoded: Column) -> Column:
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def _read_mapping_rows(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read source and target IDs with their `file` metadata. Fail on a mismatched header or malformed ID."""
    reader = spark.read.schema(_MAPPING_SCHEMA)
    rows = reader.csv(
        path,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    return rows.select(
        "*", struct(*(f"_metadata.{name}" for name in _FILE_METADATA_FIELDS))
    ).toDF(*MAPPING_HEADER, "file")


def _read_mapping_rows_distributed(spark: SparkSession, folder: str) -> DataFrame:
    """Like `_read_mapping_rows`, but list files on the executors.

    Only the paths of files that are large or need the full CSV reader are collected to the driver.
    """
    if not paths.is_arrow_folder(spark, folder):
        return _read_mapping_rows(spark, folder)
    simple_text = when(col("text").rlike(_SIMPLE_MAPPING_PATTERN), col("text"))
    files = materialize(
        small_files.read_files(spark, folder).withColumn("text", simple_text),
        "mapping_files",
    )
    file_uri = concat(lit(paths.qualify_path(spark, folder)), "path")
    fields = (
        file_uri,
        substring_index("path", "/", -1),
        lit(0).cast("bigint"),
        col("modified_at"),
    )
    metadata = struct(
        *(field.alias(name) for field, name in zip(fields, _FILE_METADATA_FIELDS))
    ).alias("file")
    lines = files.select(metadata, "text").select(
        "file", explode(regexp_extract_all("text", lit(r"\n(.+)")))
    )
    ids = from_csv("col", _MAPPING_SCHEMA, {"mode": "FAILFAST"})
    parsed_rows = lines.select(inline(array(ids)), "file").toDF(*MAPPING_HEADER, "file")
    fallback_files = files.filter("text IS NULL").select("path").collect()
    if not fallback_files:
        return parsed_rows
    return parsed_rows.union(
        _read_mapping_rows(
            spark,
            [
                paths.escape_glob(folder.rstrip("/") + unquote(row.path))
                for row in fallback_files
            ],
        )
    )


def _read_run_folder_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw_run_id, partition_value, base_name = (
        regexp_extract("file.file_path", _MAPPING_PATH_PATTERN, n) for n in (1, 2, 3)
    )
    # Paths are URI-encoded on top of partition escaping, so partition values must be decoded twice.
    file_name = (
        when(base_name != "", _unescape_path(base_name))
        .when(partition_value == _EMPTY_PARTITION_VALUE, "")
        .otherwise(_unescape_path(_unescape_path(partition_value)))
    )
    invalid_path_error = raise_error(
        concat(lit("not in a run folder: "), "file.file_path")
    )
    run_id = when(raw_run_id == "", invalid_path_error).otherwise(
        raw_run_id.cast("bigint")
    )
    return _read_mapping_rows_distributed(spark, folder).select(
        run_id.alias("run_id"), file_name.alias("file_name"), "*"
    )


def _to_scan_mappings(rows: DataFrame) -> DataFrame:
    """Convert mapping rows to the `scan_mappings` schema, adding file modification times and line numbers."""
    with_metadata = rows.selectExpr(
        "* EXCEPT (file)",
        "convert_timezone('UTC', CAST(file.file_modification_time AS timestamp_ntz)) AS written_at",
        "file.file_name AS part",
        "file.file_block_start AS block",
        "monotonically_increasing_id() AS read_order",
    )
    materialized = materialize(with_metadata.hint("rebalance"), "mapping_cells")
    numbered = with_ordinal(
        materialized,
        "line_no",
        ["part", "block", "read_order"],
        within=["run_id", "file_name"],
    )
    return numbered.select(
        "run_id", "file_name", "written_at", "line_no", *MAPPING_HEADER
    )


def read_mapping(spark: SparkSession, path: str, run_id: int = 0) -> DataFrame:
    """Read a mapping CSV (a single file or a folder of part files) as `scan_mappings` rows for a run."""
    key_cols = {
        "run_id": lit(run_id).cast("bigint"),
        "file_name": lit(posixpath.basename(path.rstrip("/"))),
    }
    return _to_scan_mappings(_read_mapping_rows(spark, path).withColumns(key_cols))


def read_source_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the source scan IDs in a mapping CSV as a job's `scan_ids`. A file with no IDs selects no scans."""
    return (
        materialize(_read_mapping_rows(spark, path), "mapping_cells")
        .select("source_scan_id")
        .dropna()
    )


def read_run_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Read all mapping CSVs in the run folders, returning `run_id`, `file_name` and the source and target IDs.

    Supports both `run_id=<id>/file_name=<name>/` folders written by this library and single
    `run_id=<id>/<name>` files saved after manual editing.
    """
    return _read_run_folder_rows(spark, folder).drop("file")


def read_mapping_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the run folders as `scan_mappings` rows, from which each run's current mapping can be selected."""
    return _to_scan_mappings(_read_run_folder_rows(spark, folder))
