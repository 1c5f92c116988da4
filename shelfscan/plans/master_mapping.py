"""Maintain a master table that maps each source scan to its latest copy across all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators.mappings import get_latest_copies
from shelfscan.plans.result import JobResult
from shelfscan.sources.csv_files import checked_run_stamp, csv_path, write_mapping
from shelfscan.sources.schemas import TABLES
from shelfscan.sources.tables import KeyedTable


def master_mapping(spark: SparkSession, path: str) -> KeyedTable:
    """Return the master table, which holds the latest mapping line for each source scan."""
    return KeyedTable(spark, path, TABLES["scan_mappings"], ["source_scan_id"])


def merge_mappings(updates: DataFrame, path: str) -> None:
    """Upsert a batch of mapping lines into the master table, keeping the latest line for each source scan.

    The merge is idempotent, and batches may arrive in any order.
    """
    table = master_mapping(updates.sparkSession, path)
    existing = table.read(
        matching=updates.filter("target_scan_id IS NOT NULL")
        .select("source_scan_id")
        .distinct()
    )
    table.replace(get_latest_copies(existing.unionByName(updates)))


def write_master_mapping(
    spark: SparkSession, path: str, folder: str, run_stamp: str | None = None
) -> JobResult:
    """Export the master table to the mapping CSV `master_scan_mapping_<run stamp>`."""
    pairs = master_mapping(spark, path).read()
    rows = pairs.select(
        "source_scan_id", "target_scan_id", "run_id", "file_name", "written_at"
    )
    output_path = csv_path(folder, "master_scan_mapping", checked_run_stamp(run_stamp))
    write_mapping(rows.orderBy("source_scan_id"), output_path)
    return JobResult(
        rows, {"pair_count": rows.count()}, {"mapping": output_path}
    ).logged("master mapping")
