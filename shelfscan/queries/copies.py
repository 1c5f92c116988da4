"""Queries that copy and export scans and their images. Each copy job writes to a new, empty target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.functions.payloads import AUTO, MAPPED
from shelfscan.operators import copying, exporting, files
from shelfscan.plans.copy import copy_scans
from shelfscan.plans.export import export_images
from shelfscan.plans.follow_up import follow_up_runs
from shelfscan.plans.resume import resume_runs
from shelfscan.plans.store_day import run_store_day
from shelfscan.plans.sweep import sweep_images
from shelfscan.plans.transfer import transfer_images
from shelfscan.plans.workflow import copy_and_compare
from shelfscan.queries.scans import scan_batches
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import scratch_path
from shelfscan.sources.target import CopyTarget

STANDARD_STORE = 399
STANDARD_CAPTURE_TIME = 1_760_000_000


def _new_target(spark: SparkSession) -> CopyTarget:
    return CopyTarget(spark, scratch_path(spark, "target"))


def _copy_all_scans(spark: SparkSession, location: str, copy_mode: str) -> DataFrame:
    source = Instance.open(spark, location)
    ledger_df = copy_scans(
        source, _new_target(spark), STANDARD_STORE, STANDARD_CAPTURE_TIME, copy_mode
    ).rows
    return ledger_df.select(
        "source_scan_id",
        "batch",
        "status",
        "reason",
        "target_scan_id",
        "source_file_ids",
        "payload_keys",
        "payload",
    )


def scan_file_lists(spark: SparkSession, location: str) -> DataFrame:
    """Collect each scan's files into an ordered array of ID and type."""
    return files.file_lists(Instance.open(spark, location))


def copy_eligibility(spark: SparkSession, location: str) -> DataFrame:
    """Return each scan's eligibility for each copy mode, with the reason if it is ineligible."""
    return copying.copy_eligibility(Instance.open(spark, location))


def payload_key_census(spark: SparkSession, location: str) -> DataFrame:
    """Profile the keys in capture request payloads: their JSON types and how a copy transforms each one."""
    return copying.profile_payload_keys(Instance.open(spark, location).scans)


def image_transfer(spark: SparkSession, location: str) -> DataFrame:
    """Transfer each image referenced by a scan to a target exactly once, and record its new ID or error."""
    return transfer_images(Instance.open(spark, location), _new_target(spark)).rows


def copy_scans_mapped(spark: SparkSession, location: str) -> DataFrame:
    """Copy all scans to another store with their planogram assignment."""
    return _copy_all_scans(spark, location, MAPPED)


def copy_scans_auto(spark: SparkSession, location: str) -> DataFrame:
    """Copy all scans to another store without their planogram assignment."""
    return _copy_all_scans(spark, location, AUTO)


def copy_resume_from_checkpoint(spark: SparkSession, location: str) -> DataFrame:
    """Resume interrupted runs from their checkpoints, skipping completed batches."""
    source = Instance.open(spark, location)
    return resume_runs(source.copy_runs, source, _new_target(spark)).rows


def copy_pending_scans(spark: SparkSession, location: str) -> DataFrame:
    """Copy the scans still pending from past runs and add the new pairs to each run's mapping."""
    source = Instance.open(spark, location)
    return follow_up_runs(
        source.copy_runs, source.scan_mappings, source, _new_target(spark)
    ).rows


def store_day_run(
    spark: SparkSession, location: str, store_id: int = 8, day: str = "2025-08-15"
) -> DataFrame:
    """Select the scans for one store and day, then copy, export and report on exactly those scans."""
    source = Instance.open(spark, location)
    folder = scratch_path(spark, "results")
    return run_store_day(
        source,
        store_id,
        day,
        _new_target(spark),
        STANDARD_STORE,
        STANDARD_CAPTURE_TIME,
        folder,
    ).rows


def unused_image_sweep(spark: SparkSession, location: str) -> DataFrame:
    """Split the file store into images referenced by scans and quarantined orphans."""
    folders = (scratch_path(spark, name) for name in ("cleaned", "quarantine"))
    return sweep_images(Instance.open(spark, location), *folders).rows


def repeated_images(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate images created by copies and retries, and the storage they consume."""
    return files.find_duplicate_images(Instance.open(spark, location).file_store)


def copy_then_compare_run(spark: SparkSession, location: str) -> DataFrame:
    """Run validation, mapping, copying and comparison for every request, and return output row counts for each."""
    source = Instance.open(spark, location)
    return copy_and_compare(
        source.copy_runs, source, _new_target(spark), scratch_path(spark, "results")
    ).rows


def export_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Generate a sanitized, descriptive file name for every image of every scan."""
    return exporting.export_manifest(Instance.open(spark, location))


def export_scan_images(spark: SparkSession, location: str) -> DataFrame:
    """Write every scan's images to a folder using their export file names."""
    outcomes_df = export_images(
        Instance.open(spark, location), scratch_path(spark, "images")
    ).rows
    return outcomes_df.select(
        "scan_id", "file_id", "batch", "filename", "status", "byte_count", "sha256"
    )


def export_summary(spark: SparkSession, location: str) -> DataFrame:
    """Count an export's expected successful and failed file writes, per batch and overall."""
    outcomes_df = exporting.expected_outcomes(Instance.open(spark, location))
    return exporting.export_summary(outcomes_df, scan_batches(spark, location))
